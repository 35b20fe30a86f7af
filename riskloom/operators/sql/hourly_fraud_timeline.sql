WITH valid AS (
  SELECT DISTINCT ON (txn_id)
    txn_id, card_id, "Time" AS time_seconds,
    CAST(floor(("Time" % 86400) / 3600) AS INTEGER) AS hour_of_day,
    CAST(floor("Time" / 86400) AS INTEGER) AS day,
    "Amount" AS amount, CAST("Class" AS INTEGER) AS class
  FROM card_txns
  WHERE "Time" IS NOT NULL AND NOT (CAST("Time" AS VARCHAR) IN ('nan', '-nan')) AND "Time" >= 0
    AND "Amount" IS NOT NULL AND NOT (CAST("Amount" AS VARCHAR) IN ('nan', '-nan')) AND "Amount" >= 0
    AND "Class" IN (0, 1)
)
SELECT hour_number, total_txns, fraud_count, fraud_rate_pct,
  CAST(sum(fraud_count) OVER (ORDER BY hour_number ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_2hr_fraud_count
FROM (SELECT CAST(round_even(time_seconds / 3600.0, 0) AS INTEGER) AS hour_number, count(*) AS total_txns,
        CAST(sum(class) AS BIGINT) AS fraud_count, round(100.0 * avg(class), 3) AS fraud_rate_pct
      FROM valid GROUP BY 1) ORDER BY hour_number
