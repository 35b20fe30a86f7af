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
SELECT * FROM (
  SELECT CAST(floor(time_seconds / 600) AS INTEGER) AS bin_10min, count(*) AS total_txns,
    CAST(sum(class) AS BIGINT) AS fraud_count, round(100.0 * avg(class), 2) AS fraud_rate_pct,
    round(avg(amount), 2) AS avg_amount
  FROM valid GROUP BY 1 HAVING sum(class) >= 2)
ORDER BY fraud_rate_pct DESC, bin_10min LIMIT 20
