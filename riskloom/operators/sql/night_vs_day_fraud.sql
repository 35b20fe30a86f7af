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
SELECT CASE WHEN hour_of_day BETWEEN 0 AND 5 THEN 'Night (00:00-05:59)' ELSE 'Day   (06:00-23:59)' END AS time_segment,
  count(*) AS total_txns, CAST(sum(class) AS BIGINT) AS fraud_count, round(100.0 * avg(class), 3) AS fraud_rate_pct,
  round(coalesce(sum(CASE WHEN class = 1 THEN amount END), 0), 2) AS fraud_dollars,
  round(avg(CASE WHEN class = 1 THEN amount END), 2) AS avg_fraud_amount
FROM valid GROUP BY 1
