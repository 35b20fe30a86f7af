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
SELECT amount_bucket, count(*) AS total_txns, CAST(sum(class) AS BIGINT) AS fraud_count,
  round(100.0 * avg(class), 3) AS fraud_rate_pct, round(avg(amount), 2) AS avg_amount,
  round(min(amount), 2) AS min_amount, round(max(amount), 2) AS max_amount,
  round(coalesce(sum(CASE WHEN class = 1 THEN amount END), 0), 2) AS total_fraud_dollars
FROM (SELECT *, CASE WHEN amount <= 10 THEN 'micro' WHEN amount <= 100 THEN 'small'
                     WHEN amount <= 1000 THEN 'medium' ELSE 'large' END AS amount_bucket FROM valid)
GROUP BY amount_bucket
