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
SELECT count(*) AS total_transactions, CAST(sum(class) AS BIGINT) AS total_fraud,
  CAST(sum(CASE WHEN class = 0 THEN 1 END) AS BIGINT) AS total_legit,
  round(100.0 * avg(class), 4) AS fraud_rate_pct,
  round(avg(CASE WHEN class = 1 THEN amount END), 2) AS avg_fraud_amount,
  round(avg(CASE WHEN class = 0 THEN amount END), 2) AS avg_legit_amount,
  round(sum(CASE WHEN class = 1 THEN amount END), 2) AS total_fraud_dollars
FROM valid
