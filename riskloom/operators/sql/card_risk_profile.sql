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
SELECT card_id, count(*) AS txn_count, count(*) FILTER (WHERE class = 1) AS fraud_count,
  round(100.0 * avg(class), 3) AS fraud_rate_pct, round(sum(amount), 2) AS total_amount,
  round(avg(amount), 2) AS avg_amount, round(max(amount), 2) AS max_amount,
  CAST(count(DISTINCT hour_of_day) AS INTEGER) AS active_hours, min(time_seconds) AS first_time,
  max(time_seconds) AS last_time
FROM valid GROUP BY card_id ORDER BY txn_count DESC, card_id
