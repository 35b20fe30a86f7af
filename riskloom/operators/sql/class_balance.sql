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
SELECT count(*) FILTER (WHERE class = 0) AS legit_count, count(*) FILTER (WHERE class = 1) AS fraud_count,
  100.0 * count(*) FILTER (WHERE class = 1) / nullif(count(*), 0) AS fraud_pct,
  count(*) FILTER (WHERE class = 0) / nullif(count(*) FILTER (WHERE class = 1), 0) AS legit_per_fraud
FROM valid
