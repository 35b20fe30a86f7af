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
SELECT CAST(h.hour_of_day AS INTEGER) AS hour_of_day,
  count(v.txn_id) FILTER (WHERE v.class = 0) AS legit_count, count(v.txn_id) FILTER (WHERE v.class = 1) AS fraud_count,
  coalesce(100.0 * count(v.txn_id) FILTER (WHERE v.class = 1) / nullif(count(v.txn_id), 0), 0.0) AS fraud_rate
FROM range(24) h(hour_of_day) LEFT JOIN valid v ON v.hour_of_day = h.hour_of_day
GROUP BY h.hour_of_day ORDER BY h.hour_of_day
