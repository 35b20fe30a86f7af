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
SELECT t.amount_bucket, t.tier_order, count(v.txn_id) AS total,
  count(v.txn_id) FILTER (WHERE v.class = 1) AS fraud,
  100.0 * count(v.txn_id) FILTER (WHERE v.class = 1) / nullif(count(v.txn_id), 0) AS fraud_rate
FROM (VALUES ('micro', 1), ('small', 2), ('medium', 3), ('large', 4)) t(amount_bucket, tier_order)
LEFT JOIN (SELECT *, CASE WHEN amount <= 10 THEN 'micro' WHEN amount <= 100 THEN 'small'
                     WHEN amount <= 1000 THEN 'medium' ELSE 'large' END AS amount_bucket FROM valid) v
  ON v.amount_bucket = t.amount_bucket
GROUP BY t.amount_bucket, t.tier_order ORDER BY t.tier_order
