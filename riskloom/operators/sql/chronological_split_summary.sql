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
),
s AS (SELECT *, CASE WHEN row_number() OVER (ORDER BY time_seconds, txn_id) - 1 < floor(0.8 * count(*) OVER ())
                     THEN 'train' ELSE 'test' END AS split FROM valid)
SELECT split, count(*) AS rows, count(*) FILTER (WHERE class = 1) AS frauds, round(100.0 * avg(class), 3) AS fraud_pct,
  min(time_seconds) AS min_time, max(time_seconds) AS max_time
FROM s GROUP BY split ORDER BY split = 'test'
