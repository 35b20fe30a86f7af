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
x AS (SELECT class AS g, amount + 0.01 AS x FROM valid),
st AS (SELECT g, min(x) AS lo, max(x) AS hi, count(*) AS n, (max(x) - min(x)) / 80.0 AS w FROM x GROUP BY g),
b AS (SELECT st.*, CAST(k AS INTEGER) AS bin FROM st CROSS JOIN range(1, 80 + 1) r(k) WHERE st.w > 0 OR k = 1),
c AS (SELECT b.g, b.bin, count(x.x) AS cnt FROM b LEFT JOIN x ON x.g = b.g AND
        (b.w = 0 OR (x.x >= b.lo + (b.bin - 1) * b.w AND (x.x < b.lo + b.bin * b.w OR (b.bin = 80 AND x.x = b.hi))))
      GROUP BY b.g, b.bin)
SELECT b.g AS class, b.bin, b.lo + (b.bin - 1) * b.w AS bin_start, b.lo + b.bin * b.w AS bin_end, c.cnt AS count,
  CASE WHEN b.w > 0 THEN c.cnt / (b.n * b.w) END AS density
FROM b JOIN c ON c.g = b.g AND c.bin = b.bin ORDER BY b.g, b.bin
