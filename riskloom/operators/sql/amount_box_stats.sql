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
SELECT q.class, q1, median, q3,
  min(amount) FILTER (WHERE amount >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(amount) FILTER (WHERE amount <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE amount < (SELECT min(amount) FROM valid v2 WHERE v2.class = q.class AND amount >= q1 - 1.5 * (q3 - q1))) AS outliers_low,
  count(*) FILTER (WHERE amount > (SELECT max(amount) FROM valid v2 WHERE v2.class = q.class AND amount <= q3 + 1.5 * (q3 - q1))) AS outliers_high
FROM valid v JOIN (SELECT class, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.5) AS median,
                   quantile_cont(amount, 0.75) AS q3 FROM valid GROUP BY class) q ON v.class = q.class
GROUP BY q.class, q1, median, q3 ORDER BY q.class
