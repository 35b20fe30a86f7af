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
SELECT class, count(*) AS count, round_even(avg(amount), 2) AS mean,
  round_even(stddev_samp(amount), 2) AS std, round_even(min(amount), 2) AS min,
  round_even(quantile_cont(amount, 0.25), 2) AS q25, round_even(quantile_cont(amount, 0.5), 2) AS median,
  round_even(quantile_cont(amount, 0.75), 2) AS q75, round_even(max(amount), 2) AS max
FROM valid GROUP BY class ORDER BY class
