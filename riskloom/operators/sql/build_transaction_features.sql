WITH valid AS (
  SELECT DISTINCT ON (txn_id)
    txn_id, card_id, "Time" AS time_seconds,
    CAST(floor(("Time" % 86400) / 3600) AS INTEGER) AS hour_of_day,
    CAST(floor("Time" / 86400) AS INTEGER) AS day,
    "Amount" AS amount, CAST("Class" AS INTEGER) AS class,
    CASE WHEN (CAST("V1" AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE "V1" END AS v1, CASE WHEN (CAST("V2" AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE "V2" END AS v2, CASE WHEN (CAST("V3" AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE "V3" END AS v3, CASE WHEN (CAST("V4" AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE "V4" END AS v4, CASE WHEN (CAST("V5" AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE "V5" END AS v5, CASE WHEN (CAST("V6" AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE "V6" END AS v6, CASE WHEN (CAST("V7" AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE "V7" END AS v7, CASE WHEN (CAST("V8" AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE "V8" END AS v8, CASE WHEN (CAST("V9" AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE "V9" END AS v9, CASE WHEN (CAST("V10" AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE "V10" END AS v10, CASE WHEN (CAST("V11" AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE "V11" END AS v11, CASE WHEN (CAST("V12" AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE "V12" END AS v12, CASE WHEN (CAST("V13" AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE "V13" END AS v13, CASE WHEN (CAST("V14" AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE "V14" END AS v14, CASE WHEN (CAST("V15" AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE "V15" END AS v15, CASE WHEN (CAST("V16" AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE "V16" END AS v16, CASE WHEN (CAST("V17" AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE "V17" END AS v17, CASE WHEN (CAST("V18" AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE "V18" END AS v18, CASE WHEN (CAST("V19" AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE "V19" END AS v19, CASE WHEN (CAST("V20" AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE "V20" END AS v20, CASE WHEN (CAST("V21" AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE "V21" END AS v21, CASE WHEN (CAST("V22" AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE "V22" END AS v22, CASE WHEN (CAST("V23" AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE "V23" END AS v23, CASE WHEN (CAST("V24" AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE "V24" END AS v24, CASE WHEN (CAST("V25" AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE "V25" END AS v25, CASE WHEN (CAST("V26" AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE "V26" END AS v26, CASE WHEN (CAST("V27" AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE "V27" END AS v27, CASE WHEN (CAST("V28" AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE "V28" END AS v28
  FROM card_txns
  WHERE "Time" IS NOT NULL AND NOT (CAST("Time" AS VARCHAR) IN ('nan', '-nan')) AND "Time" >= 0
    AND "Amount" IS NOT NULL AND NOT (CAST("Amount" AS VARCHAR) IN ('nan', '-nan')) AND "Amount" >= 0
    AND "Class" IN (0, 1)
),
o AS (
  SELECT *, row_number() OVER (ORDER BY time_seconds, txn_id) - 1 AS pos,
    round_even(sum(CAST(round(amount * 100) AS BIGINT)) OVER (ORDER BY time_seconds, txn_id ROWS BETWEEN 3599 PRECEDING AND CURRENT ROW)
      / count(*) OVER (ORDER BY time_seconds, txn_id ROWS BETWEEN 3599 PRECEDING AND CURRENT ROW), 0) / 100.0 AS avg1
  FROM valid
),
features AS (
  SELECT txn_id, card_id, time_seconds, hour_of_day, day, amount, class, v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20, v21, v22, v23, v24, v25, v26, v27, v28,
    ln(1 + amount) AS amount_log,
    CASE WHEN count(*) OVER () > 1 THEN (amount - avg(amount) OVER ()) / nullif(stddev_samp(amount) OVER (), 0) END AS amount_zscore,
    (2 * rank() OVER (ORDER BY amount) + count(*) OVER (PARTITION BY amount) - 1) / 2.0 / count(*) OVER () AS amount_percentile,
    CASE WHEN amount <= 10 THEN 'micro' WHEN amount <= 100 THEN 'small' WHEN amount <= 1000 THEN 'medium' ELSE 'large' END AS amount_bucket,
    CASE WHEN hour_of_day BETWEEN 0 AND 5 THEN 1 ELSE 0 END AS is_night,
    CASE WHEN hour_of_day BETWEEN 9 AND 17 THEN 1 ELSE 0 END AS is_business_hours,
    round_even(time_seconds - lag(time_seconds) OVER (ORDER BY time_seconds, txn_id), 2) AS seconds_since_last_txn,
    CAST(least(pos, 3599) AS BIGINT) AS txn_count_last_1hr,
    CAST(least(pos, 86399) AS BIGINT) AS txn_count_last_24hr,
    coalesce(sum(CAST(round(amount * 100) AS BIGINT)) OVER (ORDER BY time_seconds, txn_id ROWS BETWEEN 3599 PRECEDING AND 1 PRECEDING), 0) / 100.0 AS amount_sum_last_1hr,
    avg1 AS avg_amount_last_1hr,
    round_even(amount / nullif(avg1, 0), 4) AS amount_vs_1hr_avg
  FROM o
)
SELECT * FROM features
