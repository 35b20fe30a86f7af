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
),
s AS (SELECT txn_id, class, coalesce(CAST(v1 AS DOUBLE), 0.0) AS v1, coalesce(CAST(v2 AS DOUBLE), 0.0) AS v2, coalesce(CAST(v3 AS DOUBLE), 0.0) AS v3, coalesce(CAST(v4 AS DOUBLE), 0.0) AS v4, coalesce(CAST(v5 AS DOUBLE), 0.0) AS v5, coalesce(CAST(v6 AS DOUBLE), 0.0) AS v6, coalesce(CAST(v7 AS DOUBLE), 0.0) AS v7, coalesce(CAST(v8 AS DOUBLE), 0.0) AS v8, coalesce(CAST(v9 AS DOUBLE), 0.0) AS v9, coalesce(CAST(v10 AS DOUBLE), 0.0) AS v10, coalesce(CAST(v11 AS DOUBLE), 0.0) AS v11, coalesce(CAST(v12 AS DOUBLE), 0.0) AS v12, coalesce(CAST(v13 AS DOUBLE), 0.0) AS v13, coalesce(CAST(v14 AS DOUBLE), 0.0) AS v14, coalesce(CAST(v15 AS DOUBLE), 0.0) AS v15, coalesce(CAST(v16 AS DOUBLE), 0.0) AS v16, coalesce(CAST(v17 AS DOUBLE), 0.0) AS v17, coalesce(CAST(v18 AS DOUBLE), 0.0) AS v18, coalesce(CAST(v19 AS DOUBLE), 0.0) AS v19, coalesce(CAST(v20 AS DOUBLE), 0.0) AS v20, coalesce(CAST(v21 AS DOUBLE), 0.0) AS v21, coalesce(CAST(v22 AS DOUBLE), 0.0) AS v22, coalesce(CAST(v23 AS DOUBLE), 0.0) AS v23, coalesce(CAST(v24 AS DOUBLE), 0.0) AS v24, coalesce(CAST(v25 AS DOUBLE), 0.0) AS v25, coalesce(CAST(v26 AS DOUBLE), 0.0) AS v26, coalesce(CAST(v27 AS DOUBLE), 0.0) AS v27, coalesce(CAST(v28 AS DOUBLE), 0.0) AS v28, coalesce(CAST(amount_log AS DOUBLE), 0.0) AS amount_log, coalesce(CAST(amount_zscore AS DOUBLE), 0.0) AS amount_zscore, coalesce(CAST(amount_percentile AS DOUBLE), 0.0) AS amount_percentile, coalesce(CAST(is_night AS DOUBLE), 0.0) AS is_night, coalesce(CAST(is_business_hours AS DOUBLE), 0.0) AS is_business_hours, coalesce(CAST(txn_count_last_1hr AS DOUBLE), 0.0) AS txn_count_last_1hr, coalesce(CAST(txn_count_last_24hr AS DOUBLE), 0.0) AS txn_count_last_24hr, coalesce(CAST(amount_sum_last_1hr AS DOUBLE), 0.0) AS amount_sum_last_1hr, coalesce(CAST(avg_amount_last_1hr AS DOUBLE), 0.0) AS avg_amount_last_1hr, coalesce(CAST(amount_vs_1hr_avg AS DOUBLE), 0.0) AS amount_vs_1hr_avg, coalesce(CAST(seconds_since_last_txn AS DOUBLE), 0.0) AS seconds_since_last_txn,
        CASE WHEN row_number() OVER (ORDER BY time_seconds, txn_id) - 1 < floor(0.8 * count(*) OVER ())
             THEN 'train' ELSE 'test' END AS split FROM features)
SELECT * FROM (SELECT 1 AS position, 'v1' AS feature, avg(v1) AS mean, stddev_pop(v1) AS std FROM s WHERE split = 'train'
UNION ALL SELECT 2 AS position, 'v2' AS feature, avg(v2) AS mean, stddev_pop(v2) AS std FROM s WHERE split = 'train'
UNION ALL SELECT 3 AS position, 'v3' AS feature, avg(v3) AS mean, stddev_pop(v3) AS std FROM s WHERE split = 'train'
UNION ALL SELECT 4 AS position, 'v4' AS feature, avg(v4) AS mean, stddev_pop(v4) AS std FROM s WHERE split = 'train'
UNION ALL SELECT 5 AS position, 'v5' AS feature, avg(v5) AS mean, stddev_pop(v5) AS std FROM s WHERE split = 'train'
UNION ALL SELECT 6 AS position, 'v6' AS feature, avg(v6) AS mean, stddev_pop(v6) AS std FROM s WHERE split = 'train'
UNION ALL SELECT 7 AS position, 'v7' AS feature, avg(v7) AS mean, stddev_pop(v7) AS std FROM s WHERE split = 'train'
UNION ALL SELECT 8 AS position, 'v8' AS feature, avg(v8) AS mean, stddev_pop(v8) AS std FROM s WHERE split = 'train'
UNION ALL SELECT 9 AS position, 'v9' AS feature, avg(v9) AS mean, stddev_pop(v9) AS std FROM s WHERE split = 'train'
UNION ALL SELECT 10 AS position, 'v10' AS feature, avg(v10) AS mean, stddev_pop(v10) AS std FROM s WHERE split = 'train'
UNION ALL SELECT 11 AS position, 'v11' AS feature, avg(v11) AS mean, stddev_pop(v11) AS std FROM s WHERE split = 'train'
UNION ALL SELECT 12 AS position, 'v12' AS feature, avg(v12) AS mean, stddev_pop(v12) AS std FROM s WHERE split = 'train'
UNION ALL SELECT 13 AS position, 'v13' AS feature, avg(v13) AS mean, stddev_pop(v13) AS std FROM s WHERE split = 'train'
UNION ALL SELECT 14 AS position, 'v14' AS feature, avg(v14) AS mean, stddev_pop(v14) AS std FROM s WHERE split = 'train'
UNION ALL SELECT 15 AS position, 'v15' AS feature, avg(v15) AS mean, stddev_pop(v15) AS std FROM s WHERE split = 'train'
UNION ALL SELECT 16 AS position, 'v16' AS feature, avg(v16) AS mean, stddev_pop(v16) AS std FROM s WHERE split = 'train'
UNION ALL SELECT 17 AS position, 'v17' AS feature, avg(v17) AS mean, stddev_pop(v17) AS std FROM s WHERE split = 'train'
UNION ALL SELECT 18 AS position, 'v18' AS feature, avg(v18) AS mean, stddev_pop(v18) AS std FROM s WHERE split = 'train'
UNION ALL SELECT 19 AS position, 'v19' AS feature, avg(v19) AS mean, stddev_pop(v19) AS std FROM s WHERE split = 'train'
UNION ALL SELECT 20 AS position, 'v20' AS feature, avg(v20) AS mean, stddev_pop(v20) AS std FROM s WHERE split = 'train'
UNION ALL SELECT 21 AS position, 'v21' AS feature, avg(v21) AS mean, stddev_pop(v21) AS std FROM s WHERE split = 'train'
UNION ALL SELECT 22 AS position, 'v22' AS feature, avg(v22) AS mean, stddev_pop(v22) AS std FROM s WHERE split = 'train'
UNION ALL SELECT 23 AS position, 'v23' AS feature, avg(v23) AS mean, stddev_pop(v23) AS std FROM s WHERE split = 'train'
UNION ALL SELECT 24 AS position, 'v24' AS feature, avg(v24) AS mean, stddev_pop(v24) AS std FROM s WHERE split = 'train'
UNION ALL SELECT 25 AS position, 'v25' AS feature, avg(v25) AS mean, stddev_pop(v25) AS std FROM s WHERE split = 'train'
UNION ALL SELECT 26 AS position, 'v26' AS feature, avg(v26) AS mean, stddev_pop(v26) AS std FROM s WHERE split = 'train'
UNION ALL SELECT 27 AS position, 'v27' AS feature, avg(v27) AS mean, stddev_pop(v27) AS std FROM s WHERE split = 'train'
UNION ALL SELECT 28 AS position, 'v28' AS feature, avg(v28) AS mean, stddev_pop(v28) AS std FROM s WHERE split = 'train'
UNION ALL SELECT 29 AS position, 'amount_log' AS feature, avg(amount_log) AS mean, stddev_pop(amount_log) AS std FROM s WHERE split = 'train'
UNION ALL SELECT 30 AS position, 'amount_zscore' AS feature, avg(amount_zscore) AS mean, stddev_pop(amount_zscore) AS std FROM s WHERE split = 'train'
UNION ALL SELECT 31 AS position, 'amount_percentile' AS feature, avg(amount_percentile) AS mean, stddev_pop(amount_percentile) AS std FROM s WHERE split = 'train'
UNION ALL SELECT 32 AS position, 'is_night' AS feature, avg(is_night) AS mean, stddev_pop(is_night) AS std FROM s WHERE split = 'train'
UNION ALL SELECT 33 AS position, 'is_business_hours' AS feature, avg(is_business_hours) AS mean, stddev_pop(is_business_hours) AS std FROM s WHERE split = 'train'
UNION ALL SELECT 34 AS position, 'txn_count_last_1hr' AS feature, avg(txn_count_last_1hr) AS mean, stddev_pop(txn_count_last_1hr) AS std FROM s WHERE split = 'train'
UNION ALL SELECT 35 AS position, 'txn_count_last_24hr' AS feature, avg(txn_count_last_24hr) AS mean, stddev_pop(txn_count_last_24hr) AS std FROM s WHERE split = 'train'
UNION ALL SELECT 36 AS position, 'amount_sum_last_1hr' AS feature, avg(amount_sum_last_1hr) AS mean, stddev_pop(amount_sum_last_1hr) AS std FROM s WHERE split = 'train'
UNION ALL SELECT 37 AS position, 'avg_amount_last_1hr' AS feature, avg(avg_amount_last_1hr) AS mean, stddev_pop(avg_amount_last_1hr) AS std FROM s WHERE split = 'train'
UNION ALL SELECT 38 AS position, 'amount_vs_1hr_avg' AS feature, avg(amount_vs_1hr_avg) AS mean, stddev_pop(amount_vs_1hr_avg) AS std FROM s WHERE split = 'train'
UNION ALL SELECT 39 AS position, 'seconds_since_last_txn' AS feature, avg(seconds_since_last_txn) AS mean, stddev_pop(seconds_since_last_txn) AS std FROM s WHERE split = 'train') ORDER BY position
