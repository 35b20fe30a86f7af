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
m AS (SELECT 'V1' AS feature, 1 AS comp, avg(v1) FILTER (WHERE class = 1) AS fraud_mean, avg(v1) FILTER (WHERE class = 0) AS legit_mean FROM valid
UNION ALL SELECT 'V2' AS feature, 2 AS comp, avg(v2) FILTER (WHERE class = 1) AS fraud_mean, avg(v2) FILTER (WHERE class = 0) AS legit_mean FROM valid
UNION ALL SELECT 'V3' AS feature, 3 AS comp, avg(v3) FILTER (WHERE class = 1) AS fraud_mean, avg(v3) FILTER (WHERE class = 0) AS legit_mean FROM valid
UNION ALL SELECT 'V4' AS feature, 4 AS comp, avg(v4) FILTER (WHERE class = 1) AS fraud_mean, avg(v4) FILTER (WHERE class = 0) AS legit_mean FROM valid
UNION ALL SELECT 'V5' AS feature, 5 AS comp, avg(v5) FILTER (WHERE class = 1) AS fraud_mean, avg(v5) FILTER (WHERE class = 0) AS legit_mean FROM valid
UNION ALL SELECT 'V6' AS feature, 6 AS comp, avg(v6) FILTER (WHERE class = 1) AS fraud_mean, avg(v6) FILTER (WHERE class = 0) AS legit_mean FROM valid
UNION ALL SELECT 'V7' AS feature, 7 AS comp, avg(v7) FILTER (WHERE class = 1) AS fraud_mean, avg(v7) FILTER (WHERE class = 0) AS legit_mean FROM valid
UNION ALL SELECT 'V8' AS feature, 8 AS comp, avg(v8) FILTER (WHERE class = 1) AS fraud_mean, avg(v8) FILTER (WHERE class = 0) AS legit_mean FROM valid
UNION ALL SELECT 'V9' AS feature, 9 AS comp, avg(v9) FILTER (WHERE class = 1) AS fraud_mean, avg(v9) FILTER (WHERE class = 0) AS legit_mean FROM valid
UNION ALL SELECT 'V10' AS feature, 10 AS comp, avg(v10) FILTER (WHERE class = 1) AS fraud_mean, avg(v10) FILTER (WHERE class = 0) AS legit_mean FROM valid
UNION ALL SELECT 'V11' AS feature, 11 AS comp, avg(v11) FILTER (WHERE class = 1) AS fraud_mean, avg(v11) FILTER (WHERE class = 0) AS legit_mean FROM valid
UNION ALL SELECT 'V12' AS feature, 12 AS comp, avg(v12) FILTER (WHERE class = 1) AS fraud_mean, avg(v12) FILTER (WHERE class = 0) AS legit_mean FROM valid
UNION ALL SELECT 'V13' AS feature, 13 AS comp, avg(v13) FILTER (WHERE class = 1) AS fraud_mean, avg(v13) FILTER (WHERE class = 0) AS legit_mean FROM valid
UNION ALL SELECT 'V14' AS feature, 14 AS comp, avg(v14) FILTER (WHERE class = 1) AS fraud_mean, avg(v14) FILTER (WHERE class = 0) AS legit_mean FROM valid
UNION ALL SELECT 'V15' AS feature, 15 AS comp, avg(v15) FILTER (WHERE class = 1) AS fraud_mean, avg(v15) FILTER (WHERE class = 0) AS legit_mean FROM valid
UNION ALL SELECT 'V16' AS feature, 16 AS comp, avg(v16) FILTER (WHERE class = 1) AS fraud_mean, avg(v16) FILTER (WHERE class = 0) AS legit_mean FROM valid
UNION ALL SELECT 'V17' AS feature, 17 AS comp, avg(v17) FILTER (WHERE class = 1) AS fraud_mean, avg(v17) FILTER (WHERE class = 0) AS legit_mean FROM valid
UNION ALL SELECT 'V18' AS feature, 18 AS comp, avg(v18) FILTER (WHERE class = 1) AS fraud_mean, avg(v18) FILTER (WHERE class = 0) AS legit_mean FROM valid
UNION ALL SELECT 'V19' AS feature, 19 AS comp, avg(v19) FILTER (WHERE class = 1) AS fraud_mean, avg(v19) FILTER (WHERE class = 0) AS legit_mean FROM valid
UNION ALL SELECT 'V20' AS feature, 20 AS comp, avg(v20) FILTER (WHERE class = 1) AS fraud_mean, avg(v20) FILTER (WHERE class = 0) AS legit_mean FROM valid
UNION ALL SELECT 'V21' AS feature, 21 AS comp, avg(v21) FILTER (WHERE class = 1) AS fraud_mean, avg(v21) FILTER (WHERE class = 0) AS legit_mean FROM valid
UNION ALL SELECT 'V22' AS feature, 22 AS comp, avg(v22) FILTER (WHERE class = 1) AS fraud_mean, avg(v22) FILTER (WHERE class = 0) AS legit_mean FROM valid
UNION ALL SELECT 'V23' AS feature, 23 AS comp, avg(v23) FILTER (WHERE class = 1) AS fraud_mean, avg(v23) FILTER (WHERE class = 0) AS legit_mean FROM valid
UNION ALL SELECT 'V24' AS feature, 24 AS comp, avg(v24) FILTER (WHERE class = 1) AS fraud_mean, avg(v24) FILTER (WHERE class = 0) AS legit_mean FROM valid
UNION ALL SELECT 'V25' AS feature, 25 AS comp, avg(v25) FILTER (WHERE class = 1) AS fraud_mean, avg(v25) FILTER (WHERE class = 0) AS legit_mean FROM valid
UNION ALL SELECT 'V26' AS feature, 26 AS comp, avg(v26) FILTER (WHERE class = 1) AS fraud_mean, avg(v26) FILTER (WHERE class = 0) AS legit_mean FROM valid
UNION ALL SELECT 'V27' AS feature, 27 AS comp, avg(v27) FILTER (WHERE class = 1) AS fraud_mean, avg(v27) FILTER (WHERE class = 0) AS legit_mean FROM valid
UNION ALL SELECT 'V28' AS feature, 28 AS comp, avg(v28) FILTER (WHERE class = 1) AS fraud_mean, avg(v28) FILTER (WHERE class = 0) AS legit_mean FROM valid),
r AS (SELECT *, abs(fraud_mean - legit_mean) AS separation,
        row_number() OVER (ORDER BY abs(fraud_mean - legit_mean) DESC NULLS LAST, comp) AS rank FROM m)
SELECT CAST(rank AS INTEGER) AS rank, feature, fraud_mean, legit_mean, separation FROM r WHERE rank <= 10 ORDER BY rank
