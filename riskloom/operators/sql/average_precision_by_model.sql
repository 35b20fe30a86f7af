WITH valid AS (
  SELECT DISTINCT ON (txn_id)
    txn_id, "Time" AS time_seconds,
    CAST(floor(("Time" % 86400) / 3600) AS INTEGER) AS hour_of_day,
    "Amount" AS amount, CAST("Class" AS INTEGER) AS class
  FROM card_txns
  WHERE "Time" IS NOT NULL AND NOT (CAST("Time" AS VARCHAR) IN ('nan', '-nan')) AND "Time" >= 0
    AND "Amount" IS NOT NULL AND NOT (CAST("Amount" AS VARCHAR) IN ('nan', '-nan')) AND "Amount" >= 0
    AND "Class" IN (0, 1)
),
entries AS (
  SELECT txn_id, score_time, m.model_label AS label, m.fraud_prob AS fraud_prob
  FROM (SELECT txn_id, score_time, unnest(model_scores) AS m FROM score_events)
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id, label ORDER BY score_time DESC) AS rn FROM entries)
  WHERE rn = 1
),
scored_all AS (
  SELECT l.label, v.txn_id, v.class, v.amount, v.time_seconds, v.hour_of_day,
    CASE WHEN v.amount <= 10 THEN 'micro' WHEN v.amount <= 100 THEN 'small'
         WHEN v.amount <= 1000 THEN 'medium' ELSE 'large' END AS amount_bucket,
    CASE WHEN v.hour_of_day BETWEEN 0 AND 5 THEN 1 ELSE 0 END AS is_night,
    l.fraud_prob AS s
  FROM latest l JOIN valid v ON v.txn_id = l.txn_id
  WHERE l.fraud_prob IS NOT NULL
),
scored AS (SELECT * FROM scored_all WHERE label = 'RF_class_weight')
, per AS (SELECT label, s, count(*) FILTER (WHERE class = 1) AS fr, count(*) AS nr FROM scored_all GROUP BY label, s),
cum AS (SELECT *, sum(fr) OVER (PARTITION BY label ORDER BY s DESC) AS tp, sum(nr) OVER (PARTITION BY label ORDER BY s DESC) AS n FROM per)
SELECT label, CASE WHEN sum(fr) > 0 THEN sum(fr * tp / n) / sum(fr) END AS pr_auc,
  CAST(sum(nr) AS BIGINT) AS n_rows, CAST(sum(fr) AS BIGINT) AS n_fraud
FROM cum GROUP BY label ORDER BY label
