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
scored AS (SELECT * FROM scored_all WHERE label = 'RF_class_weight'),
grid AS (
  SELECT i, CASE WHEN i = 199 THEN CAST(0.99 AS DOUBLE)
                 ELSE i * (CAST(0.98 AS DOUBLE) / 199) + CAST(0.01 AS DOUBLE) END AS g
  FROM range(200) t(i)
),
cells AS (
  SELECT s.label, grid.i, grid.g,
    count(*) FILTER (WHERE s.s >= grid.g AND s.class = 1) AS tp,
    count(*) FILTER (WHERE s.s >= grid.g AND s.class = 0) AS fp,
    count(*) FILTER (WHERE s.s < grid.g AND s.class = 1) AS fn,
    count(*) FILTER (WHERE s.s < grid.g AND s.class = 0) AS tn
  FROM scored_all s CROSS JOIN grid GROUP BY s.label, grid.i, grid.g
),
sweep AS (SELECT label, round(g, 4) AS threshold, g, tp, fp, fn, tn FROM cells),
n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY label ORDER BY abs(threshold - 0.5), threshold) AS rn FROM sweep) WHERE rn = 1)
SELECT label, threshold, tp, fp, fn, tn, 100.0 * tp / greatest(tp + fn, 1) AS caught_pct,
  CAST(500 AS DOUBLE) * fn AS missed_loss, 100.0 * (tp + fp) / greatest(tp + fp + fn + tn, 1) AS review_pct,
  100.0 * tp / greatest(tp + fp, 1) AS precision_pct, CAST(500 AS DOUBLE) * (tp + fn) AS baseline_cost,
  CAST(500 AS DOUBLE) * fn + CAST(5 AS DOUBLE) * fp AS live_cost,
  CAST(500 AS DOUBLE) * (tp + fn) - (CAST(500 AS DOUBLE) * fn + CAST(5 AS DOUBLE) * fp) AS savings
FROM n ORDER BY label
