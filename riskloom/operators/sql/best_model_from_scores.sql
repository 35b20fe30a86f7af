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
per AS (SELECT label, s, count(*) FILTER (WHERE class = 1) AS fr, count(*) AS nr FROM scored_all GROUP BY label, s),
cum AS (SELECT *, sum(fr) OVER (PARTITION BY label ORDER BY s DESC) AS ctp,
               sum(nr) OVER (PARTITION BY label ORDER BY s DESC) AS cn FROM per),
ap AS (SELECT label, CASE WHEN sum(fr) > 0 THEN sum(fr * ctp / cn) / sum(fr) END AS pr_auc FROM cum GROUP BY label),
f AS (SELECT *, coalesce(CAST(2 AS DOUBLE) * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS f1,
             CAST(500 AS DOUBLE) * fn + CAST(5 AS DOUBLE) * fp AS cost FROM cells),
best AS (SELECT label, max(f1) AS best_f1, min(cost) AS min_cost FROM f GROUP BY label),
opt AS (SELECT b.label, b.best_f1, b.min_cost,
          (SELECT min(g) FROM f WHERE f.label = b.label AND f.f1 = b.best_f1) AS f1_g,
          (SELECT min(g) FROM f WHERE f.label = b.label AND f.cost = b.min_cost) AS cost_g
        FROM best b),
d AS (SELECT label, count(*) FILTER (WHERE s >= 0.5 AND class = 1) AS tp, count(*) FILTER (WHERE s >= 0.5 AND class = 0) AS fp,
             count(*) FILTER (WHERE s < 0.5 AND class = 1) AS fn, count(*) FILTER (WHERE s < 0.5 AND class = 0) AS tn
      FROM scored_all GROUP BY label),
log AS (
  SELECT o.label, round(ap.pr_auc, 4) AS pr_auc,
    round(coalesce(CAST(2 AS DOUBLE) * d.tp / nullif(2 * d.tp + d.fp + d.fn, 0), 0.0), 4) AS f1_at_05,
    round(o.best_f1, 4) AS f1_optimal, round(o.f1_g, 4) AS optimal_threshold,
    round(500.0 * d.fn + 5.0 * d.fp, 2) AS cost_at_05,
    round(500.0 * fo.fn + 5.0 * fo.fp, 2) AS cost_at_optimal_t,
    round(o.min_cost, 2) AS min_cost, round(o.cost_g, 4) AS cost_opt_threshold,
    d.tp AS tp_default, d.fp AS fp_default, d.fn AS fn_default, d.tn AS tn_default,
    fo.tp AS tp_optimal, fo.fp AS fp_optimal, fo.fn AS fn_optimal, fo.tn AS tn_optimal,
    CAST(500 AS DOUBLE) AS fn_cost, CAST(5 AS DOUBLE) AS fp_cost,
    CASE o.label WHEN 'LR_no_handling' THEN 'none' WHEN 'LR_class_weight' THEN 'class_weight'
      WHEN 'LR_SMOTE' THEN 'smote' WHEN 'LR_undersample' THEN 'undersample'
      WHEN 'RF_class_weight' THEN 'class_weight' WHEN 'XGB_class_weight' THEN 'class_weight' END AS imbalance
  FROM opt o JOIN ap ON ap.label = o.label JOIN d ON d.label = o.label
  JOIN cells fo ON fo.label = o.label AND fo.g = o.f1_g
)
SELECT label AS best_model, pr_auc, optimal_threshold, fn_cost, fp_cost FROM log
ORDER BY pr_auc DESC NULLS LAST,
  CASE label WHEN 'LR_no_handling' THEN 0 WHEN 'LR_class_weight' THEN 1 WHEN 'LR_SMOTE' THEN 2
    WHEN 'LR_undersample' THEN 3 WHEN 'RF_class_weight' THEN 4 WHEN 'XGB_class_weight' THEN 5 ELSE 6 END, label
LIMIT 1
