WITH e AS (SELECT txn_id, score_time, unnest(model_scores) AS m FROM score_events),
x AS (SELECT txn_id, score_time, m.model_label AS model_label, m.fraud_prob AS fraud_prob FROM e),
r AS (SELECT *, row_number() OVER (PARTITION BY txn_id, model_label ORDER BY score_time DESC) AS rn,
        count(DISTINCT score_time) OVER (PARTITION BY txn_id, model_label) AS n_events FROM x)
SELECT txn_id, model_label, fraud_prob, score_time, n_events FROM r WHERE rn = 1
