WITH payments AS (
  SELECT DISTINCT ON (txn_id) txn_id, card_id, "Time" AS time_seconds, "Amount" AS amount FROM card_txns
  WHERE "Time" IS NOT NULL AND NOT (CAST("Time" AS VARCHAR) IN ('nan', '-nan')) AND "Time" >= 0
    AND "Amount" IS NOT NULL AND NOT (CAST("Amount" AS VARCHAR) IN ('nan', '-nan')) AND "Amount" >= 0
),
events AS (SELECT DISTINCT ON (txn_id, score_time) txn_id, score_time, model_scores FROM score_events),
entries AS (
  SELECT txn_id, score_time, m.model_label AS model_label, m.fraud_prob AS fraud_prob
  FROM (SELECT txn_id, score_time, unnest(model_scores) AS m FROM events)
)
SELECT txn_id, score_time, model_label, card_id, time_seconds, amount, fraud_prob, score_time - time_seconds AS delay
FROM entries JOIN payments USING (txn_id)
WHERE fraud_prob >= 0.46 AND score_time - time_seconds BETWEEN 0 AND 14400
