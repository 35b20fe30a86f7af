WITH fraud AS (
  SELECT DISTINCT ON (txn_id) txn_id, "Amount", COLUMNS('^V[0-9]+$')
  FROM card_txns
  WHERE "Time" IS NOT NULL AND NOT (CAST("Time" AS VARCHAR) IN ('nan', '-nan')) AND "Time" >= 0
    AND "Amount" IS NOT NULL AND NOT (CAST("Amount" AS VARCHAR) IN ('nan', '-nan')) AND "Amount" >= 0
    AND "Class" = 1
), tall AS (
  SELECT txn_id, feature, value
  FROM (UNPIVOT fraud ON COLUMNS(* EXCLUDE txn_id) INTO NAME feature VALUE value)
  WHERE CAST(value AS VARCHAR) NOT IN ('nan', '-nan')
), features AS (
  SELECT i, CASE i WHEN 29 THEN 'Amount' ELSE 'V' || i END AS feature FROM range(1, 30) r(i)
), pairs AS (
  SELECT a.feature AS feature_a, b.feature AS feature_b FROM features a JOIN features b ON a.i > b.i
), sides AS (
  SELECT x.feature AS feature_a, y.feature AS feature_b, x.value AS a, y.value AS b
  FROM tall x JOIN tall y ON x.txn_id = y.txn_id
)
SELECT feature_a, feature_b,
  CASE WHEN count(a) >= 2 AND min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS corr,
  count(a) AS n_pairs
FROM pairs LEFT JOIN sides USING (feature_a, feature_b)
GROUP BY feature_a, feature_b
