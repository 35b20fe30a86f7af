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
SELECT count(*) AS flagged_transactions, CAST(sum(class) AS BIGINT) AS fraud_caught,
  round(100.0 * sum(class) / nullif(count(*), 0), 2) AS precision_pct,
  round(100.0 * sum(class) / nullif((SELECT sum(class) FROM valid), 0), 2) AS recall_pct
FROM (SELECT *, percent_rank() OVER (ORDER BY amount) AS pr FROM valid)
WHERE pr >= 0.95 AND hour_of_day BETWEEN 0 AND 5
