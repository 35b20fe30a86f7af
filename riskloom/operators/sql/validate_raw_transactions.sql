WITH r AS (SELECT * FROM card_txns)
SELECT * FROM (VALUES
  ('time_missing', 'error', (SELECT count(*) FROM r WHERE "Time" IS NULL OR (CAST("Time" AS VARCHAR) IN ('nan', '-nan')))),
  ('time_negative', 'error', (SELECT count(*) FROM r WHERE "Time" < 0)),
  ('amount_missing', 'error', (SELECT count(*) FROM r WHERE "Amount" IS NULL OR (CAST("Amount" AS VARCHAR) IN ('nan', '-nan')))),
  ('amount_negative', 'error', (SELECT count(*) FROM r WHERE "Amount" < 0)),
  ('class_missing', 'error', (SELECT count(*) FROM r WHERE "Class" IS NULL)),
  ('class_invalid', 'error', (SELECT count(*) FROM r WHERE "Class" IS NOT NULL AND "Class" NOT IN (0, 1))),
  ('v_missing', 'warning', (SELECT count(*) FROM r WHERE "V1" IS NULL OR (CAST("V1" AS VARCHAR) IN ('nan', '-nan')) OR "V2" IS NULL OR (CAST("V2" AS VARCHAR) IN ('nan', '-nan')) OR "V3" IS NULL OR (CAST("V3" AS VARCHAR) IN ('nan', '-nan')) OR "V4" IS NULL OR (CAST("V4" AS VARCHAR) IN ('nan', '-nan')) OR "V5" IS NULL OR (CAST("V5" AS VARCHAR) IN ('nan', '-nan')) OR "V6" IS NULL OR (CAST("V6" AS VARCHAR) IN ('nan', '-nan')) OR "V7" IS NULL OR (CAST("V7" AS VARCHAR) IN ('nan', '-nan')) OR "V8" IS NULL OR (CAST("V8" AS VARCHAR) IN ('nan', '-nan')) OR "V9" IS NULL OR (CAST("V9" AS VARCHAR) IN ('nan', '-nan')) OR "V10" IS NULL OR (CAST("V10" AS VARCHAR) IN ('nan', '-nan')) OR "V11" IS NULL OR (CAST("V11" AS VARCHAR) IN ('nan', '-nan')) OR "V12" IS NULL OR (CAST("V12" AS VARCHAR) IN ('nan', '-nan')) OR "V13" IS NULL OR (CAST("V13" AS VARCHAR) IN ('nan', '-nan')) OR "V14" IS NULL OR (CAST("V14" AS VARCHAR) IN ('nan', '-nan')) OR "V15" IS NULL OR (CAST("V15" AS VARCHAR) IN ('nan', '-nan')) OR "V16" IS NULL OR (CAST("V16" AS VARCHAR) IN ('nan', '-nan')) OR "V17" IS NULL OR (CAST("V17" AS VARCHAR) IN ('nan', '-nan')) OR "V18" IS NULL OR (CAST("V18" AS VARCHAR) IN ('nan', '-nan')) OR "V19" IS NULL OR (CAST("V19" AS VARCHAR) IN ('nan', '-nan')) OR "V20" IS NULL OR (CAST("V20" AS VARCHAR) IN ('nan', '-nan')) OR "V21" IS NULL OR (CAST("V21" AS VARCHAR) IN ('nan', '-nan')) OR "V22" IS NULL OR (CAST("V22" AS VARCHAR) IN ('nan', '-nan')) OR "V23" IS NULL OR (CAST("V23" AS VARCHAR) IN ('nan', '-nan')) OR "V24" IS NULL OR (CAST("V24" AS VARCHAR) IN ('nan', '-nan')) OR "V25" IS NULL OR (CAST("V25" AS VARCHAR) IN ('nan', '-nan')) OR "V26" IS NULL OR (CAST("V26" AS VARCHAR) IN ('nan', '-nan')) OR "V27" IS NULL OR (CAST("V27" AS VARCHAR) IN ('nan', '-nan')) OR "V28" IS NULL OR (CAST("V28" AS VARCHAR) IN ('nan', '-nan')))),
  ('repeated_row', 'warning', (SELECT count(*) - count(DISTINCT txn_id) FROM r))
) t(rule, severity, failing_rows)
