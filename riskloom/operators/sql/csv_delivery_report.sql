WITH hdr AS (
  SELECT file_name,
    list_transform(string_split(regexp_replace(line, '\r$', ''), ','), lambda x: regexp_replace(trim(x), '^"(.*)"$', '\1')) AS names
  FROM txn_csv_lines WHERE line_no = 1
),
files AS (SELECT DISTINCT file_name FROM txn_csv_lines),
h AS (
  SELECT f.file_name, coalesce(h.names, []) AS names,
    list_sort(list_filter(['Time', 'V1', 'V2', 'V3', 'V4', 'V5', 'V6', 'V7', 'V8', 'V9', 'V10', 'V11', 'V12', 'V13', 'V14', 'V15', 'V16', 'V17', 'V18', 'V19', 'V20', 'V21', 'V22', 'V23', 'V24', 'V25', 'V26', 'V27', 'V28', 'Amount', 'Class', 'txn_id', 'card_id'], lambda c: NOT list_contains(coalesce(h.names, []), c))) AS missing
  FROM files f LEFT JOIN hdr h ON h.file_name = f.file_name
),
d AS (
  SELECT l.file_name, l.line_no,
    list_transform(string_split(regexp_replace(l.line, '\r$', ''), ','), lambda x: regexp_replace(trim(x), '^"(.*)"$', '\1')) AS fields
  FROM txn_csv_lines l WHERE l.line_no > 1 AND trim(regexp_replace(l.line, '\r$', '')) <> ''
),
p AS (
  SELECT d.file_name, d.line_no, len(h.missing) = 0 AS header_ok, len(d.fields) = len(h.names) AS count_ok,
    CASE WHEN list_position(h.names, 'Time') > 0 THEN d.fields[list_position(h.names, 'Time')] END AS r_Time, CASE WHEN list_position(h.names, 'V1') > 0 THEN d.fields[list_position(h.names, 'V1')] END AS r_V1, CASE WHEN list_position(h.names, 'V2') > 0 THEN d.fields[list_position(h.names, 'V2')] END AS r_V2, CASE WHEN list_position(h.names, 'V3') > 0 THEN d.fields[list_position(h.names, 'V3')] END AS r_V3, CASE WHEN list_position(h.names, 'V4') > 0 THEN d.fields[list_position(h.names, 'V4')] END AS r_V4, CASE WHEN list_position(h.names, 'V5') > 0 THEN d.fields[list_position(h.names, 'V5')] END AS r_V5, CASE WHEN list_position(h.names, 'V6') > 0 THEN d.fields[list_position(h.names, 'V6')] END AS r_V6, CASE WHEN list_position(h.names, 'V7') > 0 THEN d.fields[list_position(h.names, 'V7')] END AS r_V7, CASE WHEN list_position(h.names, 'V8') > 0 THEN d.fields[list_position(h.names, 'V8')] END AS r_V8, CASE WHEN list_position(h.names, 'V9') > 0 THEN d.fields[list_position(h.names, 'V9')] END AS r_V9, CASE WHEN list_position(h.names, 'V10') > 0 THEN d.fields[list_position(h.names, 'V10')] END AS r_V10, CASE WHEN list_position(h.names, 'V11') > 0 THEN d.fields[list_position(h.names, 'V11')] END AS r_V11, CASE WHEN list_position(h.names, 'V12') > 0 THEN d.fields[list_position(h.names, 'V12')] END AS r_V12, CASE WHEN list_position(h.names, 'V13') > 0 THEN d.fields[list_position(h.names, 'V13')] END AS r_V13, CASE WHEN list_position(h.names, 'V14') > 0 THEN d.fields[list_position(h.names, 'V14')] END AS r_V14, CASE WHEN list_position(h.names, 'V15') > 0 THEN d.fields[list_position(h.names, 'V15')] END AS r_V15, CASE WHEN list_position(h.names, 'V16') > 0 THEN d.fields[list_position(h.names, 'V16')] END AS r_V16, CASE WHEN list_position(h.names, 'V17') > 0 THEN d.fields[list_position(h.names, 'V17')] END AS r_V17, CASE WHEN list_position(h.names, 'V18') > 0 THEN d.fields[list_position(h.names, 'V18')] END AS r_V18, CASE WHEN list_position(h.names, 'V19') > 0 THEN d.fields[list_position(h.names, 'V19')] END AS r_V19, CASE WHEN list_position(h.names, 'V20') > 0 THEN d.fields[list_position(h.names, 'V20')] END AS r_V20, CASE WHEN list_position(h.names, 'V21') > 0 THEN d.fields[list_position(h.names, 'V21')] END AS r_V21, CASE WHEN list_position(h.names, 'V22') > 0 THEN d.fields[list_position(h.names, 'V22')] END AS r_V22, CASE WHEN list_position(h.names, 'V23') > 0 THEN d.fields[list_position(h.names, 'V23')] END AS r_V23, CASE WHEN list_position(h.names, 'V24') > 0 THEN d.fields[list_position(h.names, 'V24')] END AS r_V24, CASE WHEN list_position(h.names, 'V25') > 0 THEN d.fields[list_position(h.names, 'V25')] END AS r_V25, CASE WHEN list_position(h.names, 'V26') > 0 THEN d.fields[list_position(h.names, 'V26')] END AS r_V26, CASE WHEN list_position(h.names, 'V27') > 0 THEN d.fields[list_position(h.names, 'V27')] END AS r_V27, CASE WHEN list_position(h.names, 'V28') > 0 THEN d.fields[list_position(h.names, 'V28')] END AS r_V28, CASE WHEN list_position(h.names, 'Amount') > 0 THEN d.fields[list_position(h.names, 'Amount')] END AS r_Amount, CASE WHEN list_position(h.names, 'Class') > 0 THEN d.fields[list_position(h.names, 'Class')] END AS r_Class, CASE WHEN list_position(h.names, 'txn_id') > 0 THEN d.fields[list_position(h.names, 'txn_id')] END AS r_txn_id, CASE WHEN list_position(h.names, 'card_id') > 0 THEN d.fields[list_position(h.names, 'card_id')] END AS r_card_id
  FROM d JOIN h ON h.file_name = d.file_name
),
q AS (
  SELECT file_name, line_no, header_ok, count_ok,
    CASE WHEN r_Time IS NULL OR r_Time IN ('', 'N/A') THEN NULL ELSE TRY_CAST(r_Time AS DOUBLE) END AS d_Time, CASE WHEN r_V1 IS NULL OR r_V1 IN ('', 'N/A') THEN NULL ELSE TRY_CAST(r_V1 AS DOUBLE) END AS d_V1, CASE WHEN r_V2 IS NULL OR r_V2 IN ('', 'N/A') THEN NULL ELSE TRY_CAST(r_V2 AS DOUBLE) END AS d_V2, CASE WHEN r_V3 IS NULL OR r_V3 IN ('', 'N/A') THEN NULL ELSE TRY_CAST(r_V3 AS DOUBLE) END AS d_V3, CASE WHEN r_V4 IS NULL OR r_V4 IN ('', 'N/A') THEN NULL ELSE TRY_CAST(r_V4 AS DOUBLE) END AS d_V4, CASE WHEN r_V5 IS NULL OR r_V5 IN ('', 'N/A') THEN NULL ELSE TRY_CAST(r_V5 AS DOUBLE) END AS d_V5, CASE WHEN r_V6 IS NULL OR r_V6 IN ('', 'N/A') THEN NULL ELSE TRY_CAST(r_V6 AS DOUBLE) END AS d_V6, CASE WHEN r_V7 IS NULL OR r_V7 IN ('', 'N/A') THEN NULL ELSE TRY_CAST(r_V7 AS DOUBLE) END AS d_V7, CASE WHEN r_V8 IS NULL OR r_V8 IN ('', 'N/A') THEN NULL ELSE TRY_CAST(r_V8 AS DOUBLE) END AS d_V8, CASE WHEN r_V9 IS NULL OR r_V9 IN ('', 'N/A') THEN NULL ELSE TRY_CAST(r_V9 AS DOUBLE) END AS d_V9, CASE WHEN r_V10 IS NULL OR r_V10 IN ('', 'N/A') THEN NULL ELSE TRY_CAST(r_V10 AS DOUBLE) END AS d_V10, CASE WHEN r_V11 IS NULL OR r_V11 IN ('', 'N/A') THEN NULL ELSE TRY_CAST(r_V11 AS DOUBLE) END AS d_V11, CASE WHEN r_V12 IS NULL OR r_V12 IN ('', 'N/A') THEN NULL ELSE TRY_CAST(r_V12 AS DOUBLE) END AS d_V12, CASE WHEN r_V13 IS NULL OR r_V13 IN ('', 'N/A') THEN NULL ELSE TRY_CAST(r_V13 AS DOUBLE) END AS d_V13, CASE WHEN r_V14 IS NULL OR r_V14 IN ('', 'N/A') THEN NULL ELSE TRY_CAST(r_V14 AS DOUBLE) END AS d_V14, CASE WHEN r_V15 IS NULL OR r_V15 IN ('', 'N/A') THEN NULL ELSE TRY_CAST(r_V15 AS DOUBLE) END AS d_V15, CASE WHEN r_V16 IS NULL OR r_V16 IN ('', 'N/A') THEN NULL ELSE TRY_CAST(r_V16 AS DOUBLE) END AS d_V16, CASE WHEN r_V17 IS NULL OR r_V17 IN ('', 'N/A') THEN NULL ELSE TRY_CAST(r_V17 AS DOUBLE) END AS d_V17, CASE WHEN r_V18 IS NULL OR r_V18 IN ('', 'N/A') THEN NULL ELSE TRY_CAST(r_V18 AS DOUBLE) END AS d_V18, CASE WHEN r_V19 IS NULL OR r_V19 IN ('', 'N/A') THEN NULL ELSE TRY_CAST(r_V19 AS DOUBLE) END AS d_V19, CASE WHEN r_V20 IS NULL OR r_V20 IN ('', 'N/A') THEN NULL ELSE TRY_CAST(r_V20 AS DOUBLE) END AS d_V20, CASE WHEN r_V21 IS NULL OR r_V21 IN ('', 'N/A') THEN NULL ELSE TRY_CAST(r_V21 AS DOUBLE) END AS d_V21, CASE WHEN r_V22 IS NULL OR r_V22 IN ('', 'N/A') THEN NULL ELSE TRY_CAST(r_V22 AS DOUBLE) END AS d_V22, CASE WHEN r_V23 IS NULL OR r_V23 IN ('', 'N/A') THEN NULL ELSE TRY_CAST(r_V23 AS DOUBLE) END AS d_V23, CASE WHEN r_V24 IS NULL OR r_V24 IN ('', 'N/A') THEN NULL ELSE TRY_CAST(r_V24 AS DOUBLE) END AS d_V24, CASE WHEN r_V25 IS NULL OR r_V25 IN ('', 'N/A') THEN NULL ELSE TRY_CAST(r_V25 AS DOUBLE) END AS d_V25, CASE WHEN r_V26 IS NULL OR r_V26 IN ('', 'N/A') THEN NULL ELSE TRY_CAST(r_V26 AS DOUBLE) END AS d_V26, CASE WHEN r_V27 IS NULL OR r_V27 IN ('', 'N/A') THEN NULL ELSE TRY_CAST(r_V27 AS DOUBLE) END AS d_V27, CASE WHEN r_V28 IS NULL OR r_V28 IN ('', 'N/A') THEN NULL ELSE TRY_CAST(r_V28 AS DOUBLE) END AS d_V28, CASE WHEN r_Amount IS NULL OR r_Amount IN ('', 'N/A') THEN NULL ELSE TRY_CAST(r_Amount AS DOUBLE) END AS d_Amount, CASE WHEN r_Class IS NULL OR r_Class IN ('', 'N/A') THEN NULL ELSE TRY_CAST(r_Class AS DOUBLE) END AS d_Class, CASE WHEN r_txn_id IS NULL OR r_txn_id IN ('', 'N/A') THEN NULL ELSE TRY_CAST(r_txn_id AS DOUBLE) END AS d_txn_id, CASE WHEN r_card_id IS NULL OR r_card_id IN ('', 'N/A') THEN NULL ELSE TRY_CAST(r_card_id AS DOUBLE) END AS d_card_id,
    ((r_Time IS NOT NULL AND r_Time NOT IN ('', 'N/A') AND TRY_CAST(r_Time AS DOUBLE) IS NULL) OR (r_V1 IS NOT NULL AND r_V1 NOT IN ('', 'N/A') AND TRY_CAST(r_V1 AS DOUBLE) IS NULL) OR (r_V2 IS NOT NULL AND r_V2 NOT IN ('', 'N/A') AND TRY_CAST(r_V2 AS DOUBLE) IS NULL) OR (r_V3 IS NOT NULL AND r_V3 NOT IN ('', 'N/A') AND TRY_CAST(r_V3 AS DOUBLE) IS NULL) OR (r_V4 IS NOT NULL AND r_V4 NOT IN ('', 'N/A') AND TRY_CAST(r_V4 AS DOUBLE) IS NULL) OR (r_V5 IS NOT NULL AND r_V5 NOT IN ('', 'N/A') AND TRY_CAST(r_V5 AS DOUBLE) IS NULL) OR (r_V6 IS NOT NULL AND r_V6 NOT IN ('', 'N/A') AND TRY_CAST(r_V6 AS DOUBLE) IS NULL) OR (r_V7 IS NOT NULL AND r_V7 NOT IN ('', 'N/A') AND TRY_CAST(r_V7 AS DOUBLE) IS NULL) OR (r_V8 IS NOT NULL AND r_V8 NOT IN ('', 'N/A') AND TRY_CAST(r_V8 AS DOUBLE) IS NULL) OR (r_V9 IS NOT NULL AND r_V9 NOT IN ('', 'N/A') AND TRY_CAST(r_V9 AS DOUBLE) IS NULL) OR (r_V10 IS NOT NULL AND r_V10 NOT IN ('', 'N/A') AND TRY_CAST(r_V10 AS DOUBLE) IS NULL) OR (r_V11 IS NOT NULL AND r_V11 NOT IN ('', 'N/A') AND TRY_CAST(r_V11 AS DOUBLE) IS NULL) OR (r_V12 IS NOT NULL AND r_V12 NOT IN ('', 'N/A') AND TRY_CAST(r_V12 AS DOUBLE) IS NULL) OR (r_V13 IS NOT NULL AND r_V13 NOT IN ('', 'N/A') AND TRY_CAST(r_V13 AS DOUBLE) IS NULL) OR (r_V14 IS NOT NULL AND r_V14 NOT IN ('', 'N/A') AND TRY_CAST(r_V14 AS DOUBLE) IS NULL) OR (r_V15 IS NOT NULL AND r_V15 NOT IN ('', 'N/A') AND TRY_CAST(r_V15 AS DOUBLE) IS NULL) OR (r_V16 IS NOT NULL AND r_V16 NOT IN ('', 'N/A') AND TRY_CAST(r_V16 AS DOUBLE) IS NULL) OR (r_V17 IS NOT NULL AND r_V17 NOT IN ('', 'N/A') AND TRY_CAST(r_V17 AS DOUBLE) IS NULL) OR (r_V18 IS NOT NULL AND r_V18 NOT IN ('', 'N/A') AND TRY_CAST(r_V18 AS DOUBLE) IS NULL) OR (r_V19 IS NOT NULL AND r_V19 NOT IN ('', 'N/A') AND TRY_CAST(r_V19 AS DOUBLE) IS NULL) OR (r_V20 IS NOT NULL AND r_V20 NOT IN ('', 'N/A') AND TRY_CAST(r_V20 AS DOUBLE) IS NULL) OR (r_V21 IS NOT NULL AND r_V21 NOT IN ('', 'N/A') AND TRY_CAST(r_V21 AS DOUBLE) IS NULL) OR (r_V22 IS NOT NULL AND r_V22 NOT IN ('', 'N/A') AND TRY_CAST(r_V22 AS DOUBLE) IS NULL) OR (r_V23 IS NOT NULL AND r_V23 NOT IN ('', 'N/A') AND TRY_CAST(r_V23 AS DOUBLE) IS NULL) OR (r_V24 IS NOT NULL AND r_V24 NOT IN ('', 'N/A') AND TRY_CAST(r_V24 AS DOUBLE) IS NULL) OR (r_V25 IS NOT NULL AND r_V25 NOT IN ('', 'N/A') AND TRY_CAST(r_V25 AS DOUBLE) IS NULL) OR (r_V26 IS NOT NULL AND r_V26 NOT IN ('', 'N/A') AND TRY_CAST(r_V26 AS DOUBLE) IS NULL) OR (r_V27 IS NOT NULL AND r_V27 NOT IN ('', 'N/A') AND TRY_CAST(r_V27 AS DOUBLE) IS NULL) OR (r_V28 IS NOT NULL AND r_V28 NOT IN ('', 'N/A') AND TRY_CAST(r_V28 AS DOUBLE) IS NULL) OR (r_Amount IS NOT NULL AND r_Amount NOT IN ('', 'N/A') AND TRY_CAST(r_Amount AS DOUBLE) IS NULL) OR (r_Class IS NOT NULL AND r_Class NOT IN ('', 'N/A') AND TRY_CAST(r_Class AS DOUBLE) IS NULL) OR (r_txn_id IS NOT NULL AND r_txn_id NOT IN ('', 'N/A') AND TRY_CAST(r_txn_id AS DOUBLE) IS NULL) OR (r_card_id IS NOT NULL AND r_card_id NOT IN ('', 'N/A') AND TRY_CAST(r_card_id AS DOUBLE) IS NULL)) AS unparsable
  FROM p
),
parsed AS (
  SELECT *, CASE WHEN d_txn_id = floor(d_txn_id) THEN CAST(d_txn_id AS BIGINT) END AS tid,
    CASE WHEN d_card_id = floor(d_card_id) THEN CAST(d_card_id AS BIGINT) END AS cid
  FROM q
),
checked AS (
  SELECT *, CASE
      WHEN NOT header_ok THEN 'header'
      WHEN NOT count_ok THEN 'count'
      WHEN unparsable THEN 'parse'
      WHEN tid IS NULL OR cid IS NULL OR d_Time IS NULL OR d_Amount IS NULL OR d_Class IS NULL THEN 'null'
      WHEN (CAST(d_Time AS VARCHAR) IN ('nan', '-nan')) OR (CAST(d_Amount AS VARCHAR) IN ('nan', '-nan')) THEN 'null'
      WHEN d_Time < 0 OR d_Amount < 0 THEN 'negative'
      WHEN d_Class NOT IN (0, 1) THEN 'class'
    END AS reason
  FROM parsed
)
SELECT h.file_name, len(h.missing) = 0 AS header_ok, h.missing AS missing_columns,
  count(j.line_no) AS data_lines, count(j.line_no) FILTER (WHERE j.reason IS NULL) AS accepted_lines,
  count(j.line_no) FILTER (WHERE j.reason IS NOT NULL) AS rejected_lines
FROM h LEFT JOIN checked j ON j.file_name = h.file_name
GROUP BY h.file_name, h.missing ORDER BY h.file_name
