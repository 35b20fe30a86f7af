WITH captured AS (
  SELECT 'earlier' AS period, * FROM card_txns UNION ALL BY NAME SELECT 'later' AS period, * FROM later_txns
),
valid AS (
  SELECT DISTINCT ON (period, txn_id) * FROM captured
  WHERE "Time" >= 0 AND CAST("Time" AS VARCHAR) NOT IN ('nan', '-nan')
    AND "Amount" >= 0 AND CAST("Amount" AS VARCHAR) NOT IN ('nan', '-nan') AND "Class" IN (0, 1)
),
wide AS (SELECT * EXCLUDE (txn_id, card_id, "Time", "Class") FROM valid),
cells AS (SELECT * FROM wide UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE (period))))),
vals AS (
  SELECT period, lower(feature) AS feature, CASE WHEN CAST(raw AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE raw END AS value FROM cells
),
ranked AS (
  SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) AS place, count(*) OVER (PARTITION BY feature) AS n
  FROM vals WHERE period = 'earlier' AND value IS NOT NULL
),
edges AS (
  SELECT feature, k, min(value) AS edge FROM ranked, range(1, 10) AS t(k) WHERE 10 * place >= k * n GROUP BY feature, k
),
edge_lists AS (SELECT feature, list(edge) AS edges FROM edges GROUP BY feature),
binned AS (
  SELECT period, feature, len(list_filter(edges, lambda e: e < value)) AS bin
  FROM vals JOIN edge_lists USING (feature) WHERE value IS NOT NULL
),
sides AS (
  SELECT feature, count(*) FILTER (WHERE period = 'earlier') AS rows_1, count(*) FILTER (WHERE period = 'later') AS rows_2,
    count(value) FILTER (WHERE period = 'earlier') AS n_1, count(value) FILTER (WHERE period = 'later') AS n_2,
    avg(value) FILTER (WHERE period = 'earlier') AS mean_1, avg(value) FILTER (WHERE period = 'later') AS mean_2
  FROM vals GROUP BY feature
),
shares AS (
  SELECT s.feature, b.bin,
    greatest(0.0001, (SELECT count(*) FROM binned x WHERE x.feature = s.feature AND x.bin = b.bin AND period = 'earlier') / s.n_1) AS p,
    greatest(0.0001, (SELECT count(*) FROM binned x WHERE x.feature = s.feature AND x.bin = b.bin AND period = 'later') / s.n_2) AS q
  FROM sides s, range(0, 10) AS b(bin) WHERE s.n_1 > 0 AND s.n_2 > 0
)
SELECT s.feature, 100.0 * (rows_1 - n_1) / rows_1 AS earlier_null_pct, 100.0 * (rows_2 - n_2) / rows_2 AS later_null_pct,
  mean_1 AS earlier_mean, mean_2 AS later_mean, sum((q - p) * ln(q / p)) AS psi
FROM sides s LEFT JOIN shares USING (feature) GROUP BY ALL
