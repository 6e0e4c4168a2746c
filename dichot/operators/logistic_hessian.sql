-- DuckDB reference for the logistic_hessian job, over views named like the tables.
WITH lf AS (SELECT * FROM feature_rows QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1),
clean AS (
  SELECT lf.row_id, lf.dataset_id, lf.source_file, lf.line_no, lf.features, lf.event_time, lf.loaded_at
  FROM lf JOIN datasets d USING (dataset_id)
  WHERE lf.features IS NOT NULL AND len(lf.features) = d.width
    AND list_bool_and(list_transform(lf.features, lambda x: x IS NOT NULL AND isfinite(x)))
),
lab AS (SELECT * FROM label_rows QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY labeled_at DESC) = 1),
ls AS (
  SELECT clean.row_id, clean.dataset_id, clean.features, CAST(lab.label AS INTEGER) AS label,
         row_number() OVER (PARTITION BY clean.dataset_id ORDER BY clean.source_file, clean.line_no) - 1 AS pos,
         count(*) OVER (PARTITION BY clean.dataset_id) AS n
  FROM clean JOIN lab USING (row_id)
  WHERE lab.label IN (0, 1)
),
valid_logit AS (
  SELECT m.* FROM models m JOIN datasets d USING (dataset_id)
  WHERE m.family = 'logistic' AND m.weights IS NOT NULL AND m.bias IS NOT NULL AND len(m.weights) = d.width + 1
    AND list_bool_and(list_transform(m.weights, lambda x: x IS NOT NULL AND isfinite(x))) AND isfinite(m.bias)
),
cur AS (SELECT * FROM valid_logit QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY trained_at DESC, model_id) = 1),
r AS (
  SELECT cur.model_id, ls.row_id, list_append(ls.features, cur.bias) AS x,
         1.0 / (1.0 + exp(-list_dot_product(list_append(ls.features, cur.bias), cur.weights))) AS p
  FROM ls JOIN cur USING (dataset_id)
),
e AS (SELECT model_id, row_id, p, generate_subscripts(x, 1) - 1 AS i, unnest(x) AS xi FROM r),
h AS (SELECT a.model_id, a.i, b.i AS j, sum(a.p * (1 - a.p) * a.xi * b.xi) AS v FROM e a JOIN e b ON a.model_id = b.model_id AND a.row_id = b.row_id GROUP BY ALL),
idx AS (SELECT model_id, alpha, i, j FROM cur, range(0, len(cur.weights)) r1(i), range(0, len(cur.weights)) r2(j))
SELECT idx.model_id, CAST(idx.i AS INTEGER) AS i, CAST(idx.j AS INTEGER) AS j, COALESCE(h.v, 0) + CASE WHEN idx.i = idx.j THEN idx.alpha ELSE 0 END AS value
FROM idx LEFT JOIN h ON h.model_id = idx.model_id AND h.i = idx.i AND h.j = idx.j
