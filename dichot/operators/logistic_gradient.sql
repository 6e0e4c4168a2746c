-- DuckDB reference for the logistic_gradient job, over views named like the tables.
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
  SELECT cur.model_id, list_append(ls.features, cur.bias) AS x,
         1.0 / (1.0 + exp(-list_dot_product(list_append(ls.features, cur.bias), cur.weights))) - ls.label AS resid
  FROM ls JOIN cur USING (dataset_id)
),
g AS (SELECT model_id, generate_subscripts(x, 1) - 1 AS term, unnest(x) * resid AS v FROM r),
s AS (SELECT model_id, term, sum(v) AS v FROM g GROUP BY ALL),
w AS (SELECT model_id, alpha, generate_subscripts(weights, 1) - 1 AS term, unnest(weights) AS wt FROM cur)
SELECT w.model_id, CAST(w.term AS INTEGER) AS term, COALESCE(s.v, 0) + w.alpha * w.wt AS value
FROM w LEFT JOIN s ON s.model_id = w.model_id AND s.term = w.term
