-- DuckDB reference for the convergence_curve job, over views named like the tables.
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
hs AS (SELECT *, pos < floor(n / 3) AS is_test, CASE WHEN pos >= floor(n / 3) THEN pos - CAST(floor(n / 3) AS BIGINT) END AS train_pos FROM ls),
t AS (SELECT DISTINCT ON (model_id, run, step) * FROM fit_traces),
cp AS (
  SELECT t.model_id, t.run, t.step, t.weights, m.bias, m.strict, m.dataset_id
  FROM t JOIN models m USING (model_id) JOIN datasets d ON d.dataset_id = m.dataset_id
  WHERE m.bias IS NOT NULL AND len(t.weights) = d.width + 1
    AND list_bool_and(list_transform(t.weights, lambda x: x IS NOT NULL AND isfinite(x)))
),
prob AS (
  SELECT cp.model_id, cp.run, cp.step, hs.label, cp.strict,
         1.0 / (1.0 + exp(-list_dot_product(list_append(hs.features, cp.bias), cp.weights))) AS probability
  FROM cp JOIN hs ON hs.dataset_id = cp.dataset_id WHERE hs.is_test
)
SELECT model_id, run, step, count(*) AS n_test, avg(CASE WHEN CASE WHEN isnan(probability) THEN 0 WHEN (strict AND probability > 0.5) OR (NOT strict AND probability >= 0.5) THEN 1 ELSE 0 END = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM prob GROUP BY model_id, run, step
