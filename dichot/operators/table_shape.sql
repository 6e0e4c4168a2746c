-- DuckDB reference for the table_shape job, over views named like the tables.
WITH lf AS (SELECT * FROM feature_rows QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1),
cls AS (
  SELECT lf.row_id, lf.dataset_id,
         d.width IS NULL OR lf.features IS NULL OR len(lf.features) <> d.width
         OR NOT list_bool_and(list_transform(lf.features, lambda x: x IS NOT NULL AND isfinite(x))) AS bad
  FROM lf LEFT JOIN datasets d USING (dataset_id)
),
inv AS (SELECT dataset_id, count(*) FILTER (WHERE bad) AS n_invalid FROM cls GROUP BY ALL)
SELECT f.dataset_id, count(*) AS n_rows, count(DISTINCT row_id) AS n_samples,
       CAST(min(len(features)) AS INTEGER) AS min_width, CAST(max(len(features)) AS INTEGER) AS max_width,
       COALESCE(any_value(inv.n_invalid), 0) AS n_invalid
FROM feature_rows f LEFT JOIN inv USING (dataset_id) GROUP BY f.dataset_id
