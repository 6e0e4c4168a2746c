-- DuckDB reference for the add_bias job, over views named like the tables.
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
)
SELECT row_id, list_append(features, 1.0) AS design FROM ls
