-- DuckDB reference for the clean_feature_rows job, over views named like the tables.
WITH lf AS (SELECT * FROM feature_rows QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1),
clean AS (
  SELECT lf.row_id, lf.dataset_id, lf.source_file, lf.line_no, lf.features, lf.event_time, lf.loaded_at
  FROM lf JOIN datasets d USING (dataset_id)
  WHERE lf.features IS NOT NULL AND len(lf.features) = d.width
    AND list_bool_and(list_transform(lf.features, lambda x: x IS NOT NULL AND isfinite(x)))
)
SELECT * FROM clean
