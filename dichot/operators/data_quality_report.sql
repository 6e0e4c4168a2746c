-- DuckDB reference for the data_quality_report job, over views named like the tables.
WITH lf AS (SELECT * FROM feature_rows QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1),
lab AS (SELECT * FROM label_rows QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY labeled_at DESC) = 1),
cls AS (
  SELECT lf.row_id, lf.dataset_id,
         CASE WHEN d.width IS NULL THEN 'unknown_dataset' WHEN lf.features IS NULL THEN 'null_features'
              WHEN len(lf.features) <> d.width THEN 'wrong_width'
              WHEN NOT list_bool_and(list_transform(lf.features, lambda x: x IS NOT NULL AND isfinite(x))) THEN 'non_finite' END AS reason
  FROM lf LEFT JOIN datasets d USING (dataset_id)
),
s AS (
  SELECT c.row_id, c.dataset_id,
         COALESCE(c.reason, CASE WHEN lab.row_id IS NULL THEN 'unlabelled' WHEN lab.label IS NULL OR lab.label NOT IN (0, 1) THEN 'bad_label' END) AS reason
  FROM cls c LEFT JOIN lab USING (row_id)
),
o AS (SELECT row_id, dataset_id, 'orphan_label' AS reason FROM lab WHERE row_id NOT IN (SELECT row_id FROM feature_rows))
SELECT dataset_id, reason, count(*) AS n FROM (SELECT * FROM s WHERE reason IS NOT NULL UNION ALL SELECT * FROM o) GROUP BY ALL
