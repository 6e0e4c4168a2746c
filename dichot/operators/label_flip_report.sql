-- DuckDB reference for the label_flip_report job, over views named like the tables.
WITH v AS (SELECT * FROM label_rows WHERE label IN (0, 1)),
per AS (
  SELECT row_id, arg_max(dataset_id, labeled_at) AS dataset_id, bool_or(label = 0) AND bool_or(label = 1) AS flipped,
         arg_min(label, labeled_at) <> arg_max(label, labeled_at) AS changed
  FROM v GROUP BY row_id
)
SELECT dataset_id, count(*) AS n_labelled, count(*) FILTER (WHERE flipped) AS n_flipped, count(*) FILTER (WHERE changed) AS n_current_changed
FROM per GROUP BY dataset_id
