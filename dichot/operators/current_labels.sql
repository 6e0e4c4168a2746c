-- DuckDB reference for the current_labels job, over views named like the tables.
WITH lab AS (SELECT * FROM label_rows QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY labeled_at DESC) = 1)
SELECT row_id, dataset_id, CAST(label AS INTEGER) AS label, labeled_at FROM lab WHERE label IN (0, 1)
