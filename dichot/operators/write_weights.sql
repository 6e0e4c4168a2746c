-- DuckDB reference for the write_weights job, over views named like the tables.
SELECT model_id, CAST(generate_subscripts(weights, 1) - 1 AS INTEGER) AS term, unnest(weights) AS weight FROM models WHERE weights IS NOT NULL
