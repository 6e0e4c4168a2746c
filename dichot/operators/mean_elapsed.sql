-- DuckDB reference for the mean_elapsed job, over views named like the tables.
WITH t AS (SELECT DISTINCT ON (model_id, run, step) * FROM fit_traces)
SELECT model_id, step, count(elapsed_s) AS n_runs, avg(elapsed_s) AS mean_elapsed_s FROM t GROUP BY model_id, step
