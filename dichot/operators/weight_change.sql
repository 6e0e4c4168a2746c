-- DuckDB reference for the weight_change job, over views named like the tables.
WITH t AS (SELECT DISTINCT ON (model_id, run, step) * FROM fit_traces),
w AS (SELECT model_id, run, step, weights, lag(step) OVER (PARTITION BY model_id, run ORDER BY step) AS prev_step,
             lag(weights) OVER (PARTITION BY model_id, run ORDER BY step) AS pw FROM t)
SELECT model_id, run, step, CAST(prev_step AS INTEGER) AS prev_step,
       CASE WHEN prev_step IS NOT NULL AND len(weights) = len(pw) AND sqrt(list_sum(list_transform(pw, lambda x: x * x))) <> 0
            THEN sqrt(list_sum(list_transform(list_zip(weights, pw), lambda p: (p[1] - p[2]) * (p[1] - p[2])))) / sqrt(list_sum(list_transform(pw, lambda x: x * x))) END AS change
FROM w
