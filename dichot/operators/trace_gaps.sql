-- DuckDB reference for the trace_gaps job, over views named like the tables.
WITH t AS (SELECT DISTINCT ON (model_id, run, step) * FROM fit_traces),
runs AS (SELECT model_id, run, max(step) AS last FROM t GROUP BY ALL),
exp AS (
  SELECT r.model_id, r.run, s.step FROM runs r JOIN models m USING (model_id), range(0, r.last + 1) s(step)
  WHERE m.solver = 'newton' OR (m.solver IN ('gd', 'sgd') AND (s.step <= 1 OR s.step % 10 = 1))
)
SELECT model_id, run, CAST(step AS INTEGER) AS missing_step FROM exp
WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.model_id = exp.model_id AND t.run = exp.run AND t.step = exp.step)
