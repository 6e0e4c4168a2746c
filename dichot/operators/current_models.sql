-- DuckDB reference for the current_models job, over views named like the tables.
WITH v AS (
  SELECT m.* FROM models m JOIN datasets d USING (dataset_id)
  WHERE (m.family = 'logistic' AND m.weights IS NOT NULL AND m.bias IS NOT NULL AND len(m.weights) = d.width + 1
         AND list_bool_and(list_transform(m.weights, lambda x: x IS NOT NULL AND isfinite(x))) AND isfinite(m.bias))
     OR (m.family = 'gaussian' AND m.gaussian.priors IS NOT NULL AND m.gaussian.means IS NOT NULL AND m.gaussian.cov IS NOT NULL
         AND len(m.gaussian.priors) = 2 AND len(m.gaussian.means) = 2 AND len(m.gaussian.cov) = d.width
         AND list_bool_and(list_transform(m.gaussian.priors, lambda x: x IS NOT NULL AND isfinite(x)))
         AND list_bool_and(list_transform(m.gaussian.means, lambda v: v IS NOT NULL AND len(v) = d.width AND list_bool_and(list_transform(v, lambda x: x IS NOT NULL AND isfinite(x)))))
         AND list_bool_and(list_transform(m.gaussian.cov, lambda v: v IS NOT NULL AND len(v) = d.width AND list_bool_and(list_transform(v, lambda x: x IS NOT NULL AND isfinite(x))))))
)
SELECT dataset_id, family, model_id, trained_at FROM v
QUALIFY row_number() OVER (PARTITION BY dataset_id, family ORDER BY trained_at DESC, model_id) = 1
