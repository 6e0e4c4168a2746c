-- DuckDB reference for the validate_models job, over views named like the tables.
SELECT m.model_id, m.dataset_id, m.family, r.reason IS NULL AS valid, r.reason
FROM models m LEFT JOIN datasets d USING (dataset_id),
LATERAL (SELECT CASE
  WHEN d.width IS NULL THEN 'missing'
  WHEN m.family = 'logistic' THEN CASE
      WHEN m.weights IS NULL OR m.bias IS NULL THEN 'missing'
      WHEN len(m.weights) <> d.width + 1 THEN 'wrong_length'
      WHEN NOT list_bool_and(list_transform(m.weights, lambda x: x IS NOT NULL AND isfinite(x))) OR NOT isfinite(m.bias) THEN 'non_finite' END
  WHEN m.family = 'gaussian' THEN CASE
      WHEN m.gaussian IS NULL OR m.gaussian.priors IS NULL OR m.gaussian.means IS NULL OR m.gaussian.cov IS NULL
           OR list_bool_or(list_transform(m.gaussian.means, lambda v: v IS NULL)) OR list_bool_or(list_transform(m.gaussian.cov, lambda v: v IS NULL)) THEN 'missing'
      WHEN len(m.gaussian.priors) <> 2 OR len(m.gaussian.means) <> 2 OR len(m.gaussian.cov) <> d.width
           OR list_bool_or(list_transform(m.gaussian.means, lambda v: len(v) <> d.width))
           OR list_bool_or(list_transform(m.gaussian.cov, lambda v: len(v) <> d.width)) THEN 'wrong_length'
      WHEN NOT (list_bool_and(list_transform(m.gaussian.priors, lambda x: x IS NOT NULL AND isfinite(x)))
           AND list_bool_and(list_transform(m.gaussian.means, lambda v: list_bool_and(list_transform(v, lambda x: x IS NOT NULL AND isfinite(x)))))
           AND list_bool_and(list_transform(m.gaussian.cov, lambda v: list_bool_and(list_transform(v, lambda x: x IS NOT NULL AND isfinite(x)))))) THEN 'non_finite' END
  ELSE 'unknown_family' END AS reason) r
