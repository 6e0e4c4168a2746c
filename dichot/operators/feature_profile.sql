-- DuckDB reference for the feature_profile job, over views named like the tables.
WITH lf AS (SELECT * FROM feature_rows QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1),
ex AS (SELECT dataset_id, generate_subscripts(features, 1) - 1 AS i, unnest(features) AS x FROM lf WHERE features IS NOT NULL)
SELECT dataset_id, CAST(i AS INTEGER) AS i,
       count(*) FILTER (WHERE x IS NOT NULL AND isfinite(x)) AS n,
       count(*) FILTER (WHERE x IS NULL OR NOT isfinite(x)) AS n_bad,
       avg(x) FILTER (WHERE x IS NOT NULL AND isfinite(x)) AS mean,
       stddev_samp(x) FILTER (WHERE x IS NOT NULL AND isfinite(x)) AS stddev,
       min(x) FILTER (WHERE x IS NOT NULL AND isfinite(x)) AS min,
       max(x) FILTER (WHERE x IS NOT NULL AND isfinite(x)) AS max
FROM ex GROUP BY ALL
