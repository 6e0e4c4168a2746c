-- DuckDB reference for the read_features job, over views named like the tables.
WITH f AS (
  SELECT DISTINCT ON (file_path, line_no) file_path, line_no, regexp_replace(text, '\r$', '') AS text
  FROM raw_lines WHERE suffix(file_path, '-features.csv')
),
fp AS (
  SELECT file_path, line_no, text,
         list_transform(string_split(text, ','), lambda x: CASE WHEN regexp_matches(trim(x), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(x) AS DOUBLE) END) AS vals,
         CAST(len(string_split(text, ',')) AS INTEGER) AS n_fields
  FROM f
),
fpv AS (
  SELECT *, text <> '' AND list_bool_and(list_transform(vals, lambda v: v IS NOT NULL AND isfinite(v))) AS valid,
         regexp_replace(file_path, '-features\.csv$', '') AS stem
  FROM fp
)
SELECT file_path, line_no, vals AS values, n_fields, valid FROM fpv
