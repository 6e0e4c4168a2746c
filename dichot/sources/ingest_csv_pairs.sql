-- DuckDB reference for the ingest_csv_pairs job, over views named like the tables.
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
),
l AS (
  SELECT DISTINCT ON (file_path, line_no) file_path, line_no, regexp_replace(text, '\r$', '') AS text
  FROM raw_lines WHERE suffix(file_path, '-labels.csv')
),
lp AS (
  SELECT file_path, line_no, CAST(CASE trim(text) WHEN '0' THEN 0 WHEN '1' THEN 1 END AS INTEGER) AS label, text,
         regexp_replace(file_path, '-labels\.csv$', '') AS stem
  FROM l
),
fstat AS (SELECT stem, count(*) - CASE WHEN arg_max(trim(text), line_no) = '' THEN 1 ELSE 0 END AS n_feature_lines FROM fpv GROUP BY stem),
lstat AS (SELECT stem, count(*) - CASE WHEN arg_max(trim(text), line_no) = '' THEN 1 ELSE 0 END AS n_label_lines FROM lp GROUP BY stem),
st AS (
  SELECT COALESCE(fstat.stem, lstat.stem) AS stem, n_feature_lines, n_label_lines,
         CASE WHEN n_feature_lines IS NULL OR n_label_lines IS NULL THEN 'missing_file'
              WHEN n_feature_lines <> n_label_lines THEN 'count_mismatch' ELSE 'accepted' END AS status
  FROM fstat FULL OUTER JOIN lstat ON fstat.stem = lstat.stem
),
mode AS (
  SELECT stem, n_fields AS mode_fields FROM (SELECT stem, n_fields, count(*) AS c FROM fpv GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY stem ORDER BY c DESC, n_fields) = 1
),
kept AS (
  SELECT fpv.stem, fpv.line_no, fpv.vals AS features, lp.label
  FROM fpv JOIN lp ON fpv.stem = lp.stem AND fpv.line_no = lp.line_no
  JOIN st ON st.stem = fpv.stem JOIN mode ON mode.stem = fpv.stem
  WHERE st.status = 'accepted' AND fpv.valid AND fpv.n_fields = mode.mode_fields AND lp.label IS NOT NULL
)
SELECT stem, line_no, features, label FROM kept
