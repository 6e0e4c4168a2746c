-- DuckDB reference for the read_labels job, over views named like the tables.
WITH l AS (
  SELECT DISTINCT ON (file_path, line_no) file_path, line_no, regexp_replace(text, '\r$', '') AS text
  FROM raw_lines WHERE suffix(file_path, '-labels.csv')
),
lp AS (
  SELECT file_path, line_no, CAST(CASE trim(text) WHEN '0' THEN 0 WHEN '1' THEN 1 END AS INTEGER) AS label, text,
         regexp_replace(file_path, '-labels\.csv$', '') AS stem
  FROM l
)
SELECT file_path, line_no, label, label IS NOT NULL AS valid FROM lp
