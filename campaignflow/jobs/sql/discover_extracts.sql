WITH l AS (
  SELECT file_name, line_no, regexp_replace(line, '\r?\n$', '') AS text FROM lead_extract_lines
),
f AS (
  SELECT file_name, count(*) AS n_lines, min(line_no) FILTER (WHERE text = '##END_OF_OUTPUT##') AS marker_no
  FROM l GROUP BY file_name
),
r AS (
  SELECT l.file_name, count(*) AS n_records
  FROM l JOIN f ON f.file_name = l.file_name
  WHERE l.line_no > 1 AND l.text <> '' AND (f.marker_no IS NULL OR l.line_no < f.marker_no)
  GROUP BY l.file_name
),
p AS (
  SELECT file_name, regexp_full_match(file_name, 'EXT_.{36}_[0-9]{8}\.txt') AS ok FROM f
)
SELECT f.file_name,
       CASE WHEN ok THEN substr(f.file_name, 5, 12) END AS communication_id,
       CASE WHEN ok THEN substr(f.file_name, 17, 12) END AS template_id,
       CASE WHEN ok THEN substr(f.file_name, 29, 12) END AS run_id,
       CASE WHEN ok THEN TRY_CAST(try_strptime(substr(f.file_name, 42, 8), '%Y%m%d') AS DATE) END AS extract_date,
       f.n_lines, f.marker_no IS NOT NULL AS has_end_marker, coalesce(r.n_records, 0) AS n_records
FROM f JOIN p ON p.file_name = f.file_name LEFT JOIN r ON r.file_name = f.file_name
