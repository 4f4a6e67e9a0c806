-- Export lines whose raw end is not 15 minutes after the start on the wall clock.
WITH l AS (
    SELECT file_name, line_no, string_split(line, ';') AS f FROM export_lines WHERE line_no > 1
), t AS (
    SELECT file_name, line_no, f[1] AS start_text, f[2] AS end_text,
           date_diff('minute', try_strptime(trim(f[1]), '%b %d, %Y %I:%M %p'),
                     try_strptime(trim(f[2]), '%b %d, %Y %I:%M %p')) AS length_minutes
    FROM l
)
SELECT file_name, line_no, start_text, end_text, CAST(length_minutes AS BIGINT) AS length_minutes
FROM t WHERE length_minutes IS NULL OR length_minutes <> 15
