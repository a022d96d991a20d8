WITH
-- include parts/delivered_lines
SELECT file_id, line_no, reason, line FROM delivered_lines WHERE reason IS NOT NULL
UNION ALL
SELECT file_id, 0, 'empty_file', NULL FROM opened WHERE coalesce(csv_text, '') = ''
UNION ALL
SELECT file_id, 1, 'bad_header', lines[1] FROM opened WHERE csv_text <> '' AND NOT has_header
