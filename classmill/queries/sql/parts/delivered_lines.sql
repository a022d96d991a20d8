files AS (
    SELECT DISTINCT file_id, csv_text FROM intake_files
),
opened AS (
    SELECT file_id, csv_text,
           string_split(replace(csv_text, chr(13) || chr(10), chr(10)), chr(10)) AS lines,
           string_split(lines[1], ',') AS header,
           list_sort(header) = ['Petal.Length', 'Petal.Width', 'Sepal.Length', 'Sepal.Width', 'Species']
               AS has_header
    FROM files
),
numbered AS (
    SELECT file_id, header, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
    FROM opened WHERE has_header
),
delivered_lines AS (
    SELECT file_id, line_no, line,
           [CASE WHEN f NOT IN ('', 'NA') THEN f END FOR f IN string_split(line, ',')] AS fields,
           fields[list_position(header, 'Sepal.Length')] AS sepal_length,
           fields[list_position(header, 'Sepal.Width')] AS sepal_width,
           fields[list_position(header, 'Petal.Length')] AS petal_length,
           fields[list_position(header, 'Petal.Width')] AS petal_width,
           fields[list_position(header, 'Species')] AS species,
           CASE WHEN len(fields) <> 5 THEN 'field_count'
                WHEN list_contains(
                    [regexp_full_match(m, '-?[0-9]+(\.[0-9]+)?')
                     FOR m IN [sepal_length, sepal_width, petal_length, petal_width]], false)
                THEN 'bad_number' END AS reason
    FROM numbered WHERE line_no > 1 AND line <> ''
)
