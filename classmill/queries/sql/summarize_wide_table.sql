WITH numbers AS (
    SELECT COLUMNS(* EXCLUDE (scan_id, cultivar))::DOUBLE FROM leaf_scans
),
cells AS (
    SELECT feature, if(isnan(cell), NULL, cell) AS x
    FROM numbers UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(*)))
),
types AS (
    SELECT column_name, replace(lower(column_type), 'integer', 'int') AS column_type
    FROM (DESCRIBE leaf_scans) WHERE column_name NOT IN ('scan_id', 'cultivar')
)
SELECT column_name, column_type,
-- include parts/statistics
FROM types LEFT JOIN cells ON feature = column_name GROUP BY column_name, column_type
