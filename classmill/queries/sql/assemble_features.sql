WITH numbers AS (
    SELECT scan_id, cultivar, COLUMNS(* EXCLUDE (scan_id, cultivar))::DOUBLE FROM leaf_scans
),
packed AS (
    SELECT scan_id, cultivar, list_value(*COLUMNS(* EXCLUDE (scan_id, cultivar))) AS cells
    FROM numbers
)
SELECT scan_id, [CASE WHEN NOT isnan(x) THEN x END FOR x IN cells] AS features,
       (len(features) - list_count(features))::INT AS n_missing,
       CASE WHEN cultivar IS NOT NULL
            THEN dense_rank() OVER (ORDER BY cultivar NULLS LAST) - 1 END::INT AS label_code
FROM packed
