WITH RECURSIVE
-- include parts/main_boosted_inputs
,
-- include parts/scored_with_all_trees
, staged AS (
    SELECT row_id, round_no, class_code, classes[class_code + 1] = species AS is_label,
           sum(coalesce(leaf_value, 0)) OVER (PARTITION BY row_id, class_code ORDER BY round_no) AS margin
    FROM walk JOIN inputs USING (row_id, run_id) JOIN main_run USING (run_id)
    WHERE feature IS NULL AND list_contains(classes, species)
),
judged AS (
    SELECT row_id, round_no, sum(exp(margin)) FILTER (is_label) / sum(exp(margin)) AS p,
           first(is_label ORDER BY margin DESC, class_code) AS is_right
    FROM staged GROUP BY ALL
)
SELECT round_no, count(p) AS n, avg(-ln(greatest(p, 1e-15))) FILTER (p IS NOT NULL) AS mlogloss,
       100 * avg(is_right::INT) AS accuracy
FROM (SELECT DISTINCT round_no FROM tree_nodes JOIN main_run USING (run_id))
LEFT JOIN judged USING (round_no) GROUP BY round_no
