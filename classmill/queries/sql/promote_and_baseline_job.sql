WITH RECURSIVE
-- include parts/promoted_run
, inputs AS (
    SELECT specimen_id AS row_id, (SELECT run_id FROM promoted_run) AS run_id, * FROM specimens
),
-- include parts/scored_with_all_trees
SELECT specimen_id, prediction, confidence, species AS label, s.probability AS label_probability,
       i.run_id, highest_version + 1 AS model_version
FROM inputs i
JOIN promoted_run USING (run_id)
JOIN predicted USING (row_id, run_id)
LEFT JOIN scored s ON s.row_id = i.row_id AND s.class_name = species
