WITH RECURSIVE
-- include parts/stored_runs
, main_run AS (
    SELECT run_id, classes FROM model_versions JOIN stored_runs USING (run_id)
    WHERE registered_name = 'prod.flora.species_model' AND model_type = 'logit'
    ORDER BY model_version DESC LIMIT 1
),
inputs AS (
    SELECT specimen_id AS row_id, (SELECT run_id FROM main_run) AS run_id, * FROM specimens
),
-- include parts/scored_with_all_trees
SELECT specimen_id, class_name, margin AS log_odds, probability
FROM inputs
JOIN (SELECT run_id, unnest(classes) AS class_name FROM main_run) USING (run_id)
LEFT JOIN scored USING (row_id, run_id, class_name)
