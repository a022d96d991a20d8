-- include parts/stored_runs
, main_run AS (
    SELECT run_id, classes FROM model_versions JOIN stored_runs USING (run_id)
    WHERE registered_name = 'prod.flora.species_model' AND model_type = 'boosted'
    ORDER BY model_version DESC LIMIT 1
),
inputs AS (
    SELECT specimen_id AS row_id, (SELECT run_id FROM main_run) AS run_id, * FROM specimens
)
