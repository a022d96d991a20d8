-- include parts/measured_runs
,
-- include parts/stored_runs
, promoted_run AS (
    SELECT run_id,
           (SELECT coalesce(max(model_version), 0) FROM model_versions
            WHERE registered_name = catalog_name || '.' || schema_name || '.' || model_name)
               AS highest_version
    FROM measured_runs JOIN experiments USING (experiment_id)
    WHERE experiment_name = '/flora/species' AND accuracy IS NOT NULL
      AND run_id IN (SELECT run_id FROM stored_runs WHERE model_type = 'boosted')
    ORDER BY place LIMIT 1
)
