WITH
-- include parts/measured_runs
, winners AS (
    SELECT catalog_name || '.' || schema_name || '.' || model_name AS registered_name,
           experiment_id, run_id
    FROM measured_runs JOIN experiments USING (experiment_id)
    WHERE place = 1 AND accuracy IS NOT NULL
)
SELECT registered_name, model_version, run_id, false AS is_new FROM model_versions
UNION ALL
SELECT registered_name,
       (SELECT coalesce(max(model_version), 0) FROM model_versions v
        WHERE v.registered_name = winners.registered_name)
       + row_number() OVER (PARTITION BY registered_name ORDER BY experiment_id),
       run_id, true
FROM winners
