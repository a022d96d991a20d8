WITH latest AS (
-- include latest_version
),
-- include parts/named_scores
SELECT experiment_id, score_id,
       catalog_name || '.' || schema_name || '.' || baseline_table AS target_table,
       model_version, prediction, confidence, label
FROM experiments
JOIN latest ON registered_name = catalog_name || '.' || schema_name || '.' || model_name
JOIN named_scores USING (run_id)
WHERE lower(monitoring_mode) = 'enabled'
