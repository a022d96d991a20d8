WITH
-- include parts/measured_runs
SELECT experiment_id, count(*) OVER (PARTITION BY experiment_id) AS n_competing, run_id, accuracy,
       artifact_uri || '/' || model_name AS model_uri,
       first(run_id) OVER (PARTITION BY experiment_id ORDER BY accuracy, run_id) AS worst_run_id
FROM measured_runs JOIN experiments USING (experiment_id) WHERE accuracy IS NOT NULL
QUALIFY place = 1
