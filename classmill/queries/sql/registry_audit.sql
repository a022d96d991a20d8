WITH
-- include parts/measured_runs
,
-- include parts/stored_runs
, traced AS (
    SELECT v.*, r.experiment_id, r.status, r.accuracy,
           (SELECT max(o.accuracy) FROM measured_runs o
            WHERE o.experiment_id = r.experiment_id AND o.ended_at <= v.registered_at) AS best_accuracy
    FROM model_versions v LEFT JOIN measured_runs r ON r.run_id = v.run_id
)
SELECT registered_name, model_version, experiment_id, accuracy, best_accuracy,
       CASE WHEN experiment_id IS NULL THEN 'unknown_run'
            WHEN status <> 'FINISHED' THEN 'unfinished'
            WHEN run_id NOT IN (SELECT run_id FROM stored_runs) THEN 'no_stored_model'
            WHEN accuracy < best_accuracy THEN 'not_best'
            ELSE 'ok' END AS finding
FROM traced
