WITH
-- include parts/measured_runs
SELECT experiment_id, count(*) OVER (PARTITION BY experiment_id) AS n_competing, run_id, accuracy
FROM measured_runs WHERE accuracy IS NOT NULL
QUALIFY place = 1
