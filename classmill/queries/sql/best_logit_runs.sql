WITH
-- include parts/measured_runs
SELECT * FROM (
    SELECT experiment_id,
           row_number() OVER (PARTITION BY experiment_id ORDER BY aic, run_id)::INT AS place,
           run_id, aic, res_ss
    FROM measured_runs WHERE model_type = 'logit' AND aic IS NOT NULL
) WHERE place <= 3
