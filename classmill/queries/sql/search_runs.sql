WITH
-- include parts/measured_runs
SELECT run_id, experiment_id, status, eta, max_depth, gamma, sample_weighting, accuracy, aic, res_ss,
       place
FROM measured_runs
