current_metrics AS (
    SELECT run_id, metric, if(isnan(metric_value), NULL, metric_value) AS metric_value
    FROM run_metrics
    QUALIFY row_number() OVER (PARTITION BY run_id, metric ORDER BY logged_at DESC, entry_id DESC) = 1
),
measured_runs AS (
    SELECT r.*,
           [p.param_value FOR p IN params IF p.param_name = 'eta'][1] AS eta,
           [p.param_value FOR p IN params IF p.param_name = 'max_depth'][1] AS max_depth,
           [p.param_value FOR p IN params IF p.param_name = 'gamma'][1] AS gamma,
           [p.param_value FOR p IN params IF p.param_name = 'sample_weighting'][1] AS sample_weighting,
           a.metric_value AS accuracy, i.metric_value AS aic, s.metric_value AS res_ss,
           row_number() OVER (
               PARTITION BY experiment_id ORDER BY a.metric_value DESC NULLS LAST, r.run_id
           ) AS place
    FROM training_runs r
    LEFT JOIN current_metrics a ON a.run_id = r.run_id AND a.metric = 'accuracy'
    LEFT JOIN current_metrics i ON i.run_id = r.run_id AND i.metric = 'AIC'
    LEFT JOIN current_metrics s ON s.run_id = r.run_id AND s.metric = 'ResSS'
)
