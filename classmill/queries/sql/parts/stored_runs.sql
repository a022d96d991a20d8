stored_runs AS (
    SELECT * FROM training_runs
    WHERE classes IS NOT NULL
      AND (model_type = 'boosted' AND run_id IN (SELECT run_id FROM tree_nodes)
           OR model_type = 'logit' AND run_id IN (SELECT run_id FROM logit_coefficients))
)
