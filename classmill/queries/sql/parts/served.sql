-- Scores `inputs` that are requests with the model_version and run_id that serve them.
-- include parts/stored_runs
,
-- include parts/scored_with_all_trees
, served AS (
    SELECT i.*, prediction, confidence,
           CASE WHEN model_version IS NULL THEN 'unknown_model'
                WHEN classes IS NULL THEN 'no_stored_model'
                WHEN prediction IS NULL THEN 'missing_input'
                ELSE 'scored' END AS outcome
    FROM inputs i LEFT JOIN stored_runs USING (run_id) LEFT JOIN predicted USING (row_id, run_id)
)
