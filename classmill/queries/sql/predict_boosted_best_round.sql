WITH RECURSIVE stopping AS (
-- include early_stopping_rounds
),
-- include parts/main_boosted_inputs
, cut AS (
    SELECT run_id, least(max(round_no), max(best_round)) AS rounds_used
    FROM main_run JOIN tree_nodes USING (run_id) LEFT JOIN stopping USING (run_id) GROUP BY run_id
),
trees AS (
    SELECT t.* FROM tree_nodes t JOIN cut USING (run_id) WHERE round_no <= rounds_used
),
-- include parts/scored
SELECT specimen_id, rounds_used, prediction, confidence, species AS label
FROM inputs JOIN predicted USING (row_id, run_id) JOIN cut USING (run_id)
