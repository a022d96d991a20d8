WITH RECURSIVE
-- include parts/stored_runs
, versions AS (
    SELECT model_version, model_type, run_id FROM model_versions JOIN stored_runs USING (run_id)
    WHERE registered_name = 'prod.flora.species_model'
),
inputs AS (
    SELECT specimen_id AS row_id, unnest((SELECT list(DISTINCT run_id) FROM versions)) AS run_id, *
    FROM specimens WHERE species IS NOT NULL
),
-- include parts/scored_with_all_trees
, judged AS (
    SELECT row_id, run_id, bool_or(is_prediction AND class_name = species) AS is_right,
           greatest(max(probability) FILTER (class_name = species), 1e-15) AS p
    FROM inputs JOIN scored USING (row_id, run_id) GROUP BY ALL
)
SELECT model_version, model_type, count(p) AS n_scored, 100 * avg(is_right::INT) AS accuracy,
       avg(-ln(p)) AS mlogloss
FROM versions LEFT JOIN judged USING (run_id) GROUP BY ALL
