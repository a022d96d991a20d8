WITH
-- include parts/named_scores
, accepted AS (
    SELECT model_version, run_id
    FROM model_versions JOIN training_runs USING (run_id)
    WHERE registered_name = 'prod.flora.species_model' AND classes IS NOT NULL
    QUALIFY list_sort(classes) = first(list_sort(classes)) OVER (ORDER BY model_version)
),
cells AS (
    SELECT *, generate_subscripts(classes, 1) AS position
    FROM accepted JOIN named_scores USING (run_id)
)
SELECT model_version, score_id, classes[position] AS class_name,
       if(isnan(probabilities[position]), NULL, probabilities[position]) AS probability, prediction, label
FROM cells
