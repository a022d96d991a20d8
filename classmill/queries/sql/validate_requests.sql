WITH latest AS (
-- include latest_version
),
signatures AS (
    SELECT run_id, CASE WHEN json_valid(signature) THEN signature END AS document,
           json_extract_string(document, '$.inputs[*].name') AS names,
           len([t FOR t IN json_type(document, '$.inputs[*].name') IF t = 'VARCHAR']) AS n_named,
           CASE WHEN n_named > 0 AND n_named = json_array_length(document, '$.inputs')
                THEN names END AS inputs
    FROM training_runs
),
checked AS (
    SELECT DISTINCT request_id, model_version, inputs,
           MAP {'sepal_length': sepal_length, 'sepal_width': sepal_width,
                'petal_length': petal_length, 'petal_width': petal_width} AS given,
           [i FOR i IN inputs IF NOT map_contains(given, i)][1] AS first_unknown,
           [i FOR i IN inputs IF given[i] IS NULL OR isnan(given[i])][1] AS first_missing
    FROM scoring_requests LEFT JOIN latest USING (registered_name) LEFT JOIN signatures USING (run_id)
)
SELECT request_id,
       CASE WHEN model_version IS NULL THEN 'unknown_model'
            WHEN inputs IS NULL THEN 'no_signature'
            WHEN first_unknown IS NOT NULL THEN 'unknown_input'
            WHEN first_missing IS NOT NULL THEN 'missing_input'
            ELSE 'ok' END AS verdict,
       coalesce(first_unknown, first_missing) AS bad_input
FROM checked
