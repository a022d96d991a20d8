WITH RECURSIVE baseline AS (
-- include accuracy_by_run
),
-- include parts/served_as_of
, live AS (
    SELECT registered_name, model_version, count(prediction = confirmed_species) AS n,
           100 * avg((prediction = confirmed_species)::INT) AS accuracy
    FROM served GROUP BY ALL
)
SELECT registered_name, model_version, coalesce(live.n, 0) AS n_live, live.accuracy AS live_accuracy,
       coalesce(baseline.n, 0) AS n_baseline, baseline.accuracy AS baseline_accuracy
FROM model_versions
LEFT JOIN live USING (registered_name, model_version)
LEFT JOIN baseline USING (run_id)
