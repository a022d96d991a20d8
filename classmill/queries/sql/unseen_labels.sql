WITH latest AS (
-- include latest_version
)
SELECT registered_name, confirmed_species AS label, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY registered_name) AS share,
       min(requested_at)::DATE AS first_requested_on
FROM (SELECT DISTINCT * FROM scoring_requests)
JOIN latest USING (registered_name)
JOIN training_runs USING (run_id)
WHERE confirmed_species IS NOT NULL AND classes IS NOT NULL
GROUP BY registered_name, confirmed_species, classes
QUALIFY NOT list_contains(classes, confirmed_species)
