WITH RECURSIVE
-- include parts/stored_runs
, pairs AS (
    SELECT registered_name, model_version AS new_version, run_id AS new_run,
           lead(model_version) OVER newest_first AS old_version,
           lead(run_id) OVER newest_first AS old_run
    FROM model_versions JOIN stored_runs USING (run_id)
    WINDOW newest_first AS (PARTITION BY registered_name ORDER BY model_version DESC)
    QUALIFY row_number() OVER newest_first = 1 AND old_version IS NOT NULL
),
labelled AS (
    SELECT DISTINCT request_id AS row_id, *
    FROM scoring_requests JOIN pairs USING (registered_name) WHERE confirmed_species IS NOT NULL
),
inputs AS (
    SELECT *, unnest(list_distinct([new_run, old_run])) AS run_id FROM labelled
),
-- include parts/scored_with_all_trees
, compared AS (
    SELECT registered_name, confirmed_species, n.prediction AS by_new, o.prediction AS by_old
    FROM labelled l
    JOIN predicted n ON n.row_id = l.row_id AND n.run_id = new_run
    JOIN predicted o ON o.row_id = l.row_id AND o.run_id = old_run
)
SELECT registered_name, new_version, old_version, count(by_new) AS n,
       count(*) FILTER (by_new <> by_old) AS n_disagree,
       count(*) FILTER (by_new = confirmed_species) AS new_right,
       count(*) FILTER (by_old = confirmed_species) AS old_right
FROM pairs LEFT JOIN compared USING (registered_name) GROUP BY ALL
