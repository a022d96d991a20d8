WITH latest AS (
-- include latest_version
),
-- include parts/named_scores
, each_class AS (
    SELECT registered_name, run_id, unnest(classes) AS class_name
    FROM latest JOIN training_runs USING (run_id)
)
SELECT registered_name, class_name,
       count(*) FILTER (label = class_name) AS n_label,
       count(*) FILTER (prediction = class_name) AS n_predicted,
       count(*) FILTER (label = class_name AND prediction = class_name) AS n_right,
       n_right / nullif(n_predicted, 0) AS class_precision,
       n_right / nullif(n_label, 0) AS class_recall,
       2 * n_right / nullif(n_label + n_predicted, 0) AS f1
FROM each_class c
LEFT JOIN named_scores s ON s.run_id = c.run_id AND label IS NOT NULL AND prediction IS NOT NULL
GROUP BY registered_name, class_name
