WITH
-- include parts/named_scores
SELECT registered_name, model_version, label, prediction, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY registered_name, model_version, label)
           AS share_of_label
FROM model_versions JOIN named_scores USING (run_id)
WHERE label IS NOT NULL AND prediction IS NOT NULL
GROUP BY registered_name, model_version, label, prediction
