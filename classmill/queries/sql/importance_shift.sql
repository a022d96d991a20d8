WITH importance AS (
-- include feature_importance
),
pairs AS (
    SELECT registered_name, model_version, run_id,
           lag(model_version) OVER by_version AS previous_version,
           lag(run_id) OVER by_version AS previous_run
    FROM model_versions WHERE run_id IN (SELECT run_id FROM importance)
    WINDOW by_version AS (PARTITION BY registered_name ORDER BY model_version)
    QUALIFY previous_version IS NOT NULL
),
used AS (
    SELECT DISTINCT p.*, i.feature
    FROM pairs p JOIN importance i ON i.run_id IN (p.run_id, p.previous_run)
)
SELECT registered_name, model_version, u.feature, previous_version,
       CASE WHEN n.feature IS NULL THEN 0 ELSE n.gain_share END AS gain_share,
       CASE WHEN o.feature IS NULL THEN 0 ELSE o.gain_share END AS previous_share
FROM used u
LEFT JOIN importance n ON n.run_id = u.run_id AND n.feature = u.feature
LEFT JOIN importance o ON o.run_id = u.previous_run AND o.feature = u.feature
