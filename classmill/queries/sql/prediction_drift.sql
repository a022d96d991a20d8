WITH RECURSIVE
-- include parts/named_scores
,
-- include parts/served_by_latest
, months AS (
    SELECT registered_name, strftime(requested_at, '%Y-%m') AS request_month, run_id,
           count(*) AS n_requests, histogram(prediction) AS live
    FROM served WHERE outcome = 'scored' GROUP BY ALL
),
baselines AS (
    SELECT run_id, count(*) AS n, histogram(prediction) AS baseline
    FROM named_scores WHERE prediction IS NOT NULL GROUP BY ALL
)
SELECT registered_name, request_month, n_requests, coalesce(n, 0) AS n_baseline,
       list_sum([abs(coalesce(live[c], 0) / n_requests - coalesce(baseline[c], 0) / n)
                 FOR c IN classes]) / 2 AS distance
FROM months JOIN training_runs USING (run_id) LEFT JOIN baselines USING (run_id)
