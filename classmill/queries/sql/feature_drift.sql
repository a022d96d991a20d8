WITH requested AS (
    SELECT strftime(requested_at, '%Y-%m') AS request_month,
-- include parts/each_measurement
    FROM (SELECT DISTINCT * FROM scoring_requests)
),
trained AS (
    SELECT
-- include parts/each_measurement
    FROM specimens
),
counts AS (
    SELECT request_month, feature, x, count(x) FILTER (is_request) AS a, count(x) FILTER (NOT is_request) AS b
    FROM (
        SELECT *, true AS is_request FROM requested
        UNION ALL
        SELECT unnest((SELECT list(DISTINCT request_month) FROM requested)), *, false FROM trained
    ) GROUP BY ALL
),
gaps AS (
    SELECT *, abs(sum(a) OVER up_to / nullif(sum(a) OVER whole, 0)
                  - sum(b) OVER up_to / nullif(sum(b) OVER whole, 0)) AS gap
    FROM counts
    WINDOW whole AS (PARTITION BY request_month, feature),
           up_to AS (PARTITION BY request_month, feature ORDER BY x)
)
SELECT request_month, feature, sum(a)::BIGINT AS n_requests, sum(b)::BIGINT AS n_training,
       max(gap) AS distance
FROM gaps GROUP BY ALL
