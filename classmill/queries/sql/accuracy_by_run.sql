WITH
-- include parts/usable_scores
SELECT run_id, count(*) FILTER (is_usable) AS n, count(*) FILTER (NOT is_usable) AS n_skipped,
       count(*) FILTER (
           is_usable AND list_position(probabilities, list_max(probabilities)) = label_code + 1
       ) AS n_right,
       100 * n_right / nullif(n, 0) AS accuracy
FROM usable_scores GROUP BY run_id
