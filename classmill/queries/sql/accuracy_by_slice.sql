WITH RECURSIVE
-- include parts/main_boosted_inputs
,
-- include parts/scored_with_all_trees
, memberships AS (
    SELECT unnest(['all', 'site', 'species', 'month']) AS slice,
           unnest(['all', site_id::VARCHAR, species, strftime(measured_at, '%Y-%m')]) AS slice_value,
           prediction = species AS is_right
    FROM inputs JOIN predicted USING (row_id, run_id) WHERE species IS NOT NULL
)
SELECT slice, slice_value, count(*) AS n, count(*) FILTER (is_right) AS n_right,
       100 * n_right / n AS accuracy
FROM memberships GROUP BY slice, slice_value
