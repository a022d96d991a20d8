trees AS (
    SELECT * FROM tree_nodes
),
-- include parts/scored
