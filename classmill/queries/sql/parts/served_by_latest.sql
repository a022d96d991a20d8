latest AS (
-- include latest_version
),
inputs AS (
    SELECT DISTINCT request_id AS row_id, *
    FROM scoring_requests LEFT JOIN latest USING (registered_name)
),
-- include parts/served
