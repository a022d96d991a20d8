inputs AS (
    SELECT request_id AS row_id, q.*, model_version, run_id
    FROM scoring_requests q
    LEFT JOIN model_versions v ON v.registered_name = q.registered_name AND registered_at <= requested_at
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY model_version DESC) = 1
),
-- include parts/served
