WITH
-- include parts/promoted_run
SELECT execution_no, highest_version + execution_no AS model_version, run_id,
       (SELECT count(*) FROM specimens) * (execution_no < 3)::INT AS baseline_rows
FROM (SELECT *, unnest([1, 2, 3]) AS execution_no FROM promoted_run)
