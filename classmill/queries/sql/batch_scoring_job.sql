WITH RECURSIVE
-- include parts/served_by_latest
SELECT request_id, model_version, outcome, prediction, confidence FROM served
