WITH RECURSIVE
-- include parts/served_as_of
SELECT request_id, model_version, outcome, prediction, confidence FROM served
