WITH
-- include parts/named_scores
SELECT score_id, run_id, prediction, confidence, label FROM named_scores
