SELECT run_id, stop_round, best_round, best_loss FROM (
-- include early_stopping_rounds
) WHERE stop_round IS NOT NULL
