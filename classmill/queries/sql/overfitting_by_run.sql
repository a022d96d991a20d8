WITH stopping AS (
-- include early_stopping_rounds
)
SELECT DISTINCT s.run_id, best_round, mlogloss AS train_loss, best_loss AS holdout_loss,
       best_loss - mlogloss AS gap
FROM stopping s
LEFT JOIN eval_log e
  ON e.run_id = s.run_id AND round_no = best_round AND dataset = 'val1' AND NOT isnan(mlogloss)
WHERE best_round IS NOT NULL
