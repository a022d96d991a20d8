named_scores AS (
    SELECT s.*, classes,
           list_max([p FOR p IN probabilities IF NOT isnan(p)]) AS confidence,
           CASE WHEN confidence IS NOT NULL
                THEN classes[list_position(probabilities, confidence)] END AS prediction,
           CASE WHEN label_code >= 0 THEN classes[label_code + 1] END AS label
    FROM (SELECT DISTINCT * FROM holdout_scores) s LEFT JOIN training_runs USING (run_id)
)
