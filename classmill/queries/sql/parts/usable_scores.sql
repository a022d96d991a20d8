usable_scores AS (
    SELECT DISTINCT *,
           coalesce(label_code BETWEEN 0 AND len(probabilities) - 1
                    AND len([p FOR p IN probabilities IF NOT isnan(p)]) = len(probabilities), false)
               AS is_usable
    FROM holdout_scores
)
