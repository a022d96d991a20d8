WITH
-- include parts/usable_scores
SELECT run_id, count(*) FILTER (is_usable) AS n,
       count(*) FILTER (is_usable AND probabilities[label_code + 1] < 1e-15) AS n_clipped,
       avg(-ln(greatest(probabilities[label_code + 1], 1e-15))) FILTER (is_usable) AS mlogloss
FROM usable_scores GROUP BY run_id
