WITH
-- include parts/measured_runs
, settings AS (
    SELECT accuracy, place,
           [CASE WHEN regexp_full_match(t, '[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN t::DOUBLE END
            FOR t IN [eta, max_depth, gamma]] AS numbers
    FROM measured_runs WHERE model_type = 'boosted'
)
SELECT numbers[1] AS eta, numbers[2] AS max_depth, numbers[3] AS gamma, count(*) AS n_runs,
       count(accuracy) AS n_measured, avg(accuracy) AS mean_accuracy, max(accuracy) AS max_accuracy,
       count(accuracy) FILTER (place = 1) AS n_wins
FROM settings GROUP BY ALL
