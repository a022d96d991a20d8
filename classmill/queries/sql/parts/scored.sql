-- Scores `inputs` (row_id, run_id and the four measurements) with `trees` or stored coefficients.
measured AS (
    SELECT row_id, run_id,
-- include parts/each_measurement
    FROM inputs
),
walk AS (
    SELECT row_id, t.*
    FROM inputs JOIN stored_runs USING (run_id) JOIN trees t USING (run_id)
    WHERE model_type = 'boosted' AND node_no = 1
    UNION ALL
    SELECT w.row_id, t.*
    FROM walk w
    JOIN measured m ON m.row_id = w.row_id AND m.run_id = w.run_id AND m.feature = w.feature
    JOIN trees t ON t.run_id = w.run_id AND t.round_no = w.round_no AND t.class_code = w.class_code
     AND t.node_no = 2 * w.node_no
         + CASE WHEN x <= w.threshold OR x IS NULL AND w.missing_left THEN 0 ELSE 1 END
),
log_odds AS (
    SELECT i.row_id, i.run_id, class_name,
           sum(estimate * CASE WHEN term = '(Intercept)' THEN 1 ELSE x END) AS margin
    FROM inputs i
    JOIN logit_coefficients c ON c.run_id = i.run_id
    LEFT JOIN measured m ON m.row_id = i.row_id AND m.run_id = i.run_id AND m.feature = term
    GROUP BY ALL HAVING count(x) = count(*) - 1
),
margins AS (
    SELECT row_id, run_id, class_code, coalesce(sum(leaf_value ORDER BY round_no), 0) AS margin
    FROM walk WHERE feature IS NULL GROUP BY ALL
    UNION ALL
    SELECT row_id, run_id, list_position(classes, class_name) - 1, margin
    FROM log_odds JOIN stored_runs USING (run_id) WHERE model_type = 'logit'
    UNION ALL
    SELECT DISTINCT row_id, run_id, len(classes) - 1, 0
    FROM log_odds JOIN stored_runs USING (run_id) WHERE model_type = 'logit'
),
odds AS (
    SELECT *, exp(margin - max(margin) OVER (PARTITION BY row_id, run_id)) AS odd FROM margins
),
scored AS (
    SELECT row_id, run_id, classes[class_code + 1] AS class_name, margin,
           odd / sum(odd) OVER (PARTITION BY row_id, run_id) AS probability,
           row_number() OVER (PARTITION BY row_id, run_id ORDER BY odd DESC, class_code) = 1
               AS is_prediction
    FROM odds JOIN stored_runs USING (run_id)
),
predicted AS (
    SELECT row_id, run_id, class_name AS prediction, probability AS confidence
    FROM scored WHERE is_prediction
)
