WITH losses AS (
    SELECT DISTINCT run_id, round_no, if(isnan(mlogloss), NULL, mlogloss) AS loss
    FROM eval_log WHERE dataset = 'val2'
),
judged AS (
    SELECT *, coalesce(loss < coalesce(min(loss) OVER earlier, 'Infinity'::DOUBLE), false) AS improves
    FROM losses
    WINDOW earlier AS (
        PARTITION BY run_id ORDER BY round_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
stalled AS (
    SELECT *, count(*) FILTER (NOT improves) OVER last_ten = 10 AS is_stalled
    FROM judged WINDOW last_ten AS (PARTITION BY run_id ORDER BY round_no ROWS 9 PRECEDING)
),
stopped AS (
    SELECT *, min(round_no) FILTER (is_stalled) OVER (PARTITION BY run_id) AS stop_round FROM stalled
)
SELECT run_id, count(*) AS n_logged,
       max(round_no) FILTER (improves AND round_no <= coalesce(stop_round, round_no)) AS best_round,
       arg_max(loss, round_no) FILTER (improves AND round_no <= coalesce(stop_round, round_no))
           AS best_loss,
       stop_round
FROM stopped GROUP BY run_id, stop_round
