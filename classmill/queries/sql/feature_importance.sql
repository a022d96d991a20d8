SELECT *,
       row_number() OVER (PARTITION BY run_id ORDER BY round(gain_share, 9) DESC, feature)::INT AS place
FROM (
    SELECT run_id, feature,
           coalesce(sum(gain), 0) / nullif(sum(sum(gain)) OVER run, 0) AS gain_share,
           sum(cover) / nullif(sum(sum(cover)) OVER run, 0) AS cover_share,
           count(*) / sum(count(*)) OVER run AS frequency_share
    FROM tree_nodes WHERE feature IS NOT NULL GROUP BY run_id, feature
    WINDOW run AS (PARTITION BY run_id)
)
