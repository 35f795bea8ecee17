SELECT DISTINCT
    algorithm_id,
    score AS threshold,
    count(*) OVER selected AS n_selected,
    avg(invited::INT) OVER selected AS precision_at,
    sum(invited::INT) OVER selected / nullif(sum(invited::INT) OVER model, 0) AS recall_at,
    cume_dist() OVER selected AS population_share
FROM ({{held_out_invites}})
WINDOW model AS (PARTITION BY algorithm_id),
    selected AS (PARTITION BY algorithm_id ORDER BY score DESC)
