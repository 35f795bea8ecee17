WITH tried AS (
    SELECT *, unnest([1, 5, 10, 20, 50, 100]) AS k_percent FROM ({{held_out_invites}})
),
cutoffs AS (
    SELECT
        algorithm_id,
        k_percent,
        list_reverse_sort(list(score))[count(*) * k_percent // 100 + 1] AS cutoff
    FROM tried
    GROUP BY algorithm_id, k_percent
)
SELECT
    algorithm_id,
    k_percent,
    cutoff,
    count(*) FILTER (k_percent = 100 OR score > cutoff) AS n_flagged,
    count(*) FILTER (invited AND (k_percent = 100 OR score > cutoff)) AS n_hits,
    n_hits / nullif(n_flagged, 0) AS precision_at,
    n_hits / nullif(count(*) FILTER (invited), 0) AS recall_at
FROM tried JOIN cutoffs USING (algorithm_id, k_percent)
GROUP BY algorithm_id, k_percent, cutoff
