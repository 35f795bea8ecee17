WITH ranked AS (
    SELECT
        *,
        (rank() OVER by_hold + count(*) OVER by_hold) / 2 AS hold_rank,
        (rank() OVER by_invite + count(*) OVER by_invite) / 2 AS invite_rank,
        (rank() OVER by_reject + count(*) OVER by_reject) / 2 AS reject_rank,
        -- A row is above the cutoff if it and all rows tied with it fit into the top tenth.
        count(*) OVER scored - rank() OVER by_invite + 1 <= count(*) OVER scored // 10 AS flagged,
        count(*) OVER scored AS n_scored
    FROM ({{classified_scores}})
    WINDOW scored AS (PARTITION BY algorithm_id, split_name),
        by_hold AS (PARTITION BY algorithm_id, split_name ORDER BY predicted_hold),
        by_invite AS (PARTITION BY algorithm_id, split_name ORDER BY predicted_invite),
        by_reject AS (PARTITION BY algorithm_id, split_name ORDER BY predicted_reject)
),
by_outcome AS (
    SELECT
        algorithm_id,
        split_name,
        outcome,
        count(*) AS n_class,
        count(*) FILTER (likeliest = outcome) AS n_right,
        count(*) FILTER (flagged) AS n_flagged,
        avg(CASE outcome
            WHEN 'hold' THEN hold_rank WHEN 'invite' THEN invite_rank ELSE reject_rank
        END) AS own_rank,
        (own_rank - (n_class + 1) / 2) / nullif(any_value(n_scored) - n_class, 0) AS auc
    FROM ranked
    GROUP BY algorithm_id, split_name, outcome
)
SELECT
    algorithm_id,
    split_name,
    sum(n_class)::BIGINT AS n_rows,
    sum(n_right) / sum(n_class) AS accuracy,
    IF(count(*) = 3, avg(auc), NULL) AS macro_auc,
    sum(IF(outcome = 'invite', n_flagged, 0)) / nullif(sum(n_flagged), 0) AS top_precision,
    sum(n_flagged / n_class) FILTER (outcome = 'invite') AS top_recall
FROM by_outcome
GROUP BY algorithm_id, split_name
