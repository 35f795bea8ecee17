WITH filled AS MATERIALIZED (
    SELECT feature, coalesce(given, training_mean) AS number
    FROM ({{number_cells}})
    WHERE is_training AND training_mean IS NOT NULL
),
quartiles AS (
    SELECT feature, list_sort(list_distinct(quantile_cont(number, [0.25, 0.5, 0.75]))) AS cuts
    FROM filled
    GROUP BY feature
),
binned AS (
    SELECT *, len(list_filter(cuts, lambda cut: cut < number))::INT AS bin_index
    FROM filled JOIN quartiles USING (feature)
)
SELECT
    feature,
    bin_index,
    any_value(cuts[bin_index + 1]) AS upper_cut,
    count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share,
    avg(number) AS bin_mean,
    stddev_pop(number) AS bin_std
FROM binned
GROUP BY feature, bin_index
