SELECT
    as_of_date,
    internal_user_id,
    count(line.recipe_id) AS total_recipes_ordered,
    count(DISTINCT line.recipe_id) AS distinct_recipes_ordered,
    avg(line.price_per_portion) AS avg_portion_price
FROM (SELECT *, unnest(recipes) AS line FROM ({{counted_boxes}}) WHERE shipped)
GROUP BY ALL
