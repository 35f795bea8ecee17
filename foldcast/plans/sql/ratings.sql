SELECT
    as_of_date,
    user_id AS external_user_id,
    count(*) FILTER (value = 5) AS five_star_count_total,
    count(*) FILTER (value = 4) AS four_star_count_total,
    count(*) FILTER (value = 3) AS three_star_count_total,
    count(*) FILTER (value = 2) AS two_star_count_total,
    count(*) FILTER (value = 1) AS one_star_count_total,
    count(*) AS total_rating_count,
    count(value) FILTER (source = 'website') AS total_star_ratings_on_website,
    count(value) FILTER (source = 'mobile') AS total_star_ratings_on_mobile,
    count(notes) FILTER (source = 'website') AS total_reviews_on_website,
    count(notes) FILTER (source = 'mobile') AS total_reviews_on_mobile,
    count(notes) AS total_review_count,
    count(*) FILTER (value = 5 AND age <= 7) AS five_star_count_week,
    count(*) FILTER (value = 4 AND age <= 7) AS four_star_count_week,
    count(*) FILTER (value = 3 AND age <= 7) AS three_star_count_week,
    count(*) FILTER (value = 2 AND age <= 7) AS two_star_count_week,
    count(*) FILTER (value = 1 AND age <= 7) AS one_star_count_week,
    count(*) FILTER (age <= 7) AS total_rating_count_week,
    count(notes) FILTER (age <= 7) AS total_review_count_week,
    count(*) FILTER (value = 5 AND age <= 28) AS five_star_count_month,
    count(*) FILTER (value = 4 AND age <= 28) AS four_star_count_month,
    count(*) FILTER (value = 3 AND age <= 28) AS three_star_count_month,
    count(*) FILTER (value = 2 AND age <= 28) AS two_star_count_month,
    count(*) FILTER (value = 1 AND age <= 28) AS one_star_count_month,
    count(*) FILTER (age <= 28) AS total_rating_count_month,
    count(notes) FILTER (age <= 28) AS total_review_count_month
FROM (
    SELECT *, as_of_date - created_at::DATE AS age
    FROM ({{weekly_dates}})
    JOIN reviews ON created_at::DATE BETWEEN DATE '2017-01-01' AND as_of_date
    WHERE user_id IS NOT NULL
)
GROUP BY ALL
