WITH seen AS (
    SELECT *, as_of_date - ts::DATE AS age
    FROM (SELECT DATE '2024-01-07' + 7 * step::INT AS as_of_date FROM range(4) AS weeks(step))
    JOIN events ON ts::DATE <= as_of_date
    WHERE user_id IS NOT NULL
),
active AS (
    SELECT DISTINCT as_of_date, user_id FROM seen
    QUALIFY rank() OVER (PARTITION BY as_of_date, user_id ORDER BY ts DESC) = 1
        AND event_type != 'error'
),
counted AS (
    SELECT
        as_of_date,
        user_id,
        count(*) FILTER (event_type = 'view' AND age <= 7) AS view_week,
        count(*) FILTER (event_type = 'click' AND age <= 7) AS click_week,
        count(*) FILTER (event_type = 'purchase' AND age <= 7) AS purchase_week,
        count(*) FILTER (event_type = 'view' AND age <= 28) AS view_month,
        count(*) FILTER (event_type = 'click' AND age <= 28) AS click_month,
        count(*) FILTER (event_type = 'purchase' AND age <= 28) AS purchase_month
    FROM seen JOIN active USING (as_of_date, user_id)
    GROUP BY ALL
)
SELECT *, (as_of_date + 7, user_id) NOT IN (SELECT (as_of_date, user_id) FROM active) AS canceled
FROM counted
WHERE as_of_date <= DATE '2024-01-21'
