-- The thirteen Sundays that any query looks at.
SELECT DATE '2018-01-28' - 7 * back::INT AS as_of_date FROM range(13) AS weeks(back)
