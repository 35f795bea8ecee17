-- The eleven Sundays of the weekly queries.
SELECT as_of_date FROM ({{all_dates}}) WHERE as_of_date >= DATE '2017-11-19'
