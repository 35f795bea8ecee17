-- The tracking events since the history start, once for every date by which they had happened.
SELECT *, (as_of_date - client_timestamp::DATE)::INT AS age
FROM ({{weekly_dates}})
JOIN tracking_events ON client_timestamp::DATE BETWEEN DATE '2017-01-01' AND as_of_date
