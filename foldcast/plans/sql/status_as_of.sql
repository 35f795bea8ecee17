SELECT * FROM ({{latest_changes}}) WHERE as_of_date IN ({{weekly_dates}})
