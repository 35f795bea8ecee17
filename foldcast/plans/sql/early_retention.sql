SELECT * FROM ({{first_four_weeks}}) WHERE as_of_date IN ({{weekly_dates}})
