-- The last day of each fold's input window.
SELECT as_of_date - 7 AS fold_end_date FROM ({{weekly_dates}})
