SELECT * FROM ({{weekly_snapshots}}) WHERE as_of_date = DATE '2018-01-28'
