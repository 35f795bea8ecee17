SELECT * FROM ({{snapshot_members}}) WHERE as_of_date IN ({{weekly_dates}})
