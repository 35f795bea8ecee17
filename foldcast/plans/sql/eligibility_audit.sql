SELECT * FROM ({{eligibility_facts}}) WHERE as_of_date IN ({{weekly_dates}})
