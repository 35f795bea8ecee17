SELECT * EXCLUDE (horizon_days) FROM ({{churn_labels_by_horizon}}) WHERE horizon_days = 7
