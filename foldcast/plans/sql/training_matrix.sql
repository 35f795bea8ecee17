SELECT * EXCLUDE (is_training) FROM ({{applications}}) WHERE is_training
