"""Dates and fold plans for the worked example."""

from datetime import date

from foldcast.folds import Calendar, FoldPlan

LATEST_DATE = date(2018, 1, 28)
LATEST_CALENDAR = Calendar([LATEST_DATE])

# Eleven weekly folds and their eleven outcome dates, all Sundays.
FOLDS = FoldPlan(LATEST_DATE)
WEEKLY_CALENDAR = FOLDS.outcome_dates

# The churn model is trained on twelve labelled Sundays and validated on the last five.
TRAINING_FOLDS = FoldPlan(LATEST_DATE, n_folds=11)
VALIDATION_FOLDS = FoldPlan(LATEST_DATE, n_folds=4)
