"""Point-in-time customer features, churn labels and propensity models on Spark."""

from foldcast.folds import Calendar, FoldPlan
from foldcast.rules import BusinessRules
from foldcast.sources.tables import Tables

__all__ = ["BusinessRules", "Calendar", "FoldPlan", "Tables"]
