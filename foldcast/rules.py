"""Business rules and constants for eligibility and features."""

from __future__ import annotations

from calendar import SUNDAY
from dataclasses import dataclass
from datetime import date
from pathlib import Path

import yaml

from foldcast.folds import parse_date

# Each customer has two IDs. Reviews and app events carry only the external one.
CUSTOMER_ID = "internal_user_id"
EXTERNAL_ID = "external_user_id"

# Trailing window lengths in days. Both bounds are inclusive, so they cover 8 and 29 dates.
WEEK = 7
MONTH = 28


@dataclass(frozen=True)
class BusinessRules:
    """Business-specific settings.

    Attributes:
        history_start: Totals exclude earlier data, so old and new customers are comparable.
        company_domain: Accounts with an email at this domain are not treated as customers.
        time_zone: Time zone used to derive the join date from an account's creation timestamp.
        first_weekday: First day of the week, from Monday (0) to Sunday (6).
        staff_discounts: Discount categories that make an account ineligible for modelling.
        employee_discounts: Discount categories that exclude an account from snapshots.
    """

    history_start: date = date(2017, 1, 1)
    company_domain: str = "mealco.example"
    time_zone: str = "America/New_York"
    first_weekday: int = SUNDAY
    staff_discounts: tuple[str, ...] = ("corporate", "employee")
    employee_discounts: tuple[str, ...] = ("employee",)

    def __post_init__(self):
        object.__setattr__(self, "history_start", parse_date(self.history_start))

    @classmethod
    def from_file(cls, path: str | Path) -> BusinessRules:
        """Load rules from a YAML file, using the defaults for any omitted keys."""
        try:
            return cls(**(yaml.safe_load(Path(path).read_text(encoding="utf-8")) or {}))
        except TypeError as error:
            raise ValueError(f"malformed business rules: {error}") from error


DEFAULT_RULES = BusinessRules()
