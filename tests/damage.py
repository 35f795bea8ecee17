"""Inject nulls, NaNs, duplicates and skew into test tables while respecting their constraints."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_APPLICATION = ("applicant_id", "application_year")
NON_NULL_COLUMNS = {
    "user_accounts": ("internal_user_id",),
    "subscription_events": ("internal_user_id", "loaded_at"),
    "menu_order_boxes": ("internal_menu_order_id", "internal_user_id"),
    "tracking_events": ("feed", "loaded_at"),
    "reviews": (),
    "credit_events": ("user_id",),
    "service_logs": (),
    "issue_groups": ("reported_issue",),
    "zip_census": ("zip_code",),
    "applicants": _APPLICATION,
    "applicant_academics": _APPLICATION,
    "past_predictions": (*_APPLICATION, "algorithm_id", "split_name"),
    "events": ("event_id",),
}
_UNIQUE_KEY_TABLES = ("user_accounts", "applicants", "applicant_academics")
_CORRUPTION_RATE = 0.07


def write_corrupted_copy(source_dir: str, target_dir: Path, seed: int = 5) -> None:
    rng = random.Random(seed)
    for name, non_null_cols in NON_NULL_COLUMNS.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        if name not in _UNIQUE_KEY_TABLES:
            rows += rng.choices(rows, k=len(rows) // 8)
        rows = [
            {
                col: value if col in non_null_cols else _corrupt_value(value, rng)
                for col, value in row.items()
            }
            for row in rows
        ]
        if name == "user_accounts":
            hot_key = next(row["external_id"] for row in rows if row["external_id"])
            for row in rows[::3]:
                row["external_id"] = hot_key
        if name not in _UNIQUE_KEY_TABLES:
            rows += [rng.choice(rows)] * (len(rows) // 2)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )


def _corrupt_value(value, rng: random.Random):
    if rng.random() < _CORRUPTION_RATE:
        return rng.choice([None, math.nan]) if isinstance(value, float) else None
    if isinstance(value, list):
        return [_corrupt_value(item, rng) for item in value + value[: rng.randrange(2)]]
    if isinstance(value, dict):
        return {field: _corrupt_value(item, rng) for field, item in value.items()}
    return value
