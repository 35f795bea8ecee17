"""Model specs, which define a model's training rows, scoring rows and features."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from pathlib import Path

import yaml

# Cohort table column that marks each row for training or scoring.
ROLE = "fit_or_predict"
FIT, PREDICT = "fit", "predict"


@dataclass(frozen=True)
class Cohorts:
    """Cohort filter: selects the rows of table `tbl` where column `col` is in `included`."""

    tbl: str
    col: str
    included: list[str | int]


@dataclass(frozen=True)
class ModelSpec:
    """A parsed spec file. Every referenced table must have at most one row per key.

    Attributes:
        algorithm_name: The model's name in the registry and the model store.
        cohorts: The filter that selects the rows to train on and score.
        outcomes: The table containing the label.
        predictions: The table of candidate rows for scoring.
        features: A mapping from each feature table to its excluded columns.
        keys: The join keys that identify a row in all of these tables.
        label: The column of `outcomes` to predict.
        eligible: A boolean filter column in `predictions`. If unset, all of its rows are eligible.
        categorical: The features to one-hot encode. Inferred if unset.
        classes: The classes that get a score column. Defaults to those in the training data.
        net_score: Two classes; the first's probability minus the second's is stored as `score`.
    """

    algorithm_name: str
    cohorts: Cohorts
    outcomes: str
    predictions: str
    features: dict[str, list[str]]
    keys: tuple[str, ...] = ("applicant_id", "application_year")
    label: str = "outcome"
    eligible: str | None = None
    categorical: list[str] | None = None
    classes: list[str] | None = None
    net_score: list[str] | None = None

    def __post_init__(self):
        if not re.fullmatch(r"[A-Za-z0-9][\w-]*", self.algorithm_name):
            raise ValueError(f"not usable as a folder name: {self.algorithm_name!r}")
        if self.net_score is not None and len(self.net_score) != 2:
            raise ValueError(f"a net score compares two classes, got {self.net_score}")

    @classmethod
    def from_mapping(cls, options: Mapping) -> ModelSpec:
        """Build a spec from parsed YAML or JSON. Missing or unknown fields raise `ValueError`."""
        try:
            features = {
                table: list(excluded or ())
                for table, excluded in options["features"].items()
            }
            parsed = {"cohorts": Cohorts(**options["cohorts"]), "features": features}
            return cls(
                **{**options, **parsed, "keys": tuple(options.get("keys", cls.keys))}
            )
        except (KeyError, TypeError, AttributeError) as error:
            raise ValueError(f"malformed model spec: {error!r}") from error

    @classmethod
    def from_file(cls, path: str | Path) -> ModelSpec:
        return cls.from_mapping(yaml.safe_load(Path(path).read_text(encoding="utf-8")))

    def to_json(self) -> str:
        return json.dumps(asdict(self), ensure_ascii=False)
