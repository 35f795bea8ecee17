"""Example job inputs: model specs, search grids and SQL files."""

from pathlib import Path

_FOLDER = Path(__file__).parent

SCREENING_FULL = _FOLDER / "screening_full.yaml"
SCREENING_ACADEMIC = _FOLDER / "screening_academic.yaml"
DEPTH_GRID = _FOLDER / "depth_grid.yaml"
FILL_AND_DEPTH_GRID = _FOLDER / "fill_and_depth_grid.yaml"
ELIGIBILITY_RULE = _FOLDER / "eligibility_rule.sql"
PROPENSITY = _FOLDER / "propensity.yaml"
