from datetime import date, datetime

import pytest

from foldcast import BusinessRules, Calendar, FoldPlan
from foldcast.features.boxes import fold_coverage
from foldcast.folds import parse_date
from tests.support import collect_sorted_rows, make_source_df


@pytest.mark.parametrize(
    "value",
    [
        "2018-1-28",
        "20180128",
        "01/28/2018",
        "2018-02-30",
        "",
        None,
        datetime(2018, 1, 28),
    ],
)
def test_only_iso_dates_are_accepted(value):
    with pytest.raises(ValueError):
        parse_date(value)


def test_calendar_is_sorted_and_deduplicated():
    calendar = Calendar(["2018-01-28", date(2018, 1, 14), "2018-01-28"])
    assert [day.day for day in calendar.with_successors(14)] == [14, 28, 11]
    with pytest.raises(ValueError):
        Calendar([])


def test_fold_windows_are_computed_backward_from_outcome_date():
    fold_plan = FoldPlan("2018-01-28")
    assert len(fold_plan.input_ends) == 11
    assert (fold_plan.first_input_day, fold_plan.input_ends.last) == (
        date(2017, 9, 17),
        date(2018, 1, 21),
    )
    with pytest.raises(ValueError):
        FoldPlan("2018-01-28", offset=0)


def test_fold_coverage_reports_zero_counts_for_empty_fold(spark):
    box = {
        "internal_user_id": 1,
        "status": "shipped",
        "delivery_date": date(2018, 1, 21),
    }
    boxes_df = make_source_df(spark, "menu_order_boxes", [box, box])
    assert collect_sorted_rows(
        fold_coverage(boxes_df, FoldPlan("2018-01-28", n_folds=1))
    ) == [
        (0, date(2018, 1, 28), date(2017, 11, 26), date(2018, 1, 21), 2, 1),
        (1, date(2018, 1, 21), date(2017, 11, 19), date(2018, 1, 14), 0, 0),
    ]


def test_business_rules_load_from_yaml(tmp_path):
    path = tmp_path / "rules.yaml"
    path.write_text("history_start: '2016-07-01'\ncompany_domain: shop.example")
    assert BusinessRules.from_file(path) == BusinessRules(
        date(2016, 7, 1), "shop.example"
    )
    path.write_text("company: shop.example")
    with pytest.raises(ValueError, match="company"):
        BusinessRules.from_file(path)
