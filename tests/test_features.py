"""Tests for populations and feature families, using small inputs with hand-computed results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from foldcast import BusinessRules, Calendar, population
from foldcast.features import accounts, activity, boxes, geography, preferences, service
from tests.support import collect_sorted_rows, make_source_df, sources

SUNDAY_CALENDAR = Calendar(["2018-01-28"])
EARLY_TIMESTAMP = datetime(2017, 6, 1)


def make_timestamp(day, hour=12):
    return datetime(2017, 12, 31, hour) + timedelta(day)


def make_account_row(user=1, **overrides):
    # All addresses in this file are synthetic.
    defaults = {"email": "someone@mail.example", "source_created_at": EARLY_TIMESTAMP}
    return {"internal_user_id": user, **defaults, **overrides}


def make_subscription_event_row(
    event_name, change_type, changed_at=EARLY_TIMESTAMP, user=1, **overrides
):
    event_fields = {
        "subscription_status_change_event": event_name,
        "change_type": change_type,
        "loaded_at": changed_at,
    }
    return {
        "internal_user_id": user,
        "subscription_changed_at": changed_at,
        **event_fields,
        **overrides,
    }


def make_box_row(day, user=1, **overrides):
    defaults = {"status": "shipped", "delivery_schedule_type": "normal"}
    delivery_fields = {
        "delivery_date": make_timestamp(day).date(),
        "delivery_schedule_name": f"week {day // 7}",
    }
    return {"internal_user_id": user, **defaults, **delivery_fields, **overrides}


def make_web_event_row(event_name, event_time, **overrides):
    event_fields = {"feed": "web_track_events", "event_name": event_name}
    return {
        "user_id": 1,
        **event_fields,
        "client_timestamp": event_time,
        "loaded_at": event_time,
        **overrides,
    }


def test_active_status_is_determined_by_latest_change(spark):
    events = [
        make_subscription_event_row("activation", 1, make_timestamp(1)),
        make_subscription_event_row("cancelation", 2, make_timestamp(20)),
        make_subscription_event_row("reactivation", 3, make_timestamp(29)),
        make_subscription_event_row("activation", 1, make_timestamp(1), user=2),
        make_subscription_event_row(None, None, make_timestamp(2), user=2),
        make_subscription_event_row("cancelation", 2, make_timestamp(30), user=3),
        make_subscription_event_row("plan_change", 4, make_timestamp(30), user=3),
    ]
    events_df = make_source_df(spark, "subscription_events", events)
    active_df = population.active_customers(events_df, Calendar.ending("2018-02-04", 4))
    assert collect_sorted_rows(active_df.drop("last_changed_at")) == [
        (date(2018, 1, 14), 1),
        (date(2018, 2, 4), 1),
        (date(2018, 2, 4), 3),
    ]


def test_eligibility_and_snapshot_membership_differ(spark):
    account_rows = [
        make_account_row(1),
        make_account_row(
            2, discounts=[{"category": "corporate", "created_at": EARLY_TIMESTAMP}]
        ),
        make_account_row(
            3,
            discounts=[{"category": "employee", "created_at": make_timestamp(28, 23)}],
        ),
        make_account_row(
            4,
            discounts=[
                {"category": "employee", "created_at": make_timestamp(29, 0)},
                None,
            ],
        ),
        make_account_row(5, email=None),
        make_account_row(6, email="cook@mealco.example"),
        make_account_row(7, email="cook@MEALCO.example"),
        make_account_row(8, source_created_at=make_timestamp(28, 1)),
    ]
    user_ids = range(1, len(account_rows) + 1)
    tables = sources(
        spark,
        user_accounts=account_rows,
        subscription_events=[
            make_subscription_event_row("activation", 1, user=user) for user in user_ids
        ],
        menu_order_boxes=[
            make_box_row(1, user, nth_delivery=n) for user in user_ids for n in (1, 5)
        ],
    )
    eligible_df = population.audit_eligibility(tables, SUNDAY_CALENDAR).where(
        "eligible"
    )
    actual = collect_sorted_rows(
        eligible_df.select("internal_user_id", "n_boxes_delivered")
    )
    assert actual == [(1, 5), (4, 5), (7, 5), (8, 5)]
    members_df = population.snapshot_members(tables, SUNDAY_CALENDAR).select(
        "internal_user_id"
    )
    assert collect_sorted_rows(members_df) == [(1,), (2,), (4,), (7,)]


def test_as_loaded_snapshot_ignores_late_arriving_cancellation(spark):
    events = [
        make_subscription_event_row("activation", 1),
        make_subscription_event_row(
            "cancelation", 2, make_timestamp(20), loaded_at=make_timestamp(30)
        ),
    ]
    tables = sources(
        spark,
        user_accounts=[make_account_row()],
        subscription_events=events,
        menu_order_boxes=[make_box_row(1)],
    )
    assert (
        population.snapshot_members(tables, SUNDAY_CALENDAR, as_loaded=True).count()
        == 1
    )
    assert population.snapshot_members(tables, SUNDAY_CALENDAR).count() == 0


def test_early_retention_counts_delivery_slots_in_first_four_weeks(spark):
    boxes_df = make_source_df(
        spark, "menu_order_boxes", [make_box_row(day) for day in (1, 8, 9, 15, 22, 29)]
    )
    result_df = boxes.early_retention_features(
        boxes_df, Calendar(["2018-01-14", "2018-02-04"])
    )
    assert collect_sorted_rows(result_df) == [
        (date(2018, 1, 14), 1, 2, 0),
        (date(2018, 2, 4), 1, 4, 1),
    ]


def test_reshipped_box_and_canceled_duplicate_do_not_add_deliveries(spark):
    recipe_lines = [
        {"recipe_id": 1, "price_per_portion": Decimal(9)},
        {"recipe_id": 1},
        None,
    ]
    boxes_df = make_source_df(
        spark,
        "menu_order_boxes",
        [
            make_box_row(8, gov=Decimal(60), recipes=recipe_lines),
            make_box_row(10, gov=Decimal(40), recipes=recipe_lines),
            make_box_row(8, gov=Decimal(60), recipes=recipe_lines, status="canceled"),
            make_box_row(8, user=2, status="canceled"),
        ],
    )
    totals_df = boxes.order_features(boxes_df, SUNDAY_CALENDAR, boxes.ORDER_TOTALS)
    result_df = totals_df.select(
        "internal_user_id", "num_deliveries", "num_canceled_orders", "total_gov"
    )
    assert collect_sorted_rows(result_df) == [
        (1, 1, 1, Decimal(60)),
        (2, None, 1, None),
    ]
    assert collect_sorted_rows(boxes.recipe_features(boxes_df, SUNDAY_CALENDAR)) == [
        (SUNDAY_CALENDAR.last, 1, 2, 1, 9.0)
    ]


def test_excludes_delivery_slot_starting_before_history_start(spark):
    boxes_df = make_source_df(
        spark, "menu_order_boxes", [make_box_row(8), make_box_row(10)]
    )
    rules = BusinessRules(history_start=date(2018, 1, 9))
    assert boxes.order_features(
        boxes_df, SUNDAY_CALENDAR, boxes.ORDER_TOTALS, rules
    ).isEmpty()


def test_trailing_window_bounds_are_inclusive(spark):
    reviews = [
        {"user_id": "x", "created_at": make_timestamp(day)}
        for day in (29, 21, 20, 0, -1)
    ]
    row = service.rating_features(
        make_source_df(spark, "reviews", reviews), SUNDAY_CALENDAR
    ).first()
    assert [
        row[f"total_rating_count{suffix}"] for suffix in ("_week", "_month", "")
    ] == [1, 3, 4]


def test_issued_credit_excludes_negative_balance_changes(spark):
    defaults = {
        "user_id": 1,
        "event_type": "User::ServiceLog",
        "created_at": make_timestamp(1),
    }
    credit_events = [
        {**defaults, "balance_change": Decimal(amount)} for amount in (10, -4)
    ]
    row = service.issued_credit_features(
        make_source_df(spark, "credit_events", credit_events), SUNDAY_CALENDAR
    ).first()
    assert (row.total_cx_credit_issued, row.total_cx_credit_issued_week) == (10, 0)


def test_support_issues_count_each_lookup_match_and_distinct_boxes(spark):
    tickets = [
        {
            "internal_user_id": 1,
            "internal_menu_order_id": order_id,
            "reported_issue": issue,
        }
        for order_id, issue in [
            (7, "LATE"),
            (7, "Écrasé"),
            (8, "late "),
            (9, "unheard of"),
        ]
    ]
    late_issue = {
        "reported_issue": "late",
        "issue_feature": "Delivery issue (received late)",
    }
    damaged_issue = {
        "reported_issue": "écrasé",
        "issue_feature": "Box damaged in transit",
    }
    row = service.support_issue_features(
        make_source_df(
            spark,
            "service_logs",
            [{**ticket, "logged_at": make_timestamp(25)} for ticket in tickets],
        ),
        make_source_df(spark, "issue_groups", [late_issue, late_issue, damaged_issue]),
        SUNDAY_CALENDAR,
    ).first()
    assert (
        row.boxes_with_issues_week,
        row.delivery_late_week,
        row.box_damaged_week,
    ) == (1, 2, 1)


def test_referral_features_do_not_leak_future_stages(spark):
    invite = {"referral_issued_at": make_timestamp(25), "sent_at": make_timestamp(33)}
    accounts_df = make_source_df(
        spark, "user_accounts", [make_account_row(referral_invites=[invite])]
    )
    row = accounts.referral_features(accounts_df, SUNDAY_CALENDAR).first()
    assert (row.referrals_earned_week, row.referrals_sent_total) == (1, 0)


def test_update_replaces_stored_dislikes_unless_malformed(spark):
    stored_dislikes = [{"tag_id": 1, "slug": "beef", "updated_at": EARLY_TIMESTAMP}]
    # The third JSON payload is intentionally truncated.
    payloads = {
        1: '{"new_dislikes":["shellfish"]}',
        2: '{"new_dislikes":[]}',
        3: '{"new_dislikes":["p',
    }
    updates = [
        make_web_event_row(
            preferences.UPDATE_EVENT,
            make_timestamp(1),
            user_id=user,
            properties=payload,
        )
        for user, payload in payloads.items()
    ]
    flags_df = preferences.preference_flags(
        make_source_df(
            spark,
            "user_accounts",
            [make_account_row(user, no_interests=stored_dislikes) for user in payloads],
        ),
        make_source_df(spark, "tracking_events", updates),
        SUNDAY_CALENDAR,
    )
    flags_by_user = {
        row[1]: [name for name in flags_df.columns[2:] if row[name]]
        for row in flags_df.collect()
    }
    assert flags_by_user == {1: ["dislikes_shellfish"], 2: [], 3: ["dislikes_beef"]}


def test_platform_activity_deduplicates_events(spark):
    timestamps = [
        make_timestamp(1),
        make_timestamp(1),
        make_timestamp(1) + timedelta(microseconds=1),
        datetime(1970, 1, 1),
        None,
    ]
    tracking_df = make_source_df(
        spark,
        "tracking_events",
        [make_web_event_row("Skipped Box", ts) for ts in timestamps],
    )
    counts_df = activity.platform_activity(
        tracking_df, SUNDAY_CALENDAR, actions=[activity.WEB]
    )
    assert collect_sorted_rows(counts_df) == [(SUNDAY_CALENDAR.last, 1, 2, 0, 0)]


def test_default_address_resolves_to_single_county(spark):
    addresses = [
        {"id": "a", "zip_code": "01234-5678"},
        {"id": "b", "zip_code": "99999"},
    ]
    shipments = [(1, "b", False), (8, "a", False), (15, "b", True), (22, "b", None)]
    box_rows = [
        make_box_row(
            day,
            locked_at=make_timestamp(1),
            shipping_address_id=address_id,
            has_overridden_shipping_address=is_overridden,
        )
        for day, address_id, is_overridden in shipments
    ]
    counties = [
        {"zip_code": "01234", "fips": fips} for fips in ("003", None, "001", "001")
    ]
    delivery_defaults_df = geography.get_delivery_defaults(
        make_source_df(spark, "menu_order_boxes", box_rows),
        make_source_df(spark, "user_accounts", [make_account_row(addresses=addresses)]),
        SUNDAY_CALENDAR,
    )
    result_df = geography.with_census(
        delivery_defaults_df, make_source_df(spark, "zip_census", counties)
    )
    assert collect_sorted_rows(result_df.select("fips")) == [("001",)]
