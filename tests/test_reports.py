"""Test report business rules on inputs small enough to verify by hand."""

import json
from collections import defaultdict
from decimal import Decimal

import pytest

from funnelworks import Calendar, Tables
from funnelworks.plans.attribution import queries as attribution
from funnelworks.plans.catalog.queries import parse_responses
from funnelworks.plans.kpi.report import kpi_report
from funnelworks.plans.todos.tasks import replay
from funnelworks.plans.upsell import queries as upsell
from funnelworks.plans.upsell.features import FeatureCatalog
from tests.comparison import query_definition
from tests.inputs import (
    cancellation,
    day,
    make_plan_row,
    start,
    read_rows,
    touch,
    values,
)


def test_kpi_report_computes_point_in_time_metrics(spark, make_tables):
    month_end = day("2024-01-31")
    next_month_start = day("2024-02-01")
    data_dir = make_tables(
        channels=[{"channel": "email", "super_group": "Lifecycle"}],
        crm_parties=[
            {"party_id": "A", "kind": "account", "org_id": 1, "is_deleted": False}
        ],
        touches=[
            touch(1, "2024-01-31 18:00", account="A"),
            touch(2, "2024-01-31 09:00", lead="L"),
            touch(3, "2024-02-01 09:00", lead="L", channel="chat"),
        ],
        ad_spend=[
            {"spend_date": month_end, "channel": "EMAIL", "spend": Decimal("50.25")}
        ]
        * 2,
        plan_history=[
            start(1, 1, "2024-01-31 09:00", 100),
            start(2, 2, "2024-01-31 10:00", 101),
            cancellation(3, 1, "2024-01-31 20:00", "2024-01-31 09:00", lit=1),
            cancellation(4, 2, "2024-02-01 08:00", "2024-01-31 10:00", churn=1),
        ],
        payments=[
            {"payment_date": month_end, "org_id": org, "card_amount": Decimal(amount)}
            for org, amount in [(1, "1.00"), (2, "10.00"), (2, "5.50")]
        ],
    )
    report = kpi_report(
        Tables(spark, data_dir),
        Calendar(day("2024-01-01"), next_month_start),
        first=month_end,
    )
    weekly = defaultdict(list)
    for _, metric, category, value in values(
        report, "date", "type", "category", "weekly"
    ):
        weekly[metric, category].append(value)

    assert len({metric for metric, _ in weekly}) == 24
    assert weekly["lead_count", "Lifecycle"] == [2, 1]
    assert weekly["lead_count", "Organic Other"] == [0, 1]
    assert weekly["lead_spend", "Lifecycle"] == [101, 101]
    assert weekly["lead_cpl", "Lifecycle"] == [51, 101]
    assert weekly["ffc", "Lifecycle"] == [50, 100]
    assert weekly["gross_saas_asp", "starter"] == [101, 101]
    assert weekly["gross_saas_mrr", "starter"] == [202, 202]
    assert weekly["net_saas_mrr", "starter"] == [101, 101]
    assert weekly["saas_churn_count", "starter"] == [0, 1]
    assert weekly["saas_ending_accounts", "starter"] == [1, 0]
    assert weekly["saas_lit_percentage", "starter"] == [50, 0]
    assert weekly["saas_churn_percentage", "starter"] == [None, 0]
    assert weekly["fin_tech_attached", "Credit Card"] == [1]
    assert weekly["fin_tech_gmv_per_org", "Credit Card"] == [16]
    assert weekly["fin_tech_gmv", "ACH"] == []


def test_january_first_report_includes_prior_year_data(spark, messy_dir):
    expected = query_definition(
        messy_dir, "kpi_backfill", "FROM defined WHERE date = '2025-01-01' ORDER BY ALL"
    )
    report = kpi_report(
        Tables(spark, messy_dir), Calendar(day("2023-01-01"), day("2025-01-01"))
    )
    assert values(report) == [tuple(row.values()) for row in expected]


def test_rejects_report_dates_outside_calendar(spark, empty_dir):
    with pytest.raises(ValueError):
        Calendar(day("2024-01-02"), day("2024-01-01"))
    with pytest.raises(ValueError):
        kpi_report(
            Tables(spark, empty_dir),
            Calendar(day("2024-01-01"), day("2024-02-01")),
            day("2024-02-02"),
        )


def test_window_weights_include_touches_exactly_thirty_days_apart(spark, make_tables):
    touches = [
        touch(n, ts, lead="L")
        for n, ts in enumerate(["2024-01-01", "2024-01-31", "2024-02-01"])
    ]
    weights = attribution.window_weights(spark, make_tables(touches=touches))
    assert values(weights, "touch_id", "window_weight") == [
        (0, 1 / 2),
        (1, 1 / 3),
        (2, 1 / 2),
    ]


def test_only_account_paths_are_truncated_at_enrollment(spark, make_tables):
    visits = {
        "2024-01-01": "Email",
        "2024-01-05 23:00": "Search",
        "2024-01-06": "Social",
    }
    line_item = {"family": "Plans", "is_deleted": False, "product_deleted": False}
    deal = {
        "opportunity_id": 1,
        "account_id": "A",
        "record_type": "Enrollment",
        "close_date": day("2024-01-05"),
    }
    data_dir = make_tables(
        touches=[
            touch(n, ts, "L", "A", channel)
            for n, (ts, channel) in enumerate(visits.items())
        ],
        crm_parties=[
            {"party_id": "A", "kind": "account"},
            {"party_id": "L", "kind": "lead"},
        ],
        opportunities=[
            deal | {"is_closed": True, "is_deleted": False, "line_items": [line_item]}
        ],
    )
    account, lead = values(
        attribution.touch_paths(spark, data_dir),
        "entity_id",
        "path",
        "path_weight",
        "dated_path",
    )
    assert account == (
        "A",
        "email > search",
        0.5,
        "email : 2024-01-01 > search : 2024-01-05",
    )
    assert lead[:3] == ("L", "email > search > social", 1 / 3)


def test_touch_paths_can_be_returned_as_lists(spark, messy_dir):
    actual = values(
        attribution.touch_paths(spark, messy_dir, as_lists=True),
        "entity_id",
        "dated_path",
        "touch_count",
    )
    expected = {
        row["entity_id"]: row["dated_path"]
        for row in query_definition(messy_dir, "touch_paths")
    }
    assert [(entity, " > ".join(entries)) for entity, entries, _ in actual] == sorted(
        expected.items()
    )
    assert all(len(entries) == count for _, entries, count in actual)


def add_ons(**prices):
    return json.dumps(
        [{"name": name, "price": price} for name, price in prices.items()],
        separators=(",", ":"),
    )


@pytest.mark.parametrize(
    ("match", "expected"), [("exact", ("1", "0")), ("substring", ("free", "1"))]
)
def test_substring_match_misclassifies_longer_names_and_fractional_prices(
    spark, make_tables, match, expected
):
    data_dir = make_tables(
        plan_history=[
            make_plan_row(1, "2024-01-01", features=add_ons(employee_time_tracking=0.5))
        ]
    )
    states = upsell.feature_states(spark, data_dir, match)
    assert values(states, "employee_time_tracking_flag", "time_tracking_flag") == [
        expected
    ]


def test_free_add_on_requires_numeric_zero_price_in_valid_json_array(
    spark, make_tables
):
    # Synthetic edge cases and deliberately malformed JSON.
    expected_flags = {
        '[1,{"name":"marketing","price":"0"}]': "1",
        '[1,{"name":"marketing","price":false}]': "1",
        '[{"price":"0","name":"marketing"}]': "1",
        '[{"price":{"name":"x"},"name":"marketing"}]': "1",
        '[1,{"name":"marketing","price":-0.0e3}]': "free",
        '[{"name":"marketing","price":0}]],"x":[1': "0",
    }
    data_dir = make_tables(
        plan_history=[
            make_plan_row(n, None, features=text)
            for n, text in enumerate(expected_flags)
        ]
    )
    states = upsell.feature_states(spark, data_dir)
    assert values(states, "history_id", "marketing_flag") == list(
        enumerate(expected_flags.values())
    )


def test_parse_responses_uses_raw_text_of_numeric_literals(spark, make_tables):
    # Synthetic edge cases and deliberately malformed responses.
    format_body = '{{"Response":"True","Released":"2 May 2008","Title":{},"imdbRating":{}}}{}'.format
    expected_outcomes = {
        format_body("3.10", '"7"', ""): ("ok", "3.10", 7.0),
        format_body('"A"', "1e1", ""): ("bad_rating", None, None),
        format_body('"A"', "0.0001", ""): ("ok", "A", 0.0001),
        format_body('"A"', '"7"', '],"x":[1'): ("malformed", None, None),
    }
    feed = [
        {"seq": seq, "kind": "response", "body": text}
        for seq, text in enumerate(expected_outcomes)
    ]
    responses = parse_responses(spark, make_tables(catalog_feed=feed))
    parsed = values(responses, "seq", "outcome", "movie_name", "movie_rating")
    assert [row[1:] for row in parsed] == list(expected_outcomes.values())


def test_upsell_details_and_ledger_show_previous_fees_and_mrr_change(
    spark, make_tables
):
    def make_history_row(history_id, plan_id, fee, **prices):
        fees = {
            "saas": Decimal(fee),
            "featuresum": Decimal(sum(prices.values())) or None,
            "featurecount": len(prices),
        }
        plans = {"plan_id": plan_id, "previous_plan_id": 1, "planchange": plan_id - 1}
        return make_plan_row(
            history_id, "2024-01-01", features=add_ons(**prices), **fees, **plans
        )

    deal = {
        "opportunity_id": 7,
        "org_id": 1,
        "record_type": "Upsell",
        "vertical": "HVAC",
        "is_deleted": False,
    }
    history = [
        make_history_row(1, 1, "10"),
        make_history_row(2, 2, "25.50", intercom=3, marketing=4),
    ]
    data_dir = make_tables(plan_history=history, opportunities=[deal])
    columns = (
        "plan_id",
        "previous_saas",
        "previous_featuresum",
        "mrr_change",
        "changed",
        "upsell_vertical",
    )
    upgrade = (2, 10, None, Decimal("22.50"), ["marketing", "intercom"], "HVAC")
    assert values(upsell.upsell_ledger(spark, data_dir), *columns) == [upgrade]
    detailed_report = upsell.upsell_report(spark, data_dir, details=True, as_lists=True)
    assert values(detailed_report, *columns) == [
        (1, None, None, 10, [], "HVAC"),
        upgrade,
    ]


def test_upsell_report_classifies_each_plan_history_change(spark, make_tables):
    steps = [
        ({}, "Starter", 0, ("", 0, 0, "same")),
        ({"marketing": 9}, "Starter", 0, ("marketing", 1, 0, "upsell")),
        ({"intercom": 9}, "Starter", 0, ("marketing,intercom", 0, -2, "same")),
        ({"intercom": 0, "marketing": 0}, "Growth", 1, ("", 1, 1, "plan change")),
        ({"marketing": 0}, "Growth", 0, ("intercom", -1, 0, "downsell")),
        ({"marketing": 0, "sms_number": 5}, "Growth", 0, ("", 1, 1, "same")),
        ({}, "Expired", 1, ("marketing", -2, 1, "loss")),
    ]
    history = [
        make_plan_row(
            n,
            "2024-01-01",
            features=add_ons(**prices),
            featurecount=len(prices),
            plan_name=plan,
            planchange=plan_changed,
        )
        for n, (prices, plan, plan_changed, _) in enumerate(steps)
    ]
    report = upsell.upsell_report(spark, make_tables(plan_history=history))
    actual = values(
        report, "history_id", "changed", "count_delta", "free_delta", "feature_change"
    )
    assert [row[1:] for row in actual] == [expected for *_, expected in steps]


def test_feature_catalog_rejects_names_with_special_characters():
    with pytest.raises(ValueError):
        FeatureCatalog(names=("it's",))


def test_replay_matches_applying_requests_sequentially(spark, messy_dir):
    requests = {row["request_id"]: row for row in read_rows(messy_dir, "todo_requests")}
    lists = defaultdict(dict)
    last_task_no = defaultdict(int)
    for _, request in sorted(requests.items()):
        list_id, verb, task_no, text = (
            request[name] for name in ("list_id", "verb", "task_no", "task_text")
        )
        tasks = lists[list_id]
        if verb == "add" and 1 <= len((text or "").strip(" \t\r\n")) <= 40:
            last_task_no[list_id] += 1
            tasks[last_task_no[list_id]] = (text, False)
        elif verb == "complete" and task_no in tasks:
            tasks[task_no] = (tasks[task_no][0], True)
        elif verb == "delete":
            tasks.pop(task_no, None)
        elif verb == "delete_completed":
            lists[list_id] = {
                task_no: task for task_no, task in tasks.items() if not task[1]
            }
        elif verb == "delete_all":
            tasks.clear()
    expected = sorted(
        (list_id, task_no, *task)
        for list_id, tasks in lists.items()
        for task_no, task in tasks.items()
    )
    assert values(replay(Tables(spark, messy_dir).todo_requests)) == expected
