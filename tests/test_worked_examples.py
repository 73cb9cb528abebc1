"""Test reports on small datasets against manually calculated expected values."""

from collections import Counter
from decimal import Decimal

from funnelworks import Calendar
from funnelworks.plans.attribution import queries as attribution
from funnelworks.plans.catalog.queries import pending_lookups
from funnelworks.plans.leads.queries import resolve_entity, time_to_enroll
from funnelworks.plans.payments.queries import rolling_active_payers
from funnelworks.plans.subscriptions import queries as subscriptions
from funnelworks.plans.text.queries import char_signature
from funnelworks.plans.upsell.queries import net_headcount
from tests.inputs import (
    cancellation,
    day,
    deal,
    demo,
    party,
    make_plan_row,
    start,
    touch,
    values,
)

QUARTER = Calendar(day("2024-01-01"), day("2024-03-31"))
JANUARY = day("2024-01-01")
FEBRUARY = day("2024-02-01")
MARCH = day("2024-03-01")
# Two subscriptions start in January and one in February; the first customer churns in February.
SUBSCRIBERS = [
    start(1, 1, "2024-01-10", 40),
    start(2, 2, "2024-01-20", 60),
    cancellation(3, 1, "2024-02-05", "2024-01-10", churn=1),
    start(4, 3, "2024-02-15", 80),
]


def collect_for_days(df, days, *columns):
    return [
        row[1:]
        for row in values(
            df.where(df.date.isin(list(map(day, days)))), "date", *columns
        )
    ]


def test_mrr_movements(spark, make_tables):
    fees = [
        (1, "2023-12-15", 100),
        (1, "2024-01-10", 500),
        (1, "2024-01-31 23:59", 120),
        (1, "2024-02-10", 0),
        (1, "2024-03-10", 30),
        (2, "2024-02-01", 50),
        (2, "2024-03-01", 45),
    ]
    history = [
        make_plan_row(i, ts, org, saas=Decimal(fee))
        for i, (org, ts, fee) in enumerate(fees)
    ]
    assert values(
        subscriptions.mrr_movements(spark, make_tables(plan_history=history), QUARTER)
    ) == [
        (JANUARY, 100, 0, 0, 20, 0, 0, 120),
        (FEBRUARY, 120, 50, 0, 0, 0, 120, 50),
        (MARCH, 50, 0, 30, 0, 5, 0, 75),
    ]


def test_cohort_retention(spark, make_tables):
    repeat_cancellation = cancellation(5, 1, "2024-03-05", "2024-01-10")
    assert values(
        subscriptions.cohort_retention(
            spark,
            make_tables(plan_history=[*SUBSCRIBERS, repeat_cancellation]),
            QUARTER,
        )
    ) == [
        (JANUARY, "starter", 0, 2, 2, 1.0),
        (JANUARY, "starter", 1, 2, 1, 0.5),
        (JANUARY, "starter", 2, 2, 1, 0.5),
        (FEBRUARY, "starter", 0, 1, 1, 1.0),
        (FEBRUARY, "starter", 1, 1, 1, 1.0),
    ]


def test_churn_by_exit_date_attributes_churn_to_cancellation_month(spark, make_tables):
    data_dir = make_tables(plan_history=SUBSCRIBERS)
    columns = ("saas_churn_count", "saas_churn_asp", "saas_churn_mrr")
    monthly_df = subscriptions.churn_by_exit_date(spark, data_dir, QUARTER).where(
        "grain = 'monthly'"
    )
    assert collect_for_days(monthly_df, ["2024-01-10", "2024-02-01"], *columns) == [
        (0, 0, 0),
        (1, 40, 40),
    ]


def test_account_growth_attributes_churn_to_subscription_start_date(spark, make_tables):
    growth_df = subscriptions.account_growth(
        spark, make_tables(plan_history=SUBSCRIBERS), QUARTER
    )
    days = ["2024-01-15", "2024-01-31", "2024-02-14", "2024-02-15", "2024-03-31"]
    actual = collect_for_days(growth_df, days, "accounts", "opening_accounts", "growth")
    assert actual == [(0, None, 0), (1, None, 1), (1, 1, 0), (2, 1, 1), (2, 2, 0)]


def test_enrollment_reconciliation(spark, make_tables):
    close_dates = {
        "A1": "2024-01-10",
        "A2": "2024-01-17",
        "B2": "2024-01-02",
        "A4": "2024-03-31",
        "A5": "2024-04-01",
    }
    data_dir = make_tables(
        plan_history=SUBSCRIBERS,
        crm_parties=[party(account, int(account[1])) for account in close_dates],
        opportunities=[
            deal(i, account, date)
            for i, (account, date) in enumerate(close_dates.items())
        ],
    )
    assert values(
        subscriptions.enrollment_reconciliation(spark, data_dir, QUARTER),
        "org_id",
        "gap_days",
        "finding",
    ) == [
        (1, 0, "same_day"),
        (2, -3, "different_day"),
        (3, None, "billing_only"),
        (4, None, "crm_only"),
    ]


def test_rolling_active_payers(spark, make_tables):
    transactions = [
        (1, "2023-12-31", 5),
        (2, "2024-01-02", 5),
        (3, "2024-01-02", 1),
        (1, "2024-02-01", 5),
    ] * 2
    payments = [
        {"org_id": org, "payment_date": day(date), "ach_amount": Decimal(amount)}
        for org, date, amount in transactions
    ]
    ach_df = rolling_active_payers(
        spark, make_tables(payments=payments), QUARTER
    ).where("method = 'ACH'")
    days = ["2024-01-01", "2024-01-02", "2024-01-29", "2024-01-30", "2024-02-01"]
    actual = collect_for_days(ach_df, days, "active_orgs", "new_orgs", "lapsed_orgs")
    assert actual == [(1, 0, 0), (2, 1, 0), (2, 0, 0), (1, 0, 1), (1, 0, 1)]


def test_time_to_enroll(spark, make_tables):
    enrollment_dates = {
        1: "2024-01-10",
        2: "2024-01-12",
        3: "2024-01-14",
        4: "2024-01-20",
        5: "2024-01-09",
    }
    touches = [
        touch(org, "2024-01-10 23:00", lead=f"L{org}") for org in enrollment_dates
    ]
    data_dir = make_tables(
        touches=[*touches, touch(9, "2024-01-11", lead="L4", channel="Search")],
        crm_parties=[party(f"L{org}", org) for org in enrollment_dates],
        orgs=[
            {"org_id": org, "enrollment_date": day(date)}
            for org, date in enrollment_dates.items()
        ],
    )
    assert values(time_to_enroll(spark, data_dir)) == [("email", 4, 4.0, 2, 10)]


def write_journey_tables(make_tables):
    """Write test journeys: account A enrolls after email and search; B has an email and a demo; lead L has an email."""
    return make_tables(
        touches=[
            touch(1, "2024-01-01 09:00", account="A"),
            touch(2, "2024-01-02 09:00", account="A", channel="Search"),
            touch(3, "2024-01-02 09:30", account="B", channel="EMAIL"),
            touch(4, "2024-02-01 07:00", account="A"),
            touch(5, "2024-02-01 07:00", lead="L"),
            touch(5, "2024-02-01 07:00", lead="L"),
        ],
        crm_parties=[party("A", 1, vertical="HVAC"), party("B"), party("L", 1)],
        crm_activities=[demo(1, "B", "2024-01-03")],
        opportunities=[deal(1, "A", "2024-01-05", loss_type="LOSS_1")],
        plan_history=[
            start(1, 1, "2024-01-02 01:00"),
            start(2, 1, "2024-02-01", tier="growth"),
            start(3, 2, "2024-03-01"),
        ],
    )


def test_funnel_conversion(spark, make_tables):
    assert values(
        attribution.funnel_conversion(spark, write_journey_tables(make_tables))
    ) == [
        ("hvac", "2-3", 1, 0, 0, 1, 1, 1.0),
        ("hvac", None, 1, 0, 0, 1, 1, 1.0),
        ("unknown", "1", 1, 1, 0, 0, 0, 0.0),
        ("unknown", None, 1, 1, 0, 0, 0, 0.0),
        (None, None, 2, 1, 0, 1, 1, 0.5),
    ]


def test_channel_transitions(spark, make_tables):
    assert values(
        attribution.channel_transitions(spark, write_journey_tables(make_tables))
    ) == [
        ("START", "email", 2),
        ("email", "LOST", 1),
        ("email", "search", 1),
        ("search", "WON", 1),
    ]


def test_channel_reach(spark, make_tables):
    assert values(
        attribution.channel_reach(spark, write_journey_tables(make_tables)),
        "channel",
        "date",
        "entities",
    ) == [
        ("email", day("2024-01-01"), 1),
        ("email", day("2024-01-02"), 2),
        ("email", day("2024-02-01"), 3),
        ("search", day("2024-01-02"), 1),
    ]


def test_touch_hours_uses_local_timezone(spark, make_tables):
    assert values(
        attribution.touch_hours(
            spark, write_journey_tables(make_tables), "America/Los_Angeles"
        )
    ) == [
        ("email", 2024, 1, 1, 2, 2),
        ("email", 2024, 1, 23, 2, 1),
        ("search", 2024, 1, 1, 1, 1),
    ]


def test_touch_tiers(spark, make_tables):
    actual = values(
        attribution.touch_tiers(spark, write_journey_tables(make_tables)),
        "touch_id",
        "tier",
    )
    assert actual == [(1, None), (2, "starter"), (4, "growth"), (5, "growth")]


def test_returning_customer_starts_new_enrollment_journey(spark, make_tables):
    journeys_df = attribution.enrollment_journeys(
        spark, write_journey_tables(make_tables)
    )
    assert values(
        journeys_df, "history_id", "dated_path", "touch_count", "path_weight"
    ) == [
        (1, ["email : 2024-01-01", "search : 2024-01-02"], 2, 0.5),
        (2, ["email : 2024-02-01", "email : 2024-02-01"], 2, 0.5),
        (3, [], 0, None),
    ]


def test_spend_pacing_clamps_comparison_date_to_prior_month_end(spark, make_tables):
    spend_by_date = {
        "2024-02-01": 10,
        "2024-02-29": 30,
        "2024-03-01": 5,
        "2024-03-30": 55,
    }
    spend_rows = [
        {"spend_date": day(date), "channel": "Email", "spend": Decimal(cost)}
        for date, cost in spend_by_date.items()
    ]
    pacing_df = attribution.spend_pacing(
        spark, make_tables(ad_spend=spend_rows), QUARTER
    )
    days = ["2024-01-31", "2024-02-01", "2024-03-28", "2024-03-29", "2024-03-31"]
    actual = collect_for_days(
        pacing_df, days, "month_to_date", "prior_month_to_date", "pace"
    )
    assert actual == [
        (0, None, None),
        (10, 0, None),
        (5, 10, 0.5),
        (5, 40, 0.125),
        (60, 40, 1.5),
    ]


def test_average_deal_size_is_weighted_by_deal_count(spark, make_tables):
    amounts = [
        ("2024-01-08", "10.4"),
        ("2024-01-08", "20"),
        ("2024-01-09", "91"),
        ("2024-02-01", "1"),
    ]
    deals = [
        deal(i, f"A{i}", date, amount=Decimal(amount), pod="West")
        for i, (date, amount) in enumerate(amounts)
    ]
    deal_sizes_df = attribution.average_deal_size(
        spark, make_tables(opportunities=deals)
    )
    actual = {
        (str(date), grain): size
        for date, grain, size in values(deal_sizes_df, "date", "grain", "deal_size")
    }
    assert [
        actual["2024-01-08", grain]
        for grain in ("daily", "weekly", "quarterly", "total")
    ] == [15, 40, 31, 15]
    assert [actual["2024-02-01", grain] for grain in ("monthly", "total")] == [1, 31]


def test_pending_lookups(spark, make_tables):
    # Synthetic lookup responses; the "{" body is intentionally truncated JSON.
    valid_body = (
        '{"Response":"True","Title":"A","Released":"2 May 2008","imdbRating":"7"}'
    )
    responses = [
        ("done", valid_body),
        ("done", "{"),
        ("tried+twice", "{"),
        ("tried+twice", '{"Response":"False"}'),
    ]
    feed = [
        {"seq": i, "kind": "response", "request_key": key, "body": body}
        for i, (key, body) in enumerate(responses)
    ]
    titles = {
        "seq": 9,
        "kind": "keys",
        "body": "done\r\ntried twice\n\nnever asked\nnever asked",
    }
    assert values(
        pending_lookups(spark, make_tables(catalog_feed=[*feed, feed[2], titles]))
    ) == [
        ("never+asked", "never asked", 0, None),
        ("tried+twice", "tried twice", 2, "not_found"),
    ]


def test_resolve_entity_falls_back_to_lead_for_labels_but_not_org_id(
    spark, make_tables
):
    parties = [
        party("L", 1, vertical="HVAC", pod="West"),
        party("A", None, pod="EAST"),
        party("B", 2, vertical="Pool"),
    ]
    lead_account_pairs = [
        ("L", None),
        ("L", "A"),
        ("L", "B"),
        ("L", "unknown"),
        (None, "B"),
        (None, None),
    ]
    touches = [
        touch(i, "2024-01-01", *pair) for i, pair in enumerate(lead_account_pairs)
    ]
    touches += [touches[0], touch(9, "2024-01-01", "L", is_deleted=True)]
    assert values(
        resolve_entity(spark, make_tables(touches=touches, crm_parties=parties))
    ) == [
        (0, "L", 1, "hvac", "west"),
        (1, "A", None, "hvac", "east"),
        (2, "B", 2, "pool", "west"),
        (3, "unknown", None, "hvac", "west"),
        (4, "B", 2, "pool", None),
    ]


def make_spend_row(date, channel, amount, clicks=None):
    spend = None if amount is None else Decimal(amount)
    return {
        "spend_date": date and day(date),
        "channel": channel,
        "spend": spend,
        "click_count": clicks,
    }


def test_collapse_fanout_counts_daily_spend_once_across_touches(spark, make_tables):
    touches = [
        touch(i, f"2024-02-01 1{i}:00", lead)
        for i, lead in enumerate(["L1", "L1", "L2"])
    ]
    spend_rows = [
        make_spend_row("2024-02-01", "email", 30, 4),
        make_spend_row("2024-02-01", "EMAIL", 60, 1),
    ]
    data_dir = make_tables(
        touches=touches,
        ad_spend=[*spend_rows, make_spend_row("2024-01-01", "Email", 7)],
    )
    columns = (
        "date",
        "touch_rows",
        "entities",
        "weighted_leads",
        "spend",
        "prior_spend",
        "click_count",
    )
    assert values(attribution.collapse_fanout(spark, data_dir), *columns) == [
        (FEBRUARY, 3, 2, 2.0, 90, 7, 5)
    ]


def test_daily_spend_sums_duplicates_ignores_channel_case_and_preserves_null_amounts(
    spark, make_tables
):
    spend_rows = [
        *[make_spend_row("2024-02-29", "Search", "10.05", 2)] * 2,
        make_spend_row("2024-02-29", "SEARCH", "-0.10"),
        make_spend_row("2024-02-29", "search", None, 1),
        make_spend_row("2024-02-29", "search ", 1),
        make_spend_row("2024-03-31", "search", None),
        make_spend_row(None, "search", 99),
        make_spend_row("2024-02-29", None, 99),
    ]
    assert values(
        attribution.daily_spend(spark, make_tables(ad_spend=spend_rows)).drop(
            "impression_count"
        )
    ) == [
        (day("2024-02-29"), "search", 20, 5, None),
        (day("2024-02-29"), "search ", 1, None, None),
        (day("2024-03-31"), "search", None, None, 20),
    ]


def test_average_eltv_uses_eltv_1_for_prospects_and_eltv_2_for_enrolled_orgs(
    spark, make_tables
):
    signups = [
        ("Email", None, 10, 999),
        ("email", None, 25, None),
        ("email", None, None, 999),
        ("EMAIL", MARCH, 999, 300),
        ("email", MARCH, 999, None),
        ("radio", MARCH, 999, 40),
        (None, None, 999, 999),
    ]
    orgs = [
        {
            "org_id": i,
            "signup_date": JANUARY,
            "signup_channel": channel,
            "enrollment_date": enrollment_date,
        }
        | {"eltv_1": eltv_1 and Decimal(eltv_1), "eltv_2": eltv_2 and Decimal(eltv_2)}
        for i, (channel, enrollment_date, eltv_1, eltv_2) in enumerate(signups)
    ]
    averages_df = attribution.average_eltv(spark, make_tables(orgs=orgs))
    assert values(averages_df, "channel", "prospect_eltv", "account_eltv") == [
        ("email", 17.5, 300),
        ("radio", None, 40),
    ]


def test_net_headcount_counts_distinct_non_null_employee_ids(spark, make_tables):
    staff_changes = {
        1: [
            (1, "new"),
            (1, "new"),
            (2, "new"),
            (None, "new"),
            (1, "old"),
            (3, "moved"),
        ],
        2: [(7, "old"), (8, "old"), (8, "old")],
        3: [(None, "old"), (4, None)],
        4: [],
    }
    orgs = [
        {
            "org_id": org,
            "staff_changes": [
                {"employee_id": employee_id, "kind": kind}
                for employee_id, kind in changes
            ],
        }
        for org, changes in staff_changes.items()
    ]
    headcounts_df = net_headcount(spark, make_tables(orgs=[*orgs, {"org_id": 5}]))
    assert values(headcounts_df) == [(1, 2, 1, 1), (2, 0, 2, -2), (3, 0, 0, 0)]


def test_observed_spine_zero_fills_missing_combinations_for_observed_dates_only(
    spark, make_tables
):
    touches = [
        touch(1, "2024-01-01", "L"),
        touch(2, "2024-01-01", "L"),
        touch(3, "2024-03-01", "L", channel="Radio"),
    ]
    data_dir = make_tables(
        touches=touches, ad_spend=[make_spend_row("2024-03-01", "Email", 5)]
    )
    assert values(attribution.observed_spine(spark, data_dir)) == [
        (JANUARY, "email", 2, 0),
        (JANUARY, "radio", 0, 0),
        (MARCH, "email", 0, 5),
        (MARCH, "radio", 1, 0),
    ]


def test_char_signature_matches_python_counter(spark, make_tables):
    texts = [None, "", "banana", "1121 2", "🎬a🎬～", "e\u0301é e\u0301", "A\na\r\0"]
    signatures_df = char_signature(
        spark,
        make_tables(
            documents=[{"doc_id": i, "text": text} for i, text in enumerate(texts)]
        ),
    )
    expected = [
        text
        and "".join(f"{char}{count}" for char, count in sorted(Counter(text).items()))
        for text in texts
    ]
    assert values(signatures_df, "doc_id", "signature") == list(enumerate(expected))
    assert expected[2:4] == ["a3b1n2", " 11322"]
