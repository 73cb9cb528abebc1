"""Test that KPI and attribution report parts apply custom business rules, so they reconcile with the full reports."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from funnelworks import Rules, read_result
from funnelworks.cli import main
from funnelworks.functions.dates import GRAINS
from funnelworks.registry import all_queries
from funnelworks.reporting_calendar import CALENDAR
from funnelworks.sql_definitions import build_definition_sql
from tests.comparison import assert_same_table, run_sql
from tests.inputs import cancellation, day, deal, party, start, touch, values

QUERIES = all_queries()
CUSTOM_RULES = Rules(
    zone="America/Los_Angeles",
    burst_minutes=5,
    internal_tags=("internal", "beta"),
    test_emails=("%testaccount%",),
    unreported_tiers=("free", "trial"),
    exit_entry_points=("cancellation", "failed_charge"),
    enrollment_types=("Enrollment", "Renewal"),
    side_families=("hardware", "fees"),
)
# The same rules expressed as string replacements in the SQL definitions.
CUSTOM_SQL_REPLACEMENTS = {
    "10 MINUTE": "5 MINUTE",
    "list_contains(tags, 'internal')": "list_has_any(tags, ['internal', 'beta'])",
    "list_contains(o.tags, 'internal')": "list_has_any(o.tags, ['internal', 'beta'])",
    r"|@staff\.example": "",
    ", 'partner'": "",
    "= 'cancellation'": "IN ('cancellation', 'failed_charge')",
    "= 'Enrollment'": "IN ('Enrollment', 'Renewal')",
    "'services', ": "",
}
TIMESTAMP_PATTERN = r"(?:(?:min|max|greatest)\([\w., ]*ts\)|\b(?:\w\.)?(?:\w+_)?ts)"
TIMESTAMP_AS_DATE_PATTERN = rf"{TIMESTAMP_PATTERN}(?=::DATE| >= DATE)|(?<=date_trunc\('month', ){TIMESTAMP_PATTERN}"
REPORT_PARTS = """
    last_touch lead_counts enrollment_last_touch attributed_enrollments lead_efficiency time_to_enroll
    exclude_accounts clean_enrollments subscription_exits match_exits gross_metrics lit_metrics churn_metrics
    churn_by_exit_date net_metrics ending_accounts account_growth loss_rates losses_by_exit_month cohort_retention
    enrollment_reconciliation channel_attribution top_conversion_paths channel_transitions average_deal_size
    observed_spine spend_response delete_by_key
""".split()


def build_custom_rules_sql(name):
    sql = re.sub(
        TIMESTAMP_AS_DATE_PATTERN,
        rf"timezone('{CUSTOM_RULES.zone}', timezone('UTC', \g<0>))",
        build_definition_sql(name),
    )
    for default_sql, custom_sql in CUSTOM_SQL_REPLACEMENTS.items():
        sql = sql.replace(default_sql, custom_sql)
    return sql


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    """Yield a future per query under ``CUSTOM_RULES``, run concurrently because planning one leaves most cores idle."""

    def run_query(name):
        return QUERIES[name](spark, sample_dir, rules=CUSTOM_RULES).toArrow()

    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        name: pool.submit(run_query, name) for name in (*REPORT_PARTS, "kpi_snapshot")
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REPORT_PARTS)
def test_report_part_matches_custom_rules_sql_and_differs_from_default(
    results, sample_dir, name
):
    actual = results[name].result()
    assert_same_table(actual, run_sql(sample_dir, build_custom_rules_sql(name)))
    with pytest.raises(AssertionError):
        assert_same_table(actual, run_sql(sample_dir, build_definition_sql(name)))


@pytest.mark.parametrize(
    ("name", "key", "metric"),
    [
        ("lead_counts", "category", "lead_count"),
        ("lead_efficiency", "category", "ffc"),
        ("gross_metrics", "tier", "gross_saas_mrr"),
        ("churn_metrics", "tier", "saas_churn_count"),
        ("net_metrics", "tier", "net_saas_mrr"),
    ],
)
def test_report_part_reconciles_with_kpi_report(results, name, key, metric):
    report_rows = [
        row
        for row in results["kpi_snapshot"].result().to_pylist()
        if row["type"] == metric
    ]
    part_rows = [
        row
        for row in results[name].result().to_pylist()
        if row["date"] == CALENDAR.report_date
    ]
    actual = {
        (row[key], row["grain"]): row[metric] and float(row[metric])
        for row in part_rows
        if row["grain"] in GRAINS
    }
    assert any(actual.values())
    assert actual == {
        (row["category"], grain): row[grain] and float(row[grain])
        for row in report_rows
        for grain in GRAINS
    }


def test_time_zone_shifts_start_and_exit_to_previous_month(
    spark, make_tables, tmp_path
):
    history = [
        start(1, 1, "2024-02-01 07:59"),
        cancellation(2, 1, "2024-04-01 06:59", "2024-02-01 07:59", churn=1),
    ]
    options = [
        "--input",
        make_tables(plan_history=history),
        "--output",
        str(tmp_path),
        "--report-date",
        "2024-03-31",
    ]
    for name in ("cohort_retention", "losses_by_exit_month"):
        main([name, *options, "--zone", CUSTOM_RULES.zone])
    cohorts = read_result(spark, str(tmp_path), "cohort_retention")
    assert values(cohorts, "cohort_month") == [day("2024-01-01")] * 3
    assert values(cohorts, "months_since", "retained") == [(0, 1), (1, 1), (2, 0)]
    losses = read_result(spark, str(tmp_path), "losses_by_exit_month")
    assert values(losses, "month", "churn_count", "mean_days") == [
        (day("2024-03-01"), 1, 60)
    ]


def test_markov_attribution_credits_custom_enrollment_types(spark, make_tables):
    data_dir = make_tables(
        touches=[touch(1, "2024-01-02 03:00", account="A")],
        crm_parties=[party("A")],
        opportunities=[deal(1, "A", "2024-01-01", record_type="Renewal")],
    )
    credits = [
        QUERIES["markov_attribution"](spark, data_dir, rules)
        for rules in (Rules(), CUSTOM_RULES)
    ]
    assert [values(credit, "credited_enrollments") for credit in credits] == [
        [0],
        [pytest.approx(1)],
    ]
