"""Test business rules and the reporting time zone against hand-computed values and modified SQL definitions."""

import json
import re

import pytest

from funnelworks import Calendar, Rules, read_result
from funnelworks.cli import main
from funnelworks.functions.dates import GRAINS
from funnelworks.plans.attribution import queries as attribution
from funnelworks.plans.kpi import queries as kpi
from funnelworks.plans.upsell import queries as upsell
from funnelworks.sql_definitions import build_definition_sql
from tests.comparison import assert_same_table, run_sql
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

PACIFIC = "America/Los_Angeles"


def restated(name, replacements):
    """Return a SQL definition with literals replaced and timestamps converted to Pacific time before date casts."""
    local_ts = rf"timezone('{PACIFIC}', timezone('UTC', \1))"
    sql = re.sub(
        r"\b((?:\w\.)?(?:\w+_)?ts)::DATE",
        f"{local_ts}::DATE",
        build_definition_sql(name),
    )
    for old, new in replacements.items():
        assert old in sql
        sql = sql.replace(old, new)
    return sql


@pytest.mark.parametrize("folder", ["messy_dir", "sample_dir"])
def test_kpi_rule_impact_matches_sql_definition(request, spark, folder):
    proposed_sql = restated(
        "kpi_snapshot",
        {
            "list_contains(tags, 'internal')": "list_has_any(tags, ['internal', 'beta'])",
            r"|@staff\.example": "",
            ", 'partner'": "",
            "= 'cancellation'": "IN ('cancellation', 'failed_charge')",
        },
    )
    by_grain = f"SELECT type, category, unnest({list(GRAINS)}) AS grain, unnest([{', '.join(GRAINS)}]) AS value FROM"
    expected_sql = f"""
        SELECT type, category, grain, s.value AS standard_value, p.value AS proposed_value,
               p.value - s.value AS difference
        FROM ({by_grain} ({build_definition_sql("kpi_snapshot")})) s
        FULL JOIN ({by_grain} ({proposed_sql})) p USING (type, category, grain)
    """
    data_dir = request.getfixturevalue(folder)
    assert_same_table(
        kpi.kpi_rule_impact(spark, data_dir).toArrow(), run_sql(data_dir, expected_sql)
    )


@pytest.mark.parametrize("folder", ["messy_dir", "sample_dir"])
def test_attribution_rule_impact_matches_sql_definition(request, spark, folder):
    proposed_sql = restated(
        "marketing_performance",
        {
            "10 MINUTE": "5 MINUTE",
            "= 'Sales Demo'": "IN ('Sales Demo', 'Training Demo')",
            "= 'Enrollment'": "IN ('Enrollment', 'Renewal')",
            "'services', ": "",
        },
    )
    expected_sql = f"""
        SELECT rule_set, date, channel, count(*) AS touch_rows, coalesce(sum(path_weight), 0) AS path_leads,
               sum(window_weight) AS weighted_leads, sum(window_weight * demo_attended) AS weighted_demos,
               sum(window_weight * enrolled) AS weighted_enrollments
        FROM (SELECT 'standard' AS rule_set, * FROM ({build_definition_sql("marketing_performance")})
              UNION ALL SELECT 'proposed', * FROM ({proposed_sql}))
        GROUP BY ALL
    """
    data_dir = request.getfixturevalue(folder)
    assert_same_table(
        attribution.attribution_rule_impact(spark, data_dir).toArrow(),
        run_sql(data_dir, expected_sql),
    )


def test_each_kpi_rule_changes_the_expected_metric(spark, make_tables):
    # Pacific daylight saving time starts on the report date, so that day runs from 08:00 to 07:00 UTC.
    history = [
        start(1, 1, "2024-03-10 07:59"),
        start(2, 2, "2024-03-11 06:59", tier="growth"),
        start(3, 3, "2024-03-11 07:00", tier="growth"),
        start(4, 4, "2024-03-10 12:00", tier="premium"),
        start(5, 5, "2024-03-10 12:00", tier="partner"),
        start(6, 6, "2024-03-10 12:00", tier="enterprise"),
        cancellation(
            7,
            6,
            "2024-03-10 13:00",
            "2024-03-10 12:00",
            entry_point="Failed_Charge",
            lit=1,
        ),
        cancellation(
            8,
            6,
            "2024-03-10 14:00",
            "2024-03-10 12:00",
            entry_point="failed-charge",
            lit=1,
        ),
    ]
    folder = make_tables(
        plan_history=history, orgs=[{"org_id": 4, "tags": [None, "beta"]}]
    )
    impact = kpi.kpi_rule_impact(
        spark, folder, Calendar(day("2024-03-01"), day("2024-03-10"))
    ).where("grain = 'daily'")
    metrics = {
        (metric_type, tier): metric_values
        for metric_type, tier, _, *metric_values in impact.collect()
    }
    assert metrics["gross_saas_enrolled", "starter"] == [1, 0, -1]
    assert metrics["gross_saas_enrolled", "growth"] == [0, 1, 1]
    assert metrics["gross_saas_enrolled", "premium"] == [1, 0, -1]
    assert metrics["gross_saas_enrolled", "partner"] == [None, 1, None]
    assert metrics["saas_lit_count", "enterprise"] == [0, 1, 1]


def test_cli_attribution_rules_apply_to_report_and_entity_paths(
    spark, make_tables, tmp_path
):
    folder = make_tables(
        touches=[
            touch(1, "2024-01-02 03:01", account="A"),
            touch(2, "2024-01-02 03:07", account="A"),
        ],
        crm_parties=[party("A")],
        crm_activities=[demo(1, "A", "2024-01-02 01:00", record_type="Webinar")],
        opportunities=[deal(1, "A", "2024-01-01", "Services")],
    )
    columns = ("date", "touch_count", "booked_date", "enrolled")
    assert values(attribution.marketing_performance(spark, folder), *columns) == [
        (day("2024-01-02"), 1, None, 0)
    ]

    options = [
        "--zone",
        PACIFIC,
        "--burst-minutes",
        "5",
        "--demo-types",
        "Webinar",
        "--side-families",
        "--as-lists",
    ]
    main(
        [
            "marketing_performance",
            "--input",
            folder,
            "--output",
            str(tmp_path),
            *options,
        ]
    )
    report, paths = (
        read_result(spark, str(tmp_path), name)
        for name in ("marketing_performance", "entity_paths")
    )
    assert (
        values(report, *columns) == [(day("2024-01-01"), 2, day("2024-01-01"), 1)] * 2
    )
    assert values(paths, "entity_id", "dated_path") == [
        ("A", ["email : 2024-01-01"] * 2)
    ]


def test_upsell_record_types_determine_attach_type(spark, make_tables):
    expansion = deal(1, "A", "2024-01-01", org_id=1, record_type="Expansion")
    folder = make_tables(
        plan_history=[make_plan_row(1, "2024-01-01", planchange=1)],
        opportunities=[expansion],
    )
    assert values(upsell.upsell_report(spark, folder), "attach_type") == [
        "self_attached"
    ]
    custom_rules = Rules(upsell_types=("Upsell", "Expansion"))
    assert values(
        upsell.upsell_report(spark, folder, rules=custom_rules), "attach_type"
    ) == ["sales_attached"]


def test_custom_feature_catalog_determines_flags_and_tracked_changes(
    spark, make_tables, tmp_path
):
    def make_row(history_id, *names):
        features = json.dumps([{"name": name, "price": 5} for name in names])
        return make_plan_row(
            history_id,
            f"2024-01-0{history_id}",
            features=features,
            featurecount=len(names),
        )

    history = [
        make_row(1),
        make_row(2, "drones"),
        make_row(3, "drones", "marketing"),
        make_row(4, "drones", "marketing"),
    ]
    visit = demo(
        7,
        "A",
        "2024-01-01",
        org_id=1,
        kind="project",
        record_type="Visit",
        status="Completed",
    )
    folder = make_tables(plan_history=history, crm_activities=[visit])
    options = ["--features", "marketing", "drones", "--untracked-features", "marketing"]
    main(["upsell_report", "--input", folder, "--output", str(tmp_path), *options])
    report = read_result(spark, str(tmp_path), "upsell_report")
    assert [name for name in report.columns if name.endswith("_flag")] == [
        "marketing_flag",
        "drones_flag",
    ]
    assert values(
        report.where("feature_change = 'upsell'"), "history_id", "changed"
    ) == [(2, "drones")]

    rules = Rules(
        features=("marketing", "drones"),
        untracked_features=("marketing",),
        project_types=("Visit",),
    )
    assert values(upsell.sales_evidence(spark, folder, rules), "project_id") == [7]
    assert values(
        upsell.upsell_rule_impact(spark, folder, rules).drop(
            "org_id", "ts", "opportunity_id"
        )
    ) == [
        (2, "", "drones", "same", "upsell", "self_attached", "sales_attached", 7),
        (3, "marketing", "", "upsell", "same", "self_attached", "sales_attached", 7),
        (4, "", "", "same", "same", "self_attached", "sales_attached", 7),
    ]


def test_upsell_rule_impact_is_empty_for_standard_rules(spark, messy_dir):
    assert upsell.upsell_rule_impact(spark, messy_dir, Rules()).isEmpty()


@pytest.mark.parametrize(
    "rules", [Rules(), attribution.PROPOSED_RULES], ids=["standard", "proposed"]
)
def test_retained_lineage_records_match_detail_queries(spark, messy_dir, rules):
    retained_df = attribution.attribution_lineage(spark, messy_dir, rules).where(
        "verdict = 'kept'"
    )
    details = {
        "deal": values(
            attribution.latest_enrollment(spark, messy_dir, rules), "opportunity_id"
        ),
        "demo": values(attribution.latest_demo(spark, messy_dir, rules), "activity_id"),
        "touch": values(attribution.dedup_bursts(spark, messy_dir, rules), "touch_id"),
    }
    assert values(retained_df, "source", "record_id") == [
        (source, id_) for source, ids in details.items() for id_ in ids
    ]


def test_lineage_reports_first_exclusion_reason_and_superseding_record(
    spark, make_tables
):
    touches = [
        touch(1, "2024-01-01 10:00", "L", channel=None),
        touch(2, "2024-01-01 10:01", "L", "A", channel=None),
        touch(3, "2024-01-01 10:02", None, "A", channel=None),
        touch(4, None, is_deleted=None),
        touch(5, None),
        touch(6, None, "L"),
    ]
    deals = [
        deal(7, "A", "2024-01-01", "Fees", is_closed=None),
        deal(8, "A", "2024-01-01", "Fees"),
        deal(9, "A", "2024-01-01", record_type=None, close_date=None),
    ]
    lineage = attribution.attribution_lineage(
        spark, make_tables(touches=touches * 2, opportunities=deals)
    )
    assert values(lineage, "record_id", "verdict", "superseded_by") == [
        (1, "superseded", 2),
        (2, "superseded", 3),
        (3, "kept", None),
        (4, "deleted", None),
        (5, "no_entity", None),
        (6, "undated", None),
        (7, "open", None),
        (8, "no_product", None),
        (9, "other_type", None),
    ]


@pytest.mark.parametrize(
    "setting",
    [{"zone": "Mars/Olympus"}, {"zone": "America"}, {"zone": ""}, {"burst_minutes": 0}],
)
def test_invalid_rules_raise_value_error(setting):
    with pytest.raises(ValueError):
        Rules(**setting)
