"""Tests for scalar column expressions against hand-computed results."""

import json
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import array, col, lit

from funnelworks.functions import dates, labels, numbers, payloads
from funnelworks.functions.columns import case_when
from tests.inputs import at, day


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression over column ``x``, preserving input order."""

    def evaluate_expression(expression, inputs, data_type="string"):
        df = spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


@pytest.mark.parametrize(
    ("grain", "expected"),
    [
        ("daily", "2025-01-01"),
        ("weekly", "2024-12-30"),
        ("monthly", "2025-01-01"),
        ("annually", "2025-01-01"),
    ],
)
def test_period_start_at_year_boundary(evaluate, grain, expected):
    assert evaluate(
        dates.period_start("x", grain), [at("2025-01-01 00:30")], "timestamp_ntz"
    ) == [day(expected)]


def test_time_bucket_floors_wall_clock_time_including_pre_epoch_and_dst_gap(evaluate):
    times = [
        "2024-01-01 10:09:59.999999",
        "2024-01-01 10:10",
        "2024-03-10 02:35",
        "1969-12-31 23:59:59.5",
    ]
    expected = [
        "2024-01-01 10:00",
        "2024-01-01 10:10",
        "2024-03-10 02:30",
        "1969-12-31 23:50",
    ]
    assert evaluate(
        dates.time_bucket("x", 10), [*map(at, times), None], "timestamp_ntz"
    ) == [*map(at, expected), None]


def test_time_bucket_restarts_every_hour(evaluate):
    times = [at("2024-01-01 10:59"), at("2024-01-01 11:02")]
    assert evaluate(dates.time_bucket("x", 7), times, "timestamp_ntz") == [
        at("2024-01-01 10:56"),
        at("2024-01-01 11"),
    ]


def test_local_date_and_date_parts_use_given_time_zone(evaluate):
    times = [at("2024-01-01 03:15")]
    parts = array(
        *dates.extract_date_parts(
            dates.local_time("x", "America/New_York"), "year", "month", "hour", "minute"
        )
    )
    assert evaluate(
        dates.local_date("x", "America/New_York"), times, "timestamp_ntz"
    ) == [day("2023-12-31")]
    assert evaluate(parts, times, "timestamp_ntz") == [[2023, 12, 22, 15]]


def test_shift_date_clamps_to_month_end(evaluate):
    shifted = evaluate(
        dates.shift_date("x", "month", -1),
        [day("2024-03-31"), day("2024-04-30")],
        "date",
    )
    assert shifted == [day("2024-02-29"), day("2024-03-30")]


def test_parse_date_accepts_only_valid_dates_in_expected_format(evaluate):
    valid = {
        "02 May 2008": "2008-05-02",
        "2 mAY 2008": "2008-05-02",
        "29 Feb 2024": "2024-02-29",
    }
    invalid = [
        "29 Feb 2023",
        "0 May 2008",
        "2 Mai 2008",
        "2 May 08",
        "2 May 2008\n",
        "2 March 2008",
        "1 Jan 0000",
        None,
    ]
    assert evaluate(dates.parse_date("x"), [*valid, *invalid]) == [
        *map(day, valid.values()),
        *[None] * len(invalid),
    ]


@pytest.mark.parametrize(
    "build",
    [
        lambda: dates.period_start("x", "hourly"),
        lambda: dates.time_bucket("x", 0),
        lambda: dates.shift_date("x", "week", 1),
        lambda: numbers.safe_ratio("a", "b", guard="none"),
    ],
)
def test_rejects_invalid_options(spark, build):
    with pytest.raises(ValueError):
        build()


def test_safe_ratio_guards_differ_on_negative_and_null_denominators(evaluate):
    assert evaluate(numbers.safe_ratio("10", "x"), [0, None, -2], "long") == [0, 0, 0]
    assert evaluate(
        numbers.safe_ratio("10", "x", guard="nonzero"), [0, None, -2], "long"
    ) == [0, None, -5]


def test_safe_ratio_rounds_half_away_from_zero_without_precision_loss(evaluate):
    pairs = [
        [numerator, denominator]
        for numerator in range(-13, 14)
        for denominator in range(-8, 9)
        if denominator
    ]
    pairs += [[10**17, 2 * 10**17 + 1], [2**60 + 1, 2]]
    expected = [
        int((Decimal(numerator) / denominator).quantize(1, ROUND_HALF_UP))
        for numerator, denominator in pairs
    ]
    assert (
        evaluate(
            numbers.safe_ratio("x[0]", "x[1]", guard="nonzero"), pairs, "array<long>"
        )
        == expected
    )


def test_parse_number_accepts_only_unsigned_ascii_decimals(evaluate):
    texts = ["7.9", "08", "7.", ".5", "-1", "1e1", " 7", "٧", "N/A"]
    assert evaluate(numbers.parse_number("x"), texts) == [7.9, 8.0, *[None] * 7]


def test_label_functions(evaluate):
    assert evaluate(labels.normalize_label("x", "null"), ["TÉLÉ ", None]) == [
        "télé ",
        "null",
    ]
    assert evaluate(labels.concat_labels(lit("email"), "x"), ["promo", "", None]) == [
        "email : promo",
        "email : ",
        None,
    ]
    assert evaluate(labels.request_key("x"), ["Rock & Roll: 2\n"]) == ["Rock+&+Roll:+2"]
    assert evaluate(
        labels.matches_any("x", ["%box%", "qa"]), ["SandBox", "QA", "qa2"]
    ) == [True, True, False]


def test_contains_text_is_false_when_exclusion_matches(evaluate):
    is_match = labels.contains_text("x", lit("com"), unless=lit("intercom"))
    assert evaluate(is_match, ["com", "COM", "intercom"]) == [True, False, False]


def test_case_when_uses_first_match_and_matching_labels_preserves_order(evaluate):
    rules = {"big": col("x") > 5, "positive": col("x") > 0}
    first_match = case_when([(condition, label) for label, condition in rules.items()])
    assert evaluate(first_match, [9, 1, None], "int") == ["big", "positive", None]
    assert evaluate(labels.matching_labels(rules), [9, 1, None], "int") == [
        ["big", "positive"],
        ["positive"],
        [],
    ]


def test_parse_json_objects_requires_well_formed_array(evaluate):
    # Synthetic test data: deliberately malformed JSON.
    invalid = [
        '[{"n":1}',
        '[{"n":1}] x',
        '[{"n":1}]]',
        '[{"n":1}]}',
        "[{'n':1}]",
        '[{"n":NaN}]',
        '[{"n":1},]',
    ]
    invalid += [
        '[{"n":1}],"more":2',
        '[{"n":1}]],"x":[1',
        '[{"n":1}],[]',
        '[{"n":1}],["',
        '{"n":1}',
        "null",
        "",
        None,
    ]
    mixed = (
        r' [ {"n": 1}, 5, {}, [{"n": 2}], "{\"n\": 3}", "\u007B", {"n": "4"}, null, {"n": 5, "n": 6} ]'
        + "\n"
    )
    parsed = evaluate(
        payloads.parse_json_objects("x", "n int")["n"], [mixed, "[]", *invalid]
    )
    assert parsed == [[1, None, None, 6], [], *[None] * len(invalid)]


def test_parse_json_object_requires_well_formed_object_and_preserves_numeric_literals(
    evaluate,
):
    # Synthetic test data: deliberately malformed JSON.
    invalid = [
        '{"n":01}',
        '{"n":1.}',
        '{"n":-}',
        '{"n":1 2}',
        "{1:2}",
        '{"n":1}}',
        '{"n":1},{}',
        '{"n":1}],"x":[1',
    ]
    invalid += ['[{"n":1}]', '"text"', "7", "null", "", None]
    valid = {
        '{"n":3.10}': "3.10",
        '{"a":[1,{"b":-2}], "c":"\\\\", "n" : -1E+2}': "-1E+2",
        r'{"n":"say \"1\": 2,"}': 'say "1": 2,',
        '{"n":1,"n":0.0001}': "0.0001",
        '{"long":"' + "1\\n" * 100_000 + '","n":2}': "2",
    }
    parsed = evaluate(payloads.parse_json_object("x", ["n"]), [*valid, "{}", *invalid])
    assert parsed == [
        *[(text,) for text in valid.values()],
        (None,),
        *[None] * len(invalid),
    ]


def test_json_payload_round_trips(evaluate):
    texts = ['a "quote", a \\ and\na break 🎬', None]
    encoded = evaluate(payloads.to_json_payload(text="x"), texts)
    assert [json.loads(payload) for payload in encoded] == [
        {"text": text} for text in texts
    ]
