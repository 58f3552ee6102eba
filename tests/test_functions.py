"""Edge case tests for column expressions. The malformed inputs are synthetic."""

import csv
import io
import json
import random
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lodgehouse.functions import columns, money, text
from tests.support import at


@pytest.fixture
def apply(spark):
    """Return a function that evaluates an expression over the given values of column ``x``."""

    def evaluate(expression, values):
        df = spark.createDataFrame(pa.table({"x": list(values)}))
        return df.select(expression).toArrow()[0].to_pylist()

    return evaluate


def test_price_tag_boundaries(apply):
    cases = {
        99.9: "low",
        100.0: "medium",
        199.99: "medium",
        200.0: "high",
        None: "high",
    }
    assert apply(columns.price_tag("x"), cases) == list(cases.values())


def test_response_rate_tag_boundaries(apply):
    cases = {95.5: "very_good", 95.0: "good", 80.0: "fair", 60.0: "poor", None: "poor"}
    assert apply(columns.response_rate_tag("x"), cases) == list(cases.values())


def test_rounded_product_rounds_half_away_from_zero(apply):
    product = columns.rounded_product("x", F.lit(1))
    assert apply(product, [1.005, -1.005, 2.344, None]) == [1.01, -1.01, 2.34, None]
    assert apply(columns.rounded_product("x", "x"), [5]) == [25.0]


def test_underscore_name_replaces_only_ascii_spaces(apply):
    assert apply(columns.underscore_name("x"), [" a  b\tc\u00a0d"]) == [
        "_a__b\tc\u00a0d"
    ]


def test_trim_upper_handles_unicode_and_is_idempotent(apply):
    cases = {" weiß  bach ": "WEISS  BACH", "\tizmir": "\tIZMIR", "é": "É", None: None}
    assert apply(columns.trim_upper("x"), cases) == list(cases.values())
    assert apply(columns.trim_upper("x"), cases.values()) == list(cases.values())


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        ("int", {"007": 7, " -3 ": -3, "3.0": None, "16+": None, "2147483648": None}),
        ("bigint", {"90071992547409931": 90071992547409931, "9" * 20: None}),
        (
            "double",
            {"1.5e2": 150.0, " .5 ": 0.5, "$90": None, "89,90": None, "85%": None},
        ),
        ("boolean", {"TRUE": True, " y ": True, "1": True, "No": False, "maybe": None}),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29), "2025-02-30": None, "14/03/2025": None},
        ),
    ],
)
def test_safe_cast(apply, data_type, cases):
    assert apply(columns.safe_cast("x", data_type), cases) == list(cases.values())
    expected_failures = [value is None for value in cases.values()]
    assert apply(columns.is_unparseable("x", data_type), [*cases, None]) == [
        *expected_failures,
        False,
    ]


def test_parse_timestamp_supports_minute_and_microsecond_precision(apply):
    inputs = ["2025-12-26 14:15", "2025-12-26T14:15:54.011160"]
    assert apply(columns.parse_timestamp("x"), [*inputs, "soon"]) == [
        *map(at, inputs),
        None,
    ]


def test_non_finite_values_are_invalid_prices(apply):
    values = [1.25, 0.0, None, float("nan"), float("inf"), float("-inf")]
    assert apply(columns.is_usable_price("x"), values) == [True] + [False] * 5
    assert apply(money.exceeds_decimal_range("x"), values) == [
        False,
        False,
        None,
        True,
        True,
        True,
    ]


def test_is_cancelled(apply):
    assert apply(money.is_cancelled("x"), [" CANCELLED ", "canceled", None]) == [
        True,
        False,
        False,
    ]


def test_split_csv_line_round_trips_csv_writer_output(apply):
    rng = random.Random(3)
    records = [
        [
            "".join(rng.choices('a,"\\ é\t', k=rng.randrange(5)))
            for _ in range(num_fields)
        ]
        for num_fields in rng.choices(range(1, 7), k=500)
    ]
    records.append(['long, "quoted" text ' * 20_000, ""])
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    assert apply(text.split_csv_line("x"), buffer.getvalue().splitlines()) == records


def test_split_csv_line_preserves_unmatched_quotes(apply):
    assert apply(text.split_csv_line("x"), ['5" nail,"open,b']) == [
        ['5" nail', '"open', "b"]
    ]


def test_parse_json_object_accepts_only_single_valid_object(apply):
    invalid_inputs = [
        '[{"a":1}]',
        '{"a":1} x',
        '{"a":1},{"b":2}',
        "{'a':1}",
        '{"a":',
        "null",
        "",
        None,
    ]
    parsed = apply(text.parse_json_object("x"), ['{"a":1,"b":null}', *invalid_inputs])
    assert parsed == [[("a", "1"), ("b", None)]] + [None] * len(invalid_inputs)


def test_to_json_object_preserves_duplicate_keys_and_braces(apply):
    pairs = [("{a", '}"x"}'), ("{a", "\\"), ("", "{")]
    entries = [{"name": name, "value": value} for name, value in pairs]
    serialized, empty_result = apply(text.to_json_object("x"), [entries, []])
    assert json.loads(serialized, object_pairs_hook=list) == pairs
    assert empty_result is None
