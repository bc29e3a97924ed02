"""Tests for column expressions, using fixed cases and property-based comparisons with plain Python."""

import re
from datetime import date, datetime, timedelta
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from formsieve.functions import dates, parsing
from formsieve.functions.columns import SchemaError, col, column_range, columns_except
from formsieve.functions.comparing import name_array
from formsieve.functions.hashing import fingerprint, hash_bucket
from formsieve.functions.labels import label_first_present, recode
from tests.compare import collect_dicts, collect_tuples, values

hypothesis_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def apply(spark, column_fn, inputs):
    df = spark.createDataFrame(pa.table({"the.value": pa.array(list(inputs))}))
    return [
        row["result"]
        for row in collect_dicts(df.select(column_fn("the.value").alias("result")))
    ]


def assert_cases(spark, column_fn, cases):
    assert dict(zip(cases, apply(spark, column_fn, cases))) == cases


def test_cell_text_trims_only_spaces_and_tabs(spark):
    assert_cases(
        spark,
        parsing.cell_text,
        {" \ta b\t": "a b", " \t": None, "": None, None: None, "\n": "\n", "NA": "NA"},
    )


def test_to_integer_truncates_toward_zero_without_precision_loss(spark):
    valid = {
        "12": 12,
        " +12 ": 12,
        "12.7": 12,
        "-12.7": -12,
        "-.5": 0,
        "1e+05": 100000,
        "1.25E1": 12,
        "1e-400": 0,
    }
    edge_cases = {
        "9007199254740993.0": 2**53 + 1,
        "0." + "9" * 40: 0,
        "0e99999999999": 0,
        f"-{2**63}.9": -(2**63),
    }
    invalid = dict.fromkeys(
        [
            "12, 15",
            "",
            None,
            "5.",
            "1e",
            "0x1F",
            "\uff13",
            "1\n",
            str(2**63),
            "1e19",
            "1e400",
        ]
    )
    assert_cases(spark, parsing.to_integer, valid | edge_cases | invalid)


def test_to_integer_supports_numeric_input_and_narrow_target_types(spark):
    assert apply(spark, parsing.to_integer, [12.7, -1e10, float("nan"), 1e30]) == [
        12,
        -(10**10),
        None,
        None,
    ]
    assert_cases(
        spark,
        lambda text: parsing.to_integer(text, "int"),
        {"2147483647.9": 2**31 - 1, "2147483648": None},
    )


@hypothesis_settings
@given(
    st.lists(
        st.from_regex(
            r"[+-]?[0-9]{0,21}(\.[0-9]{0,21})?([eE][+-]?[0-9]{1,2})?", fullmatch=True
        ),
        min_size=30,
    )
)
def test_to_integer_matches_exact_fractions(spark, texts):
    numbers = [
        int(Fraction(text)) if re.fullmatch(parsing.NUMBER_PATTERN, text) else None
        for text in texts
    ]
    expected = [
        number if number is not None and -(2**63) <= number < 2**63 else None
        for number in numbers
    ]
    assert apply(spark, parsing.to_integer, texts) == expected


def test_extracts_numbers_from_text(spark):
    assert_cases(
        spark,
        parsing.parse_number,
        {
            "#12 ": 12,
            "1,234.5 kg": 1234.5,
            "-3": -3,
            "1e+05": 1e5,
            "NA": None,
            "": None,
        },
    )
    assert_cases(
        spark,
        parsing.first_whole_number,
        {"row 12 (2nd)": 12, "1.2e+01": 12, "12 and 13": 12, "12e": 12, "x": None},
    )


def test_parse_timestamp(spark):
    format_variants = [
        "2024/03/01 09:05:07",
        " 2024-3-1 9:5:7\t",
        "2024-03/01T09:05:07",
    ]
    valid = dict.fromkeys(format_variants, datetime(2024, 3, 1, 9, 5, 7))
    edge_cases = {
        "2024/03/01": datetime(2024, 3, 1),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    invalid = [
        "2023-02-29",
        "junk",
        None,
        "01/03/2024",
        "0000-01-01",
        "2024-03-01 09:05",
        "2024-03-01 09:05:07Z",
    ]
    assert_cases(
        spark, parsing.parse_timestamp, valid | edge_cases | dict.fromkeys(invalid)
    )


@hypothesis_settings
@given(
    st.lists(
        st.tuples(
            *(st.integers(0, max_value) for max_value in (9999, 13, 32, 24, 60, 60))
        ),
        min_size=40,
    )
)
def test_parse_timestamp_matches_python_datetime_validation(spark, fields):
    def to_datetime_or_none(parts):
        try:
            return datetime(*parts)
        except ValueError:
            return None

    texts = ["{:04d}/{}-{:02d} {}:{:02d}:{}".format(*parts) for parts in fields]
    assert apply(spark, parsing.parse_timestamp, texts) == [
        to_datetime_or_none(parts) for parts in fields
    ]


def test_serial_to_timestamp(spark):
    valid = {
        25569.0: datetime(1970, 1, 1),
        45292.5: datetime(2024, 1, 1, 12),
        1.0: datetime(1899, 12, 31),
    }
    invalid = dict.fromkeys([0.99, 2958465.1, float("nan"), float("inf"), -1e300, None])
    assert_cases(
        spark,
        parsing.serial_to_timestamp,
        valid | {2958465.0: datetime(9999, 12, 31)} | invalid,
    )


def test_serial_date_round_trip_preserves_every_second_of_day(spark):
    def round_trip(text):
        serial_date = parsing.timestamp_to_serial(parsing.parse_timestamp(text))
        return dates.display_time(parsing.serial_to_timestamp(serial_date))

    times = [
        str(datetime(2024, 3, 10) + timedelta(seconds=second))
        for second in range(86_400)
    ]
    assert apply(spark, round_trip, times) == times


def test_as_timestamp_converts_string_serial_and_timestamp_columns(spark):
    df = spark.sql(
        "SELECT '2024/3/10 2:30:00' a, 45361.1041666667D b, TIMESTAMP_LTZ '2024-03-10 02:30:00Z' c"
    )
    converted = df.select(
        *(parsing.as_timestamp(field).alias(field.name) for field in df.schema)
    )
    assert collect_tuples(converted) == [(datetime(2024, 3, 10, 2, 30),) * 3]


def test_weeks_are_seven_day_intervals_from_january_first(spark):
    weeks = {date(2023, 1, 1): 1, date(2023, 1, 7): 1, date(2023, 1, 8): 2}
    assert_cases(
        spark,
        dates.week_of_year,
        weeks | {date(2023, 12, 31): 53, date(2024, 12, 30): 53},
    )
    midpoints = {
        date(2023, 1, 1): date(2023, 1, 4),
        date(2023, 12, 31): date(2024, 1, 3),
        None: None,
    }
    assert_cases(
        spark, dates.week_midpoint, midpoints | {date(2025, 2, 18): date(2025, 2, 15)}
    )
    assert_cases(
        spark,
        lambda day: dates.week_midpoint(day, (2023, 2024)),
        midpoints | {date(2025, 2, 18): None},
    )


def test_labels(spark):
    assert_cases(
        spark,
        lambda code: recode(code, {1: "one", 2: "two"}),
        {1: "one", 2: "two", 3: None, None: None},
    )
    df = spark.createDataFrame([(0, 5), (None, 5), (None, None)], "a int, b int")
    labelled = df.select(label_first_present({"a": "A", "b": "B"}).alias("label"))
    assert values(labelled, "label") == ["A", "B", None]


def test_special_characters_in_column_names_are_escaped(spark):
    names = ["a.b", "c/d e", "f`g", "it's \\ odd"]
    df = spark.createDataFrame([(1, 2, 3, 4)], names)
    assert tuple(df.select(*map(col, names), name_array(names)).first()) == (
        1,
        2,
        3,
        4,
        names,
    )


def test_column_ranges_and_ignore_lists():
    columns = ["a", "b", "c", "d"]
    assert (
        column_range(columns, "b", "d")
        == column_range(columns, "d", "b")
        == ["b", "c", "d"]
    )
    assert columns_except(columns, ["c", "c", "unknown"]) == ["a", "b", "d"]
    with pytest.raises(SchemaError, match="lacks the column.* z"):
        column_range(columns, "a", "z")


def test_hashes_distinguish_null_positions_and_distribute_evenly(spark):
    swapped = spark.createDataFrame([("x", None), (None, "x")], "a string, b string")
    assert swapped.select(fingerprint(["a", "b"])).distinct().count() == 2
    sizes = dict(
        collect_tuples(
            spark.range(4000)
            .groupBy(hash_bucket(["id"], 4).alias("bucket"))
            .agg(F.count("*"))
        )
    )
    assert sorted(sizes) == [0, 1, 2, 3] and all(
        900 < size < 1100 for size in sizes.values()
    )
