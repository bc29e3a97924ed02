"""Tests for schema evolution in tables whose files come from different form versions."""

import itertools
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import IntegerType, StructField, StructType

from formsieve import cli
from formsieve.functions.columns import SchemaError
from formsieve.plans.evolving import clean_evolving_table, get_kept_with_discrepancies
from formsieve.plans.steps.cleaning import visit_audit
from formsieve.sources.editions import SchemaVersion, merge_schema_versions
from formsieve.sources.tables import read_table
from tests import messy
from tests.compare import read_stored_rows, collect_tuples

VISIT = {
    "site_id": 1,
    "hospital_code": 1,
    "unit_code": 2,
    "visit_time": datetime(2024, 5, 1),
    "running_water": 1,
}


def make_checklist_table(index: int, **answers) -> pa.Table:
    row = VISIT | {"_index": index, "_submission_time": f"2024-05-0{index}"} | answers
    return pa.Table.from_pylist([row], messy.ARROW_SCHEMAS["checklists"])


def write_files(directory: Path, tables: dict[str, pa.Table]) -> str:
    for name, table in tables.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)


def test_column_added_in_later_file_is_kept_and_compared(spark, tmp_path):
    new_table = make_checklist_table(2).add_column(10, "new_q", pa.array(["yes"]))
    write_files(
        tmp_path / "checklists",
        {"first": make_checklist_table(1), "second (50% done)": new_table},
    )
    assert (
        read_table(spark, str(tmp_path), "checklists").columns == new_table.column_names
    )
    assert collect_tuples(
        visit_audit(spark, str(tmp_path)), "indexes", "col_discrep"
    ) == [("1, 2", "new_q")]


def test_widens_numeric_types_and_preserves_partition_columns(spark, tmp_path):
    narrow = pa.table(
        {"id": pa.array([1], pa.int32()), "share": pa.array([1], pa.int16())}
    )
    wide = pa.table(
        {"ID": [2**40], "share": pa.array([0.5], pa.float32()), "note": ["new"]}
    )
    write_files(tmp_path / "t", {"year=2023/a": narrow, "year=2024/b": wide})
    assert collect_tuples(read_table(spark, str(tmp_path), "t")) == [
        (1, 1.0, None, 2023),
        (2**40, 0.5, "new", 2024),
    ]


def test_merges_new_nested_fields_at_any_depth(spark, tmp_path):
    def make_taps(**answers) -> pa.Array:
        return pa.array(
            [[("sink", answers)]], pa.map_(pa.string(), pa.scalar(answers).type)
        )

    water = pa.array(
        [{"runs": 1, "ppm": 2}], pa.struct({"runs": pa.int32(), "ppm": pa.int32()})
    )
    old_table = pa.table(
        {
            "id": [1],
            "water": water,
            "rooms": [[{"bed": {"clean": 1}}, None]],
            "taps": make_taps(drips=1),
        }
    )
    water = pa.StructArray.from_arrays([[0], ["no"], [2**40]], ["RUNS", "warm", "ppm"])
    new_data = {"id": [2], "water": water, "rooms": [[{"bed": {"net": "torn"}}]]}
    write_files(
        tmp_path / "t",
        {
            "a": old_table,
            "b": pa.table(new_data | {"taps": make_taps(drips=0, rust=1)}),
        },
    )
    df = read_table(spark, str(tmp_path), "t")
    first, second = (row.asDict(recursive=True) for row in df.orderBy("id").collect())
    assert list(first["water"].items()) == [("RUNS", 1), ("warm", None), ("ppm", 2)]
    assert second["water"] == water[0].as_py()
    assert first["rooms"] == [{"bed": {"clean": 1, "net": None}}, None]
    assert second["rooms"] == [{"bed": {"clean": None, "net": "torn"}}]
    assert [first["taps"]["sink"], second["taps"]["sink"]] == [
        {"drips": 1, "rust": None},
        {"drips": 0, "rust": 1},
    ]


def test_struct_with_new_field_is_compared_regardless_of_position(
    spark, tmp_path, output_dir
):
    def make_nested_checklist(index: int, **drains) -> pa.Table:
        device = pa.array([{"battery": index}])
        return (
            make_checklist_table(index)
            .append_column("drains", pa.array([drains]))
            .append_column("device", device)
        )

    versions = {
        "a": make_nested_checklist(1, blocked=0),
        "b": make_nested_checklist(2, blocked=0, smell=1),
    }
    stored = clean_evolving_table(
        spark, write_files(tmp_path / "in", versions), output_dir
    )
    assert collect_tuples(
        get_kept_with_discrepancies(stored), "_index", "col_discrep"
    ) == [(2, "drains")]
    assert read_stored_rows(output_dir, "checklists")[0]["drains"] == {
        "blocked": 0,
        "smell": 1,
    }


def test_decimals_and_dates_are_widened_without_loss(spark, tmp_path):
    amounts = [2**62, Decimal("123.4"), Decimal("-0.005")]
    times = [date(2024, 3, 10), datetime(2024, 3, 10, 2, 30), date(2024, 11, 3)]
    versions = {
        str(i): pa.table({"id": [i], "amount": [amounts[i]], "seen": [times[i]]})
        for i in range(3)
    }
    write_files(tmp_path / "t", versions)
    rows = collect_tuples(
        read_table(spark, str(tmp_path), "t").selectExpr(
            "id", "amount", "string(seen) AS seen"
        )
    )
    expected_times = [
        "2024-03-10 00:00:00",
        "2024-03-10 02:30:00",
        "2024-11-03 00:00:00",
    ]
    assert rows == list(zip(range(3), amounts, expected_times))


@pytest.mark.parametrize(
    ("one", "other", "column"),
    [
        (
            "array<struct<bed: struct<net: int>>>",
            "array<struct<bed: struct<net: string>>>",
            "q.bed.net",
        ),
        ("struct<net: int>", "array<struct<net: int>>", "q"),
        ("decimal(38, 0)", "decimal(2, 1)", "q"),
        ("decimal(5, 1)", "double", "q"),
        ("timestamp", "timestamp_ntz", "q"),
    ],
)
def test_type_conflict_error_includes_field_path(spark, one, other, column):
    versions = [
        SchemaVersion(StructType.fromDDL(f"q {data_type}"), "any")
        for data_type in (one, other)
    ]
    with pytest.raises(SchemaError, match=f"the column {column} has types that clash"):
        merge_schema_versions(versions)


def test_merged_column_order_is_independent_of_input_order(spark):
    def make_version(names: str) -> SchemaVersion:
        return SchemaVersion(
            StructType([StructField(name, IntegerType()) for name in names]), "any"
        )

    for versions in itertools.permutations(
        map(make_version, ["abeg", "gfedba", "abceg", "bg"])
    ):
        assert "".join(merge_schema_versions(versions).names) == "abdcefg"


@pytest.mark.parametrize(("column", "value"), [("chlorine_ppm", "high"), ("_id", 0.5)])
def test_type_conflict_reports_column_and_writes_no_output(
    spark, tmp_path, output_dir, column, value
):
    conflicting_table = (
        make_checklist_table(2)
        .drop_columns(column)
        .append_column(column, pa.array([value]))
    )
    input_dir = write_files(
        tmp_path / "checklists", {"a": make_checklist_table(1), "b": conflicting_table}
    )
    with pytest.raises(
        SchemaError,
        match=rf"column {column} has types that clash: \w+ in .*a.parquet but .*b.parquet",
    ):
        read_table(spark, str(tmp_path), "checklists")
    assert (
        cli.main(["clean-evolving", "--input", input_dir, "--output", output_dir]) == 1
    )
    assert not Path(output_dir).exists()


@pytest.mark.parametrize("names", ["abc", "cba"])
def test_cleaning_across_schema_versions_is_independent_of_file_names(
    spark, tmp_path, output_dir, names
):
    latest_table = make_checklist_table(3, waste_sorted=1).drop_columns("chlorine_ppm")
    versions = [
        make_checklist_table(1, chlorine_ppm=5).drop_columns(["waste_sorted", "_tags"]),
        make_checklist_table(2, _tags="seen").append_column(
            "a.new/question", pa.array([7])
        ),
        latest_table.select(latest_table.column_names[::-1]),
    ]
    stored = clean_evolving_table(
        spark, write_files(tmp_path / "in", dict(zip(names, versions))), output_dir
    )
    columns = [
        "_index",
        "waste_sorted",
        "chlorine_ppm",
        "a.new/question",
        "submissions",
        "col_discrep",
    ]
    expected = (3, 1, None, None, 3, "a.new/question, chlorine_ppm, waste_sorted")
    assert collect_tuples(get_kept_with_discrepancies(stored), *columns) == [expected]
    assert (
        list(read_stored_rows(output_dir, "checklists")[0]) == versions[1].column_names
    )
