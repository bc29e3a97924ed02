"""Schema evolution for Parquet tables whose files come from different versions of a form.

A schema version is a list of columns and their types. Spark infers a table's schema from one file, or from all
files with ``mergeSchema``, which appends new columns at the end and fails on widened numeric types. This module
merges schemas so that a new column stays next to its neighbouring columns, and thus inside any column range that
includes them. The result depends only on the set of schema versions, not on file names or file order.

Question groups (structs) and repeat groups (arrays or maps of structs) are merged recursively.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark import cloudpickle
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegralType,
    MapType,
    StructField,
    StructType,
)

from formsieve.functions.columns import SchemaError
from formsieve.sources import files, task_files

MAX_SCHEMA_VERSIONS = 1000

# Lossless type promotions that Spark supports on read, narrowest first.
_TYPE_PROMOTIONS = {
    "tinyint": ["tinyint", "smallint", "int", "bigint", "double"],
    "smallint": ["smallint", "int", "bigint", "double"],
    "int": ["int", "bigint", "double"],
    "float": ["float", "double"],
    "date": ["date", "timestamp_ntz"],
}

# Minimum integer digits (precision - scale) that Spark requires to read each integer type as a decimal.
_INTEGER_PRECISION = {"tinyint": 10, "smallint": 10, "int": 10, "bigint": 20}
_MAX_DECIMAL_PRECISION = 38

cloudpickle.register_pickle_by_value(task_files)


@dataclass(frozen=True)
class SchemaVersion:
    """A ``schema`` shared by some of a table's files, with the path of one ``example`` file."""

    schema: StructType
    example: str

    @property
    def names(self) -> list[str]:
        """The column names in lower case, since Spark is case-insensitive."""
        return [name.lower() for name in self.schema.names]

    @property
    def questions(self) -> list[tuple[str, ...]]:
        """The lower-case path of each leaf field: its top-level column, followed by any nested field names."""
        return list(_iter_field_paths(self.schema))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder with the merged schema of all files. Columns missing from a file are null.

    If the first file already has all columns, its column order is preserved and no Python task is needed.
    """
    df = spark.read.parquet(path)
    if files.is_file(spark, path) or _schema_covers_all_files(df, path):
        return df
    return spark.read.schema(
        merge_schema_versions(find_schema_versions(spark, path))
    ).parquet(path)


def find_schema_versions(spark: SparkSession, path: str) -> list[SchemaVersion]:
    """Find the distinct schemas under ``path``. Executors read the footers; only one path per schema is collected."""
    paths = spark.read.format("binaryFile").load(path).select("path")
    file_schemas = paths.mapInArrow(
        task_files.describe_parquet, "path string, columns string"
    )
    examples = (
        file_schemas.groupBy("columns").agg(F.min("path")).take(MAX_SCHEMA_VERSIONS + 1)
    )
    if not 0 < len(examples) <= MAX_SCHEMA_VERSIONS:
        raise SchemaError(
            f"{path} must hold Parquet files with at most {MAX_SCHEMA_VERSIONS} different lists of columns"
        )
    return [
        SchemaVersion(spark.read.parquet(example).schema, example)
        for _, example in sorted(examples)
    ]


def merge_schema_versions(
    versions: Sequence[SchemaVersion], prefix: str = ""
) -> StructType:
    """Merge ``versions`` into one schema. Raises a :class:`SchemaError` naming a column with incompatible types.

    Numeric types are widened only where that is lossless, so ``bigint`` is incompatible with ``double``.
    A ``date`` merged with ``timestamp_ntz`` is read as midnight. ``prefix`` is prepended to column names in errors.
    """

    def sort_key(version: SchemaVersion) -> tuple:
        similar_count = sum(
            _has_similar_order(version.names, other.names) for other in versions
        )
        return -similar_count, -len(version.schema), version.schema.simpleString()

    column_order, fields_by_name = [], {}
    for version in sorted(versions, key=sort_key):
        position, fields = 0, version.schema.fields
        for field in (
            fields
            if _has_similar_order(version.names, column_order)
            else reversed(fields)
        ):
            if (name := field.name.lower()) not in fields_by_name:
                column_order.insert(position, name)
            position = column_order.index(name) + 1
            fields_by_name.setdefault(name, []).append((field, version.example))
    return StructType(
        [_merge_fields(fields_by_name[name], prefix) for name in column_order]
    )


def _schema_covers_all_files(df: DataFrame, path: str) -> bool:
    """Use Spark's ``mergeSchema`` to check that no file has extra columns or different types compared with ``df``."""
    try:
        return (
            df.sparkSession.read.option("mergeSchema", True).parquet(path).schema
            == df.schema
        )
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE" in str(error):
            return False
        raise


def _has_similar_order(names: Sequence[str], reference: Sequence[str]) -> bool:
    """Return whether the shared names match the order of ``reference`` at least as well as its reverse."""
    positions = {name: position for position, name in enumerate(reference)}
    pairs = pairwise(positions[name] for name in names if name in positions)
    return sum(1 if before < after else -1 for before, after in pairs) >= 0


def _iter_field_paths(dtype: DataType) -> Iterator[tuple[str, ...]]:
    if isinstance(dtype, StructType):
        yield from (
            (field.name.lower(), *path)
            for field in dtype
            for path in _iter_field_paths(field.dataType)
        )
    elif isinstance(dtype, ArrayType):
        yield from _iter_field_paths(dtype.elementType)
    elif isinstance(dtype, MapType):
        yield from _iter_field_paths(dtype.valueType)
    else:
        yield ()


def _merge_fields(
    fields_with_paths: Sequence[tuple[StructField, str]], prefix: str
) -> StructField:
    fields, paths = zip(*fields_with_paths)
    merged_type = _common_type(
        [field.dataType for field in fields], paths, prefix + fields[0].name
    )
    return StructField(fields[0].name, merged_type, metadata=fields[0].metadata)


def _common_type(
    types: Sequence[DataType], paths: Sequence[str], column: str
) -> DataType:
    """Return the narrowest type that all ``types`` can be read as. ``paths`` has an example file for each type."""
    path_by_type = {dtype.simpleString(): path for dtype, path in zip(types, paths)}
    type_classes = set(map(type, types))
    if len(path_by_type) == 1:
        return types[0]
    if type_classes == {StructType}:
        return merge_schema_versions(
            list(map(SchemaVersion, types, paths)), f"{column}."
        )
    if type_classes == {ArrayType}:
        return ArrayType(
            _common_type([dtype.elementType for dtype in types], paths, column)
        )
    if type_classes == {MapType}:
        key_value_types = zip(*((dtype.keyType, dtype.valueType) for dtype in types))
        return MapType(
            *(
                _common_type(child_types, paths, column)
                for child_types in key_value_types
            )
        )
    if widened := (
        _common_decimal(types)
        if DecimalType in type_classes
        else _common_primitive_type(list(path_by_type))
    ):
        return widened
    conflicts = " but ".join(
        f"{dtype} in {path}" for dtype, path in sorted(path_by_type.items())
    )
    raise SchemaError(f"the column {column} has types that clash: {conflicts}")


def _common_primitive_type(types: Sequence[str]) -> DataType | None:
    candidates, *others = (_TYPE_PROMOTIONS.get(dtype, [dtype]) for dtype in types)
    common = (
        candidate
        for candidate in candidates
        if all(candidate in promotions for promotions in others)
    )
    return next(map(DataType.fromDDL, common), None)


def _common_decimal(types: Sequence[DataType]) -> DecimalType | None:
    decimals = [dtype for dtype in types if isinstance(dtype, DecimalType)]
    int_precisions = [
        _INTEGER_PRECISION[dtype.simpleString()]
        for dtype in types
        if isinstance(dtype, IntegralType)
    ]
    scale = max(dtype.scale for dtype in decimals)
    precision = scale + max(
        int_precisions + [dtype.precision - dtype.scale for dtype in decimals]
    )
    can_widen = (
        len(decimals) + len(int_precisions) == len(types)
        and precision <= _MAX_DECIMAL_PRECISION
    )
    return DecimalType(precision, scale) if can_widen else None
