"""Type casting and type inference for spreadsheet cells, which are ingested as strings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from formsieve.functions.columns import (
    ColumnOrName,
    SchemaError,
    col,
    quote_columns,
    quoted,
)
from formsieve.functions.comparing import flagged_names, name_array
from formsieve.functions.labels import first_label, recode
from formsieve.functions.parsing import (
    NUMBER_PATTERN,
    cell_text,
    parse_cell_timestamp,
    is_full_match,
    parse_timestamp,
    to_integer,
    to_number,
)
from formsieve.operators.joins import left_join
from formsieve.sources.scratch import checkpoint

BAD_COLUMNS = "bad_columns"

# Boolean literals used by spreadsheets.
LOGICAL_CELLS = {"TRUE": True, "FALSE": False}

# Cell kinds, ordered from narrowest to widest.
CELL_KINDS = ["blank", "logical", "time", "number", "text"]

# Candidate types for columns without a declared type, ordered from narrowest to widest.
_COLUMN_TYPES = ["bigint", "double", "boolean", "timestamp_ntz", "string"]


def normalize_text(df: DataFrame) -> DataFrame:
    """Trim all string columns and convert blanks to null."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns({name: cell_text(name) for name in string_columns})


def cast_cells(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Cast string columns to ``types``. Blank and unparseable cells become null.

    Adds ``bad_columns``, which lists each row's unparseable columns in schema order. Columns with the same target
    type are cast as one array, so the query plan contains each cast once regardless of the number of columns.
    """
    names = [name for name in df.columns if name in types]
    typed_arrays, value_exprs = {}, {}
    for type_index, data_type in enumerate(
        dict.fromkeys(types[name] for name in names)
    ):
        columns_of_type = [name for name in names if types[name] == data_type]
        typed_arrays[f"__typed_{type_index}"] = _cast_columns(
            columns_of_type, data_type
        )
        value_exprs |= {
            name: f"__typed_{type_index}[{i}]" for i, name in enumerate(columns_of_type)
        }

    is_bad = F.zip_with(
        F.array(*quote_columns(names)),
        F.expr(f"array({', '.join(f'{value_exprs[name]} IS NULL' for name in names)})"),
        lambda cell, cast_is_null: cast_is_null & F.isnotnull(cell_text(cell)),
    )
    select_exprs = (
        f"{value_exprs.get(name, quoted(name))} AS {quoted(name)}"
        for name in df.columns
    )
    typed = (
        df.withColumns(typed_arrays)
        .withColumn("__is_bad", is_bad)
        .selectExpr(*select_exprs, "__is_bad")
    )
    return typed.withColumn(BAD_COLUMNS, flagged_names("__is_bad", names)).drop(
        "__is_bad"
    )


def _cast_columns(names: Sequence[str], data_type: DataType) -> Column:
    return F.transform(
        F.array(*quote_columns(names)), lambda cell: _cast_cell(cell, data_type)
    )


def _cast_cell(cell: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return cell_text(cell)
    if isinstance(data_type, IntegralType):
        return to_integer(cell, data_type)
    if isinstance(data_type, DoubleType):
        return to_number(cell)
    if isinstance(data_type, BooleanType):
        return recode(cell_text(cell), LOGICAL_CELLS)
    if isinstance(data_type, TimestampNTZType | DateType):
        return parse_cell_timestamp(cell).cast(data_type)
    raise SchemaError(
        f"a spreadsheet cell cannot be read as {data_type.simpleString()}"
    )


def compatible_type_mask(cell: ColumnOrName) -> Column:
    """Return a bitmask of the types ``cell`` casts to losslessly. Aggregate it over a column with ``bit_and``."""
    type_checks = {
        "bigint": to_integer(cell) == to_number(cell),
        "double": F.isnotnull(to_number(cell)),
        "boolean": cell_text(cell).isin(*LOGICAL_CELLS),
        "timestamp_ntz": F.isnotnull(parse_cell_timestamp(cell)),
        "string": F.lit(True),
    }
    mask = sum(
        F.when(type_checks[name], 1 << i).otherwise(0)
        for i, name in enumerate(_COLUMN_TYPES)
    )
    return F.when(F.isnotnull(cell_text(cell)), mask)


def narrowest_type(type_mask: Column) -> Column:
    """Return the narrowest type name in a :func:`compatible_type_mask`. An all-blank column matches every type."""
    has_bit = (
        F.bit_get(F.coalesce(type_mask, F.lit(-1)), F.lit(i)) == 1
        for i in range(len(_COLUMN_TYPES))
    )
    return first_label(zip(has_bit, _COLUMN_TYPES))


def infer_types(df: DataFrame, source_col: str, columns: Sequence[str]) -> DataFrame:
    """Count cells by kind and infer their common type, per ``source_col`` value and string column.

    ``usual_type`` is the column's most frequent type across all sources, with ties going to the wider type.
    """
    kinds = F.transform(F.array(*quote_columns(columns)), _cell_kind_index)
    cells = df.select(quoted(source_col), F.posexplode(kinds).alias("place", "kind"))
    kind_counts = (
        F.expr(f"count_if(kind = {i}) AS {kind}_cells")
        for i, kind in enumerate(CELL_KINDS)
    )
    per_source = checkpoint(
        cells.groupBy(quoted(source_col), "place").agg(
            *kind_counts, F.max("kind").alias("inferred")
        )
    )
    type_counts = per_source.groupBy("place", "inferred").count()
    most_common_types = type_counts.groupBy("place").agg(
        F.max(F.struct("count", "inferred"))["inferred"].alias("usual")
    )
    # Safe to broadcast: there is one row per column regardless of data size.
    return left_join(per_source, F.broadcast(most_common_types), ["place"]).select(
        quoted(source_col),
        F.get(name_array(columns), col("place")).alias("column_name"),
        *(f"{kind}_cells" for kind in CELL_KINDS),
        *(
            F.get(name_array(CELL_KINDS), col(name)).alias(f"{name}_type")
            for name in ("inferred", "usual")
        ),
    )


def _cell_kind_index(cell: Column) -> Column:
    conditions = {
        "blank": F.isnull(cell_text(cell)),
        "number": is_full_match(cell, NUMBER_PATTERN),
        "logical": cell_text(cell).isin(*LOGICAL_CELLS),
        "time": F.isnotnull(parse_timestamp(cell)),
        "text": F.lit(True),
    }
    return first_label(
        (condition, CELL_KINDS.index(kind)) for kind, condition in conditions.items()
    )
