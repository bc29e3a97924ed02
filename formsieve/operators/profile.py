"""Column statistics for choosing keys and ignore lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formsieve.functions.columns import col, quoted
from formsieve.functions.comparing import name_array
from formsieve.operators.reshape import union_by_name


def profile_table(df: DataFrame) -> DataFrame:
    """Compute each column's row count, null count, exact distinct count (including null) and top value frequency."""
    zero_counts_df = df.sparkSession.range(len(df.columns), numPartitions=1).selectExpr(
        "int(id) AS place", "0L AS count"
    )
    profile_df = (
        union_by_name([_value_counts(df), zero_counts_df])
        .groupBy("place")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(IF(is_null, count, 0)) AS null_count"),
            F.expr("count(is_null) AS distinct_count"),
            F.expr("max(count) AS top_count"),
        )
    )
    column_name = F.get(name_array(df.columns), col("place")).alias("column_name")
    return profile_df.select(
        column_name, F.expr("place + 1 AS column_no"), *profile_df.columns[1:]
    )


def _value_counts(df: DataFrame) -> DataFrame:
    """Count the occurrences of each value in every column, using one scan and one shuffle.

    Each cell is unpivoted to a row with one field per data type, so values are compared in their native
    type rather than as strings, and frequent values are partially aggregated before the shuffle.
    """
    distinct_types = dict.fromkeys(data_type for _, data_type in df.dtypes)
    fields = {f"value_{i}": data_type for i, data_type in enumerate(distinct_types)}
    structs = []
    for position, (name, data_type) in enumerate(df.dtypes):
        exprs = (
            f"{quoted(name) if field_type == data_type else 'NULL'} AS {field}"
            for field, field_type in fields.items()
        )
        structs.append(f"struct({position} AS place, {', '.join(exprs)})")
    unpivoted_df = df.selectExpr(f"inline(array({', '.join(structs)}))")
    is_null = " AND ".join(f"{field} IS NULL" for field in fields)
    return (
        unpivoted_df.groupBy("place", *fields)
        .count()
        .selectExpr("place", f"{is_null} AS is_null", "count")
    )
