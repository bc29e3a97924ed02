"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "doc row kept node size root bucket host votes lines count tree position spans weight list_id".split()


def table(
    spark: SparkSession, schema: str, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from null-padded rows, adding a column for each of ``CONFLICTING_COLUMN_NAMES``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )
    return df.repartition(partitions).withColumns(
        {name: F.lit(f"my {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    return table(spark, DOCUMENTS_SCHEMA, rows, partitions)


def words(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    ]


def make_sentence(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(words(rng, num_words, alphabet))
