"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsieve.functions.hashing import fingerprint

_HOST_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
)


def null_to_empty(col_name: str) -> Column:
    """Replace nulls in ``col_name`` with empty strings."""
    return F.coalesce(F.col(col_name), F.lit("")).alias(col_name)


def extract_host(url_col: str) -> Column:
    """Extract the lowercase host from a column of URLs or bare hostnames, or null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(url_col, _HOST_PATTERN, 1)), F.lit(""))


def document_key(*content_cols: str) -> Column:
    """Build the composite key ``doc`` from ``doc_id`` and a hash of ``content_cols``.

    The key is never null and distinguishes different rows with missing or duplicate ids, so results computed
    on narrow tables join back to the correct documents. It sorts by id, with nulls last.
    """
    # Cast to the exact type the key has once stored, so that joining against stored keys needs no extra shuffle.
    key = F.struct(F.isnull("doc_id"), "doc_id", fingerprint(content_cols))
    return key.cast("struct<unnamed: boolean, doc_id: long, content: long>").alias(
        "doc"
    )


def pack_rows(docs: DataFrame, *keys: Column) -> DataFrame:
    """Select ``keys`` and nest all columns of ``docs`` in a ``row`` struct to avoid clashes with temporary columns."""
    return docs.select(*keys, F.struct("*").alias("row"))
