"""Corpus pipeline: language identification, line and near-duplicate deduplication, source mixing and tokenization.

Each stage takes a session, the output of the previous stage and the input table directory. All stages but the last
preserve the input columns. Stages scan their input more than once, so :func:`run` materializes each result as
Parquet in the shared checkpoint directory.

Every stage processes texts of any length without truncation, tolerates extra columns with arbitrary names, and
returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsieve.llm.bpe import encode_texts
from formsieve.llm.columns import pack_rows
from formsieve.llm.jobs import SOURCE_WEIGHTS, load_vocabulary
from formsieve.llm.language_id import filter_identified_documents
from formsieve.llm.language_model import train_language_model
from formsieve.llm.line_dedup import deduplicate_lines
from formsieve.llm.mixing import cyclic_weights, apply_mix, plan_mix
from formsieve.llm.near_dedup import drop_near_duplicates
from formsieve.operators.skew import spread
from formsieve.sources.scratch import stash
from formsieve.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Correct or fill in ``lang``, dropping documents with null text, no letters or no identifiable language.

    Long texts are scored in full, and ties between languages are broken alphabetically. Duplicate rows are kept or
    dropped together, and other columns pass through unchanged.
    """
    return filter_identified_documents(docs, train_language_model(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks that occur in an earlier document, and recompute ``n_chars`` for modified documents.

    Documents left blank by the removal are dropped. All others are kept, including those with null or empty text.
    Documents are ordered by id, then by text hash. Rows with the same id and text count as one document and are all
    kept. Long texts are aligned in chunks, and other columns pass through unchanged.
    """
    rows = pack_rows(docs, F.col("doc_id"), F.col("text")).withColumn(
        "row", F.col("row").withField("text", F.lit(""))
    )
    cleaned = deduplicate_lines(rows).filter(r"removed_lines = 0 OR text RLIKE '\\S'")
    n_chars = F.expr("IF(removed_lines = 0, row.n_chars, length(text))")
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    return cleaned.select(row.alias("row")).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using an 80% similarity threshold on five-word shingles.

    Documents with no words or a null id never match and are always kept. Each cluster keeps its smallest id, and
    rows that share an id are kept or dropped together. Long texts are shingled in full, and other columns pass
    through unchanged.
    """
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting each up to three times and dropping those with no words.

    Null is treated as a separate source. Ties are broken by name for sources and by a seeded hash for documents, so
    the result is deterministic. Duplicate rows count separately, long texts are never truncated, and other columns
    pass through unchanged.
    """
    return apply_mix(docs, plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids, token count and SHA-256 of the decoded text for each row. Null text yields no tokens.

    Every input row, including duplicates, produces one output row, and long texts are encoded in full. BPE merges
    are ranked, so there are no ties. The only other columns read are ``doc_id``, ``lang`` and ``source``.
    """
    encoded = encode_texts(
        spread(docs), load_vocabulary(), ["doc_id", "lang", "source"], decode=True
    )
    summary_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded.withColumns(summary_columns).drop("decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = spread(read_table(spark, sf_dir, "documents"))
    for _, stage in STAGES:
        docs = stash(stage(spark, docs, sf_dir))
    return docs
