"""Jobs that run the corpus operators on the full tables in a data directory."""

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formsieve.llm.bpe import Vocabulary, encode_texts
from formsieve.llm.chat_template import summarise_conversations
from formsieve.llm.chunk_encoding import TokenizerFile
from formsieve.llm.digests import digest_pieces
from formsieve.llm.exact_dedup import exact_duplicates
from formsieve.llm.language_id import extract_declared_language, identify_languages
from formsieve.llm.language_model import train_language_model
from formsieve.llm.line_dedup import deduplicate_lines
from formsieve.llm.main_text import extract_main_text
from formsieve.llm.mixing import cyclic_weights, plan_mix
from formsieve.llm.near_dedup import cluster_near_duplicates
from formsieve.llm.neighbours import build_index, search
from formsieve.llm.prefix_trie import PrefixTrie, build_prefix_trie, with_turn_positions
from formsieve.llm.reply_trees import format_reply_chains
from formsieve.llm.secret_scan import (
    SECRET_PATTERNS,
    build_corpus_dictionary,
    scan_secrets,
)
from formsieve.llm.token_counts import count_tokens
from formsieve.llm.vector_codes import compress_vectors
from formsieve.operators.skew import join_group_aggregates, spread
from formsieve.sources.scratch import stash
from formsieve.sources.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY_FILE = "word_bpe_49k.json"


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Vocabulary(_vocabulary_path(tokenizer_dir))


def summarise_formatted_chats(
    spark: SparkSession, data_dir: str, added: DataFrame | None = None
) -> DataFrame:
    """Format all conversations and any ``added`` turns, and return output counts and digests per ``conv_id``."""
    turns_df = read_table(spark, data_dir, "conversations").select(
        "conv_id", "turn", "role", "text"
    )
    formatted_df = format_reply_chains(
        turns_df if added is None else turns_df.unionByName(added)
    )
    return summarise_conversations(formatted_df, F.col("tree_id").alias("conv_id"))


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and its character count."""
    texts_df = extract_main_text(spread(read_table(spark, data_dir, "pages")))
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def find_nearest_vectors(
    spark: SparkSession, data_dir: str, every: int = 20, k: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours by inner product for each embedding whose id is divisible by ``every``."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return search(
        build_index(vectors_df), vectors_df.filter(F.col("vec_id") % every == 0), k
    )


def identify_corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and each page's main text, keyed by ``doc_id`` or ``page_id``.

    Pages use their declared HTML language and URL as hints; documents use their language label and source.
    """
    docs_df, pages_df = (
        spread(read_table(spark, data_dir, name)) for name in ("documents", "pages")
    )
    hint_columns = [
        extract_declared_language("html").alias("declared"),
        F.col("url").alias("address"),
    ]
    articles_df = extract_main_text(pages_df, ["page_id", *hint_columns])
    texts_df = docs_df.selectExpr(
        "doc_id", "text", "lang AS declared", "source AS address"
    )
    texts_df = texts_df.unionByName(articles_df, allowMissingColumns=True)
    return identify_languages(
        texts_df, train_language_model(docs_df), ["doc_id", "page_id", "declared"]
    )


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document, and report the source of each removed block."""
    return deduplicate_lines(
        spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using three-word shingles and an 85% similarity threshold."""
    return cluster_near_duplicates(
        spread(read_table(spark, data_dir, "documents")),
        shingle_words=3,
        min_percent=85,
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted mix the same size as the corpus."""
    docs_df = read_table(spark, data_dir, "documents")
    return plan_mix(docs_df, cyclic_weights(docs_df, SOURCE_WEIGHTS)).usage


def encode_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize each document and return its token count and digests of its token ids and decoded text."""
    docs_df = spread(read_table(spark, data_dir, "documents"))
    return encode_texts(docs_df, load_vocabulary(tokenizer_dir), decode=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning all spans plus counts and a digest of the fixed-format matches."""
    docs_df = spread(read_table(spark, data_dir, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scan_secrets(docs_df, build_corpus_dictionary(docs_df)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.array_max("spans.guesses_log10").alias("max_guesses_log10"),
    )


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the lowest-id document with the same whitespace-normalized text."""
    return exact_duplicates(spread(read_table(spark, data_dir, "documents")))


def count_document_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    context_tokens: int = 2048,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the model's context window."""
    tokenizer = TokenizerFile.read(
        _vocabulary_path(tokenizer_dir), drops_white_space=True, lowers_words=True
    )
    counts_df = count_tokens(read_table(spark, data_dir, "documents"), tokenizer)
    return counts_df.selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {context_tokens} AS over_limit",
        "n_chunks",
    )


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's four-byte hex code, its error, its label's total error, and a codebook digest."""
    compressed = compress_vectors(
        spread(read_table(spark, data_dir, "embeddings")), ["vec_id", "label"]
    )
    codes_df = join_group_aggregates(
        stash(compressed.codes), ["label"], {"label_error": F.sum("error")}, ["vec_id"]
    )
    digest = sha256(
        ",".join(map(str, compressed.codebooks.ravel())).encode()
    ).hexdigest()
    hex_code = F.lower(F.hex("code")).alias("code")
    return codes_df.select(
        "vec_id",
        hex_code,
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def find_shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation prefix (a sequence of leading turns) and the code points saved by sharing it."""
    return summarise_trie(
        build_prefix_trie(
            with_turn_positions(read_table(spark, data_dir, "conversations"))
        )
    )


def summarise_trie(trie: PrefixTrie) -> DataFrame:
    """Return each node's statistics and a digest of the comma-separated ids of conversations that end at it."""
    id_chunks_df = trie.endings.select(
        "node", "piece", F.array_join(F.col("conv_ids").cast("array<string>"), ",")
    )
    digests_df = digest_pieces(
        id_chunks_df.toDF("key", "piece", "text"), separator=","
    ).toDF("node", "ends_sha256")
    nodes_df = trie.nodes.join(digests_df, "node", "left").drop("node", "parent")
    return nodes_df.fillna({"ends_sha256": sha256().hexdigest()})


def _vocabulary_path(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
