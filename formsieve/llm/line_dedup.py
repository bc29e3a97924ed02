"""Line-level deduplication: remove blocks of lines that already appear in an earlier document.

Candidate document pairs are found by joining on line hashes, and each pair is aligned with patience diff.
Lines too short to form a block are also hashed together with their neighbours. Each hash pairs a document only
with the first document that contains it, so there are at most three pairs per line, however often a passage is
duplicated. Long documents are split into overlapping sections to bound the size of each pair.
Only aligned lines are removed. Full texts are not shuffled before the deletions are joined back to them.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formsieve.llm.columns import document_key, pack_rows
from formsieve.llm.patience import find_common_blocks
from formsieve.sources.scratch import stash

# Stride between the starts of consecutive sections, in lines.
_SECTION_STEP = 224

# A standalone line is meaningful without context: it contains a letter or digit, is not indented, and does not end
# with a semicolon or brace, as source code does.
_STANDALONE_LINE_PATTERN = r"(?s)\A(?![ \t])(?=.*[\p{L}\p{N}]).*[^;{}\s]\s*\z"


def deduplicate_lines(
    docs: DataFrame, min_block_chars: int = 30, max_rare_count: int = 16
) -> DataFrame:
    """Remove the blocks found by :func:`find_duplicate_blocks` from each ``text`` and add two audit columns.

    ``removed_lines`` counts the removed lines and ``copied_from`` lists the ids of their source documents. Both
    overwrite existing columns of the same name; all other columns and all rows are preserved. Null or empty text is
    unchanged and fully duplicated text becomes empty. There is no length limit. Empty input produces empty output.
    """
    blocks = find_duplicate_blocks(docs, min_block_chars, max_rare_count)
    deletions = blocks.groupBy("doc").agg(
        F.expr(
            "array_distinct(flatten(collect_set(sequence(first_line, last_line)))) AS doomed"
        ),
        F.expr("sort_array(collect_set(source_id)) AS copied_from"),
    )
    with_deletions = pack_rows(docs, document_key("text")).join(
        stash(deletions), "doc", "left"
    )
    text = F.when(F.isnull("doomed"), F.col("row.text")).otherwise(
        _remove_lines("row.text", "doomed")
    )
    row = F.col("row").withField("text", text)
    row = row.withField(
        "removed_lines", F.expr("bigint(coalesce(array_size(doomed), 0))")
    )
    row = row.withField("copied_from", F.expr("coalesce(copied_from, array())"))
    return with_deletions.select(row.alias("row")).select("row.*")


def find_duplicate_blocks(
    docs: DataFrame, min_block_chars: int = 30, max_rare_count: int = 16
) -> DataFrame:
    """Find blocks duplicated from an earlier document, as ``doc``, ``source_id``, ``first_line``, ``last_line``.

    Short lines can match by chance, so an aligned block needs at least ``min_block_chars`` characters. Boilerplate is
    exempt: a standalone line found in more than ``max_rare_count`` documents, such as "All rights reserved.",
    but never a closing brace or an indented statement. Blocks may overlap.

    A single shared line that occurs at most ``max_rare_count`` times in the corpus makes two documents a candidate pair.
    A frequent line is weak evidence, so it produces a pair only if it could form a block, alone or as part of a run,
    even if each line of that run first appears elsewhere. There is no frequency limit for such runs.

    Lines are zero-indexed and compared by length and 64-bit hash after trimming whitespace. Blank lines neither
    start nor break a block. Documents are ordered by id, nulls last, with ties broken by a hash of the text.
    Rows with the same id and text are treated as one document, and repeats within a document are not
    reported.
    """
    sections = stash(_split_into_sections(docs, min_block_chars))
    candidate_pairs = _find_overlapping_pairs(sections, min_block_chars, max_rare_count)
    target_sections = sections.selectExpr("section", "doc", "lines")
    source_sections = sections.selectExpr(
        "section AS first_section", "doc.doc_id AS source_id", "lines AS source_lines"
    )
    section_pairs = candidate_pairs.join(target_sections, "section").join(
        source_sections, "first_section"
    )
    section_pairs = section_pairs.select(
        "doc", "source_id", "lines", "source_lines", "boilerplate"
    )
    schema = (
        StructType(section_pairs.schema.fields[:2])
        .add("first_line", "integer")
        .add("last_line", "integer")
    )
    return section_pairs.mapInArrow(
        partial(_align_sections, min_block_chars=min_block_chars), schema
    )


def _remove_lines(text_col: str, line_numbers_col: str) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.array_size(lines) - 1), line_numbers_col
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    # Bind the split to a lambda variable so it runs once. As a column, a downstream filter would re-evaluate it per line.
    return F.transform(F.array(F.split(text_col, "\n")), join_remaining_lines)[0]


def _split_into_sections(docs: DataFrame, min_block_chars: int) -> DataFrame:
    """Return one row per ``section``, with the ``hash``, ``chars`` and ``number`` of each of its non-blank ``lines``.

    ``alone`` flags standalone lines that are too short to form a block. Sections overlap by enough lines that
    every minimal block fits entirely within one section.
    """

    def build_line_struct(line: Column, line_number: Column) -> Column:
        trimmed = F.btrim(line, F.lit(" \t\r"))
        return F.struct(
            F.xxhash64(trimmed).alias("hash"),
            F.length(trimmed).alias("chars"),
            line_number.alias("number"),
        )

    def flag_standalone(line: Column, text: Column) -> Column:
        return line.withField(
            "alone",
            (line["chars"] < min_block_chars) & text.rlike(_STANDALONE_LINE_PATTERN),
        )

    def annotate_lines(raw_lines: Column) -> Column:
        return F.zip_with(
            F.transform(raw_lines, build_line_struct), raw_lines, flag_standalone
        )

    lines = F.transform(F.array(F.split("text", "\n")), annotate_lines)[0]
    overlap = min_block_chars
    hashed = docs.select(
        document_key("text"),
        F.filter(lines, lambda line: line["chars"] > 0).alias("lines"),
    )
    starts_sql = (
        f"sequence(1, greatest(array_size(lines) - {overlap}, 1), {_SECTION_STEP})"
    )
    sections_sql = (
        f"transform({starts_sql}, at -> slice(lines, at, {_SECTION_STEP + overlap}))"
    )
    sections = hashed.selectExpr("doc", f"explode({sections_sql}) AS lines")
    return sections.withColumn("section", F.monotonically_increasing_id())


def _find_boilerplate_pairs(sections: DataFrame, max_rare_count: int) -> DataFrame:
    """Return the ``section``, ``hash`` and ``first_section`` of each duplicate occurrence of a boilerplate line."""
    occurrences = sections.selectExpr(
        "doc", "section", "explode(filter(lines, line -> line.alone).hash) AS hash"
    )
    first_per_doc = occurrences.groupBy("hash", "doc").agg(
        F.min("section").alias("section")
    )
    line_stats = first_per_doc.groupBy("hash").agg(
        F.expr("count(*) AS holders"), F.expr("min(struct(doc, section)) AS first")
    )
    duplicates = occurrences.join(
        stash(line_stats.filter(f"holders > {max_rare_count}")), "hash"
    ).filter("doc != first.doc")
    return duplicates.selectExpr("section", "first.section AS first_section", "hash")


def _find_overlapping_pairs(
    sections: DataFrame, min_block_chars: int, max_rare_count: int
) -> DataFrame:
    """Pair each ``section`` with every ``first_section`` of another document where its lines or runs first appear.

    ``boilerplate`` holds the hashes of the boilerplate lines that link the pair.
    """
    # Use a different seed per direction so that a run does not match its own reverse.
    forward_runs, backward_runs = (
        _shortest_runs_sql(name, min_block_chars, seed)
        for seed, name in enumerate(["lines", "reversed"])
    )
    keys_sql = f"concat(transform(lines, line -> struct(line.hash AS hash, line.chars AS chars)), {forward_runs}, {backward_runs})"
    occurrences = sections.withColumn("reversed", F.reverse("lines")).selectExpr(
        "doc", "section", f"inline({keys_sql})"
    )
    aggregates = F.expr("count(*) AS uses"), F.expr(
        "min(struct(doc, section)) AS first"
    )
    key_stats = occurrences.groupBy("hash", "chars").agg(*aggregates)
    key_stats = stash(
        key_stats.filter(
            f"uses > 1 AND (uses <= {max_rare_count} OR chars >= {min_block_chars})"
        ).drop("uses")
    )
    duplicates = occurrences.join(key_stats, ["hash", "chars"]).filter(
        "doc != first.doc"
    )
    pairs = duplicates.selectExpr(
        "section", "first.section AS first_section", "NULL AS hash"
    )
    pairs = pairs.unionByName(_find_boilerplate_pairs(sections, max_rare_count))
    return pairs.groupBy("section", "first_section").agg(
        F.collect_set("hash").alias("boilerplate")
    )


def _shortest_runs_sql(lines_col: str, min_chars: int, seed: int) -> str:
    """Build SQL for the ``hash`` and ``chars`` of the shortest run reaching ``min_chars`` from each shorter line."""
    extended_run_sql = "struct(xxhash64(run.hash, later.hash) AS hash, run.chars + later.chars AS chars)"
    merge_sql = f"(run, later) -> IF(run.chars < {min_chars}, {extended_run_sql}, run)"
    run_sql = f"aggregate(slice({lines_col}, at + 1, {min_chars}), struct({seed}L AS hash, 0 AS chars), {merge_sql})"
    runs_sql = f"transform({lines_col}, (line, at) -> IF(line.chars < {min_chars}, {run_sql}, NULL))"
    return f"filter({runs_sql}, run -> run.chars >= {min_chars})"


def _align_sections(
    batches: Iterable[pa.RecordBatch], min_block_chars: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, first_lines, last_lines = [], [], []
        pairs = zip(
            _unpack_sections(batch["lines"]),
            _unpack_sections(batch["source_lines"]),
            batch["boilerplate"].to_pylist(),
        )
        for row_index, (
            (hashes, lengths, line_numbers),
            source_section,
            boilerplate,
        ) in enumerate(pairs):
            for block in set(
                find_common_blocks(
                    list(zip(*source_section[:2])), list(zip(hashes, lengths))
                )
            ):
                meets_min_length = (
                    sum(lengths[block.start : block.stop]) >= min_block_chars
                )
                for span in (
                    [block]
                    if meets_min_length
                    else [[line] for line in block if hashes[line] in boilerplate]
                ):
                    row_indices.append(row_index)
                    first_lines.append(line_numbers[span[0]])
                    last_lines.append(line_numbers[span[-1]])
        result = batch.select(["doc", "source_id"]).take(
            pa.array(row_indices, pa.int32())
        )
        result = result.append_column("first_line", pa.array(first_lines, pa.int32()))
        yield result.append_column("last_line", pa.array(last_lines, pa.int32()))


def _unpack_sections(sections: pa.ListArray) -> Iterator[list[list[int]]]:
    """Yield the line hashes, line lengths and line numbers of each section."""
    fields, start = [field.to_numpy() for field in sections.flatten().flatten()[:3]], 0
    for length in sections.value_lengths().to_pylist():
        yield [field[start : start + length].tolist() for field in fields]
        start += length
