"""Extract conversations from reply trees.

``messages`` has the columns ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
Every root-to-leaf path is a candidate conversation. Each self-join doubles the known path length (pointer
jumping), so a depth of 1,000 takes ten iterations. Until the paths are selected, a message is represented only by
its ids, score and content hash. Texts are shuffled once, to the task that formats their tree, or twice if the
tree is too large for a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formsieve.llm.chat_template import PART_TURNS, format_conversations
from formsieve.llm.columns import null_to_empty
from formsieve.llm.turn_order import with_position
from formsieve.operators.joins import inner_join
from formsieve.operators.key_filter import KeyFilter
from formsieve.operators.reshape import union_by_name
from formsieve.operators.skew import route_by_group_size
from formsieve.sources.scratch import stash

_BRANCH_COLUMNS = ["leaf_id", "branch_rank", "branch_score", "n_turns"]


def format_reply_trees(
    messages: DataFrame, branches: int = 1, part_turns: int = PART_TURNS
) -> DataFrame:
    """Format the top ``branches`` root-to-leaf paths of each tree, one conversation per path.

    Returns ``tree_id``, ``leaf_id``, ``branch_rank``, ``branch_score``, ``n_turns``, ``part``, ``parts``,
    ``formatted`` and ``loss_spans``. A path with more than ``part_turns`` messages is split into multiple parts.
    Branches are ranked by mean message score, with ties broken by longest branch and then by smallest leaf id.

    A null role or text is treated as empty, and a null or NaN score as 0. Rows with a null tree id form one tree.
    A message whose parent is null or unknown is a root. Rows are deduplicated by message id, keeping one with the
    smallest parent id. Messages with a null id, in a cycle or descended from a cycle are excluded. Texts are never
    truncated, other columns are ignored, and empty input produces empty output.
    """
    score = F.expr("coalesce(nanvl(double(score), 0), 0) AS score")
    hashed = _with_content_hash(
        messages.select("tree_id", "message_id", "parent_id", score, "role", "text")
    )
    versions = hashed.filter("message_id IS NOT NULL").groupBy(
        "tree", F.col("message_id").alias("node")
    )
    nodes = versions.agg(
        F.min(F.struct("parent_id", "content", "score")).alias("first")
    )
    return _format_branches(
        select_top_branches(nodes.select("tree", "node", "first.*"), branches),
        hashed,
        part_turns,
    )


def format_reply_chains(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Format linear conversations (``conv_id``, ``turn``, ``role``, ``text``) like :func:`format_reply_trees`.

    Each row, including duplicates, replies to the previous one. Null turns sort last; role and text break ties.
    """
    hashed = _with_content_hash(
        turns.selectExpr("conv_id AS tree_id", "turn", "role", "text")
    )
    turn_key = ["tree", "turn", "role"]
    tie_filter = KeyFilter.build(
        stash(hashed.groupBy(*turn_key).count().filter("count > 1")), turn_key
    )
    narrow = tie_filter.mark(hashed, turn_key, "may_tie").selectExpr(
        "tree AS conv_id",
        "turn",
        "role",
        "IF(may_tie, text, NULL) AS tie_break",
        "content",
    )
    nodes = with_position(stash(narrow), ["turn", "role", "tie_break"]).selectExpr(
        "conv_id AS tree",
        "position AS node",
        "nullif(position - 1, 0) AS parent_id",
        "content",
        "0D AS score",
    )
    return _format_branches(select_top_branches(nodes, 1), hashed, part_turns)


def select_top_branches(nodes: DataFrame, branches: int) -> DataFrame:
    """Return one row per message in each top-ranked branch, with its ``content`` and ``position`` from the root.

    ``nodes`` has one row per ``tree`` and ``node``, with its ``parent_id``, ``content`` and ``score``.
    """
    nodes = stash(nodes)
    jump_tables = _build_jump_tables(nodes)
    parents = nodes.selectExpr("tree", "parent_id AS node").distinct()
    paths = (
        union_by_name(jump_tables)
        .filter("above IS NULL")
        .join(parents, ["tree", "node"], "anti")
    )
    paths = paths.selectExpr(
        "tree",
        "node",
        "node AS leaf_id",
        "total / depth AS branch_score",
        "depth AS n_turns",
    )
    rank_window = Window.partitionBy("tree").orderBy(
        F.desc("branch_score"), F.desc("n_turns"), "leaf_id"
    )
    ranked = paths.withColumns(
        {"branch_rank": F.row_number().over(rank_window), "position": F.col("n_turns")}
    )
    top_leaves = stash(ranked.filter(F.col("branch_rank") <= branches))

    # Reconstruct each path from its leaf, halving the jump distance. A path starts at the longest jump that fits.
    branch_nodes = top_leaves.filter("false")
    for level in reversed(range(len(jump_tables) - 1)):
        new_leaves = top_leaves.filter(
            F.col("position").between(2**level + 1, 2 ** (level + 1))
        )
        branch_nodes = _add_ancestors(
            branch_nodes.unionByName(new_leaves), jump_tables[level], 2**level
        )
    branch_nodes = branch_nodes.unionByName(top_leaves.filter("position = 1"))
    return branch_nodes.join(nodes, ["tree", "node"]).select(
        "tree", *_BRANCH_COLUMNS, "position", "content"
    )


def _with_content_hash(messages: DataFrame) -> DataFrame:
    """Add ``content``, a 128-bit hash of the role and text, and ``tree``, a non-null join key."""
    filled = messages.withColumns(
        {
            "tree": F.struct("tree_id"),
            "role": null_to_empty("role"),
            "text": null_to_empty("text"),
        }
    )
    digest = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    return filled.withColumn("content", F.unhex(F.substring(digest, 1, 32)))


def _format_branches(
    branch_nodes: DataFrame, messages: DataFrame, part_turns: int
) -> DataFrame:
    """Look up the role and text of ``branch_nodes`` by content hash and format each branch as a conversation."""

    def format_turns(turns: DataFrame) -> DataFrame:
        conversations = format_conversations(
            turns, ["tree", *_BRANCH_COLUMNS], part_turns=part_turns
        )
        return conversations.select("tree.tree_id", *conversations.columns[1:])

    def format_small(df: DataFrame) -> DataFrame:
        window = (
            Window.partitionBy("tree", "content")
            .orderBy("position")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        forward_filled = {name: F.first(name).over(window) for name in ("role", "text")}
        return format_turns(
            df.repartition("tree")
            .withColumns(forward_filled)
            .filter("position IS NOT NULL")
        )

    def format_large(df: DataFrame) -> DataFrame:
        distinct_texts = (
            df.filter("position IS NULL")
            .select(texts.columns)
            .dropDuplicates(["tree", "content"])
        )
        nodes = df.filter("position IS NOT NULL").drop("role", "text")
        return format_turns(inner_join(nodes, distinct_texts, ["tree", "content"]))

    texts = messages.select("tree", "content", "role", "text")
    return route_by_group_size(
        union_by_name([stash(branch_nodes), texts]),
        ["tree"],
        format_small,
        format_large,
    )


def _build_jump_tables(nodes: DataFrame) -> list[DataFrame]:
    """Build binary lifting tables, where table k summarizes the path of up to 2**k messages ending at each node.

    ``above`` is the parent of the path's first message. Paths that have reached a root are omitted from later tables.
    """
    tables = [
        nodes.selectExpr(
            "tree", "node", "parent_id AS above", "1L AS depth", "score AS total"
        )
    ]
    prev_count = None
    # If no additional path reaches its root in an iteration, only cycles remain.
    while (
        active_count := (active := tables[-1].filter("above IS NOT NULL")).count()
    ) not in (0, prev_count):
        ancestors = union_by_name(tables).filter("above IS NULL").unionByName(active)
        ancestors = ancestors.toDF(
            "tree", "above", "beyond", "upper_depth", "upper_total"
        )
        joined = active.join(ancestors, ["tree", "above"], "left")
        sums = [
            "depth + coalesce(upper_depth, 0) AS depth",
            "total + coalesce(upper_total, 0) AS total",
        ]
        tables.append(
            stash(joined.selectExpr("tree", "node", "beyond AS above", *sums))
        )
        prev_count = active_count
    return tables


def _add_ancestors(nodes: DataFrame, jump_table: DataFrame, distance: int) -> DataFrame:
    joined = nodes.join(
        jump_table.filter("above IS NOT NULL").select("tree", "node", "above"),
        ["tree", "node"],
        "left",
    )
    node_and_ancestor = (
        f"stack(2, node, position, above, position - {distance}) AS (node, position)"
    )
    return joined.selectExpr("tree", *_BRANCH_COLUMNS, node_and_ancestor).filter(
        "position > 0"
    )
