"""Helpers for inspecting a DataFrame's executed physical plan."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def shuffles(df: DataFrame) -> list[tuple[str, int, int]]:
    """Execute ``df`` and return the schema, records written and bytes written for each shuffle."""
    df.collect()
    nodes = _walk_plan(df._jdf.queryExecution().executedPlan())
    exchanges = (
        node
        for node in nodes
        if node.getClass().getSimpleName() == "ShuffleExchangeExec"
    )
    return [
        (
            node.schema().catalogString(),
            _get_metric(node, "shuffleRecordsWritten"),
            _get_metric(node, "shuffleBytesWritten"),
        )
        for node in exchanges
    ]


def _get_metric(node, name: str) -> int:
    return node.metrics().apply(name).value()


def _walk_plan(node) -> Iterator:
    yield node
    node_type = node.getClass().getSimpleName()
    children = node.children()
    if node_type == "AdaptiveSparkPlanExec":
        yield from _walk_plan(node.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from _walk_plan(node.plan())
    for i in range(children.size()):
        yield from _walk_plan(children.apply(i))
