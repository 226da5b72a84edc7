"""Shuffle metrics from a query's executed plan."""

from pyspark.sql import DataFrame


def count_shuffled_rows(df: DataFrame) -> list[int]:
    """Execute ``df`` and return the number of rows written by each shuffle in the final plan."""
    df.collect()
    row_counts = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Exchange":
            row_counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return row_counts
