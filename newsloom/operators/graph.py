"""Iterative graph algorithms that truncate lineage with reliable checkpoints."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from newsloom.functions.numbers import sum_or_zero
from newsloom.operators.joins import lookup, apply_join_hint
from newsloom.workspace import materialize, materialize_with_metrics

_ITERATIONS_PER_CHECKPOINT = 4


def find_roots(parents: DataFrame) -> DataFrame:
    """Return each node's `root` and `depth` in a forest of (node, parent) rows."""
    return _Paths.to_roots(parents).rows.drop("done")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in edges (a, b) with the smallest node of its `component`, ignoring self-loops.

    Every node is attached to its smallest neighbour, the resulting trees are contracted into their
    roots, and this repeats on the contracted graph until no edges remain. The number of nodes at
    least halves every two contractions, regardless of the graph's shape.
    """
    contractions = []
    edges = materialize(_canonicalize_edges(edges))
    while True:
        paths = _Paths.to_roots(
            edges.groupBy(col("b").alias("node")).agg(F.min("a").alias("parent"))
        )
        contractions.append(paths)
        contracted = _canonicalize_edges(
            paths.advance(paths.advance(edges, "a"), "b")
        ).distinct()
        edges, stats = materialize_with_metrics(contracted, edges=F.count("*"))
        if not stats["edges"]:
            break

    resolved = contractions.pop()
    for paths in reversed(contractions):
        resolved = _Paths.of(
            resolved.advance(paths.rows, "root").unionByName(resolved.rows)
        )
    root_nodes = resolved.rows.select("root", "root").distinct()
    return (
        resolved.rows.select("node", "root").union(root_nodes).toDF("node", "component")
    )


def page_rank(
    edges: DataFrame, num_nodes: int, iterations: int, damping: float
) -> DataFrame:
    """Compute each node's PageRank `value`. An edge passes `share` of its `origin`'s value to its `node`.

    All values start at 1. Every node must have an incoming edge.
    """
    edges = materialize(edges)
    contributions = edges.withColumn("value", lit(1.0))
    rank = (1 - damping + damping * F.sum(col("value") * col("share"))).alias("value")
    for iteration in range(1, iterations):
        ranks = (
            contributions.groupBy("node").agg(rank).withColumnRenamed("node", "origin")
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            ranks = materialize(ranks)
        contributions = lookup(edges, apply_join_hint(ranks, num_nodes), ["origin"])
    return contributions.groupBy("node").agg(rank)


@dataclass(frozen=True)
class _Paths:
    """Checkpointed path state per `node`: its current `root`, its `depth` and a `done` flag."""

    rows: DataFrame
    count: int
    text_bytes: int
    unfinished: int

    @classmethod
    def of(cls, df: DataFrame) -> "_Paths":
        df, stats = materialize_with_metrics(
            df,
            count=F.count("*"),
            text_bytes=sum_or_zero(expr("octet_length(string(node) || string(root))")),
            unfinished=expr("count_if(NOT done)"),
        )
        return cls(df, **stats)

    @classmethod
    def to_roots(cls, parents: DataFrame) -> "_Paths":
        """Resolve roots by pointer jumping: each iteration doubles the length of the unfinished paths."""
        paths = cls.of(
            parents.selectExpr("node", "parent AS root", "1 AS depth", "false AS done")
        )
        while paths.unfinished:
            extended = paths._with_onward(
                paths.rows.filter("NOT done"), "root"
            ).selectExpr(
                "node",
                "coalesce(onward.root, root) AS root",
                "depth + zeroifnull(onward.depth) AS depth",
                "coalesce(onward.done, true) AS done",
            )
            paths = cls.of(extended.unionByName(paths.rows.filter("done")))
        return paths

    def advance(self, df: DataFrame, column: str) -> DataFrame:
        """Replace the node in `column` with the root of its path, if it has one."""
        resolved = self._with_onward(df, column).withColumn(
            column, coalesce("onward.root", column)
        )
        return resolved.drop("onward")

    def _with_onward(self, df: DataFrame, column: str) -> DataFrame:
        path_lookup = self.rows.selectExpr(
            f"node AS {column}", "struct(root, depth, done) AS onward"
        )
        return lookup(
            df,
            apply_join_hint(path_lookup, self.count, self.text_bytes),
            [column],
            "left",
        )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("a != b").selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
