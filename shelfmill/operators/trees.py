"""Tree traversal by pointer doubling.

Nodes are rows of ``(tree, node, parent)``, unique by ``tree`` and ``node``. A parent may be null, missing or part
of a cycle. Each node tracks a *walk* covering itself and its nearest ancestors, and each pass extends that walk with
the one that starts where it ends. Depth ``d`` therefore takes about ``log2(d)`` joins, each over only the walks
that are still open, and no task has to hold an entire tree.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    lit,
    struct,
    when,
)

from shelfmill.operators.skew import skew_join
from shelfmill.settings import HOT_KEY_ROWS
from shelfmill.sources.scratch import materialize, materialize_with_metrics

_ZERO_SIZE_EXPRS = ("0L AS children", "0L AS descendants", "0L AS height")


@dataclass(frozen=True)
class _DoublingPass:
    span: int
    hops: DataFrame  # (tree, node, up): the ancestor ``span`` steps above the node
    closed: DataFrame  # (tree, node, walk): the walks completed in this pass
    still_open: DataFrame
    stalled: bool  # true if no walk completed in this pass


def trace_paths(nodes: DataFrame, root_parent: int = 0) -> DataFrame:
    """Compute the path from each node's topmost ancestor to the node. ``nodes`` must also have a ``label`` column.

    Returns ``(tree, node, top, rooted, path)``. ``rooted`` is true if the parent of ``top`` is ``root_parent``,
    and ``path`` lists the labels from ``top`` down. All three are null if the walk reaches a cycle.
    """
    walks = _init_walks(
        nodes, col("parent") != root_parent, top=col("node"), path=array("label")
    )
    results = [walks.filter("NOT walk.open")]
    for step in _iter_doubling_passes(
        walks, top=col("above.top"), path=concat("above.path", "walk.path")
    ):
        results.append(step.closed)
        # Among acyclic open walks, the one closest to its top always completes in the next pass. If none completed,
        # only long cycles remain, and following them further would just accumulate labels.
        if step.stalled:
            results.append(step.still_open)
            break
    completed_walk = when(~col("walk.open") & ~col("walk.looped"), col("walk"))
    path_info = completed_walk.withField(
        "rooted", col("walk.up").eqNullSafe(root_parent)
    )
    return _union(results).select(
        "tree",
        "node",
        *(path_info[name].alias(name) for name in ("top", "rooted", "path")),
    )


def find_roots(edges: DataFrame) -> DataFrame:
    """Replace each parent with its root. The ``(node, parent)`` edges must be acyclic and have no rows for roots."""
    walks = _init_walks(edges.withColumn("tree", lit(0)), lit(True))
    return _union(step.closed for step in _iter_doubling_passes(walks)).select(
        "node", col("walk.up").alias("parent")
    )


def measure_subtrees(nodes: DataFrame) -> DataFrame:
    """Return ``(tree, node, children, descendants, height)``, counting each descendant once even in a cycle.

    Sizes are propagated up the hops of the doubling passes, longest first. Every distance has a unique
    decomposition into distinct powers of two, so each descendant is counted exactly once without enumerating
    ancestor-descendant pairs.
    """
    walks = _init_walks(nodes, col("parent") != col("node"))
    passes = list(_iter_doubling_passes(walks))
    cyclic = _union(step.closed for step in passes).filter("walk.looped")
    cyclic = cyclic.select(
        "tree", "node", col("walk.low").alias("loop"), col("walk.low_at").alias("place")
    )

    node_attrs = walks.select("tree", "node", "walk.up").unionByName(
        cyclic, allowMissingColumns=True
    )
    sizes = materialize(
        _sum_partial_sizes(
            _propagate_subtree_sizes(passes, marked=cyclic.filter("node = loop")),
            node_attrs,
        )
    )
    cycle_sizes = _measure_cycles(sizes.filter("loop IS NOT NULL"))
    return sizes.filter("NOT on_loop").select(cycle_sizes.columns).union(cycle_sizes)


def _init_walks(
    nodes: DataFrame, follows_parent: Column, **extra_fields: Column
) -> DataFrame:
    """Return ``(tree, node, walk)`` with a single-node walk for each node.

    The ``walk`` struct records whether it is still ``open`` or has ``looped``, the parent of its last node (``up``),
    its minimum node ID and the distance to that node (``low``, ``low_at``), and any ``extra_fields``.
    """
    walk = struct(
        coalesce(follows_parent, lit(False)).alias("open"),
        lit(False).alias("looped"),
        col("parent").alias("up"),
        col("node").alias("low"),
        lit(0).cast("bigint").alias("low_at"),
        *(value.alias(name) for name, value in extra_fields.items()),
    )
    return materialize(nodes.select("tree", "node", walk.alias("walk")))


def _extend_walk(span: int, extra_fields: Mapping[str, Column]) -> Column:
    """Extend a ``walk`` of ``span`` nodes with its ancestor's walk, ``above``, if there is one.

    Visiting the minimum node twice proves there is a cycle. From then on, ``low`` is the minimum node of that cycle.
    """
    min_revisited = col("above.low") == col("walk.low")
    has_cycle = col("above.looped") | min_revisited
    use_ancestor_min = ~min_revisited & (
        col("above.looped") | (col("above.low") < col("walk.low"))
    )
    extended_walk = struct(
        (col("above.open") & ~has_cycle).alias("open"),
        has_cycle.alias("looped"),
        col("above.up").alias("up"),
        when(use_ancestor_min, col("above.low"))
        .otherwise(col("walk.low"))
        .alias("low"),
        when(use_ancestor_min, col("above.low_at") + span)
        .otherwise(col("walk.low_at"))
        .alias("low_at"),
        *(when(~has_cycle, value).alias(name) for name, value in extra_fields.items()),
    )
    return when(
        col("above").isNull(), col("walk").withField("open", lit(False))
    ).otherwise(extended_walk)


def _iter_doubling_passes(
    walks: DataFrame, **extra_fields: Column
) -> Iterator[_DoublingPass]:
    """Yield doubling passes until no walk is open. ``extra_fields`` are expressions over ``walk`` and ``above``."""
    ancestor_walks, span = walks, 1
    while True:
        open_walks = walks.filter("walk.open").withColumn("up", col("walk.up"))
        joined = skew_join(
            open_walks,
            ancestor_walks.toDF("tree", "up", "above"),
            ["tree", "up"],
            "left",
        )
        extended, metrics = materialize_with_metrics(
            joined.withColumn("walk", _extend_walk(span, extra_fields)),
            tried=count("*"),
            still_open=count_if("walk.open"),
        )
        walks = extended.select("tree", "node", "walk")
        hops = extended.filter("above.open IS NOT NULL").select("tree", "node", "up")
        stalled = metrics["still_open"] == metrics["tried"]
        yield _DoublingPass(
            span,
            hops,
            walks.filter("NOT walk.open"),
            walks.filter("walk.open"),
            stalled,
        )
        if not metrics["still_open"]:
            return
        # The next pass can only reach nodes that this pass reached, so older walks can be dropped from the lookup.
        ancestor_walks = walks.union(
            extended.filter("NOT above.open").select("tree", "up", "above").distinct()
        )
        span *= 2


def _propagate_subtree_sizes(
    passes: Sequence[_DoublingPass], marked: DataFrame
) -> DataFrame:
    """Return partial sizes that sum to the subtree size of every node that is not ``on_loop``.

    ``marked`` holds one node per cycle. Its ``on_loop`` flag propagates up with the sizes, so it reaches exactly
    the nodes of that cycle.
    """
    partial_sizes = marked.selectExpr(
        "tree", "node", *_ZERO_SIZE_EXPRS, "true AS on_loop"
    )
    for step in reversed(passes):
        stack_expr = f"""stack(2,
            node, 0L, descendants, height, on_loop,
            up, 1L, descendants + 1, height + {step.span}, on_loop
        ) AS (node, children, descendants, height, on_loop)"""
        partial_sizes = (
            _sum_partial_sizes(partial_sizes, step.hops)
            .selectExpr("tree", stack_expr)
            .filter("node IS NOT NULL")
        )
    return partial_sizes


def _sum_partial_sizes(sizes: DataFrame, node_attrs: DataFrame) -> DataFrame:
    """Aggregate the partial sizes per node and attach its columns from ``node_attrs``, in a single shuffle."""
    combined = sizes.unionByName(
        node_attrs.selectExpr("*", *_ZERO_SIZE_EXPRS, "false AS on_loop"),
        allowMissingColumns=True,
    )
    return combined.groupBy("tree", "node").agg(
        *(F.sum(name).alias(name) for name in ("children", "descendants")),
        *(
            F.max(name).alias(name)
            for name in ("height", "on_loop", *node_attrs.drop("tree", "node").columns)
        ),
    )


def _measure_cycles(nodes: DataFrame) -> DataFrame:
    """Compute subtree sizes for cycle nodes. Every node on or attached to a cycle descends from each of its nodes.

    ``place`` is a node's distance to the cycle's minimum node, and ``reach`` adds the height of its tallest attached
    branch. A branch at a smaller ``place`` must wrap around past the minimum node, which adds the cycle length.
    The height is therefore a running maximum, computed within blocks of ``place`` values and then across blocks.
    """
    # Group each cycle node with its off-cycle children. Its own row accounts for its child on the cycle.
    on_cycle = col("on_loop")
    cycle_nodes = materialize(
        nodes.groupBy(
            "tree",
            "loop",
            when(on_cycle, col("node")).otherwise(col("up")).alias("node"),
        )
        .agg(
            F.max(when(on_cycle, col("place"))).alias("place"),
            count("*").alias("children"),
            F.sum(when(on_cycle, 1).otherwise(col("descendants") + 1)).alias("weight"),
            F.max(when(on_cycle, 0).otherwise(col("height") + 1)).alias("branch"),
        )
        .filter("place IS NOT NULL")
        .selectExpr(
            "*",
            "place + branch AS reach",
            f"place DIV {HOT_KEY_ROWS.of(nodes.sparkSession)} AS block",
        )
    )

    cycle_window = Window.partitionBy("tree", "loop")
    preceding_blocks = cycle_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_stats = (
        cycle_nodes.groupBy("tree", "loop", "block")
        .agg(
            count("*").alias("length"),
            F.sum("weight").alias("weight"),
            F.max("reach").alias("reach"),
        )
        .select(
            "tree",
            "loop",
            "block",
            F.sum("length").over(cycle_window).alias("length"),
            (F.sum("weight").over(cycle_window) - 1).alias("descendants"),
            F.max("reach").over(cycle_window).alias("reach_overall"),
            F.max("reach").over(preceding_blocks).alias("reach_before"),
        )
    )
    block_window = Window.partitionBy("tree", "loop", "block").orderBy("place")
    prior_max = greatest(
        "reach_before",
        F.max("reach").over(block_window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    height = greatest("reach_overall", prior_max + col("length")) - col("place")
    return cycle_nodes.join(block_stats, ["tree", "loop", "block"]).select(
        "tree", "node", "children", "descendants", height.alias("height")
    )


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)
