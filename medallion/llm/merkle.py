"""A Merkle tree over the rows of a dataset, with a proof for every row.

Rows are leaves in the order of a key, in one tree for each group; the groups' roots are
the leaves of the top tree. Every `WIDTH` consecutive nodes are hashed into their parent.

A block of consecutive nodes keeps each level as one string of hexadecimal digits. Parents
are hashes of its fixed-width parts, and what flanks a node within such a part are the
node's siblings. The blocks' last nodes are the nodes of the next round. No task holds more
than one block, however large a tree is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medallion.llm.shared_storage import saved

WIDTH = 8
DIGITS = 64
# Levels that a block is folded by, and the nodes it therefore holds.
LEVELS = 3
BLOCK = WIDTH**LEVELS
# Rows that one task puts in order, about.
ROWS_PER_RANGE = 200_000
# Groups whose roots and proofs, some 2 KB each, are sent to every executor. More of them are joined by a shuffle.
SHARED_GROUPS = 5_000


def leaf_hash(*columns: Column) -> Column:
    """SHA-256 over the columns' lengths and values; null is told apart from an empty text."""
    parts = []
    for c in columns:
        text = c.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _positions(rows: DataFrame) -> DataFrame:
    """Append each row's place `at` within its tree, by `key` and then `node`, and the tree's `size`.

    Rows are cut into ranges that are counted first, so that no task orders a whole tree.
    """
    ranges = max(1, -(-rows.count() // ROWS_PER_RANGE))
    cut = saved(rows.repartitionByRange(ranges, "tree", "key", "node").withColumn("range", F.spark_partition_id()))
    counts = cut.groupBy("tree", "range").agg(F.count("*").alias("n"))
    own = Window.partitionBy("tree")
    counts = counts.select(
        "tree",
        "range",
        (F.sum("n").over(own.orderBy("range")) - F.col("n")).alias("before"),
        F.sum("n").over(own).alias("size"),
    )
    within = Window.partitionBy("tree", "range").orderBy("key", "node")
    placed = cut.withColumn("at", F.row_number().over(within) - 1).join(counts, ["tree", "range"])
    return placed.withColumn("at", F.col("at") + F.col("before")).drop("range", "before")


def _part(level: Column, first: Column, count: Column | int) -> Column:
    """Nodes `first` to `first + count` of a level."""
    start, length = (F.lit(x) if isinstance(x, int) else x for x in (first, count))
    return F.substring(level, (start * DIGITS + 1).cast("int"), (length * DIGITS).cast("int"))


def _parents(level: Column) -> Column:
    """The next level up: a hash for each WIDTH nodes, or fewer at the end."""
    last = F.floor((F.octet_length(level) / DIGITS - 1) / WIDTH).cast("int")
    hashes = F.transform(F.sequence(F.lit(0), last), lambda p: F.sha2(_part(level, p * WIDTH, WIDTH), 256))
    return F.encode(F.array_join(hashes, ""), "utf-8")


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row per block of `nodes` (tree, at, size, node and others) with its entries and levels 0 to LEVELS."""
    entry = F.struct("at", *(c for c in nodes.columns if c not in ("tree", "at", "size")))
    in_order = F.array_sort(F.collect_list(entry), lambda a, b: (a["at"] - b["at"]).cast("int"))
    blocks = nodes.groupBy("tree", "size", F.floor(F.col("at") / BLOCK).alias("block")).agg(in_order.alias("entries"))
    digits = F.array_join(F.col("entries.node"), "")
    blocks = blocks.withColumn("level_0", F.encode(digits, "utf-8"))
    for i in range(LEVELS):
        level = F.col(f"level_{i}")
        # a tree that is one node by now grows no further
        grows = F.col("size") > WIDTH**i
        blocks = blocks.withColumn(f"level_{i + 1}", F.when(grows, _parents(level)).otherwise(level))
    return blocks


def _steps(place: Column) -> Column:
    """The siblings left and right of a node at `place` in its block, on each level that the tree has."""
    steps = []
    for i in range(LEVELS):
        node = F.floor(place / WIDTH**i).cast("int")
        start = (F.floor(node / WIDTH) * WIDTH).cast("int")
        level = F.col(f"level_{i}")
        left = _part(level, start, node - start)
        right = _part(level, node + 1, start + WIDTH - node - 1)
        steps.append(F.when(F.col("size") > WIDTH**i, F.struct(left.alias("left"), right.alias("right"))))
    return F.filter(F.array(*steps), lambda s: s.isNotNull())


def _folded(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fold all trees of `nodes` to their roots.

    Returns each node's tree and other columns with its `steps` to the root, and the roots (tree, root).
    """
    blocks = saved(_blocks(nodes))
    root = F.decode(F.col(f"level_{LEVELS}"), "utf-8")
    if blocks.where(F.col("size") > BLOCK).isEmpty():
        roots = blocks.select("tree", root.alias("root"))
        upper = blocks.withColumn("upper", F.array().cast("array<struct<left: binary, right: binary>>"))
    else:
        tops = blocks.select(
            "tree", F.col("block").alias("at"), F.ceil(F.col("size") / BLOCK).alias("size"), root.alias("node"), "block"
        )
        above, roots = _folded(tops)
        upper = blocks.join(above.withColumnRenamed("steps", "upper"), ["tree", "block"])
    first = F.col("block") * BLOCK
    other = [c for c in nodes.columns if c not in ("tree", "at", "size", "node")]
    entries = F.transform(
        "entries", lambda e: F.struct(*(e[c].alias(c) for c in other), _steps(e["at"] - first).alias("own"))
    )
    each = upper.select("tree", "upper", F.explode(entries).alias("e"))
    return each.select("tree", *(F.col(f"e.{c}") for c in other), F.concat("e.own", "upper").alias("steps")), roots


def build(leaves: DataFrame, group_col: str, key_col: str, leaf_col: str) -> DataFrame:
    """Append `subroot`, `root` and `steps` to every leaf.

    `subroot` is the root of the leaf's group and `root` that of all groups, which stand in
    the order of `group_col` with null first. `steps` are the hashes left and right of the
    leaf's path on each level up to `root`. A lone node is its own root. Rows with the same
    key stand in the order of their leaves, null keys first. An empty table gives none.
    """
    group = F.col(group_col).cast("string")
    tree = F.coalesce(F.concat(F.lit("="), group), F.lit(""))
    payload = F.struct(*leaves.columns)
    rows = leaves.select(tree.alias("tree"), F.col(key_col).alias("key"), F.col(leaf_col).alias("node"), payload.alias("row"))
    low, subroots = _folded(_positions(rows).drop("key"))
    subroots = saved(subroots)
    top = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("root").alias("node"), F.col("tree").alias("group"))
    high, root = _folded(_positions(top).drop("key"))
    whole = root.first()
    groups = saved(
        high.select(F.col("group").alias("tree"), F.col("steps").alias("upper"))
        .join(subroots.withColumnRenamed("root", "subroot"), "tree")
        .withColumn("root", F.lit(whole["root"] if whole else None).cast("string"))
    )
    few = groups.count() <= SHARED_GROUPS
    found = low.join(F.broadcast(groups) if few else groups, "tree")
    return found.select("row.*", "subroot", "root", F.concat("steps", "upper").alias("steps"))


def siblings(steps: Column) -> Column:
    """The siblings of a proof as one text, level by level from left to right."""
    return F.array_join(
        F.transform(steps, lambda s: F.concat(F.decode(s["left"], "utf-8"), F.decode(s["right"], "utf-8"))), ""
    )


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its siblings give."""
    node = F.encode(leaf, "utf-8")
    top = F.aggregate(
        steps, node, lambda node, s: F.encode(F.sha2(F.concat(s["left"], node, s["right"]), 256), "utf-8")
    )
    return F.decode(top, "utf-8")
