"""Embedding near-duplicates from cover trees, exact at a cosine threshold.

Unit vectors lie at a distance that follows from their cosine, so a cosine threshold is
a radius. Vectors are dealt into blocks, and a cover tree is built for each: nested
levels of centres with halving radii, each node with the true radius of what it covers.
Two trees are walked together from their roots. A pair of nodes farther apart than the
radius plus both covering radii holds no link and is dropped; a pair that is near
enough as a whole is linked without looking at its vectors; all others are opened.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medallion.llm.components import components
from medallion.llm.shared_storage import saved

MAX_CELLS = 1024
SLACK = 1e-6  # bounds are widened by this against rounding; vectors decide exactly
COARSE = 1e-4  # the same for bounds in single precision


@dataclass
class Level:
    """Nodes of one level: centre and covering radius, and their ranges of children and of leaves."""

    centre: np.ndarray
    radius: np.ndarray
    first: np.ndarray
    last: np.ndarray
    leaf: np.ndarray
    leaf_end: np.ndarray


def _net(points: np.ndarray, radius: float, group: np.ndarray) -> np.ndarray:
    """For each point the index of its centre: no two centres of a group are within the radius."""
    points, least = points.astype(np.float32), 1 - radius**2 / 2
    owner = np.arange(len(points))
    edges = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    ends = np.append(edges[1:], len(group))
    for start, end in zip(edges[ends - edges > 1], ends[ends - edges > 1]):
        left = np.arange(start, end)
        while len(left):
            head, own = left[:256], points[left[:256]]
            near = own @ own.T >= least
            free = ~np.tril(near, -1).any(axis=1)
            for i in np.flatnonzero(~free):
                free[i] = not near[i, :i][free[:i]].any()
            chosen = np.flatnonzero(free)
            alike = points[left] @ own[chosen].T
            best = alike.argmax(axis=1)
            inside = alike[np.arange(len(left)), best] >= least
            inside[: len(head)] = True
            best[chosen] = np.arange(len(chosen))
            owner[left[inside]] = head[chosen][best[inside]]
            left = left[~inside]
    return owner


class CoverTree:
    """Nested levels over unit vectors; `order` gives each leaf's place in the input.

    A level wider than `widest` that doesn't at least halve a sample of the points repeats
    the level above: its few wide nodes would have to be opened against nearly all others.
    """

    def __init__(self, points: np.ndarray, smallest: float, widest: float):
        order = np.arange(len(points))
        groups, centres, radius = [np.zeros(len(points), np.int64)], [order * 0], 1.0
        while radius >= smallest:
            sample = points[:1024]
            if radius > widest and 2 * len(np.unique(_net(sample, radius, np.zeros(len(sample))))) > len(sample):
                groups.append(groups[-1])
                centres.append(centres[-1])
                radius /= 2
                continue
            owner = order[_net(points[order], radius, groups[-1])]
            ranked = np.lexsort((owner, groups[-1]))
            order, owner = order[ranked], owner[ranked]
            groups, centres = [g[ranked] for g in groups], [c[ranked] for c in centres]
            new = (owner[1:] != owner[:-1]) | (groups[-1][1:] != groups[-1][:-1])
            groups.append(np.concatenate([[0], np.cumsum(new)]))
            centres.append(owner)
            radius /= 2
        groups.append(np.arange(len(points)))
        centres.append(order)
        self.order = order
        self.levels: list[Level] = []
        for i, (group, centre) in enumerate(zip(groups, centres)):
            starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            ends = np.append(starts[1:], len(points))
            middle = points[centre[starts]]
            apart = 2 - 2 * np.einsum("ij,ij->i", points[order], middle[group])
            covers = np.sqrt(np.maximum(np.maximum.reduceat(apart, starts), 0))
            below = groups[min(i + 1, len(groups) - 1)]
            self.levels.append(Level(middle, covers, below[starts], below[ends - 1] + 1, starts, ends))
        self.levels[-1].radius[:] = 0


def _bound_factors(one: Level, other: Level, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Two matrices whose product is negative where two nodes are too far apart to hold a link.

    With centres x, y and covering radii r, s, a link needs |x - y| <= reach + r + s. For
    unit vectors that is x*y + (reach + r)s + (reach + r)^2/2 + s^2/2 - 1 >= 0, a sum of
    products, so that one matrix product tests all pairs.
    """
    r, s = one.radius + reach + COARSE, other.radius
    left = np.column_stack([one.centre, r, r**2 / 2 - 1, np.ones(len(r))])
    right = np.column_stack([other.centre, s, np.ones(len(s)), s**2 / 2])
    return left.astype(np.float32), right.astype(np.float32)


def linked_nodes(
    a: CoverTree, b: CoverTree, cosine: float, width: int = 1 << 18
) -> Iterator[tuple[Level, np.ndarray, Level, np.ndarray]]:
    """Walk two trees of equal depth: pairs of nodes all of whose leaves have at least this cosine.

    Together they hold every such pair of leaves once. About `width` pairs are open at a time.
    """
    reach = np.sqrt(2 - 2 * cosine)
    bottom = len(a.levels) - 1

    def sift(depth: int, x: np.ndarray, y: np.ndarray, apart: np.ndarray):
        """Split pairs, given their squared distance, into linked as a whole, hopeless and to be opened."""
        one, other = a.levels[depth], b.levels[depth]
        if depth == bottom:
            near = np.einsum("ij,ij->i", one.centre[x], other.centre[y]) >= cosine
            yield one, x[near], other, y[near]
            return
        covers = one.radius[x] + other.radius[y]
        whole = (reach - SLACK > covers) & (apart <= np.maximum(reach - SLACK - covers, 0) ** 2)
        yield one, x[whole], other, y[whole]
        maybe = ~whole & (apart <= (reach + SLACK + covers) ** 2)
        if maybe.any():
            yield from children(depth, x[maybe], y[maybe])

    def children(depth: int, x: np.ndarray, y: np.ndarray):
        one, other = a.levels[depth], b.levels[depth]
        below, beside = a.levels[depth + 1], b.levels[depth + 1]
        rows, columns = one.last[x] - one.first[x], other.last[y] - other.first[y]
        large = rows * columns > width
        if large.any():
            left, right = _bound_factors(below, beside, reach)
        for i in np.flatnonzero(large):
            low, high = other.first[y[i]], other.last[y[i]]
            for top in range(one.first[x[i]], one.last[x[i]], 512):
                rest = left[top : min(top + 512, one.last[x[i]])]
                for side in range(low, high, 4096):
                    across = right[side : min(side + 4096, high)]
                    p, q = np.divmod(np.flatnonzero(rest @ across.T >= 0), len(across))
                    if len(p):
                        p, q = p + top, q + side
                        apart = 2 - 2 * np.einsum("ij,ij->i", below.centre[p], beside.centre[q])
                        yield from sift(depth + 1, p, q, apart)
        x, y, rows, columns = x[~large], y[~large], rows[~large], columns[~large]
        sizes = np.cumsum(rows * columns)
        start = 0
        while start < len(x):
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + width, side="right")))
            count, across = (rows * columns)[start:end], columns[start:end]
            pair = np.repeat(np.arange(end - start), count)
            step = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
            p = one.first[x[start:end]][pair] + step // across[pair]
            q = other.first[y[start:end]][pair] + step % across[pair]
            yield from sift(depth + 1, p, q, 2 - 2 * np.einsum("ij,ij->i", below.centre[p], beside.centre[q]))
            start = end

    root = np.zeros(1, np.int64)
    yield from sift(0, root, root, 2 - 2 * np.einsum("ij,ij->i", a.levels[0].centre, b.levels[0].centre))


class Joined:
    """Groups of joined numbers; every number knows its group's smallest."""

    def __init__(self, n: int):
        self.lead = np.arange(n)

    def join(self, x: np.ndarray, y: np.ndarray) -> None:
        x, y = self.lead[x], self.lead[y]
        while (x != y).any():
            pairs = np.unique(np.stack([np.maximum(x, y), np.minimum(x, y)])[:, x != y], axis=1)
            np.minimum.at(self.lead, pairs[0], pairs[1])
            while (self.lead[self.lead] != self.lead).any():
                self.lead = self.lead[self.lead]
            x, y = self.lead[pairs[0]], self.lead[pairs[1]]


def _ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number of some ranges, and which range it is from."""
    size = last - first
    which = np.repeat(np.arange(len(size)), size)
    return np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size) + first[which], which


def links_within(points: list[np.ndarray], copies: list[np.ndarray], cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links between two blocks of unit vectors, or inside one if a single block is given.

    Returns, for the vectors of all blocks in turn, how many copies of others each is
    linked with, and the number of the first vector that its links lead to.
    """
    reach = np.sqrt(2 - 2 * cosine)
    trees = [CoverTree(p, reach / 4, 2 * reach) for p in points]
    weights = [np.concatenate([[0], np.cumsum(c[t.order])]) for c, t in zip(copies, trees)]
    change = [np.zeros(len(p) + 1, np.int64) for p in points]
    shift = len(points[0]) if len(points) == 2 else 0
    joined = Joined(sum(map(len, points)))
    for one, x, other, y in linked_nodes(trees[0], trees[-1], cosine):
        if not len(x):
            continue
        a, a_end, b, b_end = one.leaf[x], one.leaf_end[x], other.leaf[y], other.leaf_end[y]
        sides = [(change[0], a, a_end, weights[-1][b_end] - weights[-1][b])]
        if len(points) == 2:
            sides.append((change[1], b, b_end, weights[0][a_end] - weights[0][a]))
        for total, first, last, amount in sides:
            np.add.at(total, first, amount)
            np.add.at(total, last, -amount)
        leaf, which = _ranges(a, a_end)
        joined.join(trees[0].order[leaf], trees[-1].order[b[which]] + shift)
        leaf, which = _ranges(b, b_end)
        joined.join(trees[-1].order[leaf] + shift, trees[0].order[a[which]])
    links = []
    for total, tree, own in zip(change, trees, copies):
        count = np.empty(len(own), np.int64)
        count[tree.order] = np.cumsum(total)[:-1]
        links.append(count - own if len(points) == 1 else count)  # a vector also finds itself
    return np.concatenate(links), joined.lead


def _unit(vectors: pd.Series) -> np.ndarray:
    raw = np.stack(vectors.to_numpy()).astype(np.float64)
    raw /= np.abs(raw).max(axis=1, keepdims=True)  # very small and very large components stay finite
    return raw / np.linalg.norm(raw, axis=1, keepdims=True)


def _block_pair(cosine: float):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["block", "node"], ignore_index=True)
        blocks = [rows[rows["block"] == b] for b in rows["block"].unique()]
        if len(blocks) < len(set(key)):
            return pd.DataFrame({"node": [], "lead": [], "links": []}, dtype="int64")
        points, copies = [_unit(b["embedding"]) for b in blocks], [b["copies"].to_numpy() for b in blocks]
        links, lead = links_within(points, copies, cosine)
        node = rows["node"].to_numpy()
        return pd.DataFrame({"node": node, "lead": node[lead], "links": links})[links > 0]

    return run


LINKS = "node long, lead long, links long"
# Pairs of blocks that are sent to every executor, 12 bytes each; more of them are joined by a shuffle.
SENT_PAIRS = 1_000_000


def _dealt(vectors: DataFrame, count: int, block_rows: int, reach: float) -> tuple[DataFrame, DataFrame]:
    """Deal vectors into blocks around some of them; returns them and the pairs (x, y) of blocks that may hold links.

    Blocks of cells that lie too far apart are never compared. A crowded cell has several blocks.
    """
    place = F.xxhash64("node")
    cells = min(-(-count // block_rows), MAX_CELLS)
    pivots = _unit(vectors.orderBy(place).limit(cells).select("embedding").toPandas()["embedding"])

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                near = _unit(rows["embedding"]) @ pivots.T
                cell = near.argmax(axis=1)
                apart = np.sqrt(np.maximum(2 - 2 * near[np.arange(len(cell)), cell], 0))
                yield rows.assign(cell=cell, apart=apart)

    schema = "node long, copies long, embedding array<double>, cell int, apart double"
    placed = saved(vectors.mapInPandas(nearest, schema))
    sizes = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("apart").alias("radius")).orderBy("cell").toPandas()
    parts = -(-sizes["n"].to_numpy() // block_rows)
    first = np.cumsum(parts) - parts
    middle = pivots[sizes["cell"]]
    apart = np.sqrt(np.maximum(2 - 2 * (middle @ middle.T), 0))
    radius = sizes["radius"].to_numpy()
    near = np.argwhere(np.triu(apart <= reach + SLACK + radius[:, None] + radius[None, :]))
    blocks = {int(c): (int(f), int(p)) for c, f, p in zip(sizes["cell"], first, parts)}
    first_of = F.create_map(*[F.lit(x) for c, (f, _) in blocks.items() for x in (c, f)])[F.col("cell")]
    parts_of = F.create_map(*[F.lit(x) for c, (_, p) in blocks.items() for x in (c, p)])[F.col("cell")]
    ranges = [(int(first[a]), int(first[a] + parts[a]) - 1, int(first[b]), int(first[b] + parts[b]) - 1) for a, b in near]
    pairs = (
        vectors.sparkSession.createDataFrame(ranges, "a int, a_last int, b int, b_last int")
        .withColumn("x", F.explode(F.sequence("a", "a_last")))
        .withColumn("y", F.explode(F.sequence("b", "b_last")))
        .where("x <= y")
        .select("x", "y")
    )
    return placed.withColumn("block", (first_of + F.pmod(place, parts_of)).cast("int")).drop("cell", "apart"), pairs


def near_vectors(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    cosine: float = 0.9,
    block_rows: int = 8192,
) -> DataFrame:
    """One row per row of df: its id, n_links, component_id and kept.

    n_links counts the other rows whose vectors have at least this cosine, in double
    precision; component_id is the smallest id that links lead to, the row's own
    included; kept says whether that is the row's own. Vectors that are null, empty or
    zero, or that hold a null, an infinite or a NaN component, link with nothing. Only
    vectors of the same length are compared, one length after another. Equal vectors are
    compared once.

    A task holds two blocks of `block_rows` vectors. In scattered data of many dimensions
    no bound can tell blocks apart, and an exact search then compares all blocks.
    """
    vector = F.col(vector_col).cast("array<double>")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = ~F.coalesce(bad, F.lit(True)) & F.exists(vector, lambda x: x != 0)
    # adding 0.0 makes -0.0 and 0.0 equal
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.when(usable, F.transform(vector, lambda x: x + 0.0)).alias("embedding"))
    same = rows.where("embedding is not null").groupBy("embedding").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    classes = saved(same.select("node", "copies", "embedding"))
    lengths = classes.groupBy(F.size("embedding").alias("length")).agg(F.count("*").alias("n")).where("n > 1").collect()
    found = df.sparkSession.createDataFrame([], LINKS)
    for length, count in lengths:
        alike = classes.where(F.size("embedding") == length)
        dealt, pairs = _dealt(alike, count, block_rows, float(np.sqrt(2 - 2 * cosine)))
        sides = pairs.withColumn("block", F.col("x")).union(pairs.where("x != y").withColumn("block", F.col("y")))
        few = sides.limit(SENT_PAIRS + 1).count() <= SENT_PAIRS
        sent = dealt.join(F.broadcast(sides) if few else sides.hint("merge"), "block")
        found = found.union(saved(sent.groupBy("x", "y").applyInPandas(_block_pair(cosine), LINKS)))
    joined = components(found.select("node", "lead")).toDF("node", "component")
    linked = found.groupBy("node").agg(F.sum("links").alias("links")).join(joined, "node", "left")
    groups = (
        rows.join(classes, "embedding", "left").join(linked, "node", "left")
        .select(
            "id",
            (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
            F.coalesce("component", "node", "id").alias("component"),
        )
    )
    return groups.select(
        F.col("id").alias(id_col),
        "n_links",
        F.col("component").alias("component_id"),
        F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"),
    )
