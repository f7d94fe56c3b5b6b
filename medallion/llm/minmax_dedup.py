"""Near-duplicate documents by min-max hashing.

A document is the set of its distinct five-word shingles. Each permutation of the
shingle hashes gives two signature values, its minimum and its maximum, so half the
permutations are hashed for a signature of the same length. Documents that agree on a
band of values are compared on their full sets. Links are transitive: a group is
everything that can be reached by links.

Large groups don't grow into pairs. Documents with equal sets are one node from the
start. In each bucket all others are first compared with one member only, the leader.
A last pass compares those members of a bucket that no chain of links joins by then.
It decides nearly all of them inside the join, by a bound from 128 bytes a document
that loses no link, so that only likely links come out as pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from medallion.llm.components import components
from medallion.llm.shared_storage import rows_by_id, saved
from medallion.llm.text_batches import Texts, mixed, with_text_columns


LEADER_TURNS = 1
MARK_WORDS = 16


@dataclass(frozen=True)
class NearDuplicates:
    """Shingle width, similarity in percent and signature size.

    At a similarity of 0.85, 25 bands of 5 values miss a link once in two million
    pairs; at 0.8, once in twenty thousand.
    """

    width: int = 5
    percent: int = 85
    bands: int = 25
    band_values: int = 5


def shingles(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, in rising order, and where each text's begin.

    A text with fewer words than `width` has one shingle, its whole sequence; one without words has none.
    """
    runs, at = texts.windows(width)
    count = np.diff(texts.word_bounds)
    owner = np.repeat(np.arange(len(count)), count)
    who = owner[at]
    few = np.flatnonzero((count > 0) & (count < width))
    if len(few):
        words = texts.hashes(*texts.words)
        first = texts.word_bounds[few]
        whole = np.zeros(len(few), np.uint64)
        for i in range(width - 1):
            more = i < count[few]
            whole[more] = mixed(whole[more] + words[first[more] + i] + np.uint64(i))
        runs, who = np.concatenate([runs, whole]), np.concatenate([who, few])
    ranked = np.lexsort((runs, who))
    runs, who = runs[ranked], who[ranked]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (who[1:] != who[:-1])
    return runs[new], np.searchsorted(who[new], np.arange(len(count) + 1))


def parity_marks(found: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For sets of hashes that begin at `starts`, 1,024 bits each: bit i tells whether an odd number of hashes fall on i.

    Every bit in which two sets differ needs a hash that only one of them has.
    """
    bit = np.uint64(1) << (found >> np.uint64(4) & np.uint64(63))
    word = found >> np.uint64(60)
    parts = [np.bitwise_xor.reduceat(bit * (word == i), starts) for i in range(MARK_WORDS)]
    return np.stack(parts, axis=1)


def _signer(rules: NearDuplicates):
    permutations = -(-rules.bands * rules.band_values // 2)
    factors = np.random.default_rng(5).integers(1, 2**63, permutations, dtype=np.uint64) | np.uint64(1)
    salts = mixed(np.arange(1, rules.bands * rules.band_values + 1, dtype=np.uint64))

    def compute(column: pa.Array, _) -> list:
        found, bounds = shingles(Texts.of(column, lower=True), rules.width)
        size = np.diff(bounds)
        filled = np.flatnonzero(size)
        starts = bounds[:-1][filled]
        signature = np.zeros((len(filled), 2 * permutations), np.uint64)
        digest = np.zeros((2, len(size)), np.uint64)
        marks = np.zeros((len(filled), MARK_WORDS), np.uint64)
        if len(filled):
            for i, factor in enumerate(factors):
                turned = found * factor
                turned ^= turned >> np.uint64(32)
                signature[:, 2 * i] = np.minimum.reduceat(turned, starts)
                signature[:, 2 * i + 1] = np.maximum.reduceat(turned, starts)
            marks = parity_marks(found, starts)
            digest[0, filled] = np.add.reduceat(found, starts)
            digest[1, filled] = np.add.reduceat(mixed(found), starts)
        used = signature[:, : rules.bands * rules.band_values] * salts
        bands = mixed(used.reshape(len(filled), rules.bands, rules.band_values).sum(axis=2, dtype=np.uint64) + salts[: rules.bands])
        ends = np.concatenate([[0], np.cumsum(size > 0)]).astype(np.int32)
        return [
            size.astype(np.int64),
            *digest.view(np.int64),
            *(
                pa.ListArray.from_arrays(ends * np.int32(x.shape[1]), pa.array(x.ravel().view(np.int64)))
                for x in (bands, marks)
            ),
        ]

    return compute


_SIGNED = StructType(
    [StructField(c, LongType()) for c in ("n_shingles", "set_a", "set_b")]
    + [StructField(c, ArrayType(LongType())) for c in ("bands", "marks")]
)
_SETS = StructType([StructField("shingles", ArrayType(LongType()))])


def _sets(docs: DataFrame, width: int) -> DataFrame:
    def make():
        def compute(column: pa.Array, _) -> list:
            found, bounds = shingles(Texts.of(column, lower=True), width)
            return [pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(found.view(np.int64)))]

        return compute

    return with_text_columns(docs, "text", _SETS, make).select("id", "shingles")


def _may_link(percent: int) -> Column:
    """False only for pairs whose sets can't be similar enough.

    Rows hold n_a, n_b (set sizes) and marks_a, marks_b. Sets of n_a + n_b elements, d of
    them in one set only, are similar enough if (100 + percent) d <= (100 - percent)(n_a + n_b).
    """
    differ = sum(F.bit_count(F.col("marks_a")[i].bitwiseXOR(F.col("marks_b")[i])) for i in range(MARK_WORDS))
    least = F.greatest(differ, F.abs(F.col("n_a") - F.col("n_b")))
    return (100 + percent) * least <= (100 - percent) * (F.col("n_a") + F.col("n_b"))


def _confirmed(docs: DataFrame, pairs: DataFrame, rules: NearDuplicates) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    ids = saved(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    sets = _sets(rows_by_id(docs, ids, "id", "left_semi"), rules.width)
    both = (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
        .withColumn("common", F.size(F.array_intersect("x", "y")))
    )
    union = F.size("x") + F.size("y") - F.col("common")
    return both.where(100 * F.col("common") >= rules.percent * union).select("a", "b")


def near_duplicates(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: NearDuplicates = NearDuplicates()
) -> DataFrame:
    """One row per row of df: its id, n_shingles, component_id and kept.

    component_id is the smallest id that links lead to, the row's own included, and kept
    says whether that is the row's own. A text that is null or has no words links with
    nothing. Rows that repeat an id with the same text share its group. Rows without an id
    get their n_shingles and a null group, and are kept.
    """
    docs = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = saved(with_text_columns(docs, "text", _SIGNED, lambda: _signer(rules)).drop("text"))
    same = ["n_shingles", "set_a", "set_b"]
    nodes = signed.where("n_shingles > 0 and id is not null").groupBy(*same).agg(F.min("id").alias("node"))
    classes = saved(nodes)
    rows = signed.select("id", F.explode("bands").alias("bucket")).where("id is not null")
    rows = rows.join(classes.select(F.col("node").alias("id")), "id", "left_semi").distinct()
    shared = rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = rows.join(shared, "bucket").select("bucket", F.col("id").alias("node"), "n")
    # a document in many large buckets lies in the middle of a group
    middle = saved(members.groupBy("node").agg(F.sum("n").alias("weight")))
    members = saved(members.drop("n").join(middle, "node"))
    sketches = saved(
        signed.join(middle.select(F.col("node").alias("id")), "id").select("id", F.col("n_shingles").alias("n"), "marks")
    )

    links, groups = None, None
    for turn in range(LEADER_TURNS + 1):
        placed = _open_members(members, groups)
        if turn < LEADER_TURNS:
            pairs = _with_leaders(placed, sketches, turn, rules.percent)
        else:
            pairs = _not_joined(placed, sketches, rules.percent)
        pairs = saved(pairs)
        if not pairs.isEmpty():
            found = _confirmed(docs, pairs, rules)
            links = saved(found if links is None else links.union(found))
            groups = components(links)
    result = signed.join(classes, same, "left")
    if groups is not None:
        result = result.join(groups.toDF("node", "component"), "node", "left")
    else:
        result = result.withColumn("component", F.lit(None).cast("long"))
    component = F.coalesce("component", "node", "id")
    return result.select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.when(F.col("id").isNotNull(), component).alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def _open_members(members: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Members of those buckets that links don't join as a whole yet, with their component."""
    if groups is None:
        return members.withColumn("component", F.col("node"))
    placed = members.join(groups.toDF("node", "component"), "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    spread = placed.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y"))
    return placed.join(spread.where("x != y").select("bucket"), "bucket")


def _with_leaders(members: DataFrame, sketches: DataFrame, turn: int, percent: int) -> DataFrame:
    """Pairs (a > b) of each member and its bucket's leader that may be links.

    The first leader is the member nearest the middle. The next ones are chosen by a
    hash that differs by bucket and turn, so that a document meets many leaders.
    """
    rank = F.struct("weight", "node") if not turn else F.xxhash64("node", "bucket", F.lit(turn))
    lead = members.groupBy("bucket").agg(F.max_by("node", rank).alias("lead"), F.max_by("component", rank).alias("other"))
    pairs = members.join(lead, "bucket").where("component != other")
    pairs = pairs.select(F.greatest("node", "lead").alias("a"), F.least("node", "lead").alias("b")).distinct()
    one, other = sketches.toDF("a", "n_a", "marks_a"), sketches.toDF("b", "n_b", "marks_b")
    return pairs.join(one, "a").join(other, "b").where(_may_link(percent)).select("a", "b").distinct()


def _not_joined(members: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """All pairs (a > b) within a bucket that no links join yet and that may be links."""
    marked = members.join(sketches.withColumnRenamed("id", "node"), "node")
    one, other = (
        marked.select("bucket", *(F.col(c).alias(f"{c}_{side}") for c in ("node", "component", "n", "marks")))
        for side in "ab"
    )
    apart = (one["bucket"] == other["bucket"]) & (F.col("node_a") > F.col("node_b"))
    pairs = one.join(other, apart & (F.col("component_a") != F.col("component_b")) & _may_link(percent))
    return pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def keep_first(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: NearDuplicates = NearDuplicates()
) -> DataFrame:
    """The rows of df that lead their group, with df's own columns.

    The leader has the smallest id. Where ids are missing or repeat, they don't tell rows
    apart; leaders are then chosen by a hash of id and text, and of equal rows one stays.
    """
    ids = df.groupBy(id_col).agg(F.count("*").alias("n"))
    if ids.where((F.col("n") > 1) | F.col(id_col).isNull()).isEmpty():
        gone = saved(near_duplicates(df, id_col, text_col, rules).where("not kept").select(id_col))
        return rows_by_id(df, gone, id_col, "left_anti")
    keyed = df.withColumn("_key", F.xxhash64(id_col, text_col))
    found = near_duplicates(keyed, "_key", text_col, rules)
    gone = saved(found.where("not kept").select("_key").distinct())
    again = saved(found.where("kept").groupBy("_key").count().where("count > 1").select("_key"))
    kept = rows_by_id(keyed, gone, "_key", "left_anti")
    one_each = rows_by_id(kept, again, "_key", "left_semi").dropDuplicates(["_key"])
    return rows_by_id(kept, again, "_key", "left_anti").unionByName(one_each).select(*df.columns)
