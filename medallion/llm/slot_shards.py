"""Shards made of fixed virtual slots.

Every record belongs to one of some thousand slots for good, by a hash of its key. A
small table, the slot map, says which shard holds each slot. Slots are given out by
their bytes, so that shards are nearly equal. When the data or the number of shards
changes, a new version of the map moves little more bytes than evenness needs, and only
records of slots that move are rewritten.

Records of one group, such as copies of a text, share a slot and thus a shard. A group that
is larger than a shard's equal share is divided in the map: its parts, which are also
fixed, by a hash of the records' own ids, have shards of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096
PARTS = 256
# A group stays whole up to this share of a shard.
LARGEST = 1.01


def virtual_slot(*keys: str, slots: int = SLOTS) -> Column:
    """The slot of a record, from 0 to slots - 1. A null key is a value like any other."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def with_slots(records: DataFrame, group_col: str, key_col: str, slots: int = SLOTS) -> DataFrame:
    """Append group_hash and virtual_slot, by the group, and part, by the record's own key; none ever changes."""
    part = F.pmod(F.xxhash64(key_col, F.lit(1)), F.lit(PARTS)).cast("int")
    added = {"group_hash": F.xxhash64(group_col), "virtual_slot": virtual_slot(group_col, slots=slots), "part": part}
    return records.withColumns(added)


def _units(records: DataFrame, divided: DataFrame) -> DataFrame:
    """Append `divided`, the hash of a group that has parts of its own, and remove the part of all other records."""
    marked = records.join(
        F.broadcast(divided.select(F.col("divided").alias("group_hash"), "divided")), "group_hash", "left"
    )
    return marked.withColumn("part", F.when(F.col("divided").isNotNull(), F.col("part")))


def slot_sizes(records: DataFrame, shards: int, size_col: str = "size") -> DataFrame:
    """Rows and bytes of each slot that has records, and of each part of groups larger than a shard's share."""
    groups = records.groupBy(F.col("group_hash").alias("divided")).agg(F.sum(size_col).alias("bytes"))
    most = records.agg(F.sum(size_col) * LARGEST / shards).scalar()
    large = groups.where(F.col("bytes") > most).select("divided")  # fewer than there are shards
    return _units(records, large).groupBy("virtual_slot", "divided", "part").agg(
        F.count("*").alias("rows"), F.sum(size_col).alias("bytes")
    )


def edit_map(sizes: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """The slot map (virtual_slot, divided, part, shard, rows, bytes) for the sizes of slots and the number of shards.

    `divided` and `part` are null but for parts of a group that no shard can hold. A slot or
    part stays where `current` has it while its shard's slots, largest first, fit into an
    equal share of all bytes. The others, and slots that the map doesn't know, go in
    falling order of bytes to the shard that holds least at that moment.
    """
    known = sizes.withColumn("held", F.lit(None).cast("int"))
    if current is not None:
        old = current.where(F.col("shard") < shards).select(
            F.col("virtual_slot").alias("_slot"), F.col("part").alias("_part"), F.col("divided").alias("_divided"),
            F.col("shard").alias("held"),
        )
        alike = (F.col("virtual_slot") == F.col("_slot")) & F.col("part").eqNullSafe(F.col("_part"))
        alike &= F.col("divided").eqNullSafe(F.col("_divided"))
        known = sizes.join(F.broadcast(old), alike, "left").drop("_slot", "_part", "_divided")
    share = sizes.agg(F.sum("bytes") / shards).scalar()
    largest_first = Window.partitionBy("held").orderBy(F.desc("bytes"), "virtual_slot", "divided", "part")
    placed = known.withColumn(
        "stays", F.col("held").isNotNull() & (F.sum("bytes").over(largest_first) <= share)
    )
    # one row of a small struct for each slot, and for each part of the few groups larger than a shard: the order in which slots are given out
    entry = F.struct((-F.col("bytes")).alias("order"), "virtual_slot", "divided", "part", "bytes", "rows", F.when(F.col("stays"), F.col("held")).alias("held"))
    queue = placed.agg(F.array_sort(F.collect_list(entry)).alias("queue"))
    start = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda s: F.aggregate(
            F.filter("queue", lambda e: e["held"] == s), F.lit(0).cast("long"), lambda total, e: total + e["bytes"]
        ),
    )
    state = F.struct(start.alias("loads"), F.array().cast("array<int>").alias("given"))

    def give(state: Column, entry: Column) -> Column:
        least = (F.array_position(state["loads"], F.array_min(state["loads"])) - 1).cast("int")
        shard = F.coalesce(entry["held"], least)
        extra = F.when(entry["held"].isNull(), entry["bytes"]).otherwise(0)
        loads = F.transform(state["loads"], lambda x, i: F.when(i == shard, x + extra).otherwise(x))
        return F.struct(loads.alias("loads"), F.concat(state["given"], F.array(shard)).alias("given"))

    given = F.aggregate("queue", state, give, lambda state: state["given"])
    pairs = queue.select(F.explode(F.arrays_zip("queue", given.alias("shard"))).alias("p"))
    return pairs.select("p.queue.virtual_slot", "p.queue.divided", "p.queue.part", "p.shard", "p.queue.rows", "p.queue.bytes")


def store_map(slot_map: DataFrame, path: str, version: int) -> DataFrame:
    """Write one version of the map beside the earlier ones and read it back."""
    slot_map.coalesce(1).write.parquet(f"{path}/version={version}")
    return read_map(slot_map.sparkSession, path, version)


def read_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """A stored version of the map, the newest by default."""
    if version is None:
        version = spark.read.parquet(path).agg(F.max("version")).first()[0]
    return spark.read.parquet(f"{path}/version={version}")


def place(records: DataFrame, slot_map: DataFrame, order_cols: tuple[str, ...]) -> DataFrame:
    """Append each record's shard and its `slot`, the place within the shard from 0 without gaps.

    `records` must be the records that the map was made from, as `with_slots` returns them.
    A shard's slots lie one after another and are counted separately, so no task has
    to order a whole shard.
    """
    unit = ["virtual_slot", "divided", "part"]
    before = Window.partitionBy("shard").orderBy(*unit).rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.withColumn("first", F.coalesce(F.sum("rows").over(before), F.lit(0)))
    starts = starts.select(F.struct(*unit).alias("unit"), "shard", "first")
    divided = slot_map.select("divided").where("divided IS NOT NULL").distinct()
    within = Window.partitionBy("unit").orderBy(*order_cols)
    marked = _units(records, divided).withColumn("unit", F.struct(*unit))
    placed = marked.join(F.broadcast(starts.withColumnRenamed("unit", "_unit")), F.col("unit").eqNullSafe(F.col("_unit")))
    return placed.withColumn("slot", F.col("first") + F.row_number().over(within) - 1).drop("first", "unit", "_unit", "divided")
