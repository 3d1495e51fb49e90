"""Shards of bounded load on a consistent-hash ring.

Every shard owns many points of a ring. A document lies on the ring where the
hash of its text says, so equal texts lie together, and belongs to the shard of
the next point clockwise. A shard takes no more rows than its load allows: rows
that meet a full shard continue clockwise to the next one with room. With no
slack, counts differ by one at most. A change in the number of shards moves few
rows, as most of them keep the point they had.

Rows are numbered once in ring order by a range-partitioned sort, so neither a
text with very many copies nor a repeated id brings its rows into one task.
Which rows go where is worked out on counts for each point of the ring; the size
of that table is set by the parameters, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cambio.llm.stored import stored

#: The ring is cut into this many cells of equal width, in which points are looked up.
_CELLS = 1 << 14
_WIDTH = (1 << 62) // _CELLS


def _place(*key: Column) -> Column:
    """A place on the ring, from 0 to 2^62 - 1."""
    return F.xxhash64(*key).bitwiseAND(F.lit((1 << 62) - 1))


def ring_arcs(spark: SparkSession, shards: int, points: int) -> DataFrame:
    """The arcs of the ring in clockwise order: arc, shard, and the places after ``low`` up to ``high`` it holds.

    The places after the last point belong to the first one; they form an arc of their own.
    """
    ring = spark.range(shards * points, numPartitions=1).select(
        (F.col("id") % shards).cast("int").alias("shard"), F.col("id"))
    ring = ring.select("shard", _place(F.lit("point"), "shard", F.floor(F.col("id") / shards)).alias("high"))
    clockwise = Window.orderBy("high", "shard")
    last = ring.agg(F.min_by("shard", F.struct("high", "shard")).alias("shard"), F.lit((1 << 62) - 1).alias("high"))
    return ring.filter(f"high < {(1 << 62) - 1}").union(last).select(
        (F.row_number().over(clockwise) - 1).alias("arc"), "shard",
        F.lag("high", 1, -1).over(clockwise).alias("low"), "high")


def _numbered(docs: DataFrame, arcs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows with their arc and their number in ring order, and the rows before each part of them."""
    cells = arcs.select("arc", "low", "high", F.explode(F.sequence(
        F.floor((F.col("low") + 1) / _WIDTH), F.floor(F.col("high") / _WIDTH))).alias("cell"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                       _place(F.lit("text"), text).alias("place"), F.monotonically_increasing_id().alias("tie"))
    rows = rows.withColumn("cell", F.floor(F.col("place") / _WIDTH)).join(F.broadcast(cells), "cell").filter(
        "place > low AND place <= high")
    rows = stored(rows.orderBy("arc", "place", "doc_id", "tie").select(
        "doc_id", "size", "text_crc32", "arc", F.monotonically_increasing_id().alias("at")), "ring-order")
    parts = rows.groupBy(F.shiftright("at", 33).alias("part")).agg(F.count(F.lit(1)).alias("rows"))
    before = parts.select("part", (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("before"))
    return rows.select("*", F.shiftright("at", 33).alias("part")).join(F.broadcast(before), "part").select(
        "doc_id", "size", "text_crc32", "arc",
        (F.col("before") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))).alias("number")), rows


def _carried(points: Column, room: Column) -> Column:
    """Walk clockwise with the rows that found their shard full, and leave them where there is room.

    ``points`` lists (shard, over) along two laps of the ring, ``room`` the free places of each shard. Returns
    (first, shard): from which of the rows carried on, counted in ring order, a shard takes them.
    """
    start = F.struct(room.alias("room"), F.lit(0).cast("long").alias("met"), F.lit(0).cast("long").alias("left"),
                     F.array().cast("array<struct<first:bigint,shard:int>>").alias("taken"))

    def visit(state: Column, point: Column) -> Column:
        met = state["met"] + point["over"]
        free = F.get(state["room"], point["shard"])
        take = F.least(met - state["left"], free)
        return F.when(take > 0, F.struct(
            F.transform(state["room"], lambda r, i: F.when(i == point["shard"], r - take).otherwise(r)).alias("room"),
            met.alias("met"), (state["left"] + take).alias("left"),
            F.concat(state["taken"], F.array(F.struct(state["left"].alias("first"), point["shard"].alias("shard")))).alias("taken"),
        )).otherwise(F.struct(state["room"].alias("room"), met.alias("met"), state["left"].alias("left"),
                              state["taken"].alias("taken")))

    return F.aggregate(points, start, visit, lambda state: state["taken"])


def _stretches(arcs: DataFrame, rows: DataFrame, shards: int, slack: float) -> DataFrame:
    """Which shard takes which rows: for each arc, stretches of row numbers with their shard and first slot."""
    counts = arcs.join(rows.groupBy("arc").agg(F.count(F.lit(1)).alias("rows")), "arc", "left").fillna(0, ["rows"])
    along, within, everything = Window.orderBy("arc"), Window.partitionBy("shard").orderBy("arc"), Window.partitionBy()
    total = F.sum("rows").over(everything)
    load = F.floor(total / shards) + (F.col("shard") < total % shards).cast("long") + F.floor(total * slack / shards)
    counts = counts.select("arc", "shard", "rows", load.alias("load"), (F.sum("rows").over(along) - F.col("rows")).alias("start"),
                           (F.sum("rows").over(within) - F.col("rows")).alias("earlier"))
    counts = counts.withColumn("home", F.greatest(F.lit(0), F.least("rows", F.col("load") - F.col("earlier"))))
    counts = stored(counts.withColumn("over", F.col("rows") - F.col("home")).withColumn(
        "carried", F.sum("over").over(along) - F.col("over")), "ring-counts")

    shard = Window.partitionBy("shard")
    counts_of_room = counts.withColumn("room", F.col("load") - F.sum("home").over(shard))
    lap = F.array_sort(F.collect_list(F.struct("arc", "shard", "over")))
    walk = counts_of_room.agg(
        F.concat(F.transform(lap, lambda p: F.struct(p["shard"].alias("shard"), p["over"].alias("over"))),
                 F.transform(lap, lambda p: F.struct(p["shard"].alias("shard"), F.lit(0).cast("long").alias("over")))).alias("points"),
        F.transform(F.array_sort(F.collect_set(F.struct("shard", "room"))), lambda s: s["room"]).alias("room"))
    taken = walk.select(F.inline(_carried(F.col("points"), F.col("room"))))

    # cut the rows carried on both where an arc begins and where another shard takes over
    cuts = counts.filter("over > 0").select(F.col("carried").alias("first"), "arc", (F.col("start") + F.col("home") - F.col("carried")).alias("shift"),
                                            F.lit(None).cast("int").alias("shard"))
    cuts = cuts.unionByName(taken, allowMissingColumns=True).groupBy("first").agg(*(F.max(c).alias(c) for c in ("arc", "shift", "shard")))
    so_far = Window.orderBy("first")
    moved = cuts.select(*(F.last(c, ignorenulls=True).over(so_far).alias(c) for c in ("arc", "shift", "shard")), "first",
                        F.coalesce(F.lead("first").over(so_far), F.lit((1 << 63) - 1)).alias("next"))
    ends = counts.select("arc", (F.col("start") + F.col("rows")).alias("end"))
    moved = moved.join(ends, "arc").select(
        "arc", "shard", (F.col("first") + F.col("shift")).alias("from"),
        F.least("end", F.when(F.col("next") < (1 << 62), F.col("next") + F.col("shift")).otherwise(F.col("end"))).alias("to"))
    stretches = counts.filter("home > 0").select(
        "arc", "shard", F.col("start").alias("from"), (F.col("start") + F.col("home")).alias("to")).union(moved)
    slots = Window.partitionBy("shard").orderBy("from")
    length = F.col("to") - F.col("from")
    return stretches.withColumn("first_slot", F.sum(length).over(slots) - length)


def shard_documents(docs: DataFrame, shards: int, points: int = 256, slack: float = 0.0) -> DataFrame:
    """Put every row of ``docs`` (doc_id, text) into one of ``shards`` shards.

    ``points`` is the number of places each shard has on the ring. A shard takes
    its equal part of all rows and ``slack`` times that part more: more slack moves
    fewer rows when the number of shards changes, none keeps counts at most one
    apart.

    Returns doc_id, size (bytes of the text and 16), text_crc32, shard, and slot, the
    row's place in its shard from 0 without gaps. A null text counts as empty, rows
    without an id and repeated rows each have a slot of their own, an empty table
    gives an empty result, and other columns are ignored.
    """
    arcs = stored(ring_arcs(docs.sparkSession, shards, points), "ring")
    numbered, rows = _numbered(docs, arcs)
    return numbered.join(F.broadcast(stored(_stretches(arcs, rows, shards, slack), "ring-loads")), "arc").filter(
        "number >= `from` AND number < `to`").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("number") - F.col("from") + F.col("first_slot")).alias("slot"))
