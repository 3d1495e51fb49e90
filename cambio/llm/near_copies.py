"""Near copies: a similarity join on five-word shingles with a count-vector R-tree.

Two documents link when the Jaccard similarity of their shingle sets is at
least 0.75. The join

1. reduces each document to its set of shingle hashes and each set to one
   representative, so exact copies cost nothing further;
2. deals representatives into neighbourhoods by MinHash keys. 64 keys of four
   minima each miss a pair at the threshold with a probability of 3e-11, less
   for closer ones;
3. compares each member of a neighbourhood with its centre, the member with the
   smallest id, and takes connected components. A few of the keys do for this: large
   groups of near copies are complete after this step, whose work grows with their
   size, not its square;
4. goes on with the keys, of all 64, at which several components still meet. Those
   at which the same component is the largest make up one neighbourhood, so that its
   members are not sent again for each key.
   Only pairs across components count, so the largest component is cut into tiles
   with the others, but never with itself. An R-tree searches each tile: shingles
   are hashed into groups, the counts per group are the point of a document, and
   the summed coordinate minima of two boxes or points bound their overlap from
   above. Pairs that survive are verified on their sets;
5. keeps only links that join two components, never all pairs, and takes
   connected components again.

A set is stored with 40 bits a shingle; two different shingles of a pair
coincide with a probability of size x size / 2^40.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cambio.llm.components import connected_components
from cambio.llm.stored import stored
from cambio.llm.words import mix, shingle_sets
from cambio.session import ship_library

#: 100 * intersection >= 75 * union is the same as 7 * intersection >= 3 * (sum of both sizes).
OVERLAP, SIZES = 7, 3
KEYS, MINIMA = 64, 4
#: Keys whose neighbourhoods are compared with their centres.
CENTRE_KEYS = 8
#: Members of a component up to which all that it meets is one neighbourhood.
WHOLE_ROWS = 20_000
#: Most documents, and about the most shingles, in each side of a tile.
TILE_ROWS, TILE_SHINGLES = 400, 2_000_000
#: Members that one task compares with a centre before the centre is sent to another task.
STAR_ROWS = 2000
NODE = 16
_BYTES = 5

_SEEDS = np.random.default_rng(20240103).integers(0, 1 << 32, (2, KEYS * MINIMA), dtype=np.uint64).astype(np.uint32)
_FACTORS, _SHIFTS = _SEEDS[0] | np.uint32(1), _SEEDS[1]
_FOLD = np.random.default_rng(20240104).integers(1, 1 << 63, (KEYS, MINIMA), dtype=np.uint64) | np.uint64(1)


def neighbourhood_keys(shingles: np.ndarray) -> np.ndarray:
    """The MinHash keys of a set, as 64-bit integers."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(KEYS * MINIMA, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(low), 1024):
        np.minimum(least, (low[i:i + 1024, None] * _FACTORS + _SHIFTS).min(axis=0), out=least)
    return mix((least.reshape(KEYS, MINIMA).astype(np.uint64) * _FOLD).sum(axis=1, dtype=np.uint64)
               + np.arange(KEYS, dtype=np.uint64)).view(np.int64)


def pack(shingles: np.ndarray) -> bytes:
    return (shingles >> np.uint64(64 - 8 * _BYTES)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_BYTES].tobytes()


def unpack(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // _BYTES, 8), np.uint8)
    wide[:, :_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, _BYTES)
    return wide.view("<u8").ravel()


_SET_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>, shingles binary"


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, 500):
            batch = whole.slice(at, 500)
            sizes, marks, keys, packed = [], [], [], []
            for s in shingle_sets(batch.column(1)):
                sizes.append(len(s))
                marks.append((int(s.sum(dtype=np.uint64)), int(mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))))
                keys.append(neighbourhood_keys(s) if len(s) else np.zeros(0, np.int64))
                packed.append(pack(s))
            ends = np.cumsum([0, *map(len, keys)], dtype=np.int32)
            two = np.array(marks, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(two[:, 0]), pa.array(two[:, 1]),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys))), pa.array(packed, pa.binary())],
                ["doc_id", "n_shingles", "set_a", "set_b", "keys", "shingles"])


def _candidate_pairs(counts: np.ndarray, sizes: np.ndarray, side: np.ndarray, part: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of points of different parts that the R-tree can't rule out, by position; only across sides if there are two."""
    order = np.lexsort((*counts[:, :3].T, sizes))
    counts, sizes, side, part = counts[order], sizes[order], side[order], part[order]
    starts = np.arange(0, len(order), NODE)
    box = np.maximum.reduceat(counts, starts, axis=0)
    small = sizes[starts]
    two = side.min() != side.max()
    for k, at in enumerate(starts):
        bound = np.minimum(box[k], box[k:]).sum(axis=1, dtype=np.int64)
        for other in starts[k:][OVERLAP * bound >= SIZES * (small[k] + small[k:])]:
            a, b = slice(at, at + NODE), slice(other, other + NODE)
            most = np.stack([np.minimum(row, counts[b]).sum(axis=1, dtype=np.int64) for row in counts[a]])
            near = (OVERLAP * most >= SIZES * (sizes[a][:, None] + sizes[b])) & (part[a][:, None] != part[b])
            if two:
                near &= side[a][:, None] != side[b]
            for i, j in np.argwhere(near):
                if at + i < other + j:
                    yield order[at + i], order[other + j]


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    return OVERLAP * len(np.intersect1d(a, b, assume_unique=True)) >= SIZES * (len(a) + len(b))


def join_tile(sets: list[np.ndarray], side: np.ndarray, part: np.ndarray) -> list[tuple[int, int]]:
    """Links between members of a tile that join its parts: a spanning forest of what is similar across them."""
    sizes = np.array([len(s) for s in sets], np.int64)
    groups = 1 << int(np.clip(int(sizes.max() - 1).bit_length(), 6, 13))
    if len(sets) > 2:
        counts = np.stack([np.bincount((s & np.uint64(groups - 1)).astype(np.int64), minlength=groups) for s in sets])
        pairs = _candidate_pairs(counts.astype(np.uint16 if counts.max() < 1 << 16 else np.int64), sizes, side, part)
    else:
        pairs = iter([(0, 1)] if len(sets) == 2 else [])
    parent, links = np.unique(part, return_index=True)[1][np.unique(part, return_inverse=True)[1]].tolist(), []

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for a, b in pairs:
        if (ra := root(a)) != (rb := root(b)) and similar(sets[a], sets[b]):
            parent[ra] = rb
            links.append((a, b))
    return links


def _join_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by centre, part and node, so a centre's own row stands before those to compare with it."""
    at, centre = None, np.zeros(0, np.uint64)
    for batch in batches:
        places = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        nodes, links = batch.column(2).to_pylist(), []
        for place, node, data in zip(places, nodes, batch.column(3)):
            if place != at:
                at, centre = place, unpack(data.as_py())
            elif similar(centre, unpack(data.as_py())):
                links.append((node, place[0]))
        yield pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in links], pa.int64()),
                                          "b": pa.array([b for _, b in links], pa.int64())})


def _join_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by tile; a tile may run over several batches."""
    held: list[tuple] = []

    def close() -> pa.RecordBatch:
        links = join_tile([x[2] for x in held], np.array([x[3] for x in held]), np.array([x[4] for x in held]))
        return pa.RecordBatch.from_pydict({"a": pa.array([held[a][1] for a, _ in links], pa.int64()),
                                           "b": pa.array([held[b][1] for _, b in links], pa.int64())})

    for batch in batches:
        tile, node, side, part = (batch.column(i).to_pylist() for i in range(4))
        data = batch.column(4)
        for i, t in enumerate(tile):
            if held and held[0][0] != t:
                yield close()
                held = []
            held.append((t, node[i], unpack(data[i].as_py()), side[i], part[i]))
    if held:
        yield close()


def describe_sets(docs: DataFrame) -> DataFrame:
    """Shingle sets, their identity and their MinHash keys for ``docs`` (doc_id, text), stored."""
    ship_library(docs.sparkSession)
    return stored(docs.select("doc_id", "text").mapInArrow(_describe, _SET_SCHEMA), "shingle-sets")


def _keys(sets: DataFrame, most: int = KEYS) -> DataFrame:
    """One row (node, keys) for each different set, with the first ``most`` of its keys."""
    return sets.filter("n_shingles > 0 AND doc_id IS NOT NULL").select("set_a", "set_b", "doc_id", F.slice("keys", 1, most).alias("keys")).groupBy(
        "set_a", "set_b").agg(F.min(F.struct("doc_id", "keys")).alias("x")).select(F.col("x.doc_id").alias("node"), "x.keys")


def neighbourhoods(sets: DataFrame, most: int = KEYS) -> DataFrame:
    """Pairs (centre, node): the nodes that share one of the first ``most`` keys with others, and the smallest of those."""
    keys = _keys(sets, most).select("node", F.explode("keys").alias("key"))
    centres = keys.groupBy("key").agg(F.min("node").alias("centre"))
    return keys.join(centres, "key").filter("node > centre").select("centre", "node").distinct()


def meetings(sets: DataFrame, components: DataFrame) -> DataFrame:
    """Pairs (centre, node): the nodes at keys that several components share.

    The centre stands for the largest component at a key or, if that is very large, for the smallest node there.
    """
    several = components.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    keys = _keys(sets).join(components.join(several, "component"), "node", "left").select(
        "node", F.coalesce("n", F.lit(1)).alias("n"), (-F.coalesce("component", "node")).alias("part"), F.explode("keys").alias("key"))
    part = F.struct("n", "part")
    mixed = keys.groupBy("key").agg(F.min("node").alias("least"), F.min(part).alias("low"), F.max(part).alias("high")).filter(
        "low < high").select("key", F.when(F.col("high.n") <= WHOLE_ROWS, -F.col("high.part")).otherwise(F.col("least")).alias("centre"))
    return keys.join(mixed, "key").select("centre", "node").distinct()


def star_rows(around: DataFrame, sizes: DataFrame) -> DataFrame:
    """What to compare with each centre: (centre, part, node), where each part also holds the centre itself.

    Nodes whose size alone rules out a link are left out.
    """
    centre_sizes = sizes.select(F.col("node").alias("centre"), F.col("n_shingles").alias("n_centre"))
    close = around.join(sizes, "node").join(centre_sizes, "centre").filter(
        OVERLAP * F.least("n_shingles", "n_centre") >= SIZES * (F.col("n_shingles") + F.col("n_centre"))).select("centre", "node")
    parts = close.groupBy("centre").agg(F.ceil(F.count(F.lit(1)) / STAR_ROWS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int").alias("part")
    return close.join(parts, "centre").select("centre", part, "node").union(parts.select(
        "centre", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)), "centre"))


def tile_rows(around: DataFrame, sizes: DataFrame, components: DataFrame) -> DataFrame:
    """Neighbourhoods that still hold several components, cut into tiles: (tile, node, side, part)."""
    members = around.join(sizes, "node").join(components, "node", "left").select(
        "centre", "node", "n_shingles", F.coalesce("component", "node").alias("part"))
    found = members.groupBy("centre", "part").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("size"))
    several = found.groupBy("centre").agg(
        F.max(F.struct("n", "part", "size")).alias("main"), F.sum("n").alias("n"), F.sum("size").alias("size")).filter("n > main.n")

    def cuts(n: Column, size: Column) -> Column:
        return F.ceil(F.greatest(n / TILE_ROWS, size / TILE_SHINGLES)).cast("int")

    main = F.col("main")
    plan = several.select("centre", main["part"].alias("main"), cuts(main["n"], main["size"]).alias("inner"),
                          cuts(F.col("n") - main["n"], F.col("size") - main["size"]).alias("outer"))
    # the largest component has negative sides, the others have those from 0; a small neighbourhood is one tile
    inner, outer, mark = F.col("inner"), F.col("outer"), F.xxhash64("node")
    small, in_main = (inner == 1) & (outer == 1), F.col("part") == main
    side = F.when(small, 0).when(in_main, -1 - F.pmod(mark, inner)).otherwise(F.pmod(mark, outer)).cast("int")
    least = F.when(small | in_main, 0).otherwise(-inner)
    tiles = members.join(plan, "centre").withColumn("side", side).withColumn("other", F.explode(F.sequence(least, outer - 1)))
    tile = F.struct("centre", F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"))
    return tiles.select(F.xxhash64(tile).alias("tile"), "node", "side", "part")


def near_copy_links(sets: DataFrame) -> DataFrame:
    """Links (a, b) between representatives of different sets that connect all that are similar."""
    sizes = sets.select(F.col("doc_id").alias("node"), "n_shingles")
    shingles = sets.select(F.col("doc_id").alias("node"), "shingles")
    stars = star_rows(stored(neighbourhoods(sets, CENTRE_KEYS), "neighbourhoods"), sizes).join(shingles, "node").select(
        "centre", "part", "node", "shingles")
    components = connected_components(stars.repartition("centre", "part").sortWithinPartitions("centre", "part", "node").mapInArrow(
        _join_stars, "a long, b long"))
    around = stored(meetings(sets, components), "meetings")
    tiles = tile_rows(around, sizes, components).join(shingles, "node").select("tile", "node", "side", "part", "shingles")
    return components.select(F.col("node").alias("a"), F.col("component").alias("b")).union(
        tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(_join_tiles, "a long, b long"))


def find_near_copies(docs: DataFrame) -> DataFrame:
    """Group ``docs`` (doc_id, text) by near copies.

    Returns a row for each input row: doc_id, n_shingles and component_id, the
    smallest id that it reaches over links, its own included. Documents without
    words stand alone. Rows without an id link with nothing and have no
    component. Null texts count as empty; an empty table gives an empty result.
    """
    sets = describe_sets(docs)
    parts = connected_components(near_copy_links(sets))
    same = sets.filter("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node"))
    groups = same.join(parts, "node", "left").select(
        "set_a", "set_b", F.coalesce("component", "node").alias("component"))
    small = sets.select("doc_id", "n_shingles", "set_a", "set_b")
    alone = F.col("doc_id").isNull() | (F.col("n_shingles") == 0)
    return small.join(groups, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("component")).alias("component_id"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, with all its columns."""
    dropped = find_near_copies(docs).filter("component_id <> doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
