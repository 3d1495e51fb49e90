"""Phrases whose words stand together more often than chance would have it.

Phrases are counted by dynamic itemset counting. The corpus is turned into word ids
once and cut into shards, which are scanned in turn, over and over. A scan counts
phrases of all lengths side by side: a phrase takes part from the scan after both its
parts, all words but the last and all but the first, have been met often enough,
and until it has seen every shard once. So longer phrases don't wait for the
shorter ones to be finished, and what can't be frequent is never counted.

Which phrases have been met often enough is sent to the scans as a bitmap of fixed
size over their hashes. Phrases that share a bit may be counted needlessly, but every
phrase that takes part does so for exactly one turn of the shards, so all counts are
exact. Counts are added up where the words lie before they are shuffled, under the
phrase's id alone. What the frequent ones are made of is looked up once they are known: most
in a small part of the corpus, so that the rest only has to be searched for those not met there.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cambio.llm.stored import new_path, stored
from cambio.llm.words import hash_words, mix, slices_by_bytes, text_bytes, word_bounds
from cambio.session import ship_library

_BREAK, _SEPARATOR = np.zeros(256, bool), np.zeros(256, bool)
_BREAK[[*b".,;:!?\n\x0b\x0c\r"]] = True
_SEPARATOR[[*b" \t"]] = True
_SEPARATOR |= _BREAK
_AS_IS = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_AS_IS > 64) & (_AS_IS < 91), _AS_IS + 32, _AS_IS).astype(np.uint8)

#: Word ids in one stored row, in one scanned piece, and bytes of text split at a time.
_ROW, _PIECE, _TEXT = 1 << 10, 1 << 19, 1 << 24
_BUCKET = 1 << 15
#: Frequent phrases are first looked up in one of so many parts of the corpus.
_PARTS = 16
#: Where the upper bits of an id start, which a second bitmap holds.
_UPPER = np.uint64(32)


# -- words ------------------------------------------------------------------

def _bytes_of(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The words between the given bytes as strings."""
    sizes = np.concatenate([[0], np.cumsum(end - start)])
    inside = np.arange(sizes[-1]) + np.repeat(start - sizes[:-1], end - start)
    return pa.StringArray.from_buffers(
        len(start), pa.py_buffer(sizes.astype(np.int32)), pa.py_buffer(_LOWER[raw[inside]].tobytes()))


def _split(shards: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn texts into rows of word ids, dealt over the shards, and rows that say how often a word was met."""
    names = ["shard", "ids", "id", "lang", "word", "n"]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealt = 0
        for batch in slices_by_bytes(batches, "text", _TEXT):
            raw, bounds = text_bytes(batch.column("text"))
            start, end = word_bounds(raw, bounds, _SEPARATOR)
            if not len(start):
                continue
            lang = batch.column("lang").fill_null("und")
            tongue = text_bytes(lang)
            doc = np.searchsorted(bounds, start, "right") - 1
            tongues = mix(hash_words(tongue[0], tongue[1][:-1], tongue[1][1:], _AS_IS) + np.uint64(1))
            ids = mix(hash_words(raw, start, end, _LOWER) ^ tongues[doc])
            ids[ids == 0] = 1
            piece = np.cumsum(_BREAK[raw])[start]
            closes = np.append((np.diff(piece) != 0) | (np.diff(doc) != 0), True)
            line = np.zeros(len(ids) + np.count_nonzero(closes), np.uint64)
            line[np.arange(len(ids)) + np.concatenate([[0], np.cumsum(closes)[:-1]])] = ids
            cuts = np.flatnonzero(line == 0) + 1
            cuts = cuts[np.append(np.diff(cuts // _ROW) > 0, True)]
            rows = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], cuts]).astype(np.int32)), pa.array(line.view(np.int64)))
            shard = pa.array(((np.arange(len(rows)) + dealt) % shards).astype(np.int32))
            dealt += len(rows)
            nothing = [pa.nulls(len(rows), t) for t in (pa.int64(), pa.string(), pa.string(), pa.int64())]
            yield pa.RecordBatch.from_arrays([shard, rows, *nothing], names)
            word, first, times = np.unique(ids, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(word), -1, np.int32)), pa.nulls(len(word), rows.type), pa.array(word.view(np.int64)),
                 lang.take(pa.array(doc[first])), _bytes_of(raw, start[first], end[first]), pa.array(times)], names)

    return split


# -- scans ------------------------------------------------------------------

def _phrase_ids(part: np.ndarray, word: np.ndarray) -> np.ndarray:
    """What Spark's xxhash64 gives for (part, word), so that ids can be computed on both sides."""
    p1, p2, p3, p4, p5 = (np.uint64(x) for x in (
        0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))

    def turn(x: np.ndarray, by: int) -> np.ndarray:
        return (x << np.uint64(by)) | (x >> np.uint64(64 - by))

    out = np.uint64(42)
    for value in (part, word):
        out = (out + p5 + np.uint64(8)) ^ (turn(value * p2, 31) * p1)
        out = turn(out, 27) * p1 + p4
        out = (out ^ (out >> np.uint64(33))) * p2
        out = (out ^ (out >> np.uint64(29))) * p3
        out = out ^ (out >> np.uint64(32))
    return out


def _has(bitmap: np.ndarray, ids: np.ndarray) -> np.ndarray:
    at = ids & np.uint64(8 * len(bitmap) - 1)
    return (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _phrases(line: np.ndarray, often: np.ndarray, finished: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """The phrases both of whose parts are in ``often``, unless both are in ``finished``: size, ids, first parts and last words."""
    at = np.flatnonzero(line)
    part = line[at]
    kept = _has(often, part)
    at, part = at[kept], part[kept]
    done = _has(finished, part)
    for size in range(2, longest + 1):
        both = np.flatnonzero(np.diff(at) == 1)
        at, part, done = at[both], part[both], done[both] & done[both + 1]
        if not len(at):
            return
        word = line[at + size - 1]
        ids = _phrase_ids(part, word)
        yield size, ids[~done], part[~done], word[~done]
        # a phrase took no part before all phrases inside it did, even if another one had set its bit
        kept = _has(often, ids)
        at, part = at[kept], ids[kept]
        done = done[kept] & _has(finished, part)


def _scan(often: np.ndarray, finished: np.ndarray, longest: int,
          wanted: tuple[np.ndarray, np.ndarray] | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count phrases (size, id, n), or tell what the ``wanted`` ones are made of (size, id, part, word)."""
    packed = [zlib.compress(bitmap, 1) for bitmap in (often, finished, *(wanted or ()))]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, finished, *wanted = [np.frombuffer(zlib.decompress(p), np.uint8) for p in packed]
        for batch in batches:
            lists = batch.column("ids")
            line, ends = lists.flatten().to_numpy().view(np.uint64), lists.offsets.to_numpy()
            ends = ends - ends[0]
            first = 0
            while first < len(line):
                last = ends[min(np.searchsorted(ends, first + _PIECE), len(ends) - 1)]
                for size, ids, part, word in _phrases(line[first:last], often, finished, longest):
                    if wanted:
                        kept = _has(wanted[0], ids) & _has(wanted[1], ids >> _UPPER)
                        ids, part, word = ids[kept], part[kept], word[kept]
                    found, place, times = np.unique(ids, return_index=True, return_counts=True)
                    rest = {"part": part[place].view(np.int64), "word": word[place].view(np.int64)} if wanted else {"n": times}
                    yield pa.RecordBatch.from_pydict({"size": np.full(len(found), size, np.int32), "id": found.view(np.int64), **rest})
                first = last

    return scan


def _bitmap(ids: DataFrame, bits: int) -> np.ndarray:
    """A bitmap of 2^``bits`` bits with those of the ids (id) set; that is all that comes to the driver."""
    at = F.col("id").bitwiseAND(F.lit((1 << bits) - 1)) + 1
    out = np.zeros((1 << bits) // 8, np.uint8)
    for row in ids.groupBy(F.bitmap_bucket_number(at).alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("set")).toLocalIterator():
        first = (row.bucket - 1) * _BUCKET // 8
        out[first:first + _BUCKET // 8] = np.frombuffer(row.set, np.uint8)[:len(out)]
    return out


def _frequent_phrases(words: DataFrame, corpus: DataFrame, least: int, longest: int, shards: int, bits: int) -> DataFrame:
    """Count phrases in turns of the shards of ``corpus`` (shard, ids), starting from the frequent ``words`` (id)."""
    spark = words.sparkSession
    often = [_bitmap(words, bits)]
    totals, none = None, np.zeros_like(often[0])
    while True:
        scan = len(often) - 1
        finished = often[scan - shards] if scan >= shards else none
        if (often[scan] == finished).all():
            break
        ids = corpus.filter(F.col("shard") == scan % shards).select("ids")
        counts = ids.mapInArrow(_scan(often[scan], finished, longest), "size int, id bigint, n bigint")
        counts = counts.withColumn("since", F.lit(scan))
        if totals is not None:
            counts = counts.union(totals)
        totals = counts.groupBy("size", "id").agg(F.sum("n").alias("n"), F.min("since").alias("since"))
        # a phrase that has seen every shard and is still rare stays rare
        totals = stored(totals.filter(f"n >= {least} OR since > {scan - shards + 1}"), "phrase-counts")
        reached = totals.filter((F.col("n") >= least) & (F.col("size") < longest))
        often.append(often[scan] | _bitmap(reached.select("id"), bits))
        often[:max(0, len(often) - shards - 1)] = [none] * max(0, len(often) - shards - 1)
    if totals is None:
        return spark.createDataFrame([], "size int, part bigint, word bigint, n bigint")
    frequent = totals.filter(f"n >= {least}").drop("since")
    return _made_of(frequent, corpus.filter("shard >= 0").select("ids"), often[-1], longest, bits)


def _made_of(frequent: DataFrame, corpus: DataFrame, often: np.ndarray, longest: int, bits: int) -> DataFrame:
    """Frequent phrases (size, id, n) with their first part and last word: size, part, word, n."""
    first = F.pmod(F.xxhash64("ids"), F.lit(_PARTS)) == 0
    missing, found = frequent, []
    for rows in (corpus.filter(first), corpus.filter(~first)):
        wanted = _bitmap(missing.select("id"), bits), _bitmap(missing.select(F.shiftright("id", int(_UPPER)).alias("id")), bits)
        if found and not wanted[0].any():
            break
        made = rows.mapInArrow(_scan(often, np.zeros_like(often), longest, wanted), "size int, id bigint, part bigint, word bigint")
        made = made.groupBy("size", "id").agg(F.first("part").alias("part"), F.first("word").alias("word"))
        looked_up = stored(missing.join(made, ["size", "id"], "left"), "phrase-parts")
        found.append(looked_up.filter("part IS NOT NULL"))
        missing = looked_up.filter("part IS NULL").drop("part", "word")
    return reduce(DataFrame.union, found).select("size", "part", "word", "n")


# -- scores -----------------------------------------------------------------

def _id_of(words: Column) -> Column:
    """The id of a phrase: its words' ids hashed one after the other."""
    return F.aggregate(F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0))), F.get(words, F.lit(0)),
                       lambda part, word: F.xxhash64(part, word))


def _with_words(counted: DataFrame, longest: int) -> DataFrame:
    """Phrases with the ids of all their words: id, words, n."""
    level = counted.filter("size = 2").select(F.xxhash64("part", "word").alias("id"), F.array("part", "word").alias("words"), "n")
    out = level
    for size in range(3, longest + 1):
        level = counted.filter(f"size = {size}").join(level.select(F.col("id").alias("part"), "words"), "part").select(
            F.xxhash64("part", "word").alias("id"), F.array_append("words", F.col("word")).alias("words"), "n")
        out = out.union(level)
    return stored(out, "phrases")


def _scored(phrases: DataFrame, words: DataFrame, totals: DataFrame) -> DataFrame:
    """The weakest cut of each phrase and its score: lang, words, a, l, r, n, score."""
    counts = words.select("id", "n").union(phrases.select("id", "n"))
    cut = F.col("cut")
    cuts = phrases.select("id", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    cuts = cuts.withColumns({"left": _id_of(F.slice("words", F.lit(1), cut)),
                             "right": _id_of(F.slice("words", cut + 1, F.size("words") - cut)), "id0": F.get("words", F.lit(0))})
    cuts = cuts.join(counts.select(F.col("id").alias("left"), F.col("n").alias("l")), "left").join(
        counts.select(F.col("id").alias("right"), F.col("n").alias("r")), "right")
    cuts = cuts.join(words.select(F.col("id").alias("id0"), "lang"), "id0").join(totals, "lang")
    score = F.expr("(CAST(1000 AS DECIMAL(4,0)) * CAST(a AS DECIMAL(15,0)) * CAST(n AS DECIMAL(17,0))) "
                   "div (CAST(l AS DECIMAL(18,0)) * CAST(r AS DECIMAL(18,0)))")
    return cuts.withColumn("score", score).groupBy("id").agg(
        *(F.first(c).alias(c) for c in ("lang", "words", "a", "n")), F.min(F.struct("score", "cut", "l", "r")).alias("weakest")).select(
        "id", "lang", "words", "a", "weakest.l", "weakest.r", "n", "weakest.score")


def mine_phrases(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, shards: int = 2, bits: int = 26) -> DataFrame:
    """The phrases of 2 to ``longest`` words that stick together most, for each language of ``docs`` (lang, text).

    A-Z count as a-z, a null language as ``und``. Phrases don't reach across
    ``. , ; : ! ?`` or line ends. Every phrase met at least ``least`` times is cut in two where
    that makes it weakest: with a the phrase's count, l and r those of its parts and n
    all words of the language, its score is the smallest floor(1000 a n / (l r)), of
    equal ones that with the shortest first part. A phrase that always stands inside
    the same longer one is left out.

    Returns the first ``top`` phrases of each language by score, count and phrase:
    lang, rank, phrase, a, l, r, n, score. Null and empty texts hold no words, repeated
    rows count each, an empty table gives an empty result, and other columns are ignored.
    The corpus is read once and its word ids are scanned in ``shards`` parts; ``bits``
    sets the size of the bitmap, 2^bits bits.
    """
    spark = docs.sparkSession
    ship_library(spark)
    path, columns = new_path(spark, "words"), "shard int, ids array<bigint>, id bigint, lang string, word string, n bigint"
    docs.select("lang", "text").mapInArrow(_split(shards), columns).write.partitionBy("shard").option(
        "parquet.dictionary.page.size", 8 << 20).parquet(path)
    corpus = spark.read.schema(columns).parquet(path)
    met = corpus.filter("shard = -1")
    totals = stored(met.groupBy("lang").agg(F.sum("n").alias("n")), "language-words")
    words = stored(met.groupBy("id", "lang").agg(F.sum("n").alias("n")).filter(F.col("n") >= least), "frequent-words")

    phrases = _with_words(_frequent_phrases(words, corpus, least, longest, shards, bits), longest)
    longer = phrases.filter("size(words) > 2")
    inside = longer.select(_id_of(F.slice("words", F.lit(1), F.size("words") - 1)).alias("id"), "n").union(
        longer.select(_id_of(F.slice("words", F.lit(2), F.size("words") - 1)).alias("id"), "n"))
    inside = inside.groupBy("id").agg(F.max("n").alias("always"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    ranked = _scored(phrases, words, totals).join(inside, "id", "left").filter("always IS NULL OR always < a")
    ranked = stored(ranked.withColumn("rank", F.rank().over(best)).filter(F.col("rank") <= top).drop("rank", "always"), "best-phrases")

    spelled = ranked.select("id", F.posexplode("words").alias("place", "word_id"))
    needed = spelled.select(F.col("word_id").alias("id")).distinct()
    texts = met.select("id", "word").join(needed, "id", "left_semi").groupBy(F.col("id").alias("word_id")).agg(F.min("word").alias("word"))
    spelled = spelled.join(texts, "word_id").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("spelled"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return ranked.join(spelled, "id").withColumn("phrase", F.array_join("spelled.word", " ")).withColumn(
        "rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
