"""Phrase collocation mining: word sequences that occur together far more often than their parts suggest.

Phrases are counted by sorting suffixes.  A suffix starts at a word and runs for up to ``MAX_WORDS`` words of its piece.
Suffixes are routed across the cluster by their leading words, so that all those with a common start meet in one task.
There a multikey three-way quicksort splits suffix pointers by one word at a time: the part that equals the pivot is one
phrase, its size is the phrase's count, and it is split further by the next word.  Parts smaller than the least count
are abandoned unsorted.

Two things keep the routed data small and even, and neither changes a count:

* A first pass counts neighbouring words in a table of fixed size.  A pair whose slot stays below the least count cannot be
  frequent, so suffixes end before it.  Slots shared by several pairs only let more through.
* Equal suffixes are added up before they are routed.  Starts that still hold over a thousandth of all suffixes are
  routed by more words; their own counts are taken when they are found.
"""

from __future__ import annotations

import posixpath
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.llm import text_arrays as A
from tradeloom.session import job_dir

MAX_WORDS = 5
UNKNOWN = "und"
#: Slots of the table of neighbouring words, a multiple of 8.
SLOTS = 1 << 24
#: Suffixes that are sorted together, on average.
SORTED_ROWS = 1 << 19
#: Starts with more than this share of all suffixes are routed by more words; there can't be more of them than 1 / share.
HOT_SHARE = 1000

#: Bytes that end a piece: punctuation and line ends.  Blanks and tabs part words within one.
ENDS = np.zeros(256, bool)
ENDS[[*b".,;:!?\n\x0b\x0c\r"]] = True
SEPARATORS = ENDS.copy()
SEPARATORS[[*b" \t"]] = True

COUNTS = "lang string, word string, slot int, n long"


class Line(NamedTuple):
    """The words of a slice as one line, each with a blank after it."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    lang: np.ndarray
    follows: np.ndarray  # whether the next word is in the same piece
    pair: np.ndarray     # slot of the word and the next one


def read_words(part: pa.RecordBatch, langs: list[str], slots: int) -> Line:
    """Lower-case (A to Z) words of all texts; ``langs`` lists the languages that word languages are indexes of."""
    t = A.texts(part.column("text"))
    data = t.data.copy()
    data[(data >= 65) & (data <= 90)] += 32
    words = A.words(A.Texts(data, t.offsets), SEPARATORS)
    ends = np.concatenate([[0], np.cumsum(ENDS[data])])[words.start]
    follows = np.append((np.diff(ends) == 0) & (np.diff(words.text) == 0), False)[:len(ends)]
    size = words.end - words.start + 1
    end = np.cumsum(size)
    start = end - size
    line = data[np.minimum(np.repeat(words.start - start, size) + np.arange(size.sum()), max(len(data) - 1, 0))]
    line[end - 1] = 32
    lang = np.array([langs.index(x) for x in part.column("lang").to_pylist()], np.int64)[words.text]
    own = np.array([zlib.crc32(x.encode()) for x in langs], np.uint64)
    word = A.range_hash(A.prefix_hash(line), start, end - 1)
    pair = A.mix(word * np.uint64(0xD6E8FEB86659FD93) + np.append(word[1:], word[:1]) + own[lang])
    return Line(line, start, end - 1, lang, follows, (pair % np.uint64(slots)).astype(np.int64))


def _texts(line: Line, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """Ranges of a line as strings."""
    size = end - start
    offsets = np.concatenate([[0], np.cumsum(size)])
    data = line.data[np.repeat(start - offsets[:-1], size) + np.arange(offsets[-1])]
    return pa.Array.from_buffers(pa.string(), len(size), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def _added_up(lang: np.ndarray, text: pa.Array, langs: list[str], name: str) -> pa.Table:
    table = pa.table({"lang": lang, name: text}).group_by(["lang", name]).aggregate([([], "count_all")])
    return pa.table({"lang": pa.array(langs, pa.string()).take(table["lang"]), name: table[name], "n": table["count_all"]})


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    for part in A.slices(batches):
        yield part, sorted(set(part.column("lang").to_pylist()))


def count_words(batches: Iterator[pa.RecordBatch], slots: int) -> Iterator[pa.RecordBatch]:
    """Counts of words, of all words (``word`` and ``slot`` null) and of pair slots (``lang`` and ``word`` null)."""
    pairs = np.zeros(slots, np.int32)
    for part, langs in _slices(batches):
        line = read_words(part, langs, slots)
        np.add.at(pairs, line.pair[line.follows], 1)
        words = _added_up(line.lang, _texts(line, line.start, line.end), langs, "word")
        total = np.bincount(line.lang, minlength=len(langs))
        for table in (words, pa.table({"lang": pa.array(langs, pa.string()), "word": pa.nulls(len(langs), pa.string()), "n": total})):
            yield from table.add_column(2, "slot", pa.nulls(len(table), pa.int32())).to_batches()
    for used in np.array_split(np.flatnonzero(pairs), max(np.count_nonzero(pairs) >> 18, 1)):
        none = pa.nulls(len(used), pa.string())
        yield pa.RecordBatch.from_pydict({"lang": none, "word": none, "slot": used.astype(np.int32), "n": pairs[used].astype(np.int64)})


def cut_suffixes(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Suffixes of two or more words, each up to the first pair that is not ``frequent``, and how often each occurs."""
    for part, langs in _slices(batches):
        line = read_words(part, langs, len(frequent) * 8)
        goes_on = line.follows & (np.unpackbits(frequent[line.pair >> 3, None], axis=1)[np.arange(len(line.pair)), line.pair & 7] > 0)
        last = np.arange(len(goes_on))
        more = goes_on.copy()
        for _ in range(MAX_WORDS - 1):
            last += more
            more &= goes_on[np.minimum(last, max(len(goes_on) - 1, 0))]
        at = np.flatnonzero(goes_on)
        yield from _added_up(line.lang[at], _texts(line, line.start[at], line.end[last[at]]), langs, "suffix").to_batches()


def sort_suffixes(words: np.ndarray, weight: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Multikey three-way quicksort of row pointers: ``(row, depth, count)`` of every frequent start of ``depth`` words.

    ``words`` holds a row per suffix, with -1 after its end; ``row`` is one of those that have the start."""
    waiting = [(np.arange(len(words)), 0)]
    while waiting:
        rows, depth = waiting.pop()
        if weight[rows].sum() < least:
            continue
        key = words[rows, depth]
        pivot = key[len(key) // 2]
        equal = rows[key == pivot]
        if len(equal) < len(rows):
            waiting += [(rows[key < pivot], depth), (rows[key > pivot], depth)]
        if pivot >= 0 and (count := int(weight[equal].sum())) >= least:
            yield int(equal[0]), depth + 1, count
            if depth + 1 < words.shape[1]:
                waiting.append((equal, depth + 1))


def count_starts(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Frequent phrases of two or more words among the suffixes routed to one task."""
    parts = list(batches)  # about ``SORTED_ROWS``
    if not sum(p.num_rows for p in parts):
        return
    table = pa.Table.from_batches(parts).combine_chunks()
    suffix, weight, routed = table["suffix"].combine_chunks(), table["n"].to_numpy(), table["routed_by"].to_numpy()
    split = pc.split_pattern(suffix, " ")
    size = pc.list_value_length(split).to_numpy()
    codes = split.flatten().dictionary_encode().indices.to_numpy()
    lang = table["lang"].combine_chunks().dictionary_encode()
    words = np.full((len(size), MAX_WORDS + 1), -1, np.int32)
    words[:, 0] = lang.indices.to_numpy()
    words[:, 1:][np.arange(MAX_WORDS) < size[:, None]] = codes
    found = [(row, depth - 1, count) for row, depth, count in sort_suffixes(words, weight, least) if depth > 2 and depth > routed[row]]
    if found:
        row, length, count = (np.array(x) for x in zip(*found, strict=True))
        phrase = [" ".join(x.as_py()[:k]) for x, k in zip(split.take(pa.array(row)), length.tolist(), strict=True)]
        yield pa.RecordBatch.from_pydict({"lang": table["lang"].combine_chunks().take(pa.array(row)), "phrase": pa.array(phrase, pa.string()), "n": count})


def _start(words: int) -> Column:
    return F.substring_index("suffix", " ", words)


def count_phrases(docs: DataFrame, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, n`` of every phrase of up to ``MAX_WORDS`` words that occurs ``least`` times or more in a language, and
    ``lang, total``, the number of words of each language."""
    spark = docs.sparkSession
    folder, slots = job_dir(spark, "collocations"), SLOTS
    stored = lambda name: posixpath.join(folder, name)
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), "text")

    counts = docs.mapInArrow(lambda b: count_words(b, slots), COUNTS).groupBy("lang", "word", "slot").agg(F.sum("n").alias("n"))
    counts.where(F.col("word").isNull() & F.col("slot").isNull() | (F.col("n") >= least)).write.parquet(stored("words"))
    counts = spark.read.parquet(stored("words"))
    frequent = np.zeros(slots, bool)
    frequent[counts.where("slot is not null").select("slot").toArrow()["slot"].to_numpy()] = True  # at most ``SLOTS`` numbers
    shared = spark.sparkContext.broadcast(np.packbits(frequent))

    docs.mapInArrow(lambda b: cut_suffixes(b, shared.value), "lang string, suffix string, n long").write.parquet(stored("suffixes"))
    suffixes = spark.read.parquet(stored("suffixes"))
    rows = suffixes.count()
    longer = counts.where("false").select("lang", F.col("word").alias("phrase"), "n")
    suffixes = suffixes.withColumn("routed_by", F.lit(2))
    for words in range(2, MAX_WORDS):
        start = suffixes.where((F.col("routed_by") == words) & (F.size(F.split("suffix", " ")) >= words)).groupBy("lang", _start(words).alias("phrase"))
        hot = start.agg(F.count("*").alias("rows"), F.sum("n").alias("n")).where(F.col("rows") * HOT_SHARE > rows)
        hot.write.parquet(stored(f"hot_{words}"))
        hot = spark.read.parquet(stored(f"hot_{words}")).select("lang", "phrase", "n")
        if hot.isEmpty():
            break
        longer = longer.unionByName(hot)
        known = F.broadcast(hot.select("lang", F.col("phrase").alias("_start"), F.lit(1).alias("_hot")))  # at most ``HOT_SHARE`` rows
        suffixes = suffixes.withColumn("_start", _start(words)).join(known, ["lang", "_start"], "left").select(
            "lang", "suffix", "n", (F.col("routed_by") + F.coalesce("_hot", F.lit(0))).alias("routed_by"))

    route = F.xxhash64("lang", F.expr("substring_index(suffix, ' ', routed_by)"))
    sorted_ = suffixes.repartition(max(-(-rows // SORTED_ROWS), 1), route).mapInArrow(lambda b: count_starts(b, least), "lang string, phrase string, n long")
    single = counts.where("word is not null").select("lang", F.col("word").alias("phrase"), "n")
    single.unionByName(longer.where(F.col("n") >= least)).unionByName(sorted_).write.parquet(stored("phrases"))
    return spark.read.parquet(stored("phrases")), counts.where("word is null and slot is null").select("lang", F.col("n").alias("total"))


def _words(first: Column | int, count: Column) -> Column:
    return F.array_join(F.slice("words", first, count), " ")


def mine(docs: DataFrame, least: int = 100, best: int = 2000) -> DataFrame:
    """The ``best`` highest-scoring phrases of every language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of 2 to 5 words that occurs ``a`` times, ``a`` being ``least`` or more, is cut where its parts, with ``l`` and ``r``
    occurrences, explain it best: its score is the least of ``1000 * a * n / (l * r)`` over all cuts, rounded down, ``n`` being
    the language's number of words.  Phrases within a longer one that is as frequent are left out.

    ``docs`` have ``lang`` (null: ``und``) and ``text`` (null: empty); other columns are ignored.  Repeated rows count as
    often as they occur.  Ties go to the more frequent phrase, then to the lesser one in UTF-8 order."""
    phrases, totals = count_phrases(docs, least)
    candidates = phrases.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words")).where(F.size("words") > 1)

    part = lambda name, count: phrases.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("n").alias(count))
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _words(1, F.col("k")).alias("left_part"), _words(F.col("k") + 1, F.size("words")).alias("right_part"))
    cuts = cuts.join(part("left", "l"), ["lang", "left_part"]).join(part("right", "r"), ["lang", "right_part"]).join(totals, "lang")
    wide = lambda c, digits: F.col(c).cast(f"decimal({digits},0)")
    above, below = F.lit(1000).cast("decimal(4,0)") * wide("a", 15) * wide("total", 17), wide("l", 18) * wide("r", 18)
    cuts = cuts.withColumn("above", above).withColumn("below", below).withColumn("score", F.expr("above div below"))
    scored = cuts.groupBy("lang", "phrase", "a", "total").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inside = candidates.select("lang", "a", "words", F.explode(F.sequence(F.lit(2), F.size("words"))).alias("length")).where(
        F.col("length") < F.size("words")).select("*", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("first"))
    longest = inside.groupBy("lang", _words(F.col("first"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = scored.join(longest, ["lang", "phrase"], "left").where(F.coalesce(F.col("longer") < F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    return kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
