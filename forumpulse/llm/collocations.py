"""Phrases whose words occur together more often than apart, mined level by level over the whole corpus.

The method is set-oriented: all occurrences of frequent words are stored once, in text order.
Phrases of two words come from joining each occurrence with its neighbour in the same piece of text; they are
counted, and only occurrences of frequent ones are joined with their neighbours again to make phrases of three
words, and so on. As the stored occurrences keep their order, these are merge joins within a task, done
on numpy arrays of 64-bit word keys. Counts, scores and ranks are DataFrame operations.

The test whether a group is frequent uses a bitmap of fixed size. It may let a rare group pass, never stop a
frequent one, and the exact counts of the next level sort out the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumpulse.llm.storage import stored
from forumpulse.llm.word_arrays import TextSlice, mix, text_slices, word_hashes, word_spans
from forumpulse.operators.skew import find_hot_keys, salted_join

PIECE_MARKS = ".,;:!?\n\x0B\f\r"
_ENDS_PIECE = np.isin(np.arange(256), list(PIECE_MARKS.encode()))
_SEPARATES = _ENDS_PIECE | np.isin(np.arange(256), list(b" \t"))
FILTER_BITS = 1 << 28
_BUCKET_BITS = 4096 * 8  # of one value of bitmap_construct_agg
# Words of a stored row. Readers hold thousands of rows at once, so their memory depends on this, not on the texts.
ROW_WORDS = 512
# Words counted at once.
_TALLY_WORDS = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


class GroupFilter:
    """Which groups may be frequent, by their 64-bit keys: a bitmap of FILTER_BITS bits, whatever the number of groups."""

    def __init__(self, groups: DataFrame, key: str = "key"):
        place = groups.select(F.pmod(F.col(key), F.lit(FILTER_BITS)).alias("place"))
        found = place.select(F.expr(f"place div {_BUCKET_BITS}").alias("bucket"), (F.col("place") % _BUCKET_BITS).alias("bit"))
        bits = np.zeros((FILTER_BITS // _BUCKET_BITS, _BUCKET_BITS // 8), dtype=np.uint8)
        for row in found.groupBy("bucket").agg(F.expr("bitmap_construct_agg(bit)").alias("bits")).toLocalIterator():
            bits[row["bucket"]] = np.frombuffer(row["bits"], np.uint8)
        self._shared = groups.sparkSession.sparkContext.broadcast(bits.ravel())

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        place = keys & np.uint64(FILTER_BITS - 1)
        return (self._shared.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def joined(first: np.ndarray, then: np.ndarray) -> np.ndarray:
    """Key of a phrase from the key of all its words but the last, and that of the last."""
    return mix(first * _STEP + then)


def _salts(langs: pa.Array) -> np.ndarray:
    """A number for each row's language, so that equal words of two languages have different keys."""
    if isinstance(langs, pa.ChunkedArray):
        langs = langs.combine_chunks()
    coded = langs.dictionary_encode()
    numbers = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in coded.dictionary.to_pylist()]
    return np.array(numbers, dtype=np.uint64)[coded.indices.to_numpy()]


def _keys(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    return np.maximum(mix(hashes + salts), np.uint64(1))  # 0 separates pieces


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, word, n) of all words of ``docs`` (lang, text)."""
    lowered = F.translate(F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase)
    words = docs.select("lang", F.explode(F.split(lowered, rf"[ \t{PIECE_MARKS}]+")).alias("word"))
    return words.where(F.col("word") != "").groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))


def with_word_keys(words: DataFrame) -> DataFrame:
    """``words`` (lang, word, n) with each word's key."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [word_hashes(s, separators=_SEPARATES)[0] for s in text_slices(batch.column("word"))]
            if hashes:
                keys = _keys(np.concatenate(hashes), _salts(batch.column("lang")))
                yield batch.append_column("key", pa.array(keys.view(np.int64)))

    return words.select("lang", "word", "n").mapInArrow(add, "lang string, word string, n long, key long")


def _slice_words(text: TextSlice, salts: np.ndarray, frequent: GroupFilter) -> np.ndarray:
    """Keys of the words of some documents in order, with one 0 wherever a piece ends or a word is rare or alone."""
    hashes, bounds = word_hashes(text, lower=True, separators=_SEPARATES)
    if not len(hashes):
        return np.zeros(0, np.uint64)
    starts, ends, _ = word_spans(text, _SEPARATES)
    keys = _keys(hashes, np.repeat(salts[text.first: text.first + len(text)], np.diff(bounds)))
    keys[~frequent.may_hold(keys)] = 0
    marks = np.concatenate([[0], np.cumsum(_ENDS_PIECE[text.data])])
    begins = np.ones(len(keys), dtype=bool)
    begins[1:] = marks[starts[1:]] > marks[ends[:-1]]
    begins[bounds[:-1][np.diff(bounds) > 0]] = True
    out = np.zeros(len(keys) + begins.sum() + 1, dtype=np.uint64)
    out[np.arange(len(keys)) + np.cumsum(begins)] = keys
    out[1:-1][(out[:-2] == 0) & (out[2:] == 0)] = 0
    return out[1:][(out[1:] != 0) | (out[:-1] != 0)]


def occurrences(docs: DataFrame, frequent: GroupFilter, longest: int) -> DataFrame:
    """The occurrences of frequent words in text order: rows of word keys, with a 0 after each piece.

    A row has ROW_WORDS keys. If its text goes on, the next ``longest`` - 1 follow, so that it holds every phrase that
    begins among its own.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            salts = _salts(batch.column("lang"))
            for text in text_slices(batch.column("text")):
                words = _slice_words(text, salts, frequent)
                rows = [words[i: i + ROW_WORDS + longest - 1] for i in range(0, len(words), ROW_WORDS)]
                if not rows:
                    continue
                offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(rows).view(np.int64)))], names=["words"])

    return docs.select("lang", "text").mapInArrow(read, "words array<long>")


def count_phrases(relation: DataFrame, size: int, known: list[GroupFilter]) -> DataFrame:
    """(w1, ..., n) of the phrases of ``size`` words all of whose parts pass the filters ``known`` of sizes 2 and up."""
    names = [f"w{i + 1}" for i in range(size)]
    schema = ", ".join(f"{x} long" for x in [*names, "n"])

    def tally(rows: pa.ListArray) -> pa.RecordBatch:
        words = rows.flatten().to_numpy().view(np.uint64)
        sizes = rows.value_lengths().to_numpy()
        # keys[i] is the phrase that begins at places[i]; a longer one needs its neighbour among the phrases as well.
        places = np.flatnonzero(words)
        keys = words[places]
        for level in range(1, size):
            follows = places[1:] == places[:-1] + 1
            places, keys = places[:-1][follows], keys[:-1][follows]
            keys = joined(keys, words[places + level])
            if level - 1 < len(known):
                passed = known[level - 1].may_hold(keys)
                places, keys = places[passed], keys[passed]
        own = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < ROW_WORDS
        places, keys = places[own[places]], keys[own[places]]
        _, first, n = np.unique(keys, return_index=True, return_counts=True)
        columns = [words[places[first] + i].view(np.int64) for i in range(size)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in [*columns, n.astype(np.int64)]], names=[*names, "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, _TALLY_WORDS // ROW_WORDS)
            for at in range(0, batch.num_rows, step):
                yield tally(batch.column("words").slice(at, step))

    return relation.mapInArrow(count, schema).groupBy(*names).agg(F.sum("n").alias("n"))


def with_phrase_keys(phrases: DataFrame, size: int) -> DataFrame:
    """``phrases`` (w1, ..., n) as (words, n, key)."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [batch.column(i).to_numpy().view(np.uint64) for i in range(size)]
            yield batch.append_column("key", pa.array(reduce(joined, words).view(np.int64)))

    names = [f"w{i + 1}" for i in range(size)]
    keyed = phrases.mapInArrow(add, ", ".join(f"{x} long" for x in [*names, "n", "key"]))
    return keyed.select(F.array(*names).alias("words"), "n", "key")


def _look_up(rows: DataFrame, part: str, counts: DataFrame, name: str) -> DataFrame:
    """``rows`` with the count of the phrase whose id stands in ``part``; very common parts are split over tasks."""
    known = counts.select(F.col("id").alias(f"{part}_id"), F.col("n").alias(name))
    return salted_join(rows, known, part, f"{part}_id", find_hot_keys(rows, part), ["id", "cut"]).drop(f"{part}_id")


def scored_phrases(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """(id, words, a, l, r, score) of ``phrases`` (id, words, n), each at the cut where its parts belong together least.

    ``counts`` (id, n) has all phrases and words. Products are decimals, exact for counts up to 10^16.
    """
    cuts = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")
    split = stored(phrases.select("id", "words", F.col("n").alias("a"), cuts).select(
        "*", F.xxhash64(F.slice("words", F.lit(1), F.col("cut"))).alias("head"),
        F.xxhash64(F.slice("words", F.col("cut") + 1, F.size("words"))).alias("rest")), "phrase-cuts")
    both = _look_up(_look_up(split, "head", counts, "l"), "rest", counts, "r")
    a, l, r = (f"CAST({x} AS DECIMAL(19, 0))" for x in "alr")
    score = F.expr(f"CAST(1000000 AS DECIMAL(7, 0)) * {a} * {a} DIV ({l} * {r})")
    worst = both.groupBy("id", "words", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("worst"))
    return worst.select("id", "words", "a", "worst.l", "worst.r", "worst.score")


def without_parts(scored: DataFrame, phrases: DataFrame, longest: int, share: int) -> DataFrame:
    """``scored`` without phrases that stand, ``share`` percent of the time or more, within one longer phrase."""
    def parts_of(size: int) -> DataFrame:
        starts = F.sequence(F.lit(1), F.size("words") - size + 1)
        runs = F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, size)))
        return phrases.where(F.size("words") > size).select("n", F.explode(runs).alias("part"))

    parts = [parts_of(size) for size in range(2, longest)]
    if not parts:
        return scored
    around = reduce(DataFrame.unionByName, parts).groupBy("part").agg(F.max("n").alias("longer"))
    return scored.join(around, F.col("id") == F.col("part"), "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < share * F.col("a"))).drop("part", "longer")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, share: int = 50, most: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``most`` best phrases of 2 to ``longest`` words.

    ``docs`` has lang and text. A-Z are lowered; ``. , ; : ! ?`` and line ends cut texts into pieces, spaces and
    tabs pieces into words. A phrase occurs ``a`` times, at least ``least``. Cut in two, its parts occur ``l`` and ``r``
    times, and its score is 1,000,000 a² / (l r), rounded down, at the cut where that is lowest (the first of equal
    ones). Phrases that stand within one longer phrase ``share`` percent of the time or more are left out. Equal scores
    are ordered by ``a``, then by phrase. ``n`` is the language's number of words.

    Null texts have no words, a null language is ``und``. Repeated rows count as often as they occur. Empty tables,
    and texts without repeated phrases, give no rows. Other columns are ignored.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = stored(word_counts(docs), "word-counts")
    frequent = stored(with_word_keys(words.where(F.col("n") >= least)), "frequent-words")
    relation = stored(occurrences(docs, GroupFilter(frequent), longest), "occurrences")
    levels, known = [], []
    for size in range(2, longest + 1):
        counted = count_phrases(relation, size, known).where(F.col("n") >= least)
        levels.append(stored(with_phrase_keys(counted, size), "phrases"))
        if size < longest:
            known.append(GroupFilter(levels[-1]))

    phrases = reduce(DataFrame.unionByName, levels).select(F.xxhash64("words").alias("id"), "words", "n")
    single = frequent.select(F.xxhash64(F.array("key")).alias("id"), "n")
    scored = scored_phrases(phrases, single.unionByName(phrases.select("id", "n")))
    kept = without_parts(scored, phrases, longest, share)

    spelled = stored(_spelled(kept, frequent), "scored-phrases")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First within shares of a language, so that no task sorts a whole one.
    shares = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.pmod(F.xxhash64("phrase"), F.lit(shares))
    best = spelled.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= most)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= most)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _spelled(phrases: DataFrame, frequent: DataFrame) -> DataFrame:
    """``phrases`` with lang and text instead of word keys."""
    each = stored(phrases.select("id", "a", "l", "r", "score", F.posexplode("words").alias("cut", "word_key")), "phrase-words")
    names = frequent.select("lang", "word", F.col("key").alias("known_key"))
    texts = salted_join(each, names, "word_key", "known_key", find_hot_keys(each, "word_key"), ["id"])
    whole = texts.groupBy("id", "a", "l", "r", "score", "lang").agg(F.array_sort(F.collect_list(F.struct("cut", "word"))).alias("words"))
    return whole.select("lang", F.array_join("words.word", " ").alias("phrase"), "a", "l", "r", "score")
