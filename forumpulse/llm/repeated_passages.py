"""Remove passages that an earlier document already has.

A passage is a run of ``window`` words. Two documents that share one also share a
whole block of ``window / 2`` words that begins at a multiple of that length in
the earlier document, so the search goes in two passes:

1. The blocks of every document form the index; every run of block length in
   every document probes it. Blocks found in more than one document are anchors.
2. Around the anchors, the windows themselves are compared, which extends each
   anchor to the exact repeat; a window is repeated if its smallest document
   lies before the one it stands in.

Both passes work on packed hashes. Neighbouring documents (a *group* of 1024
ids) ask for each hash once, however many of them hold it, so a passage in a
third of all documents costs one entry per group. Text is shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.llm.word_arrays import text_slices, window_hashes, word_hashes

WINDOW = 50
_GROUP_BITS = 10
_FIRST = np.iinfo(np.int64).min


def _bytes(values: list[np.ndarray]) -> pa.Array:
    return pa.array([v.tobytes() for v in values], pa.binary())


def _array(column, kind) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), kind) for x in column]


def _by_share(keys: np.ndarray, shares: int) -> Iterator[tuple[int, np.ndarray]]:
    """(share, positions of its keys) for each share of the hash space that has keys."""
    share = (keys >> np.uint64(32)) % np.uint64(shares)
    order = np.argsort(share, kind="stable")
    edges = np.searchsorted(share[order], np.arange(shares + 1, dtype=np.uint64))
    for k in np.flatnonzero(np.diff(edges)):
        yield int(k), order[edges[k]: edges[k + 1]]


def _probes(docs: DataFrame, block: int, shares: int) -> DataFrame:
    """Per share and group: the hashes of all runs of block length, twice if two documents have one, and of the blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = batch.column("group").fill_null(_FIRST).to_numpy()
            runs: dict[int, list] = {}
            for text in text_slices(batch.column("text")):
                words, bounds = word_hashes(text)
                for i in range(len(text)):
                    own = window_hashes(words[bounds[i]: bounds[i + 1]], block)
                    if len(own):
                        runs.setdefault(int(group[text.first + i]), []).append((np.unique(own), own[::block]))
            rows = []
            for g, parts in runs.items():
                keys, count = np.unique(np.concatenate([p[0] for p in parts]), return_counts=True)
                keys = np.repeat(keys, np.minimum(count, 2))
                index = np.unique(np.concatenate([p[1] for p in parts]))
                blocks = dict(_by_share(index, shares))
                for k, at in _by_share(keys, shares):
                    rows.append((k, g, keys[at].astype(np.uint32), index[blocks[k]].astype(np.uint32) if k in blocks else keys[:0]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.int64()),
                 _bytes([r[2] for r in rows]), _bytes([r[3] for r in rows])], names=["share", "group", "runs", "blocks"])

    return docs.mapInArrow(run, "share int, group long, runs binary, blocks binary")


def _anchors(probes: DataFrame) -> DataFrame:
    """Per group and share: the hashes of its runs that are blocks somewhere and occur in two documents."""
    def run(table: pa.Table) -> pa.Table:
        runs = _array(table.column("runs"), np.uint32)
        keys, count = np.unique(np.concatenate(runs), return_counts=True)
        blocks = np.concatenate(_array(table.column("blocks"), np.uint32))
        anchors = np.intersect1d(keys[count > 1], blocks)
        found = [np.intersect1d(r, anchors).astype(np.uint64) + (np.uint64(table.column("share")[0].as_py()) << np.uint64(32)) for r in runs]
        some = pa.array([len(f) > 0 for f in found])
        return pa.table({"group": table.column("group"), "anchors": _bytes(found)}).filter(some)

    return probes.groupBy("share").applyInArrow(run, "group long, anchors binary")


def _documents(table: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(row, hashes of its words) of each document of a group."""
    for text in text_slices(table.column("text")):
        words, bounds = word_hashes(text)
        for i in range(len(text)):
            yield text.first + i, words[bounds[i]: bounds[i + 1]]


def _requests(docs: DataFrame, anchors: DataFrame, window: int, shares: int) -> DataFrame:
    """Per share and group: the windows around anchors, each with the smallest document of the group that has it."""
    block = window // 2

    def run(table: pa.Table, found: pa.Table) -> pa.Table:
        rows = []
        if len(found) and len(table):
            known = np.unique(np.concatenate(_array(found.column("anchors"), np.uint64)))
            doc_ids = table.column("doc_id").combine_chunks().fill_null(_FIRST).to_numpy()
            keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for row, words in _documents(table):
                runs = window_hashes(words, block)
                place = ((runs >> np.uint64(32)) % np.uint64(shares) << np.uint64(32)) + (runs & np.uint64(0xFFFFFFFF))
                there = known[np.minimum(np.searchsorted(known, place), len(known) - 1)] == place
                hit = np.concatenate([[0], np.cumsum(there)])
                whole = window_hashes(words, window)
                inside = window - block + 1
                near = hit[inside: inside + len(whole)] > hit[: len(whole)]
                keys.append(whole[near])
                owners.append(np.full(int(near.sum()), doc_ids[row]))
            keys, owners = np.concatenate(keys), np.concatenate(owners)
            order = np.lexsort((owners, keys))
            keys, first = np.unique(keys[order], return_index=True)
            owners = owners[order][first]
            group = table.column("group")[0].as_py()
            rows = [(k, group, keys[at], owners[at]) for k, at in _by_share(keys, shares)]
        return pa.table({"share": pa.array([r[0] for r in rows], pa.int32()), "group": pa.array([r[1] for r in rows], pa.int64()),
                         "windows": _bytes([r[2] for r in rows]), "owners": _bytes([r[3] for r in rows])})

    return docs.groupBy("group").cogroup(anchors.groupBy("group")).applyInArrow(
        run, "share int, group long, windows binary, owners binary")


def _first_owners(requests: DataFrame) -> DataFrame:
    """The same rows, each window with the smallest document of all."""
    def run(table: pa.Table) -> pa.Table:
        windows, owners = _array(table.column("windows"), np.uint64), _array(table.column("owners"), np.int64)
        keys, place = np.unique(np.concatenate(windows), return_inverse=True)
        first = np.full(len(keys), np.iinfo(np.int64).max)
        np.minimum.at(first, place, np.concatenate(owners))
        ends = np.cumsum([len(w) for w in windows])[:-1]
        return pa.table({"group": table.column("group"), "windows": table.column("windows"), "owners": _bytes(np.split(first[place], ends))})

    return requests.groupBy("share").applyInArrow(run, "group long, windows binary, owners binary")


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): n_words, n_removed and the text that is left.

    A word goes if a window of ``window`` words covers it that also stands in a document with a smaller
    doc_id. All windows are judged on the input. Words are split at ASCII white space and the kept ones joined
    by one space. Null and empty texts have no words; a null doc_id counts as the smallest; rows with one
    doc_id do not affect each other. Other columns are ignored.
    """
    shares = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", "text", F.shiftright("doc_id", _GROUP_BITS).alias("group"))
    docs = docs.withColumn("group", F.coalesce("group", F.lit(_FIRST)))
    anchors = _anchors(_probes(docs, window // 2, shares))
    answers = _first_owners(_requests(docs, anchors, window, shares))

    def run(table: pa.Table, found: pa.Table) -> pa.Table:
        windows, owners = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        if len(found):
            windows = np.concatenate(_array(found.column("windows"), np.uint64))
            order = np.argsort(windows)
            windows, owners = windows[order], np.concatenate(_array(found.column("owners"), np.int64))[order]
        doc_ids = table.column("doc_id").combine_chunks().fill_null(_FIRST).to_numpy()
        texts = table.column("text")
        counts, removed, kept = [], [], []
        for row, hashes in _documents(table):
            own = window_hashes(hashes, window)
            at = np.searchsorted(windows, own)
            at[at == len(windows)] = 0
            repeated = (windows[at] == own) & (owners[at] < doc_ids[row]) if len(windows) else np.zeros(len(own), bool)
            words = (texts[row].as_py() or "").encode().split()
            starts = np.flatnonzero(repeated)
            change = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + window, minlength=len(words) + 1)
            gone = np.cumsum(change)[: len(words)] > 0
            counts.append(len(words))
            removed.append(int(gone.sum()))
            kept.append(b" ".join([w for w, g in zip(words, gone) if not g] if removed[-1] else words).decode())
        return pa.table({"doc_id": table.column("doc_id"), "n_words": pa.array(counts, pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()), "text": pa.array(kept, pa.string())})

    return docs.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(
        run, "doc_id long, n_words long, n_removed long, text string")
