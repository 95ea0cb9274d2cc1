"""Language-model scores of documents by stupid backoff.

The model counts runs of one to ``order`` neighbouring token ids over all
documents. A token is scored with the longest run that ends in it:

    count(run) / count(run without the token)   if the run occurs at least ``LEAST`` times
    0.4 * score with the run's first id dropped otherwise
    count(token) / count(all tokens)            for the token alone

The start of a document stands before its first token, and no run reaches
further back. A run is a 64-bit number: exact for up to three ids, a hash for
longer ones (two runs share one with a chance of about 2^-63).

Neighbouring documents (1024 ids) ask for each of their runs once. The runs are
dealt by hash to as many buckets as the text needs, each bucket adds up its runs
over all documents, and the totals go back in the order in which the runs were
asked for, so that only counts travel on the way back. Runs and counts travel as
compressed arrays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.llm.storage import stored
from forumpulse.llm.token_ids import SLICE_BYTES, encoder
from forumpulse.llm.word_arrays import mix, text_slices

ORDER = 3
LEAST = 2
BACKOFF = 0.4
_EDGE = (1 << 20) - 1  # stands before the first and after the last token
_GROUP_BITS = 10
_BUCKET_BYTES = 1 << 24  # text per bucket


def _packed(x: np.ndarray) -> bytes:
    """64-bit numbers, compressed with bytes of equal weight side by side."""
    return zstandard.ZstdCompressor(level=1).compress(x.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def _runs(column, tokenizer: str, order: int) -> list[tuple[list[np.ndarray], np.ndarray]]:
    """By slice: the runs of each length that end in each token, and where each document's tokens begin.

    The first place of each array is the start of the first document. A run that would reach beyond the
    start of its document is 0.
    """
    slices = []
    for text in text_slices(column, SLICE_BYTES):
        ids, bounds = encoder(tokenizer).encode(text)
        tokens = np.insert(ids.astype(np.uint64) + np.uint64(1), bounds[1:], _EDGE)
        tokens = np.concatenate([np.array([_EDGE], np.uint64), tokens])
        bounds = bounds + np.arange(len(bounds))
        before = np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))
        runs = [tokens]
        for length in range(2, order + 1):
            run = np.zeros_like(tokens)
            if length <= 3:
                run[1:] = runs[-1][:-1] << np.uint64(20) | tokens[1:]
            else:
                run[1:] = mix(mix(runs[-1][:-1] + np.uint64(length)) + tokens[1:]) | np.uint64(1 << 63)
            run[1:][before < length - 2] = 0
            runs.append(run)
        slices.append((runs, bounds))
    return slices


def _distinct(slices: list, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(distinct runs in ascending order, their counts, their order by bucket, where each bucket begins plus the total)."""
    found = [np.unique(np.concatenate(same), return_counts=True) for same in zip(*([r[1:] for r in runs] for runs, _ in slices))]
    runs, n = (np.concatenate(x) for x in zip(*found))
    runs, n = runs[runs > 0], n[runs > 0]
    if len(found) > 3:
        ascending = np.argsort(runs)
        runs, n = runs[ascending], n[ascending]
    bucket = (mix(runs) % np.uint64(buckets)).astype(np.int32)
    return runs, n, np.argsort(bucket, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(bucket, minlength=buckets))])


def stupid_backoff(docs: DataFrame, tokenizer: str, order: int = ORDER, least: int = LEAST, backoff: float = BACKOFF) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): n_tokens, log_score (natural, summed) and mean_log_score.

    The end of a document counts as a token, so null and empty texts have one. Repeated rows count as often as
    they occur. A null doc_id is scored like any other. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text", F.coalesce(F.shiftright("doc_id", _GROUP_BITS), F.lit(-1)).alias("group"))
    buckets = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // _BUCKET_BYTES

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        runs, n, by_bucket, bounds = _distinct(_runs(table.column("text"), tokenizer, order), buckets)
        runs, n = runs[by_bucket], n[by_bucket]
        used = np.flatnonzero(np.diff(bounds))
        parts = [slice(bounds[b], bounds[b + 1]) for b in used]
        return pa.table({
            "group": pa.array([key[0].as_py()] * len(used), pa.int64()), "bucket": pa.array(used, pa.int64()),
            "runs": pa.array([_packed(np.diff(runs[p], prepend=np.uint64(0))) for p in parts], pa.binary()),
            "n": pa.array([_packed(n[p]) for p in parts], pa.binary())})

    def add_up(table: pa.Table) -> pa.Table:
        runs = [np.cumsum(_unpacked(x), dtype=np.uint64) for x in table.column("runs").to_pylist()]
        n = np.concatenate([_unpacked(x) for x in table.column("n").to_pylist()])
        _, which = np.unique(np.concatenate(runs), return_inverse=True)
        times = np.bincount(which, weights=n)[which]
        ends = np.cumsum([len(x) for x in runs])
        return pa.table({"group": table.column("group"), "bucket": table.column("bucket"),
                         "times": pa.array([_packed(x) for x in np.split(times, ends[:-1])], pa.binary())})

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        slices = _runs(table.column("text"), tokenizer, order)
        known, _, by_bucket, _ = _distinct(slices, buckets)
        times = np.zeros(len(known))
        times[by_bucket] = np.concatenate([_unpacked(x) for x in answers.sort_by("bucket").column("times").to_pylist()])
        n_tokens, sums, alone = [], [], []
        for runs, bounds in slices:
            shorter = times[np.searchsorted(known, runs[0])]
            scores, open_ = np.log(shorter[1:]), np.ones(bounds[-1], np.int64)
            for run in runs[1:]:
                n = np.where(run > 0, times[np.searchsorted(known, run)], 0)
                found = n[1:] >= least
                scores += np.where(run[1:] > 0, np.log(backoff), 0)
                scores[found] = np.log(n[1:][found] / shorter[:-1][found])
                open_[found] = 0
                shorter = n
            n_tokens.append(np.diff(bounds))
            sums.append(np.add.reduceat(scores, bounds[:-1]))
            alone.append(np.add.reduceat(open_, bounds[:-1]))
        return pa.table({"doc_id": table.column("doc_id"), "n_tokens": np.concatenate(n_tokens),
                         "part": np.concatenate(sums), "alone": np.concatenate(alone)})

    grouped = docs.groupBy("group")
    asked = grouped.applyInArrow(ask, "group long, bucket long, runs binary, n binary")
    answers = asked.groupBy("bucket").applyInArrow(add_up, "group long, bucket long, times binary")
    # Tokens scored alone still lack the number of all tokens, which is known only now.
    parts = stored(grouped.cogroup(answers.groupBy("group")).applyInArrow(
        score, "doc_id long, n_tokens long, part double, alone long"), "document-scores")
    total = F.broadcast(parts.agg(F.sum("n_tokens").alias("total")))
    return (parts.join(total).withColumn("log_score", F.col("part") - F.col("alone") * F.log("total"))
            .select("doc_id", "n_tokens", "log_score", (F.col("log_score") / F.col("n_tokens")).alias("mean_log_score")))
