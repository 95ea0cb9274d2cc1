"""Token ids in compact binary files, in document order.

A store is a folder of files written by Spark tasks. Each file holds the ids of
a range of documents as blocks of ``BLOCK_IDS`` ids. A block is transposed into
planes: plane ``k`` holds the k-th group of ``plane_bits`` bits of every id, so
that bits which behave alike lie together, and each plane is compressed with
zstandard. The file ends with an index of the blocks and documents:

    "TKPLANE1" | planes of block 0 | planes of block 1 | ... | index | index length (8 bytes)

Numbers are little-endian. The index has each document's id and its number of
ids n, or ~n (a negative number) if the document's own id is null. ``write_tokens`` names each file anew and reports
only those of finished tasks, so a repeated task leaves nothing half-written
in a store.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from forumpulse.llm.storage import open_folder
from forumpulse.llm.token_ids import SLICE_BYTES, encoder
from forumpulse.llm.word_arrays import text_slices

BLOCK_IDS = 1 << 16
END_ID = 2
_MAGIC = b"TKPLANE1"


def to_planes(ids: np.ndarray, plane_bits: int) -> list[bytes]:
    """The planes of some ids, lowest bits first; leading planes of zeros are left out."""
    data = np.ascontiguousarray(ids, dtype="<u4").view(np.uint8).reshape(-1, 4)
    used = int(ids.max(initial=0)).bit_length()
    if plane_bits == 8:
        return [data[:, k].tobytes() for k in range(-(-used // 8))]
    bits = np.unpackbits(data, axis=1, bitorder="little")
    return [np.packbits(bits[:, k], bitorder="little").tobytes() for k in range(used)]


def from_planes(planes: list[bytes], count: int, plane_bits: int) -> np.ndarray:
    """The ids whose planes these are."""
    if plane_bits == 8:
        data = np.zeros((count, 4), dtype=np.uint8)
        for k, plane in enumerate(planes):
            data[:, k] = np.frombuffer(plane, np.uint8)
    else:
        bits = np.zeros((count, 32), dtype=np.uint8)
        for k, plane in enumerate(planes):
            bits[:, k] = np.unpackbits(np.frombuffer(plane, np.uint8), count=count, bitorder="little")
        data = np.packbits(bits, axis=1, bitorder="little")
    return np.ascontiguousarray(data).view("<u4").ravel()


class PlaneWriter:
    """Writes one file of a store from documents in order."""

    def __init__(self, out, plane_bits: int = 8, level: int = 3):
        self.out, self.plane_bits = out, plane_bits
        self.compress = zstandard.ZstdCompressor(level=level).compress
        self.blocks: list[list[int]] = []
        self.documents: list[np.ndarray] = []
        self.waiting: list[np.ndarray] = []
        self.held = 0
        out.write(_MAGIC)

    def add(self, doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray, unnamed: np.ndarray | None = None) -> None:
        """``unnamed`` tells which documents have a null id."""
        if unnamed is not None:
            lengths = np.where(unnamed, ~lengths, lengths)
        self.documents.append(np.stack([doc_ids.astype("<i8"), lengths.astype("<i8")], axis=1))
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= BLOCK_IDS:
            held = np.concatenate(self.waiting)
            whole = len(held) - len(held) % BLOCK_IDS
            for at in range(0, whole, BLOCK_IDS):
                self._block(held[at: at + BLOCK_IDS])
            self.waiting, self.held = [held[whole:]], len(held) - whole

    def _block(self, ids: np.ndarray) -> None:
        planes = [self.compress(p) for p in to_planes(ids, self.plane_bits)]
        for plane in planes:
            self.out.write(plane)
        self.blocks.append([len(ids), *map(len, planes)])

    def close(self) -> int:
        """Write the last block and the index; returns the number of ids."""
        if self.held:
            self._block(np.concatenate(self.waiting))
        documents = self.compress(np.concatenate([np.zeros((0, 2), "<i8"), *self.documents]).tobytes())
        head = json.dumps({"plane_bits": self.plane_bits, "blocks": self.blocks, "documents": len(documents)}).encode()
        index = self.compress(head)
        self.out.write(documents + index + np.array([len(index)], "<i8").tobytes())
        return sum(b[0] for b in self.blocks)


def read_file(source) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """(doc_id, ids before it in the file, its ids) of each document of one file, block by block."""
    size = source.size()
    source.seek(size - 8)
    length = int(np.frombuffer(source.read(8), "<i8")[0])
    source.seek(size - 8 - length)
    expand = zstandard.ZstdDecompressor().decompress
    index = json.loads(expand(source.read(length)))
    source.seek(size - 8 - length - index["documents"])
    documents = np.frombuffer(expand(source.read(index["documents"])), "<i8").reshape(-1, 2)
    source.seek(0)
    if source.read(len(_MAGIC)) != _MAGIC:
        raise ValueError("not a token file")
    blocks = iter(index["blocks"])
    held, first, start = np.zeros(0, "<u4"), 0, 0
    for doc_id, count in documents.tolist():
        if count < 0:
            doc_id, count = None, ~count
        parts, there = [held[first:]], len(held) - first
        while there < count:
            n, *sizes = next(blocks)
            held, first = from_planes([expand(source.read(s)) for s in sizes], n, index["plane_bits"]), 0
            parts.append(held)
            there += n
        spare = there - count
        first = len(held) - spare
        ids = np.concatenate(parts)
        yield doc_id, start, ids[: len(ids) - spare] if spare else ids
        start += count


@dataclass
class TokenFile:
    """One file of a store and the number of ids in the files before it."""

    name: str
    start: int
    count: int


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, plane_bits: int = 8) -> list[TokenFile]:
    """Encode ``docs`` (doc_id, text) and write the ids in ascending doc_id order; returns the files in order.

    Each document ends with ``end_id``; null and empty texts have only that. Rows with one doc_id follow
    each other; those with a null doc_id come first. Other columns are ignored. The returned list has one
    entry for each task.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, path = open_folder(folder)
        where.create_dir(path, recursive=True)
        task, name, writer = TaskContext.get().partitionId(), f"{uuid.uuid4().hex}.tokens", None
        for batch in batches:
            doc_ids = batch.column("doc_id").cast(pa.int64())
            unnamed, doc_ids = doc_ids.is_null().to_numpy(zero_copy_only=False), doc_ids.fill_null(0).to_numpy()
            for text in text_slices(batch.column("text"), SLICE_BYTES):
                if writer is None:
                    out = where.open_output_stream(f"{path}/{name}", compression=None)
                    writer = PlaneWriter(out, plane_bits)
                ids, bounds = encoder(tokenizer).encode(text)
                own = slice(text.first, text.first + len(text))
                writer.add(doc_ids[own], np.diff(bounds) + 1, np.insert(ids, bounds[1:], end_id).astype("<u4"), unnamed[own])
        if writer is not None:
            count = writer.close()
            out.close()
            yield pa.RecordBatch.from_pydict({"task": [task], "name": [name], "count": [count]})

    parts = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    files, start = [], 0
    for row in sorted(ordered.mapInArrow(write, "task long, name string, count long").collect()):
        files.append(TokenFile(row["name"], start, row["count"]))
        start += row["count"]
    return files


def read_tokens(spark: SparkSession, folder: str, files: list[TokenFile], with_ids: bool = True) -> DataFrame:
    """The documents of a store: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 and ids.

    ``ids_crc32`` is that of the ids as little-endian unsigned 32-bit numbers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from zlib import crc32

        where, path = open_folder(folder)

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            return pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"][: len(types)])

        types = [pa.int64()] * 4 + [pa.list_(pa.int32())] * with_ids
        for batch in batches:
            for name, before in zip(batch.column("name").to_pylist(), batch.column("start").to_pylist()):
                with where.open_input_file(f"{path}/{name}") as source:
                    rows, held = [], 0
                    for doc_id, start, ids in read_file(source):
                        rows.append((doc_id, before + start, len(ids), crc32(ids.tobytes()), ids.astype(np.int32))[: len(types)])
                        held += len(ids) if with_ids else 1
                        if held >= 1 << 20:
                            yield batch_of(rows)
                            rows, held = [], 0
                    if rows:
                        yield batch_of(rows)

    rows = [(f.name, f.start) for f in files]
    listed = spark.createDataFrame(rows, "name string, start long").repartition(max(1, len(rows)))
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return listed.mapInArrow(read, schema)
