"""Web archives: write pages as WARC records, and read archives even where they are damaged.

Pages with equal payloads are stored once. The page with the smallest id is the
response, the others are revisit records that refer to it. Every record is a gzip
member of its own.

The reader checks each record (compression, header, length, block digest). Where a
check fails it looks for the next gzip member or version line that begins a sound
record, goes on from there, and reports the bytes between as a gap. That holds within
a gzip member of several records too; of a member that breaks off or is damaged, the
records before the damage are read.
"""

from __future__ import annotations

import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.llm.storage import open_folder

_BEGINS = re.compile(rb"\x1f\x8b\x08|WARC/1\.[0-9]")
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ = 1 << 20


def digest(data: bytes) -> str:
    return b32encode(sha1(data).digest()).decode()


def record(kind: str, record_id: str, date: str, block: bytes, **fields: str) -> bytes:
    """One WARC record; underscores in field names stand for hyphens."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}",
             f"WARC-Block-Digest: sha1:{digest(block)}", f"Content-Length: {len(block)}"]
    lines += [f"{k.replace('_', '-')}: {re.sub(r'[\x00-\x1F\x7F]+', ' ', v)}" for k, v in fields.items()]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def page_record(page_id, url: str | None, payload: bytes, first, date: str) -> bytes:
    """A page's response, or its revisit record if ``first`` names the page that has the payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {"Content-Type": "application/http; msgtype=response", "WARC-Target-URI": url or f"urn:page:{page_id}",
              "WARC-Payload-Digest": f"sha1:{digest(payload)}"}
    if first is None:
        return record("response", f"urn:page:{page_id}", date, head + payload, **fields)
    fields |= {"WARC-Refers-To": f"<urn:page:{first}>", "WARC-Profile": _REVISIT}
    return record("revisit", f"urn:page:{page_id}", date, head, **fields)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> list[str]:
    """Write ``pages`` (page_id, url, html) as archives in ``folder``; returns the names of the files, one per task.

    Equal payloads of at least ``least_bytes`` are stored once. A null html is an empty payload, a null url
    becomes the page's id. Of repeated rows with one page_id each is a response. Other columns are ignored.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    keyed = pages.select("page_id", "url", payload.alias("payload")).withColumn("sum", F.sha1("payload"))
    firsts = keyed.where(F.length("payload") >= least_bytes).groupBy("sum").agg(F.min("page_id").alias("first"))
    rows = keyed.join(firsts, "sum", "left").select(
        "page_id", "url", "payload", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, path = open_folder(folder)
        name, out = f"{uuid.uuid4().hex}.warc.gz", None

        def add(data: bytes) -> None:
            pack = zlib.compressobj(6, zlib.DEFLATED, 31)
            out.write(pack.compress(data) + pack.flush())

        for batch in batches:
            if out is None and len(batch):
                where.create_dir(path, recursive=True)
                out = where.open_output_stream(f"{path}/{name}", compression=None)
                add(record("warcinfo", f"urn:uuid:{uuid.uuid4()}", date, b"format: WARC File Format 1.1\r\n",
                           **{"Content-Type": "application/warc-fields", "WARC-Filename": name}))
            for page_id, url, data, first in zip(*(batch.column(i) for i in range(4))):
                add(page_record(page_id.as_py(), url.as_py(), data.as_py(), first.as_py(), date))
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"name": [name]})

    return sorted(row["name"] for row in rows.mapInArrow(write, "name string").collect())


def _length(told: str) -> int | None:
    """The number of bytes a header gives, or None if it is no number or more than any file holds."""
    return int(told) if re.fullmatch("[0-9]{1,18}", told) else None


def _parse(data: bytes, at: int) -> tuple[dict[str, str], bytes, int] | None:
    """(header, block, end) of the record that begins at ``at``, or None if it isn't sound."""
    end = data.find(b"\r\n\r\n", at)
    if not data.startswith(b"WARC/1.", at) or end < 0:
        return None
    lines = data[at:end].decode("utf-8", errors="replace").split("\r\n")[1:]
    header = {k.strip().lower(): v.strip() for k, colon, v in (x.partition(":") for x in lines) if colon}
    length = _length(header.get("content-length", ""))
    if length is None or any(":" not in x or "\n" in x or "\r" in x for x in lines):
        return None
    start, stop = end + 4, end + 4 + length
    block, known = data[start:stop], header.get("warc-block-digest", "")
    if data[stop: stop + 4] != b"\r\n\r\n" or known.startswith("sha1:") and known[5:].upper() != digest(block):
        return None
    return header, block, stop + 4


def _member(source, at: int) -> tuple[bytes, int | None]:
    """(content, end) of the gzip member at ``at``; a damaged one has no end, and the content before the damage."""
    source.seek(at)
    unpack, parts, read = zlib.decompressobj(31), [], 0
    while not unpack.eof:
        data = source.read(_READ if read else 1 << 16)
        if not data:
            return b"".join(parts), None
        read += len(data)
        before = unpack.copy()
        try:
            parts.append(unpack.decompress(data))
        except zlib.error:
            try:
                for i in range(len(data)):
                    parts.append(before.decompress(data[i: i + 1]))
            except zlib.error:
                return b"".join(parts), None
    return b"".join(parts), at + read - len(unpack.unused_data)


def _reach(source, at: int, length: int) -> int:
    """Up to where the gzip member at ``at`` must be read for ``length`` bytes of its content."""
    source.seek(at)
    unpack = zlib.decompressobj(31)
    while length > 0:
        length -= len(unpack.decompress(unpack.unconsumed_tail or source.read(1 << 16), length))
    return source.tell() - len(unpack.unconsumed_tail)


def _sound_records(content: bytes) -> tuple[list[tuple[dict[str, str] | None, bytes]], int]:
    """((header, block) of each sound record, without a header for what lies between them; end of the last one)."""
    records, place, end = [], 0, 0
    while 0 <= place < len(content):
        one = _parse(content, place)
        if one is None:
            place = content.find(b"WARC/1.", place + 1)
            continue
        if place > end:
            records.append((None, b""))
        records.append(one[:2])
        place = end = one[2]
    return records, end


def _plain(source, at: int) -> tuple[bytes, int] | None:
    """(record, end) of the uncompressed record at ``at``, if the file has room for its length."""
    source.seek(at)
    data = source.read(1 << 16)
    while (head := data.find(b"\r\n\r\n")) < 0 and (more := source.read(len(data))):
        data += more
    told = re.search(rb"\r\ncontent-length:[ \t]*([^\r\n]*)", data[:max(head, 0)], re.IGNORECASE)
    length = _length(told[1].decode("latin-1").strip()) if told else None
    if length is None or at + head + 8 + length > source.size():
        return None
    total = head + 8 + length
    if total > len(data):
        data += source.read(total - len(data))
    return data[:total], at + total


def _next_begin(source, at: int, size: int) -> int:
    """Where the next gzip member or version line may begin, from ``at`` on."""
    while at < size:
        source.seek(at)
        data = source.read(_READ)
        if found := _BEGINS.search(data):
            return at + found.start()
        at += max(1, len(data) - 7)
        if len(data) < _READ:
            break
    return size


def read_records(source) -> Iterator[tuple[int, int, dict[str, str] | None, bytes]]:
    """(start, end, header, block) of each sound record, in order; a gap has no header.

    Records and gaps within one gzip member have the start and end of what could be read of the member.
    """
    size, at, gap = source.size(), 0, None
    while at < size:
        source.seek(at)
        begin, records, end = source.read(8), [], None
        if begin.startswith(b"\x1f\x8b\x08"):
            content, end = _member(source, at)
            records, last = _sound_records(content)
            if records and end is None:
                end = _reach(source, at, last - 1)  # short of the damage, which may follow at once
            elif records and last < len(content):
                records.append((None, b""))
        elif begin.startswith(b"WARC/1.") and (found := _plain(source, at)) and (one := _parse(found[0], 0)):
            records, end = [one[:2]], found[1]
        if records:
            if gap is not None:
                yield gap, at, None, b""
                gap = None
            for header, block in records:
                yield at, end, header, block
            at = end
        else:
            gap = at if gap is None else gap
            at = end or _next_begin(source, at + 1, size)
    if gap is not None:
        yield gap, size, None, b""


SCHEMA = ("file string, start long, end long, record_type string, record_id string, refers_to string, url string, "
          "payload_digest string, payload_bytes long, payload binary")
_TYPES = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 5, pa.int64(), pa.binary()]


def _row(name: str, start: int, end: int, header: dict[str, str] | None, block: bytes) -> tuple:
    if header is None:
        return name, start, end, "gap", None, None, None, None, None, None
    kind, known = header.get("warc-type"), header.get("warc-payload-digest", "").removeprefix("sha1:") or None
    head, _, payload = block.partition(b"\r\n\r\n") if header.get("content-type", "").startswith("application/http") else (b"", b"", block)
    length = len(payload)
    if kind == "revisit":
        told = re.search(rb"(?i)\r\ncontent-length:\s*([0-9]+)", head)
        length, payload = _length(told[1].decode()) if told else None, None
    else:
        known = digest(payload)
    return (name, start, end, kind, header.get("warc-record-id", "").strip("<>"), header.get("warc-refers-to", "").strip("<>") or None,
            header.get("warc-target-uri"), known, length, payload)


def read_archives(spark: SparkSession, folder: str, names: list[str], payloads: bool = True) -> DataFrame:
    """All records of some archives, and a row of type ``gap`` for each damaged stretch. Columns: see SCHEMA.

    ``payload_bytes`` and ``payload_digest`` of a revisit are those of the page it stands for. Without
    ``payloads`` that column is null.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, path = open_folder(folder)
        columns = [c.split()[0] for c in SCHEMA.split(", ")]
        for batch in batches:
            for name in batch.column("name").to_pylist():
                with where.open_input_file(f"{path}/{name}") as source:
                    rows, held = [], 0
                    for found in read_records(source):
                        row = _row(name, *found)
                        rows.append(row if payloads else (*row[:-1], None))
                        held += 200 + (len(row[-1] or b"") if payloads else 0)
                        if held > 1 << 24:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], names=columns)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], names=columns)

    listed = spark.createDataFrame([(n,) for n in names], "name string").repartition(max(1, len(names)))
    return listed.mapInArrow(read, SCHEMA)
