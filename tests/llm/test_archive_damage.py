"""Archives with wrong header fields, damaged on purpose: later records are read and the damage is reported."""

import gzip
import os
import re

import pytest

from forumpulse.llm import warc
from tests.llm.test_text_operators import Source

FIELDS = [b"WARC/1.1", b"WARC-Type", b"WARC-Record-ID", b"WARC-Date", b"WARC-Block-Digest", b"Content-Length"]
LENGTHS = [b"", b"-1", b"x", b"0", b"49", b"99999999999999", b"9" * 5000, "\u0663".encode()]


def found(data: bytes) -> list:
    return [h and h.get("warc-record-id", "").strip("<>") for _, _, h, _ in warc.read_records(Source(data))]


@pytest.mark.parametrize("pack", [bytes, gzip.compress], ids=["plain", "compressed"])
@pytest.mark.parametrize("together", [True, False])
def test_wrong_lengths(pack, together):
    records = [warc.page_record(i, None, os.urandom(5000), None, "2026") for i in range(3)]
    for length in LENGTHS:
        broken = [records[0], re.sub(rb"Content-Length: [0-9]+", lambda m: b"Content-Length: " + length, records[1], count=1), records[2]]
        data = pack(b"".join(broken)) if together else b"".join(map(pack, broken))
        assert found(data) == ["urn:page:0", None, "urn:page:2"], length


@pytest.mark.parametrize("pack", [bytes, gzip.compress], ids=["plain", "compressed"])
def test_every_header_field_may_be_damaged(pack):
    records = [warc.page_record(i, None, os.urandom(500), None, "2026") for i in range(3)]
    for field in FIELDS:
        at = records[1].index(field)
        for wrong in (b"\r\n\r\n", b"\x00" * len(field), b""):
            broken = records[1][:at] + wrong + records[1][at + len(field):]
            ids = found(b"".join(map(pack, [records[0], broken, records[2]])))
            # A record is still sound without fields that nothing depends on.
            assert ids[0] == "urn:page:0" and ids[-1] == "urn:page:2" and len(ids) == 3, (field, wrong)


def test_long_headers_are_read():
    long = warc.page_record(1, "http://a/" + "b" * 200_000, b"x", None, "2026")
    assert found(long + warc.page_record(2, None, b"y", None, "2026")) == ["urn:page:1", "urn:page:2"]
