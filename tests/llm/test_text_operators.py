"""Operators on whole texts against plain Python versions, on small rows made up here."""

import gzip
import hashlib
import io
import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from forumpulse.llm import decontamination, language_model, near_duplicates, packing, personal_data
from forumpulse.llm import quality, repeated_passages, token_ids, token_store, toxicity, warc
from forumpulse.llm.storage import new_folder
from forumpulse.llm.word_arrays import text_slices

R = random.Random(7)
WORDS = [f"w{i}" for i in range(400)] + ["É'll", "don't", "x9"]


def made_up_texts() -> list[str | None]:
    def words(n):
        return [R.choice(WORDS) for _ in range(n)]

    base, passage = words(150), words(60)
    texts = [None, "", " \n\t", "one", "two words", "Two  WORDS", " ".join(words(9000))]
    texts += [" ".join(base)] * 3
    for _ in range(12):
        copy = list(base)
        for _ in range(R.randrange(6)):
            copy[R.randrange(150)] = R.choice(WORDS)
        texts += [" ".join(copy), " ".join(words(20) + passage + words(30)), " ".join(words(40))]
    return texts


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "ignored", 1.0) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, band string, score double").repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    return token_ids.default_tokenizer()


@pytest.fixture(scope="module")
def ids(tokenizer):
    plain = Tokenizer.from_file(tokenizer)
    return [e.ids for e in plain.encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]


def empty(docs):
    return docs.where("false")


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("added", [[], ["<|endoftext|>"]])
def test_piecewise_encoding_equals_the_library(tokenizer, added):
    parts = ["'s", "'", "s", " ", "  ", "\n", "ll", "'ll", "'re", "a", "1", "é", "中", "!", "😀", "'D", "²", "͸", *added]
    texts = ["".join(R.choice(parts) for _ in range(R.randrange(12))) for _ in range(3000)]
    plain = Tokenizer.from_file(tokenizer)
    for text in text_slices(pa.array(texts)):
        found, bounds = token_ids.encoder(tokenizer).encode(text)
        for i in range(len(text)):
            want = plain.encode(texts[text.first + i], add_special_tokens=False).ids
            assert found[bounds[i]: bounds[i + 1]].tolist() == want


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_token_files_return_what_was_written(spark, docs, tokenizer, ids, plane_bits):
    folder = new_folder(spark, "tokens")
    files = token_store.write_tokens(docs, folder, tokenizer, plane_bits=plane_bits)
    rows, start = {r.doc_id: r for r in token_store.read_tokens(spark, folder, files).collect()}, 0
    for i, own in enumerate(ids):
        assert (rows[i].start, list(rows[i].ids), rows[i].ids_crc32) == (start, [*own, 2], crc([*own, 2]))
        start += len(own) + 1
    assert token_store.write_tokens(empty(docs), folder, tokenizer) == []


def test_token_files_keep_documents_without_id(spark, tokenizer):
    docs = spark.createDataFrame([(-5, "one"), (None, "two words"), (3, None), (None, "")], "doc_id long, text string")
    folder = new_folder(spark, "tokens")
    rows = token_store.read_tokens(spark, folder, token_store.write_tokens(docs, folder, tokenizer)).collect()
    rows = sorted((r.start, r.doc_id, r.n_tokens) for r in rows)
    assert [r[1] for r in rows] == [None, None, -5, 3] and sorted(r[2] for r in rows[:2]) == [1, len(Tokenizer.from_file(tokenizer).encode("two words").ids) + 1]


def test_packing_places_every_token_once(docs, tokenizer, ids):
    rows = packing.pack(docs, tokenizer, capacity=512).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert crc([*ids[r.doc_id], 0][r.start: r.start + r.length]) == r.ids_crc32
    for own in sequences.values():
        ends = [a + b for a, b in sorted(own)]
        assert [a for a, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 512
    total = sum(len(x) + 1 for x in ids)
    assert sum(r.length for r in rows) == total and len(sequences) <= 1.1 * total / 512 + 1
    assert packing.pack(empty(docs), tokenizer).count() == 0


@pytest.mark.parametrize("order", [2, 3, 5])
def test_language_model_scores(docs, tokenizer, ids, order):
    from collections import Counter
    from math import log

    edged = [[-1, *x, -1] for x in ids]
    counts = Counter(tuple(x[i - k: i]) for x in edged for k in range(1, order + 1) for i in range(max(k, 2), len(x) + 1))
    total = sum(len(x) - 1 for x in edged)

    def score(run):
        if len(run) == 1:
            return counts[run] / total
        return counts[run] / counts[run[:-1]] if counts[run] > 1 else 0.4 * score(run[1:])

    for r in language_model.stupid_backoff(docs, tokenizer, order=order).collect():
        x = edged[r.doc_id]
        want = sum(log(score(tuple(x[max(0, i - order): i]))) for i in range(2, len(x) + 1))
        assert r.n_tokens == len(x) - 1 and abs(r.log_score - want) < 1e-6


def test_language_model_prefers_phrases_that_occur(spark, tokenizer):
    texts = ["a b c"] * 5 + ["x b d"] * 5 + ["a b d"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {r.doc_id: r.log_score for r in language_model.stupid_backoff(docs, tokenizer).collect()}
    assert scores[10] < scores[0] - 0.5


def test_near_duplicates_equal_brute_force(docs):
    sets = []
    for t in TEXTS:
        w = (t or "").lower().split()
        sets.append({tuple(w[i: i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    name = list(range(len(sets)))
    for _ in name:
        for a, b in combinations(range(len(sets)), 2):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                name[a] = name[b] = min(name[a], name[b])
    for r in near_duplicates.near_duplicates(docs).collect():
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), name[r.doc_id], name[r.doc_id] == r.doc_id)
    assert near_duplicates.near_duplicates(empty(docs)).count() == 0


def test_pipeline_keeps_one_row_of_each_group_of_near_duplicates(spark):
    same, other, third = TEXTS[7], " ".join(WORDS[:60]), " ".join(WORDS[100:160])
    rows = [(5, same), (5, other), (1, same), (1, same), (None, third), (None, third), (None, same), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.without_near_duplicates(spark, docs, "").collect()
    assert {(r.doc_id, r.text) for r in left} == {(1, same), (5, other), (None, third), (7, None)} and len(left) == 4


def test_repeated_passages_equal_brute_force(docs):
    words, first = [(t or "").split() for t in TEXTS], {}
    for d, w in enumerate(words):
        for i in range(len(w) - 49):
            first.setdefault(tuple(w[i: i + 50]), d)
    for r in repeated_passages.without_repeats(docs).collect():
        w = words[r.doc_id]
        gone = {k for i in range(len(w) - 49) if first[tuple(w[i: i + 50])] < r.doc_id for k in range(i, i + 50)}
        assert (r.n_words, r.n_removed, r.text) == (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert repeated_passages.without_repeats(empty(docs)).count() == 0


def test_contamination_equals_brute_force(spark, docs):
    items = [(1, " ".join(TEXTS[7].split()[20:50])), (2, "two words"), (3, None), (4, ""), (12, TEXTS[7])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    windows = {}
    for i, t in items:
        w = words(t)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[k: k + 13]), set()).add(str(i))
    for r in decontamination.contamination(docs, benchmark).collect():
        w, hit, found = words(TEXTS[r.doc_id]), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if own := windows.get(tuple(w[k: k + size])):
                    found |= own
                    hit |= set(range(k, k + size))
        assert (r.n_words, r.n_hit, r.item_ids, r.contaminated) == (len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w))
    assert decontamination.contamination(docs, benchmark.where("false")).where("n_hit > 0").count() == 0


def test_patterns_equal_plain_expressions():
    # Invented addresses and numbers.
    parts = [*"aZ0199.@-+ ()%é\n", "a@b.c", "1.2.3.4", "4111111111111111", "+1 (555) 123-4567"]
    for _ in range(5000):
        t = "".join(R.choice(parts) for _ in range(R.randrange(40)))
        want = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", t)]
        want += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", t) if max(map(int, m[0].split("."))) < 256]
        found = personal_data.pattern_spans(t)
        assert [s for s in found if s[0] in ("email", "ip")] == want


def test_personal_data_is_masked(spark):
    # Invented addresses and keys.
    rows = [(i, f"write to ann{i}@example.org or call +1 (555) 010-{1000 + i} now", "x") for i in range(60)] + [(99, None, "x"), (98, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    field = personal_data.fit_field(docs)
    masked = {r.doc_id: r.text for r in personal_data.masked_documents(docs, field).collect()}
    assert masked[5] == "write to [email] or call [phone] now" and masked[99] is None and masked[98] == ""


class Source(io.BytesIO):
    def size(self):
        return len(self.getvalue())


def test_archives_return_pages_and_skip_damage(spark):
    rows = [(1, "http://a", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "http://c", None), (4, "b\nc", ""), (5, "u", "é" * 99)]
    folder = new_folder(spark, "warc")
    names = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    found = {r.record_id: r for r in warc.read_archives(spark, folder, names).where("record_type != 'warcinfo'").collect()}
    assert found["urn:page:2"].refers_to == "urn:page:1" and found["urn:page:4"].refers_to == "urn:page:3"
    assert bytes(found["urn:page:5"].payload).decode() == "é" * 99 and found["urn:page:2"].payload_bytes == 8

    records = [warc.page_record(i, None, os.urandom(50), None, "2026") for i in range(4)]
    broken = bytearray(b"".join(records))
    broken[len(records[0]) + len(records[1]) - 10] ^= 0xFF  # damaged on purpose
    kinds = [(a, h is None) for a, _, h, _ in warc.read_records(Source(bytes(broken)))]
    starts = np.cumsum([0, *map(len, records)]).tolist()
    assert kinds == [(starts[0], False), (starts[1], True), (starts[2], False), (starts[3], False)]


def test_sound_records_of_a_damaged_member_are_read():
    # Random payloads, damaged on purpose.
    records = [warc.page_record(i, None, os.urandom(5000), None, "2026") for i in range(4)]

    def read(data):
        return [h and int(h["warc-record-id"].strip("<>").split(":")[-1]) for _, _, h, _ in warc.read_records(Source(bytes(data)))]

    broken = bytearray(b"".join(records))
    broken[len(records[0]) + len(records[1]) - 10] ^= 0xFF
    last = gzip.compress(warc.page_record(9, None, b"x", None, "2026"))
    assert read(gzip.compress(broken) + last) == [0, None, 2, 3, 9]
    for level in (0, 6):
        whole = gzip.compress(b"".join(records), level)
        assert read(whole) == [0, 1, 2, 3]
        assert read(whole[:-2000]) == [0, 1, 2, None]
        assert read(whole[:-3] + b"abc" + last) == [0, 1, 2, 3, None, 9]
        assert read(whole[:-2000] + last) == [0, 1, 2, None, 9]


def test_classifiers_on_documents_they_have_not_seen(spark):
    def rows(n, seed):
        r = random.Random(seed)
        out = []
        for i in range(n):
            bad = i % 4 == 0
            words = [r.choice(WORDS) for _ in range(60)] + ["awful"] * bad
            r.shuffle(words)
            out.append((i, " ".join(words) + " ###" * 30 * (i % 3 == 0), int(bad), int(i % 3 != 0)))
        return spark.createDataFrame([*out, (-1, None, None, None), (-2, "", 1, 0)], "doc_id long, text string, toxic int, quality int")

    train, test = rows(600, 1), rows(200, 2)
    weights = toxicity.fit_toxicity(train, train.select("doc_id", "toxic"))
    scored = toxicity.toxicity_scores(test, weights).where("doc_id >= 0").collect()
    assert np.mean([(r.score >= 0.7) == (r.toxic == 1) for r in scored]) > 0.95
    trees = quality.fit_quality(train, train.select("doc_id", "quality"))
    kept = {r.doc_id: r.kept for r in quality.quality(test, trees).collect()}
    assert np.mean([kept[r.doc_id] == (r.quality == 1) for r in scored]) > 0.95 and not kept[-1] and not kept[-2]
    x = np.zeros((50, len(quality.FEATURES))) + 0.1
    x[:, 2] = np.linspace(0, 1, 50)
    assert (np.diff(trees.scores(x)) <= 1e-12).all()


def test_digest_is_that_of_the_payload():
    assert warc.digest(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ" and len(hashlib.sha1(b"").digest()) == 20
