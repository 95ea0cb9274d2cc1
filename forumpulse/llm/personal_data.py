"""Find personal data and secrets in text.

Patterns with checks find the well-formed cases: e-mail addresses, IP addresses,
card numbers that pass the Luhn test and phone numbers. A semi-Markov conditional
random field adds what belongs to the same kinds but is written otherwise, and
keys and passwords. It looks at runs of tokens that hold a digit or an @, that write an
address in words, or that follow a word such as password and a colon. It scores
every segment of up to ``LONGEST`` tokens as a whole (its shape, digits, checksum,
the word before), and picks the best division of the run into segments and kinds.

The field is trained on at most ``TRAINING_RUNS`` runs from a sample of the
documents themselves, labelled by the patterns. What the patterns find is also
written in ways that they don't know (addresses in words, numbers with 00 and in pairs,
passwords of letters), so that the field learns these, too.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from heapq import merge
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone", "secret"]
BASE_KINDS = KINDS[:4]
LONGEST = 8
_BLOCK = 1000  # tokens divided at once
TRAINING_DOCUMENTS, TRAINING_RUNS = 20_000, 4_000

Span = tuple[str, int, int]

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TELLING = re.compile(r"[0-9@]")
_BLANK = re.compile(r"[\x20\x09-\x0D]")
_TOKEN = re.compile(r"[^\x20\x09-\x0D]+")
_SECRET = re.compile(r"(?=[^0-9]*[0-9][^0-9]*[0-9])(?=.*[A-Za-z])[A-Za-z0-9_=\"/+-]{14,}")
_WORDED = re.compile(r" [(\[]?at[)\]]? [A-Za-z0-9-]+(?: [(\[]?dot[)\]]? [A-Za-z0-9-]+)+")
_NAME = re.compile(r"passwor[dt]|passwd|passphrase|pwd|secret|api[_-]?key", re.I)
_NAMED = re.compile(rf"(?:{_NAME.pattern}) ?[:=] ?([^\x20\x09-\x0D]+)", re.I)
_EDGES = ".,;:!?\"'"


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of a local part, @ and a dotted domain, in linear time."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and not _LOCAL_END.match(text[start - 1]):
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
            done = found.end()
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of all well-formed cases, in the order of KINDS and then by place."""
    if not _TELLING.search(text):
        return []
    spans = [("email", a, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split(".")):
            spans.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", m.start(), m.end()))
    for m in _PHONE.finditer(text):
        if 8 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
            spans.append(("phone", m.start(), m.end()))
    return spans


def _written_places(text: str) -> Iterator[tuple[int, int]]:
    """Where addresses are written in words (name at host dot org) and where values follow words such as password."""
    words = ((max(0, m.start() - 1), m.end()) for m in _WORDED.finditer(text)) if " dot " in text or "dot]" in text or "dot)" in text else ()
    return merge(words, (m.span(1) for m in _NAMED.finditer(text)))


def telling_tokens(text: str) -> Iterator[tuple[int, int]]:
    """(start, end) of each token that holds a digit or an @, or belongs to what ``_written_places`` finds."""
    place, marks = 0, _written_places(text)
    mark, found = next(marks, None), _TELLING.search(text)
    while True:
        while mark and mark[1] <= place + 1:
            mark = next(marks, None)
        if found and found.start() < place:
            found = _TELLING.search(text, place)
        if not mark and not found:
            return
        at = found.start() if found else len(text)
        if mark and mark[0] <= at:
            at = max(mark[0], place)
            at += bool(_BLANK.match(text, at))
        start = at
        while start > place and not _BLANK.match(text, start - 1):
            start -= 1
        end = _BLANK.search(text, at)
        place = end.start() if end else len(text)
        if start < place:
            yield start, place
        elif not end:
            return


def runs(text: str) -> Iterator[tuple[str, Iterator[tuple[int, int]]]]:
    """(word before, tokens as (start, end)) of each run of telling tokens that are one blank apart."""
    def numbered() -> Iterator[tuple[int, tuple[int, int]]]:
        number, last = 0, -1
        for token in telling_tokens(text):
            number += token[0] != last + 1
            last = token[1]
            yield number, token

    for _, run in groupby(numbered(), key=lambda t: t[0]):
        first = next(run)[1]
        words = text[max(0, first[0] - 24): first[0]].rstrip(" :=").split()
        yield words[-1].lower() if words else "", chain([first], (token for _, token in run))


def segment_features(before: str, segment: str) -> list[str]:
    """What the field knows of a candidate as a whole."""
    core = segment.strip(_EDGES)
    digits = re.sub(r"[^0-9]", "", core).removeprefix("00")
    shape = re.sub(r"[A-Za-z]+", "a", re.sub(r"[0-9]+", "9", core))
    mixed = shape.count("9") > 1 and shape.replace("a", "").replace("9", "") in ("", "=", '"')
    begins = "00" if core.startswith("00") else core[:1] if not core[:1].isalnum() else "a9"[core[:1].isdigit()]
    return ["any", f"shape {shape[:12]}", f"digits {min(len(digits), 20)}", f"blanks {min(core.count(' '), 5)}", f"begins {begins}",
            f"after {before[:12]}", f"checked {16 <= len(digits) <= 19 and passes_luhn(digits)}", f"mixed {mixed and len(core) >= 14}",
            f"at {'@' in core}", f"row {shape.startswith('9 9') and begins != '00'}", f"worded {' at' in core and bool(_WORDED.search(core))}",
            f"named {bool(before and _NAME.search(before) or _NAMED.match(core))}"]


class SegmentField:
    """A semi-Markov conditional random field over the tokens of a run; kind -1 is a token of no kind."""

    def __init__(self) -> None:
        self.weights: dict[tuple[str, int], float] = defaultdict(float)
        self._scores: dict[tuple[str, ...], list[float]] = {}  # of features seen lately

    def scores(self, features: list[str]) -> list[float]:
        """The score of each kind, and last that of no kind."""
        key = tuple(features)
        if key not in self._scores:
            if len(self._scores) > 10_000:
                self._scores.clear()
            self._scores[key] = [sum(self.weights.get((f, kind), 0.0) for f in features) for kind in (*range(len(KINDS)), -1)]
        return self._scores[key]

    def segments(self, text: str, before: str, tokens: list[tuple[int, int]]) -> Iterator[tuple[int, int, int, float, list[str]]]:
        """(first token, token after the last, kind, score, features) of all candidates, by their end."""
        for j in range(1, len(tokens) + 1):
            for i in range(j - 1, max(-1, j - 1 - LONGEST), -1):
                features = segment_features(before if i == 0 else "", text[tokens[i][0]: tokens[j - 1][1]])
                scores = self.scores(features)
                for kind in range(-1 if j - i == 1 else 0, len(KINDS)):
                    yield i, j, kind, scores[kind], features

    def learn(self, text: str, before: str, tokens: list[tuple[int, int]], right: set[tuple[int, int, int]], rate: float) -> None:
        """One step up the gradient of the log-likelihood of the ``right`` division."""
        candidates = list(self.segments(text, before, tokens))
        n = len(tokens)
        forward, backward = [0.0] + [-math.inf] * n, [-math.inf] * n + [0.0]
        for i, j, _, score, _ in candidates:
            forward[j] = _add(forward[j], forward[i] + score)
        for i, j, _, score, _ in reversed(candidates):
            backward[i] = _add(backward[i], backward[j] + score)
        for i, j, kind, score, features in candidates:
            step = rate * (((i, j, kind) in right) - math.exp(min(0.0, forward[i] + score + backward[j] - forward[n])))
            if abs(step) > 1e-4:
                for f in features:
                    self.weights[f, kind] += step
        self._scores.clear()

    def divide(self, text: str) -> Iterator[tuple[int, int, int]]:
        """(start, end, kind) of the segments in the most likely division of each run.

        Long runs are divided block by block, each up to where all that may follow agrees on what came before.
        So the result is that of the whole run, and memory does not grow with it.
        """
        for before, run in runs(text):
            tokens, more = [], True
            while more:
                wanted = max(_BLOCK, len(tokens))
                new = list(islice(run, wanted))
                tokens, more = tokens + new, len(new) == wanted
                found, settled = self.best(text, before, tokens, more)
                yield from ((tokens[i][0], tokens[j - 1][1], kind) for i, j, kind in found)
                tokens, before = tokens[settled:], "" if settled else before

    def best(self, text: str, before: str, tokens: list[tuple[int, int]], more: bool = False) -> tuple[list[tuple[int, int, int]], int]:
        """The most likely division, as (first token, token after the last, kind) without tokens of no kind, and its end.

        If ``more`` tokens follow, it ends where they cannot change it.
        """
        score, back = [0.0] + [-math.inf] * len(tokens), [(0, -1)] * (len(tokens) + 1)
        for i, j, kind, own, _ in self.segments(text, before, tokens):
            if score[i] + own > score[j]:
                score[j], back[j] = score[i] + own, (i, kind)
        ends = set(range(max(0, len(tokens) - LONGEST + 1), len(tokens) + 1)) if more else {len(tokens)}
        while len(ends) > 1:
            last = max(ends)
            ends = ends - {last} | {back[last][0]}
        settled = j = ends.pop()
        found = []
        while j:
            i, kind = back[j]
            if kind >= 0:
                found.append((i, j, kind))
            j = i
        return found[::-1], settled


def _add(a: float, b: float) -> float:
    high, low = max(a, b), min(a, b)
    return high + math.log1p(math.exp(low - high)) if low > -math.inf else high


def _division(text: str, tokens: list[tuple[int, int]]) -> set[tuple[int, int, int]]:
    """A run's tokens divided by the patterns; long tokens that mix letters and digits are secrets."""
    start = tokens[0][0]
    right, taken = set(), set()
    for kind, a, b in pattern_spans(text[start: tokens[-1][1]]):
        i = bisect_left([t[1] for t in tokens], a + start + 1)
        j = bisect_left([t[0] for t in tokens], b + start)
        if j - i <= LONGEST and not taken & set(range(i, j)):
            right.add((i, j, KINDS.index(kind)))
            taken |= set(range(i, j))
    for i, (a, b) in enumerate(tokens):
        if i not in taken:
            right.add((i, i + 1, KINDS.index("secret") if _SECRET.fullmatch(text[a:b].strip(_EDGES)) else -1))
    return right


# Invented, for documents that hold none or few: (word before, text, kind).
_EXAMPLES = [(before, f"{name} at {host} dot {end}", 0) for before, name in (("", "anna"), ("to", "info"), ("mail", "j.doe"))
             for host, end in (("example", "org"), ("mail dot example", "com"))]
_EXAMPLES += [(before, "00 49 30 12 34 56 78 90"[:length], 3) for before in ("", "call", "phone") for length in (17, 20, 23)]
_EXAMPLES += [(before, row, -1) for before in ("", "rooms", "in") for row in ("13 14 15", "2 3 4 5", "12 30", "1990 2000", "10 20 30 40 50 60")]
_REPEATS = 5  # of these examples in each epoch


def _rewritten(before: str, run: str, right: set[tuple[int, int, int]]) -> Iterator[tuple[str, str, int]]:
    """(word before, text, kind) of what a divided run holds, written as the patterns don't know it."""
    words = run.split()
    for i, j, kind in sorted(right):
        segment = " ".join(words[i:j]).strip(_EDGES)
        if kind == KINDS.index("email") and segment.count("@") == 1:
            yield before if i == 0 else "", segment.replace("@", " at ").replace(".", " dot "), kind
        elif kind == KINDS.index("phone"):
            digits = "00" + re.sub(r"[^0-9]", "", segment)
            pairs = [digits[k: k + 2] for k in range(0, len(digits), 2)]
            yield before if i == 0 else "", " ".join(pairs), kind
            yield "", " ".join(pairs[1:]), -1  # a row of small numbers
        elif kind == KINDS.index("secret"):
            yield "password", re.sub(r"[^A-Za-z]", "", segment), kind


def fit_field(docs: DataFrame, most_documents: int = TRAINING_DOCUMENTS, most_runs: int = TRAINING_RUNS, epochs: int = 5) -> SegmentField:
    """A field trained on runs of a bounded sample of ``docs`` (doc_id, text)."""
    chosen = docs.where(F.col("text").rlike("[0-9@]")).select("doc_id", F.xxhash64("doc_id").alias("place")).dropna()
    chosen = F.broadcast(chosen.orderBy("place", "doc_id").limit(most_documents).distinct())  # few by the limit

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for place, text in zip(batch.column("place").to_pylist(), batch.column("text")):
                text = text.as_py()
                for before, run in runs(text):
                    tokens = list(islice(run, 12))
                    rows.append((place, before, text[tokens[0][0]: tokens[-1][1]]))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.string(), pa.string()))],
                                             names=["place", "before", "run"])

    found = docs.select("doc_id", "text").join(chosen, "doc_id").mapInArrow(find, "place long, before string, run string")
    examples = found.distinct().orderBy(F.xxhash64("run", "place"), "before").limit(most_runs).collect()
    return train_field([(row["before"], row["run"]) for row in examples], epochs)


def train_field(examples: list[tuple[str, str]], epochs: int = 5) -> SegmentField:
    """A field trained on (word before, run of tokens), and on what they hold in other forms."""
    lessons = []

    def teach(before: str, text: str, kind: int) -> None:
        tokens = [m.span() for m in _TOKEN.finditer(text)]
        if 0 < len(tokens) <= LONGEST:
            lessons.append((text, before, tokens, {(0, len(tokens), kind)} if kind >= 0 else {(i, i + 1, -1) for i in range(len(tokens))}))

    for before, run in examples:
        tokens = [m.span() for m in _TOKEN.finditer(run)]
        right = _division(run, tokens)
        lessons.append((run, before, tokens, right))
        for rewritten in _rewritten(before, run, right):
            teach(*rewritten)
    for example in _EXAMPLES * _REPEATS:
        teach(*example)
    field = SegmentField()
    for epoch in range(epochs):
        for lesson in lessons:
            field.learn(*lesson, 0.3 / (1 + epoch))
    field.weights = {k: round(w, 4) for k, w in field.weights.items() if abs(w) > 1e-3}
    return field


def find_spans(text: str, field: SegmentField) -> tuple[list[Span], list[Span]]:
    """(spans of the patterns, those and what the field adds elsewhere), each in the order of KINDS and place."""
    base = pattern_spans(text)
    ends = sorted((b, a) for _, a, b in base)
    added = []
    for a, b, kind in field.divide(text):
        a, b = a + len(text[a:b]) - len(text[a:b].lstrip(_EDGES)), b - len(text[a:b]) + len(text[a:b].rstrip(_EDGES))
        near = bisect_left(ends, (a + 1, 0))
        if a < b and not any(start < b for _, start in ends[near: near + len(KINDS)]):
            added.append((KINDS[kind], a, b))
    return base, sorted(base + added, key=lambda s: (KINDS.index(s[0]), s[1]))


SPANS = "array<struct<kind: string, start: int, end: int>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def personal_data(docs: DataFrame, field: SegmentField) -> DataFrame:
    """``docs`` (doc_id, text) with base_spans (by patterns), spans (all) and masked text.

    Spans count code points, the end exclusive. In ``masked`` each span is replaced by its kind in brackets.
    Null texts stay null and, like empty ones, have no spans. Repeated rows are treated alike; other columns
    are dropped.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, spans, masked = [], [], []
            for value in batch.column("text"):
                text = value.as_py()
                own, every = find_spans(text, field) if text else ([], [])
                base.append([dict(zip(("kind", "start", "end"), s)) for s in own])
                spans.append([dict(zip(("kind", "start", "end"), s)) for s in every])
                masked.append(mask(text, every) if every else text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(base, _SPAN_TYPE), pa.array(spans, _SPAN_TYPE), pa.array(masked, pa.string())],
                names=["doc_id", "base_spans", "spans", "masked"])

    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, base_spans {SPANS}, spans {SPANS}, masked string")


def masked_documents(docs: DataFrame, field: SegmentField) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind; all other columns stay."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("text")
            texts = [t and mask(t, find_spans(t, field)[1]) for t in (v.as_py() for v in batch.column(place))]
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return docs.mapInArrow(run, docs.schema)


def mask(text: str, spans: list[Span]) -> str:
    """The text with each span replaced; spans that overlap become one."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])
