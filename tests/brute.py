"""Straightforward Python versions of the text and scoring rules, for tests.

They follow the written rules character by character, with none of the
regex shortcuts the Spark expressions use, so agreement between the two is
evidence that the shortcuts are right.
"""

from __future__ import annotations

import hashlib
import math
import unicodedata

EDGE = set(".!?,;:\"'")
PUNCT = set(".!?,;:")
QUOTES = set("\"'")


def is_space(ch: str) -> bool:
    cp = ord(ch)
    return (0x09 <= cp <= 0x0D) or (0x1C <= cp <= 0x1F) or cp == 0x85 or unicodedata.category(ch).startswith("Z")


def normalize(body: str | None) -> str:
    text = (body or "").lower()
    out = []
    for ch in text:
        if is_space(ch):
            if not out or out[-1] != " ":
                out.append(" ")
        else:
            out.append(ch)
    return "".join(out)


def strip_markup(text: str) -> str:
    text = "".join(ch for ch in text if ch not in "*#[]")
    text = text.replace("__", "")
    out, i = [], 0
    starts = ("http:", "https:", "www.", "/r/", "/u/")
    while i < len(text):
        if text[i] == "(" and any(text.startswith(s, i + 1) for s in starts):
            close = text.find(")", i + 1)
            if close != -1:
                i = close + 1
                continue
        out.append(text[i])
        i += 1
    return "".join(out)


def strip_urls(text: str) -> str:
    out, i = [], 0
    starts = ("http:", "https:", "www.")
    while i < len(text):
        prev_ok = i == 0 or not (text[i - 1].isalpha() or text[i - 1].isnumeric())
        if prev_ok and any(text.startswith(s, i) for s in starts):
            j = text.find(" ", i)
            i = len(text) if j == -1 else j
            continue
        out.append(text[i])
        i += 1
    return "".join(out)


def clean(body: str | None) -> str:
    return strip_urls(strip_markup(normalize(body)))


def tokens(text: str) -> list[str]:
    out = []
    for word in text.split(" "):
        if not word:
            continue
        i = 0
        while i < len(word) and word[i] in EDGE:
            i += 1
        if i == len(word):
            out.extend(ch for ch in word if ch in PUNCT)
            continue
        j = len(word)
        while word[j - 1] in EDGE:
            j -= 1
        out.extend(ch for ch in word[:i] if ch in PUNCT)
        out.append(word[i:j])
        out.extend(ch for ch in word[j:] if ch in PUNCT)
    return out


def clauses(text: str) -> list[list[str]]:
    result, current = [], []
    for tok in tokens(text):
        if tok in PUNCT:
            if current:
                result.append(current)
            current = []
        else:
            current.append(tok)
    if current:
        result.append(current)
    return result


def ngrams(cls: list[list[str]], n: int) -> list[str]:
    return ["_".join(c[i:i + n]) for c in cls for i in range(len(c) - n + 1)]


def grams(body: str | None) -> list[str]:
    cls = clauses(clean(body))
    return ngrams(cls, 1) + ngrams(cls, 2) + ngrams(cls, 3)


def hash32(text: str) -> int:
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:8], 16)


def fixed_weight(head: str, term: str) -> float:
    return (hash32(f"{head}:{term}") % 2001 - 1000) / 8192.0


def fixed_probability(head: str, terms, vocabulary: set[str]) -> float:
    z = -1.25 + sum(fixed_weight(head, t) for t in set(terms) if t in vocabulary)
    return 1.0 / (1.0 + math.exp(-z))
