"""Comment text rules as Spark column expressions.

A comment body becomes the model's input text in four steps, all built from
Spark's own string, regex and higher-order array functions (no Python runs
per row):

1. ``normalize_text``: lower-case by the full Unicode rules and collapse every
   run of white space into one space.
2. ``strip_markup``: delete Markdown emphasis, headings, brackets and the
   targets of Markdown links, keeping anchor text.
3. ``strip_urls``: delete bare web addresses.
4. ``clauses``: split into words, detach punctuation at word edges, and group
   the words into clauses bounded by ``. ! ? , ; :``. Quote marks at word
   edges are dropped and never end a clause.

``ngrams(clauses, n)`` then lists every run of ``n`` adjacent words inside a
clause joined with ``_``; ``comment_grams`` is unigrams, then bigrams, then
trigrams.

Patterns are Java regular expressions. They look behind only
to begin at the start of a run and to see whether it starts a word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space: U+0009..U+000D, U+001C..U+001F, U+0085 and every Unicode separator.
_WS = r"\t-\r\x{1C}-\x{1F}\x{85}\p{Z}"
# Every white-space run becomes one space; the pattern matches only what that
# changes: runs of two or more, and single white-space characters other than
# the plain space. Its first test, a range, rules out letters at once.
WHITESPACE_TO_FIX = rf"[\x{{0}}- \x{{7F}}-\x{{10FFFF}}&&[{_WS}]](?:(?<! )[{_WS}]*|[{_WS}]+)"
# Markdown marks deleted outright: emphasis stars, heading hashes and brackets.
MARKUP_CHARS = "*#[]"
MARKUP_UNDERLINE = "__"
MARKS = (*MARKUP_CHARS, MARKUP_UNDERLINE)
# A parenthesised link target: "(" directly followed by a scheme, "www." or a
# forum / user path, up to the first ")".
LINK_TARGET = r"\((?:https?:|www\.|/r/|/u/)[^)]*\)"
# A bare URL: a scheme or "www." at the start of the text or after a character
# that is neither a letter nor a digit, running up to the next space.
BARE_URL = r"(^|[^\p{L}\p{N}])(?:https?:|www\.)[^ ]*"

# A whole run of edge characters at a word's start or end: one that holds clause
# punctuation breaks the clause, one of quotes alone is dropped. Only where an edge
# character stands do the patterns look around, and a match begins only where a run
# does, which keeps long runs linear.
_EDGE, _QUOTE, _STOP = "[.!?,;:\"']", "[\"']", "[.!?,;:]"
_WITH_STOP = rf"(?:(?<={_STOP})|{_QUOTE}*+{_STOP}){_EDGE}*+"
_CLAUSE_BREAK = rf"{_EDGE}(?<!{_EDGE}{{2}})(?:(?<=(?<![^ ]){_EDGE}){_WITH_STOP}|{_WITH_STOP}(?![^ ]))"
_EDGE_QUOTES = rf"{_QUOTE}(?<!{_QUOTE}{{2}})(?:(?<=(?<![^ ]){_QUOTE}){_QUOTE}*+|{_QUOTE}*+(?![^ ]))"
# A token is clause punctuation at a word's edge, or the rest of the word, which may hold edge characters only
# before others. The quantifiers never give back, which keeps long runs linear here, too.
_INNER = "[^ .!?,;:\"']"
_TOKEN = rf"{_STOP}|{_INNER}++(?:{_EDGE}++{_INNER}++)*+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(body: Column | str) -> Column:
    """Lower-cased body with each white-space run replaced by one space; null gives ''."""
    lowered = F.lower(F.coalesce(_col(body), F.lit("")))
    return F.regexp_replace(lowered, WHITESPACE_TO_FIX, " ")


def strip_markup_marks(text: Column | str) -> Column:
    """Delete ``* # [ ]``, then ``__``, by literal replaces: texts without a mark pass unchanged."""
    return reduce(lambda t, mark: F.replace(t, F.lit(mark), F.lit("")), MARKS, _col(text))


def strip_link_targets(text: Column | str) -> Column:
    """Delete parenthesised link targets; the regex only runs on text holding a parenthesis."""
    t = _col(text)
    return F.when(t.contains("("), F.regexp_replace(t, LINK_TARGET, "")).otherwise(t)


def strip_markup(text: Column | str) -> Column:
    """Delete ``* # [ ]``, then ``__``, then parenthesised link targets.

    For whole tables prefer ``with_clean_text`` in the text jobs, which gives
    each step its own projection so no step is evaluated twice.
    """
    return strip_link_targets(strip_markup_marks(text))


def strip_urls(text: Column | str) -> Column:
    """Delete bare URLs, keeping the character before and the space after each.

    The regex only runs on text that contains a scheme or ``www.`` at all.
    """
    t = _col(text)
    maybe_url = t.contains("http") | t.contains("www.")
    return F.when(maybe_url, F.regexp_replace(t, BARE_URL, "$1")).otherwise(t)


def clean_text(body: Column | str) -> Column:
    """The body after normalisation, markup removal and URL removal (one expression)."""
    return strip_urls(strip_markup(normalize_text(body)))


# The cleaning steps in order; each reads the previous step's output.
CLEANING_STEPS = (normalize_text, strip_markup_marks, strip_link_targets, strip_urls)


def word_tokens(words: Column) -> Column:
    """Tokens of words with spaces between: for each word detached punctuation, then the core, then punctuation."""
    return F.regexp_extract_all(words, F.lit(_TOKEN), F.lit(0))


def tokens(clean: Column | str) -> Column:
    """Word and punctuation tokens of cleaned text, in order."""
    return word_tokens(_col(clean))


def clauses(clean: Column | str) -> Column:
    """Non-empty clauses of cleaned text, each an array of words.

    Equal to grouping ``tokens`` at punctuation tokens, but done with two
    whole-text regex passes and one split per clause rather than per word: edge
    runs with punctuation become the clause breaks, then quotes left at word
    edges are dropped.
    """
    broken = F.regexp_replace(_col(clean), _CLAUSE_BREAK, "\t")
    # No quote is left beside a break, since a break takes the whole run.
    pieces = F.split(F.regexp_replace(broken, _EDGE_QUOTES, ""), "\t")
    # A one-character separator needs no regular expression, which Spark would compile anew for every clause.
    words = F.transform(pieces, lambda p: F.array_remove(F.split(p, " "), ""))
    return F.filter(words, lambda c: F.size(c) > 0)


def clause_ngrams(clause: Column, n: int) -> Column:
    """Every run of ``n`` adjacent words of one clause, joined with ``_``."""
    if n == 1:
        return clause
    lasts = F.slice(clause, F.lit(n), F.greatest(F.size(clause) - (n - 1), F.lit(0)))

    def gram(last: Column, i: Column) -> Column:
        before = [part for k in range(n - 1) for part in (F.get(clause, i + k), F.lit("_"))]
        return F.concat(*before, last)

    return F.transform(lasts, gram)


def ngrams(clause_list: Column | str, n: int) -> Column:
    """All ``n``-grams of a comment, clause by clause, never crossing a boundary."""
    return F.flatten(F.transform(_col(clause_list), lambda c: clause_ngrams(c, n)))


def grams_from_clauses(clause_list: Column | str) -> Column:
    """Unigrams, then bigrams, then trigrams; duplicates kept."""
    cl = _col(clause_list)
    return F.concat(ngrams(cl, 1), ngrams(cl, 2), ngrams(cl, 3))


def comment_grams(body: Column | str) -> Column:
    """The model's input terms for a comment body (null or empty gives [])."""
    return grams_from_clauses(clauses(clean_text(body)))
