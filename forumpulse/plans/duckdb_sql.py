"""The same queries written as plain DuckDB SQL over the raw tables.

Each constant states what one query returns, independently of the Spark
code: the test suite runs it in DuckDB over the views ``comments``,
``submissions`` and ``comment_labels`` and compares the rows. Only queries
whose result does not depend on a fitted model have a statement here.

DuckDB's ``lower`` does not apply the context-dependent Unicode rules Spark
(Java) uses, so the text steps first apply the two that occur in forum text:
a capital sigma ending a word becomes final sigma, and a dotted capital I
becomes ``i`` plus a combining dot.
"""

from __future__ import annotations

# Body text lower-cased with Java's Unicode rules and with white space unified.
_NORMALIZED = r"""
regexp_replace(
  lower(regexp_replace(replace(coalesce({body}, ''), 'İ', 'i' || chr(775)),
                       '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')),
  '[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+', ' ', 'g')
"""

_MARKUP_STRIPPED = r"""
regexp_replace(regexp_replace(regexp_replace({text}, '[*#\[\]]', '', 'g'), '__', '', 'g'),
               '\((?:https?:|www\.|/r/|/u/)[^)]*\)', '', 'g')
"""

_URLS_STRIPPED = r"""
regexp_replace({text}, '(^|[^\p{L}\p{N}])(?:https?:|www\.)[^ ]*', '\1', 'g')
"""

_CLAUSES = r"""
list_filter(
  list_transform(
    string_split_regex(' ' || replace({text}, ' ', '  ') || ' ',
                       ' ["'']*[.!?,;:][.!?,;:"'']*|["'']*[.!?,;:][.!?,;:"'']* '),
    lambda p: list_filter(list_transform(string_split(p, ' '), lambda w: trim(w, '"''')),
                          lambda w: w <> '')),
  lambda c: len(c) > 0)
"""

_BIGRAMS = """flatten(list_transform({c}, lambda cl: list_transform(range(0, len(cl) - 1),
    lambda i: cl[i + 1] || '_' || cl[i + 2])))"""
_TRIGRAMS = """flatten(list_transform({c}, lambda cl: list_transform(range(0, len(cl) - 2),
    lambda i: cl[i + 1] || '_' || cl[i + 2] || '_' || cl[i + 3])))"""


def _fill(template: str, **values: str) -> str:
    # Plain replacement: the templates hold regex braces such as \p{L}.
    for name, value in values.items():
        template = template.replace("{" + name + "}", value)
    return template


def _clean(body: str) -> str:
    normalized = _fill(_NORMALIZED, body=body)
    return _fill(_URLS_STRIPPED, text=_fill(_MARKUP_STRIPPED, text=normalized))


def _clauses(text: str) -> str:
    return _fill(_CLAUSES, text=text)


def _grams(clauses: str) -> str:
    bigrams = _fill(_BIGRAMS, c=clauses)
    trigrams = _fill(_TRIGRAMS, c=clauses)
    return f"list_concat(flatten({clauses}), {bigrams}, {trigrams})"


def _hash32(text: str) -> str:
    return f"CAST('0x' || substr(md5({text}), 1, 8) AS BIGINT)"


STATES_CTE = """
states AS (
  SELECT unnest(['Alabama', 'Alaska', 'Arizona', 'Arkansas', 'California', 'Colorado',
    'Connecticut', 'Delaware', 'District Of Columbia', 'Florida', 'Georgia',
    'Hawaii', 'Idaho', 'Illinois', 'Indiana', 'Iowa', 'Kansas', 'Kentucky',
    'Louisiana', 'Maine', 'Maryland', 'Massachusetts', 'Michigan', 'Minnesota',
    'Mississippi', 'Missouri', 'Montana', 'Nebraska', 'Nevada', 'New Hampshire', 'New Jersey',
    'New Mexico', 'New York', 'North Carolina', 'North Dakota', 'Ohio', 'Oklahoma', 'Oregon',
    'Pennsylvania', 'Rhode Island', 'South Carolina', 'South Dakota', 'Tennessee', 'Texas', 'Utah',
    'Vermont', 'Virginia', 'Washington', 'West Virginia', 'Wisconsin', 'Wyoming']) AS name
)
"""

# Shared steps: the vocabulary over labelled rows, fixed-head weights, scored and flagged rows.
FLAGGED_CTES = f"""
WITH {STATES_CTE},
labelled AS (
  SELECT row_number() OVER () AS doc, c.body
  FROM comments c JOIN comment_labels l ON c.id = l.Input_id
),
labelled_clauses AS (
  SELECT doc, {_clauses(_clean('body'))} AS cl FROM labelled
),
labelled_terms AS (
  SELECT DISTINCT doc, unnest({_grams('cl')}) AS term FROM labelled_clauses
),
vocab_all AS (
  SELECT term, count(*) AS doc_freq FROM labelled_terms GROUP BY term HAVING count(*) >= 10
),
vocab AS (
  SELECT term, doc_freq,
         CAST(row_number() OVER (ORDER BY doc_freq DESC, term ASC) - 1 AS INTEGER) AS term_index
  FROM vocab_all
  QUALIFY row_number() OVER (ORDER BY doc_freq DESC, term ASC) <= 262144
),
weights AS (
  SELECT term,
         ({_hash32("'pos:' || term")} % 2001 - 1000) / 8192.0 AS w_pos,
         ({_hash32("'neg:' || term")} % 2001 - 1000) / 8192.0 AS w_neg
  FROM vocab
),
scoreable AS (
  SELECT row_number() OVER () AS rk, id AS cid, created_utc AS timestamp, author_flair_text,
         substr(link_id, 4) AS link_id, score AS c_score, body
  FROM comments
  WHERE body IS NOT NULL AND NOT starts_with(body, '&gt') AND NOT contains(body, '/s')
),
scoreable_clauses AS (
  SELECT rk, {_clauses(_clean('body'))} AS cl FROM scoreable
),
scoreable_terms AS (
  SELECT rk, unnest(list_distinct({_grams('cl')})) AS term FROM scoreable_clauses
),
sums AS (
  SELECT t.rk, sum(w.w_pos) AS z_pos, sum(w.w_neg) AS z_neg, count(*) AS hits
  FROM scoreable_terms t JOIN weights w ON t.term = w.term GROUP BY t.rk
),
scored AS (
  SELECT s.rk, s.cid, s.link_id, s.timestamp, s.author_flair_text, s.c_score,
         coalesce(m.hits, 0) AS hits,
         1.0 / (1.0 + exp(-(-1.25 + coalesce(m.z_pos, 0.0)))) AS pos_probability,
         1.0 / (1.0 + exp(-(-1.25 + coalesce(m.z_neg, 0.0)))) AS neg_probability
  FROM scoreable s LEFT JOIN sums m ON s.rk = m.rk
),
flags AS (
  SELECT s.cid, s.link_id, s.timestamp, s.author_flair_text, s.c_score, b.score AS s_score,
         s.pos_probability, s.neg_probability,
         CAST(s.pos_probability > 0.2 AS INTEGER) AS p_test,
         CAST(s.neg_probability > 0.25 AS INTEGER) AS n_test
  FROM scored s JOIN submissions b ON s.link_id = b.id
)
"""


def _date(col: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor({col} / 86400) AS INTEGER))"


_SHARES = "CAST(sum(p_test) AS DOUBLE) / count(*) AS posprob, CAST(sum(n_test) AS DOUBLE) / count(*) AS negprob"

THRESHOLD_FLAGS = FLAGGED_CTES + "SELECT * FROM flags"

SCORE_COMMENTS = FLAGGED_CTES + "SELECT cid, link_id, pos_probability, neg_probability FROM flags"

FIT_VOCABULARY = FLAGGED_CTES + "SELECT term, doc_freq, term_index FROM vocab"

SENTIMENT_BY_THREAD = FLAGGED_CTES + f"SELECT link_id, {_SHARES} FROM flags GROUP BY link_id"

SENTIMENT_BY_DAY = FLAGGED_CTES + f"SELECT {_date('timestamp')} AS Date, {_SHARES} FROM flags GROUP BY 1"

SENTIMENT_BY_STATE = FLAGGED_CTES + f"""
SELECT author_flair_text, {_SHARES} FROM flags
WHERE author_flair_text IN (SELECT name FROM states) GROUP BY author_flair_text"""

SENTIMENT_BY_COMMENT_SCORE = FLAGGED_CTES + f"SELECT c_score, {_SHARES} FROM flags GROUP BY c_score"

SENTIMENT_BY_SUBMISSION_SCORE = FLAGGED_CTES + f"SELECT s_score, {_SHARES} FROM flags GROUP BY s_score"

SENTIMENT_BY_STATE_AND_DAY = FLAGGED_CTES + f"""
SELECT author_flair_text, {_date('timestamp')} AS Date, count(*) AS comments, {_SHARES} FROM flags
WHERE author_flair_text IN (SELECT name FROM states) GROUP BY 1, 2"""

SENTIMENT_REPORTS_FIXED_HEADS = FLAGGED_CTES + f"""
SELECT 'thread' AS report, link_id AS group_value, count(*) AS rows, {_SHARES} FROM flags GROUP BY 2
UNION ALL
SELECT 'day', strftime({_date('timestamp')}, '%Y-%m-%d'), count(*), {_SHARES} FROM flags GROUP BY 2
UNION ALL
SELECT 'state', author_flair_text, count(*), {_SHARES} FROM flags
  WHERE author_flair_text IN (SELECT name FROM states) GROUP BY 2
UNION ALL
SELECT 'comment_score', CAST(c_score AS VARCHAR), count(*), {_SHARES} FROM flags GROUP BY 2
UNION ALL
SELECT 'submission_score', CAST(s_score AS VARCHAR), count(*), {_SHARES} FROM flags GROUP BY 2"""

TOP_NEGATIVE_THREADS = FLAGGED_CTES + f"""
SELECT CAST(row_number() OVER (ORDER BY negprob DESC, comments DESC, link_id) AS INTEGER) AS rank,
       link_id, comments, posprob, negprob
FROM (SELECT link_id, count(*) AS comments, {_SHARES} FROM flags GROUP BY link_id HAVING count(*) >= 50)
ORDER BY rank LIMIT 20"""

MEGATHREAD_HOURLY_SENTIMENT = FLAGGED_CTES + f"""
, mega AS (
  SELECT substr(link_id, 4) AS t FROM comments WHERE link_id IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, t LIMIT 1
)
SELECT make_timestamp(CAST(timestamp - (timestamp % 3600 + 3600) % 3600 AS BIGINT) * 1000000) AS hour_start, count(*) AS comments, {_SHARES}
FROM flags WHERE link_id = (SELECT t FROM mega) AND timestamp IS NOT NULL GROUP BY 1"""

VOCABULARY_COVERAGE = FLAGGED_CTES + f"""
SELECT {_date('timestamp')} AS Date, count(*) AS rows, CAST(sum(CAST(hits = 0 AS INTEGER)) AS BIGINT) AS uncovered,
       CAST(sum(CAST(hits = 0 AS INTEGER)) AS DOUBLE) / count(*) AS share
FROM scored s JOIN submissions b ON s.link_id = b.id GROUP BY 1"""

def _sweep() -> str:
    # One pass: a conditional count per head and threshold k/20, then one row per pair.
    thresholds = [k / 20 for k in range(1, 20)]
    heads = (("positive", "pos_probability"), ("negative", "neg_probability"))
    counts = ", ".join(
        f"count(*) FILTER (WHERE {col} > {t!r}) AS c_{head}_{k}"
        for head, col in heads for k, t in enumerate(thresholds, start=1)
    )
    pairs = ", ".join(
        f"{{'head': '{head}', 'threshold': {t!r}, 'flagged': c_{head}_{k}}}"
        for head, _ in heads for k, t in enumerate(thresholds, start=1)
    )
    return (
        f", wide AS (SELECT count(*) AS n, {counts} FROM flags)\n"
        f"SELECT p.head, CAST(p.threshold AS DOUBLE) AS threshold, CAST(p.flagged AS BIGINT) AS flagged,"
        f" CAST(p.flagged AS DOUBLE) / n AS share FROM (SELECT n, unnest([{pairs}]) AS p FROM wide)"
    )


THRESHOLD_SWEEP = FLAGGED_CTES + _sweep()

# Queries over the raw tables and the text steps alone.
SCAN_COMMENTS = "SELECT id, body, created_utc, author_flair_text, link_id, score FROM comments"
SCAN_SUBMISSIONS = "SELECT id, title, score FROM submissions"
SCAN_LABELS = "SELECT Input_id, labeldem, labelgop, labeldjt FROM comment_labels"
PROJECT_COMMENTS = """SELECT body, id AS cid, created_utc AS timestamp, author_flair_text,
  substr(link_id, 4) AS link_id, score AS c_score FROM comments"""
PROJECT_SUBMISSIONS = "SELECT id, title, score AS s_score FROM submissions"
JOIN_LABELS = """SELECT c.body, l.labeldem, l.labelgop, l.labeldjt, l.Input_id
  FROM comments c JOIN comment_labels l ON c.id = l.Input_id"""
JOIN_SUBMISSIONS = """SELECT c.body, c.id AS cid, c.created_utc AS timestamp, c.author_flair_text,
  substr(c.link_id, 4) AS link_id, c.score AS c_score, s.id, s.title, s.score AS s_score
  FROM comments c JOIN submissions s ON substr(c.link_id, 4) = s.id"""
BINARIZE_LABELS = """SELECT Input_id, labeldjt, coalesce(CAST(labeldjt = 1 AS INTEGER), 0) AS positive,
  coalesce(CAST(labeldjt = -1 AS INTEGER), 0) AS negative FROM comment_labels"""
FILTER_QUOTES = "SELECT * FROM comments WHERE NOT coalesce(starts_with(body, '&gt'), false)"
FILTER_SARCASM = "SELECT * FROM comments WHERE NOT coalesce(contains(body, '/s'), false)"
FLAG_STATE = "WITH " + STATES_CTE + """SELECT id, author_flair_text,
  CASE WHEN author_flair_text IN (SELECT name FROM states) THEN 1 ELSE 0 END AS state FROM comments"""
STRIP_LINK_PREFIX = "SELECT id, substr(link_id, 4) AS link_id FROM comments"
EPOCH_TO_DATE = f"SELECT id, {_date('created_utc')} AS Date FROM comments"
SAMPLE_ROWS = f"SELECT * FROM comments WHERE {_hash32(chr(39) + 'sample42:' + chr(39) + ' || id')} % 10000 < 2000"
SPLIT_TRAIN_TEST = f"""SELECT l.Input_id, c.body, l.labeldjt,
  ({_hash32(chr(39) + 'split42:' + chr(39) + ' || l.Input_id')} % 10000 < 8000) AS in_train
  FROM comments c JOIN comment_labels l ON c.id = l.Input_id"""
LABEL_BALANCE = """
WITH pairs AS (
  SELECT 'labeldem' AS target, labeldem AS value FROM comment_labels
  UNION ALL SELECT 'labelgop', labelgop FROM comment_labels
  UNION ALL SELECT 'labeldjt', labeldjt FROM comment_labels
)
SELECT target, value, count(*) AS rows,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY target) AS share
FROM pairs GROUP BY target, value"""
NORMALIZE_TEXT = f"SELECT id, {_fill(_NORMALIZED, body='body')} AS text FROM comments"
STRIP_MARKUP = f"SELECT id, {_fill(_MARKUP_STRIPPED, text=_fill(_NORMALIZED, body='body'))} AS text FROM comments"
STRIP_URLS = f"SELECT id, {_clean('body')} AS text FROM comments"
SPLIT_CLAUSES = f"""
SELECT id, CAST(generate_subscripts(cl, 1) - 1 AS INTEGER) AS clause_no, unnest(cl) AS clause
FROM (SELECT id, {_clauses(_clean('body'))} AS cl FROM comments)"""


def _gram_rows(expr: str) -> str:
    return f"""
SELECT id, CAST(generate_subscripts(g, 1) - 1 AS INTEGER) AS pos, unnest(g) AS gram
FROM (SELECT id, {expr} AS g FROM (SELECT id, {_clauses(_clean('body'))} AS cl FROM comments))"""


UNIGRAMS = _gram_rows("flatten(cl)")
BIGRAMS = _gram_rows(_fill(_BIGRAMS, c="cl"))
TRIGRAMS = _gram_rows(_fill(_TRIGRAMS, c="cl"))
COMMENT_NGRAMS = f"""
SELECT id, {_grams('cl')} AS grams
FROM (SELECT id, {_clauses(_clean('body'))} AS cl FROM comments)"""
LABELLED_NGRAMS = f"""
SELECT Input_id, labeldjt, {_grams('cl')} AS grams
FROM (SELECT l.Input_id, l.labeldjt, {_clauses(_clean('c.body'))} AS cl
      FROM comments c JOIN comment_labels l ON c.id = l.Input_id WHERE c.body IS NOT NULL)"""
CORPUS_NGRAM_DOCUMENT_FREQUENCY = f"""
SELECT term, count(*) AS doc_freq FROM (
  SELECT DISTINCT doc, unnest(g) AS term FROM (
    SELECT row_number() OVER () AS doc, {_grams(_clauses(_clean('body')))} AS g FROM comments))
GROUP BY term HAVING count(*) >= 10"""

EXTRACT_PROBABILITY = FLAGGED_CTES + "SELECT cid, pos_probability AS probability FROM flags"

VECTORIZE = FLAGGED_CTES + f"""
, jl AS (
  SELECT l.Input_id, c.body FROM comments c JOIN comment_labels l ON c.id = l.Input_id
),
jl_terms AS (
  SELECT Input_id, unnest(list_distinct({_grams(_clauses(_clean('body')))})) AS term FROM jl
)
SELECT t.Input_id, v.term_index, v.term FROM jl_terms t JOIN vocab v ON t.term = v.term"""

MEGATHREAD_WINDOW_SENTIMENT = FLAGGED_CTES + f"""
, mega AS (
  SELECT substr(link_id, 4) AS t FROM comments WHERE link_id IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, t LIMIT 1
)
SELECT make_timestamp(CAST(timestamp - (timestamp % 600 + 600) % 600 AS BIGINT) * 1000000) AS window_start,
       count(*) AS comments, {_SHARES}
FROM flags WHERE link_id = (SELECT t FROM mega) AND timestamp IS NOT NULL GROUP BY 1"""


def _auc_for(head: str, score: str, label: str) -> str:
    # Mann-Whitney: for each distinct score, positives there times (negatives below + half the tied negatives).
    return f"""
SELECT '{head}' AS head,
       CASE WHEN sum(p) = 0 OR sum(n) = 0 THEN NULL
            ELSE sum(p * (below + 0.5 * n)) / (CAST(sum(p) AS DOUBLE) * sum(n)) END AS auc,
       CAST(sum(p) AS BIGINT) AS positives, CAST(sum(n) AS BIGINT) AS negatives
FROM (
  SELECT s, p, n, coalesce(sum(n) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM (SELECT {score} AS s, sum({label}) AS p, count(*) - sum({label}) AS n FROM lab_scored GROUP BY 1)
)"""


EVALUATE_AUC = FLAGGED_CTES + f"""
, lab AS (
  SELECT row_number() OVER () AS rk, c.body, l.labeldjt
  FROM comments c JOIN comment_labels l ON c.id = l.Input_id WHERE c.body IS NOT NULL
),
lab_terms AS (
  SELECT rk, unnest(list_distinct({_grams(_clauses(_clean('body')))})) AS term FROM lab
),
lab_sums AS (
  SELECT t.rk, sum(w.w_pos) AS z_pos, sum(w.w_neg) AS z_neg
  FROM lab_terms t JOIN weights w ON t.term = w.term GROUP BY t.rk
),
lab_scored AS (
  SELECT coalesce(m.z_pos, 0.0) AS z_pos, coalesce(m.z_neg, 0.0) AS z_neg,
         coalesce(CAST(l.labeldjt = 1 AS INTEGER), 0) AS is_pos,
         coalesce(CAST(l.labeldjt = -1 AS INTEGER), 0) AS is_neg
  FROM lab l LEFT JOIN lab_sums m ON l.rk = m.rk
)
{_auc_for('positive', 'z_pos', 'is_pos')}
UNION ALL
{_auc_for('negative', 'z_neg', 'is_neg')}"""

SENTIMENT_BY_COMMUNITY = FLAGGED_CTES.replace(
    "s.link_id, s.timestamp, s.author_flair_text, s.c_score, b.score AS s_score,",
    "s.link_id, s.timestamp, s.author_flair_text, s.c_score, b.score AS s_score, s.community,",
).replace(
    "s.c_score,\n         coalesce(m.hits, 0) AS hits,",
    "s.c_score, s.community,\n         coalesce(m.hits, 0) AS hits,",
).replace(
    "substr(link_id, 4) AS link_id, score AS c_score, body",
    "substr(link_id, 4) AS link_id, score AS c_score, body, community",
) + f"SELECT community, count(*) AS comments, {_SHARES} FROM flags GROUP BY community"

# The flagged rows over the newest crawl of each comment id (vocabulary from all labelled rows).
LATEST_CRAWL_DAILY_SENTIMENT = FLAGGED_CTES.replace(
    "  FROM comments\n  WHERE body IS NOT NULL AND NOT starts_with(body, '&gt')",
    "  FROM (SELECT * FROM comments QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_utc DESC,"
    " sha256(body) DESC NULLS LAST, created_utc DESC NULLS LAST, author_flair_text DESC NULLS LAST,"
    " link_id DESC NULLS LAST, score DESC NULLS LAST, author DESC, community DESC,"
    " parent_id DESC NULLS LAST) = 1)\n  WHERE body IS NOT NULL AND NOT starts_with(body, '&gt')",
) + f"SELECT {_date('timestamp')} AS Date, count(*) AS comments, {_SHARES} FROM flags GROUP BY 1"

# Leading edge run, core and trailing edge run of one word (RE2 has lazy quantifiers).
_WORD_PARTS = r"""'^([.!?,;:"'']*)(.*?)([.!?,;:"'']*)$'"""


def _edge_chars(run: str) -> str:
    # Characters of an edge run that become tokens: clause punctuation, quotes dropped.
    return f"""list_filter(string_split(regexp_replace({run}, '["'']', '', 'g'), ''), lambda ch: ch <> '')"""


def _word_tokens(word: str) -> str:
    lead = f"regexp_extract({word}, {_WORD_PARTS}, 1)"
    core = f"regexp_extract({word}, {_WORD_PARTS}, 2)"
    trail = f"regexp_extract({word}, {_WORD_PARTS}, 3)"
    return (f"list_concat({_edge_chars(lead)}, CASE WHEN {core} = '' THEN []::VARCHAR[] ELSE [{core}] END, "
            f"{_edge_chars(trail)})")


TOKENIZE = f"""
SELECT id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS token
FROM (SELECT id, flatten(list_transform(list_filter(string_split({_clean('body')}, ' '), lambda w: w <> ''),
                                        lambda w: {_word_tokens('w')})) AS t
      FROM comments)"""


def _sampled(table: str) -> str:
    return f"(SELECT * FROM {table} WHERE {_hash32(chr(39) + 'sample42:' + chr(39) + ' || id')} % 10000 < 2000)"


# 20 % id samples of comments and of submissions, scored with the vocabulary of all labelled rows.
SAMPLED_DAILY_SENTIMENT = FLAGGED_CTES.replace(
    "  FROM comments\n  WHERE body IS NOT NULL AND NOT starts_with(body, '&gt')",
    f"  FROM {_sampled('comments')}\n  WHERE body IS NOT NULL AND NOT starts_with(body, '&gt')",
).replace(
    "FROM scored s JOIN submissions b ON s.link_id = b.id",
    f"FROM scored s JOIN {_sampled('submissions')} b ON s.link_id = b.id",
) + f"SELECT {_date('timestamp')} AS Date, count(*) AS comments, {_SHARES} FROM flags GROUP BY 1"

SQL_OVER_VIEWS = FLAGGED_CTES + f"SELECT {_date('timestamp')} AS Date, count(*) AS comments, {_SHARES} FROM flags GROUP BY 1"

PREVIEW_SCORED = FLAGGED_CTES + """
SELECT * FROM flags
ORDER BY cid, link_id NULLS FIRST, timestamp NULLS FIRST, author_flair_text NULLS FIRST,
         c_score NULLS FIRST, s_score NULLS FIRST, pos_probability, neg_probability, p_test, n_test
LIMIT 20"""

# Each comment id once, by its newest crawl, in one row however often its thread is stored.
REFRESH_SCORED_COMMENTS = FLAGGED_CTES.replace(
    "  FROM comments\n  WHERE body IS NOT NULL AND NOT starts_with(body, '&gt')",
    "  FROM (SELECT * FROM comments QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_utc DESC,"
    " body DESC NULLS LAST, link_id DESC NULLS LAST, created_utc DESC NULLS LAST) = 1)\n"
    "  WHERE body IS NOT NULL AND NOT starts_with(body, '&gt')",
).replace("JOIN submissions b ON", "JOIN (SELECT DISTINCT id, 0 AS score FROM submissions) b ON") + """
SELECT f.cid, f.link_id, f.timestamp, c.retrieved_utc, f.pos_probability, f.neg_probability, f.p_test, f.n_test
FROM flags f JOIN (SELECT id, max(retrieved_utc) AS retrieved_utc FROM comments GROUP BY id) c ON c.id = f.cid"""

SENTIMENT_DRIVERS_BY_DAY = FLAGGED_CTES + f"""
, dated AS (
  SELECT s.rk, {_date('timestamp')} AS Date FROM scored s JOIN submissions b ON s.link_id = b.id
), days AS (
  SELECT Date, count(*) AS day_rows FROM dated GROUP BY Date
), found AS (
  SELECT d.Date, t.term, count(*) AS n FROM dated d JOIN scoreable_terms t ON t.rk = d.rk JOIN weights w ON w.term = t.term GROUP BY ALL
), overall AS (
  SELECT term, sum(n) / (SELECT count(*) FROM dated) AS overall FROM found GROUP BY term
), changes AS (
  SELECT y.Date, w.*, coalesce(f.n, 0) / y.day_rows - coalesce(o.overall, 0) AS change
  FROM days y CROSS JOIN weights w
  LEFT JOIN found f ON f.Date IS NOT DISTINCT FROM y.Date AND f.term = w.term
  LEFT JOIN overall o ON o.term = w.term
), contributed AS (
  SELECT 'positive' AS head, Date, term, round(w_pos * change, 9) AS contribution FROM changes
  UNION ALL SELECT 'negative', Date, term, round(w_neg * change, 9) FROM changes
)
SELECT head, Date, CAST(row_number() OVER (PARTITION BY head, Date ORDER BY abs(contribution) DESC, term) AS INTEGER) AS rank, term, contribution
FROM contributed QUALIFY rank <= 20"""

DISCUSSION_SESSIONS = FLAGGED_CTES + f"""
, begun AS (
  SELECT *, CAST(coalesce(timestamp - lag(timestamp) OVER (PARTITION BY link_id ORDER BY timestamp) > 3600, true) AS INTEGER) AS begins
  FROM flags WHERE timestamp IS NOT NULL
), numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY link_id ORDER BY timestamp) AS session FROM begun
)
SELECT link_id, make_timestamp(min(timestamp) * 1000000) AS session_start, make_timestamp(max(timestamp) * 1000000) AS session_end,
       count(*) AS comments, {_SHARES}
FROM numbered GROUP BY link_id, session"""

# Comments that answer each other in a circle count as answering none.
REPLY_TREE_SENTIMENT = FLAGGED_CTES.replace("WITH ", "WITH RECURSIVE ", 1) + f"""
, newest AS (
  SELECT id, CASE WHEN starts_with(parent_id, 't1_') THEN substr(parent_id, 4) END AS parent FROM comments
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_utc DESC, parent_id DESC NULLS LAST) = 1
), answers AS (
  SELECT a.id, a.parent FROM newest a JOIN newest b ON a.parent = b.id
), above AS (
  SELECT id, parent FROM answers UNION SELECT v.id, a.parent FROM above v JOIN answers a ON v.parent = a.id
), straight AS (
  SELECT * FROM answers WHERE id NOT IN (SELECT id FROM above WHERE id = parent)
), below AS (
  SELECT id, parent FROM straight UNION SELECT v.id, a.parent FROM below v JOIN straight a ON v.parent = a.id
)
SELECT b.parent AS cid, count(*) AS replies, {_SHARES} FROM below b JOIN flags f ON f.cid = b.id GROUP BY b.parent"""

_AUTHOR_FLAGS = FLAGGED_CTES.replace("author_flair_text,\n         substr(link_id, 4)", "author_flair_text, author,\n         substr(link_id, 4)", 1)
DEBATE_EFFECT_ON_AUTHORS = _AUTHOR_FLAGS + """
, debate AS (
  SELECT substr(link_id, 4) AS t FROM comments WHERE link_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, t LIMIT 1
), authored AS (
  SELECT p.author, s.link_id = (SELECT t FROM debate) AS inside,
         CASE WHEN s.timestamp < (SELECT min(created_utc) FROM submissions WHERE id = (SELECT t FROM debate)) THEN 'before' ELSE 'after' END AS period,
         CAST(s.pos_probability > 0.2 AS INTEGER) AS p, CAST(s.neg_probability > 0.25 AS INTEGER) AS n
  FROM scored s JOIN submissions b ON s.link_id = b.id JOIN scoreable p ON p.rk = s.rk WHERE p.author <> '[deleted]'
), means AS (
  SELECT author, period, avg(p) AS p, avg(n) AS n FROM authored WHERE NOT inside GROUP BY author, period
  QUALIFY count(*) OVER (PARTITION BY author) = 2
)
SELECT author IN (SELECT author FROM authored WHERE inside) AS took_part, period, count(*) AS authors, avg(p) AS posprob, avg(n) AS negprob
FROM means GROUP BY ALL"""

# Exact shares, as from summaries with no allowed error.
TRENDING_TERMS = f"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, CAST(date_trunc('week', {_date('created_utc')}) AS DATE) AS week, {_grams(_clauses(_clean('body')))} AS grams
  FROM comments WHERE created_utc IS NOT NULL
), weeks AS (
  SELECT week, count(*) AS n FROM docs GROUP BY week
), found AS (
  SELECT week, term, count(*) AS n FROM (SELECT DISTINCT doc, week, unnest(grams) AS term FROM docs) GROUP BY ALL
), sides AS (
  SELECT week, term, n, 0 AS earlier FROM found UNION ALL SELECT week + 7, term, 0, n FROM found
), shares AS (
  SELECT s.week AS week_start, s.term, CAST(sum(s.n) AS DOUBLE) / w.n AS share, CAST(sum(s.earlier) AS DOUBLE) / b.n AS earlier_share
  FROM sides s JOIN weeks w ON w.week = s.week JOIN weeks b ON b.week + 7 = s.week GROUP BY s.week, s.term, w.n, b.n
), grown AS (
  SELECT *, (share + 0.01) / (earlier_share + 0.01) AS growth FROM shares
)
SELECT week_start, CAST(row_number() OVER (PARTITION BY week_start ORDER BY growth DESC, term) AS INTEGER) AS rank, term, share, earlier_share, growth
FROM grown QUALIFY rank <= 20"""
