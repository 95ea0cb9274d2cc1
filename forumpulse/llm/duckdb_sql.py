"""DuckDB statements with the same results as queries on the corpus tables."""

PHRASE_COLLOCATIONS = r"""
    WITH pieces AS (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents
    ), numbered AS (
        SELECT lang, row_number() OVER () AS piece_no, list_filter(regexp_split_to_array(piece, '[\x20\x09]+'), lambda w: w <> '') AS w FROM pieces
    ), words AS (
        SELECT lang, piece_no, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM numbered
    ), triples AS (
        SELECT lang, word AS w1, lead(word) OVER following AS w2, lead(word, 2) OVER following AS w3
        FROM words WINDOW following AS (PARTITION BY piece_no ORDER BY place)
    ), runs AS (
        SELECT lang, 1 AS size, w1 AS phrase FROM triples
        UNION ALL SELECT lang, 2, w1 || ' ' || w2 FROM triples WHERE w2 IS NOT NULL
        UNION ALL SELECT lang, 3, w1 || ' ' || w2 || ' ' || w3 FROM triples WHERE w3 IS NOT NULL
    ), counts AS MATERIALIZED (
        SELECT lang, size, phrase, count(*) AS n FROM runs GROUP BY ALL
    ), candidates AS MATERIALIZED (
        SELECT lang, size, phrase, string_split(phrase, ' ') AS w, n AS a FROM counts WHERE size > 1 AND n >= 10
    ), cuts AS (
        SELECT c.lang, c.phrase, c.a, k, l.n AS l, r.n AS r, (1000000::HUGEINT * a * a // (l.n::HUGEINT * r.n))::BIGINT AS score
        FROM candidates c JOIN (VALUES (1), (2)) places(k) ON k < c.size
        JOIN counts l ON l.lang = c.lang AND l.phrase = array_to_string(w[1:k], ' ')
        JOIN counts r ON r.lang = c.lang AND r.phrase = array_to_string(w[k + 1:], ' ')
    ), scored AS (
        SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
    ), longer AS (
        SELECT lang, unnest([array_to_string(w[1:2], ' '), array_to_string(w[2:3], ' ')]) AS phrase, a AS n FROM candidates WHERE size = 3
    ), inside AS (
        SELECT lang, phrase, max(n) AS n FROM longer GROUP BY ALL
    ), ranked AS (
        SELECT s.*, row_number() OVER (PARTITION BY s.lang ORDER BY score DESC, a DESC, s.phrase) AS rank
        FROM scored s LEFT JOIN inside i ON i.lang = s.lang AND i.phrase = s.phrase
        WHERE i.n IS NULL OR 100 * i.n < 50 * a
    )
    SELECT lang, rank, phrase, a, l, r, (SELECT sum(n)::BIGINT FROM counts c WHERE c.lang = ranked.lang AND size = 1) AS n, score
    FROM ranked WHERE rank <= 2000
"""
