"""The results of two jobs as DuckDB queries. They favour the obvious, which makes them a check."""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asking.vec_id AS query_id, other.vec_id,
           coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(asking.vector, other.vector)]), 0)
               AS score
    FROM vectors asking JOIN vectors other ON asking.vec_id != other.vec_id
    WHERE asking.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score::BIGINT AS score
FROM scores
QUALIFY rank <= 10
"""

RULE_VERDICTS = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [x FOR x IN split(body, chr(10)) IF regexp_matches(x, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT serial, place, [word, lead(word) OVER onward, lead(word, 2) OVER onward] AS three
    FROM (SELECT serial, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW onward AS (PARTITION BY serial ORDER BY place)
), repeated AS (
    FROM windows WHERE three[3] IS NOT NULL QUALIFY count(*) OVER (PARTITION BY serial, three) > 1
), covered AS (
    SELECT serial, count(DISTINCT place) AS n
    FROM (SELECT serial, unnest([place, place + 1, place + 2]) AS place FROM repeated)
    GROUP BY serial
), measured AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(body, '[\pL\pM]')) AS n_letters,
           len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered.n, 0) AS n_repeat_words
    FROM split LEFT JOIN covered USING (serial)
), ledger AS (
    SELECT *, (n_words < 50)::BIGINT
              + 2 * (2 * n_repeat_words > n_words)::INT
              + 4 * (5 * n_symbols > n_words)::INT
              + 8 * (2 * n_capitals > word_chars)::INT
              + 16 * (10 * n_dup_lines > 3 * n_lines)::INT
              + 32 * (word_chars < 3 * n_words OR word_chars > 10 * n_words)::INT
              + 64 * (10 * n_letters < 7 * word_chars)::INT AS failures
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failures % 4 != 0 AS base_failed, failures IN (0, 16, 32, 64) AS kept,
       failures, 2 AS policy_version
FROM ledger
"""
