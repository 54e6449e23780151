"""DuckDB reference queries for the parts of :mod:`wardcast.llm.queries` that can be expressed in SQL."""

_WORDS = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TEXTS = """texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS text FROM documents
)"""

QUALITY_MEASURES = rf"""
WITH {_TEXTS}, split AS (
    SELECT *, {_WORDS.format("text")} AS words,
           [line FOR line IN string_split(text, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM texts
), placed AS (
    SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), runs AS (
    SELECT row_id, place, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS run
    FROM placed WINDOW own AS (PARTITION BY row_id ORDER BY place)
), repeated AS (
    FROM runs WHERE run IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_id, run) > 1
), covered AS (
    SELECT row_id, count(DISTINCT place + shift) AS covered
    FROM repeated, (VALUES (0), (1), (2)) shifts(shift) GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (row_id)
"""

URL_RULINGS = f"""
WITH rules(domain, prefix) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'),
           ('net', '/es/'), ('net', '/fr/')
), places AS (
    SELECT page_id, {_LOWER.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, (
    SELECT arg_max(domain || prefix, length(domain || prefix)) FROM rules
    WHERE ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
) AS rule
FROM places
"""

UNIGRAM_SCORES = f"""
WITH RECURSIVE {_TEXTS},
-- The CRC-32 of each id's digits, one bit at a time.
checksums(row_id, digits, step, crc) AS (
    SELECT row_id, doc_id::VARCHAR, 0, 4294967295 FROM texts
    UNION ALL
    SELECT row_id, digits, step + 1,
           xor(crc >> 1, (xor(crc, ascii(digits[step // 8 + 1]) >> (step % 8)) & 1) * 3988292384)
    FROM checksums WHERE step < 8 * length(digits)
), excluded AS (
    SELECT row_id FROM checksums WHERE step = 8 * length(digits) AND xor(crc, 4294967295) % 7 = 2
), tokens AS (
    SELECT row_id, doc_id, row_id IN (FROM excluded) AS held_out,
           unnest(list_append({_WORDS.format(_LOWER.format("text"))}, ' ')) AS token
    FROM texts
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (train_tokens + kinds + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY row_id, doc_id, held_out, train_tokens
"""
