"""DuckDB reference SQL for the query columns that do not depend on a trained model.

Tests compare results against these independent implementations; the queries themselves never run them.
"""

_WORDS_SQL = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_LOWER_SQL = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_LOWER_WORDS_SQL = _WORDS_SQL.format(_LOWER_SQL.format("coalesce(text, '')"))

# DuckDB has no CRC-32, so a `folds(doc_id, held_out)` relation marks the documents held out from training.
WORD_COUNT_SCORES_SQL = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_LOWER_WORDS_SQL}, ' ')) AS token FROM documents JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known,
       (SELECT sum(uses)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(uses, 0) + 1) / (SELECT sum(uses) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""

QUALITY_COUNTS_SQL = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, {_WORDS_SQL.format("body")} AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER later || ' ' || lead(word, 2) OVER later AS phrase
    FROM placed WINDOW later AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + shift) AS repeats FROM repeated, range(3) shifts(shift) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - list_unique(lines)::BIGINT AS n_dup_lines,
       coalesce(repeats, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

URL_RULES_SQL = f"""
WITH urls AS (
    SELECT page_id, {_LOWER_SQL.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(domain, prefix) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/')
)
SELECT *, (
    SELECT arg_max(domain || prefix, length(domain || prefix)) FROM rules
    WHERE ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
) AS rule
FROM urls
"""
