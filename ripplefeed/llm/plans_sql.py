"""DuckDB reference queries for the plans that can be expressed in SQL. Tests compare plan output against them."""

from ripplefeed.llm.quality import RULE_BITS, RULES, STANDARD_POLICY

_FAILED_RULES = " + ".join(
    f"if({condition}, {RULE_BITS[rule]}, 0)" for rule, condition in RULES.items()
)
_REJECTED = " OR ".join(f"({RULES[rule]})" for rule in STANDARD_POLICY.rules)

QUALITY_VERDICTS = rf"""
    WITH texts AS MATERIALIZED (
        SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body,
               regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
               [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents
    ), words AS (
        SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
    ), windows AS (
        SELECT *, word = lag(word) OVER in_order AS stutters, count(*) OVER (PARTITION BY row_id, word) AS uses,
               list(word) OVER (in_order ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
        FROM words WINDOW in_order AS (PARTITION BY row_id ORDER BY place)
    ), repeats AS (
        SELECT *, len(five) = 5 AND count(*) OVER (PARTITION BY row_id, five) > 1 AS repeated FROM windows
    ), covered AS (
        SELECT *, bool_or(repeated) OVER (PARTITION BY row_id ORDER BY place ROWS 4 PRECEDING) AS covered FROM repeats
    ), by_word AS (
        SELECT row_id, count(*) FILTER (covered) AS repeats, count(*) FILTER (stutters) AS stutters, max(uses) AS top,
               count(*) FILTER (regexp_matches(word, '[A-Z]') AND NOT regexp_matches(word, '[a-z]')) AS uppers
        FROM covered GROUP BY row_id
    ), measured AS (
        SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]+', '', 'g')) AS word_chars,
               length(regexp_replace(body, '[^#*$%&|<>]+', '', 'g')) AS n_symbols,
               len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeats, 0) AS n_repeat_words,
               len(lines) AS n_lines, length(regexp_replace(body, '[\x09-\x0D -@\[-`{{-~]+', '', 'g')) AS n_letters,
               coalesce(uppers, 0) AS n_upper_words, coalesce(stutters, 0) AS n_stutter_words,
               coalesce(top, 0) AS top_word_count
        FROM texts LEFT JOIN by_word USING (row_id)
    )
    SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed, NOT ({_REJECTED}) AS kept,
           n_lines, n_letters, n_upper_words, n_stutter_words, top_word_count,
           ({_FAILED_RULES})::BIGINT AS failed_rules, {STANDARD_POLICY.version} AS policy_version
    FROM measured"""

DEDUPLICATED_LINES = r"""
    WITH texts AS MATERIALIZED (
        SELECT row_number() OVER () AS row_id, doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
    ), lines AS (
        SELECT row_id, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM texts
    ), keyed AS (
        SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
        FROM lines
    ), repeated AS (
        SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
        GROUP BY key HAVING count(DISTINCT doc_id) >= 3
    ), judged AS (
        SELECT *, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN repeated USING (key)
    )
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
           sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
    FROM judged GROUP BY row_id, doc_id"""
