"""DuckDB versions of the corpus queries that can be expressed in SQL. They read views named after the tables."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from carestrata.llm.queries import URL_RULES
from carestrata.llm.url_filter import VOCABULARY


def _ascii_lower(expr: str) -> str:
    return f"translate(coalesce({expr}, ''), '{ascii_uppercase}', '{ascii_lowercase}')"


EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_ascii_lower("text")} AS lowered FROM documents)
WINDOW same AS (PARTITION BY lowered)"""

_INDEX_WORDS = (
    rf"regexp_extract_all({_ascii_lower('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH docs AS MATERIALIZED (SELECT doc_id, {_INDEX_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_INDEX_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS MATERIALIZED (
    SELECT item_id, width, unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM items WHERE width > 0),
places AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs),
ahead AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words,
           unnest((SELECT list(DISTINCT width) FROM windows)) AS width
    FROM places),
hit AS (
    SELECT doc_id, item_id, unnest(range(place, place + windows.width)) AS place
    FROM ahead JOIN windows ON words[1:ahead.width] = phrase),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
    FROM hit GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, ids IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""

_RULE_ROWS = ", ".join(
    f"('{rule}', '{verdict}')" for rule, verdict in URL_RULES.items()
)
_TERM_WEIGHTS = {**VOCABULARY.soft, **dict.fromkeys(VOCABULARY.strict, "NULL")}
_TERM_ROWS = ", ".join(
    f"('{term}', {weight})" for term, weight in _TERM_WEIGHTS.items()
)

URL_VERDICTS = rf"""
WITH parsed AS (
    SELECT page_id, url, {_ascii_lower("regexp_extract(url, '://([^/?#]*)', 1)")} AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages),
ruled AS (
    SELECT page_id, arg_max(rule, len(rule)) AS rule, arg_max(verdict, len(rule)) AS by_rule
    FROM parsed JOIN (VALUES {_RULE_ROWS}) AS rules(rule, verdict)
      ON ends_with('.' || host, '.' || split_part(rule, '/', 1)) AND starts_with(path, rule[strpos(rule, '/'):])
    GROUP BY page_id),
words AS (
    SELECT DISTINCT page_id, unnest(regexp_extract_all(lower(coalesce(try(url_decode(url)), url)), '\pL+')) AS term
    FROM parsed),
hits AS (
    SELECT page_id, count(*) - count(weight) AS n_strict, count(weight) AS n_soft, sum(weight) AS weight
    FROM words JOIN (VALUES {_TERM_ROWS}) AS terms(term, weight) USING (term) GROUP BY page_id)
SELECT page_id, host, path, rule,
       coalesce(by_rule, if(n_strict > 0 OR n_soft > 1 AND weight >= {VOCABULARY.soft_limit}, 'block', 'allow'))
           AS verdict,
       coalesce(n_strict, 0)::INTEGER AS strict_hits, coalesce(n_soft, 0)::INTEGER AS soft_hits
FROM parsed LEFT JOIN ruled USING (page_id) LEFT JOIN hits USING (page_id)"""

REPEATED_LINES = rf"""
WITH docs AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS place FROM docs),
keyed AS (
    SELECT *, regexp_replace({_ascii_lower("line")}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key FROM lines),
judged AS (
    SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER same >= 3 AND doc_id < max(doc_id) OVER same AS dropped
    FROM keyed WINDOW same AS (PARTITION BY key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""
