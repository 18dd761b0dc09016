"""URL filtering with allow and block rules, falling back to a weighted vocabulary when no rule matches.

A single Aho-Corasick pass finds all terms in a URL, regardless of vocabulary size. A term matches only if it has no
adjacent letters, so `essex` and `alphabet` are not flagged. A URL is blocked by one strict term or by several distinct
soft terms.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.llm.documents import ascii_lower, unique_column_name
from carestrata.llm.staging import stage
from carestrata.operators.lookup import salted_lookup_join
from carestrata.operators.shape import project

ALLOW, BLOCK = "allow", "block"

# Terms for which a single match flags an adult, gambling, pharma spam or piracy site.
STRICT_TERMS = (
    "camgirls",
    "cialis",
    "hentai",
    "keygen",
    "onlinecasino",
    "porn",
    "porno",
    "viagra",
    "warez",
    "xxx",
)
# Weighted terms that are common on such sites but harmless on their own.
SOFT_TERMS = {
    "adult": 1.0,
    "bet": 1.0,
    "betting": 1.5,
    "bonus": 0.5,
    "casino": 1.5,
    "cheap": 0.5,
    "crack": 1.0,
    "dating": 1.0,
    "escort": 1.5,
    "free": 0.5,
    "hot": 0.5,
    "jackpot": 1.5,
    "loans": 1.0,
    "nude": 1.5,
    "payday": 1.5,
    "pills": 1.5,
    "poker": 1.5,
    "replica": 1.0,
    "sex": 1.0,
    "slots": 1.0,
    "torrent": 1.5,
    "win": 0.5,
}
SOFT_SCORE_THRESHOLD = 2.0
MAX_BYTES = 16 << 20

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TERM_MATCHES_TYPE = pa.struct(
    {
        "strict": pa.list_(pa.string()),
        "soft": pa.list_(pa.string()),
        "weight": pa.float64(),
    }
)


@dataclass(frozen=True)
class Vocabulary:
    """URL filter terms. Soft terms block a URL if at least two distinct ones match and their weights reach `soft_limit`."""

    strict: tuple[str, ...]
    soft: Mapping[str, float]
    soft_limit: float = SOFT_SCORE_THRESHOLD

    @classmethod
    def from_table(
        cls,
        terms: DataFrame,
        soft_limit: float = SOFT_SCORE_THRESHOLD,
        most_bytes: int = MAX_BYTES,
    ) -> Vocabulary:
        """Build a vocabulary from a table of `term` and `weight`, such as a published blocklist.

        A term with a null weight is strict. Terms are trimmed and lowercased, and null or blank terms are ignored.
        For duplicate terms, a strict entry takes precedence, then the highest weight. Every task holds the whole
        vocabulary in memory, so one larger than `most_bytes` raises ValueError.
        """
        normalized = project(
            terms, term=F.lower(F.trim("term")), weight=F.col("weight").cast("double")
        ).filter("term != ''")
        strictest_weight = F.when(F.count("weight") == F.count("*"), F.max("weight"))
        unique_terms = stage(
            normalized.groupBy("term").agg(strictest_weight.alias("weight"))
        )
        if (
            unique_terms.agg(F.sum(F.octet_length("term"))).first()[0] or 0
        ) > most_bytes:
            raise ValueError(f"The vocabulary is larger than {most_bytes} bytes.")
        weights = dict(zip(*unique_terms.toArrow().to_pydict().values()))
        soft_terms = {
            term: weight for term, weight in weights.items() if weight is not None
        }
        return cls(tuple(sorted(weights.keys() - soft_terms)), soft_terms, soft_limit)


VOCABULARY = Vocabulary(STRICT_TERMS, SOFT_TERMS)


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str] | DataFrame | None = None,
    vocabulary: Vocabulary = VOCABULARY,
) -> DataFrame:
    """Classify each row's `url`, adding or replacing `host`, `path`, `rule`, `strict_terms`, `soft_terms` and `verdict`.

    `rules` maps a host and path prefix, such as `example.com/en/`, to `allow` or `block`. A rule matches URLs with that
    path prefix on its host or any subdomain. The longest rule takes precedence, with ties broken by the longer host.
    If no rule matches, the vocabulary is applied to the full URL, percent-decoded and lowercased.

    A mapping compiles to a single expression and needs no shuffle, which suits a hand-maintained list. Pass a
    published list of any size as a DataFrame of `rule` and `verdict` instead, which is joined. Its rows containing
    nulls are ignored, and conflicting verdicts resolve to `block`. A malformed rule raises ValueError in either form.

    A URL without `://` has an empty host and path. A null or empty URL also matches no terms, and is allowed. URLs
    are never truncated. Duplicate rows and other columns are preserved, and empty input returns no rows.
    """
    url = F.make_valid_utf8(F.coalesce(F.col("url").cast("string"), F.lit("")))
    broadcast_vocabulary = pages.sparkSession.sparkContext.broadcast(vars(vocabulary))

    @F.arrow_udf("strict array<string>, soft array<string>, weight double")
    def find_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _build_automaton(Vocabulary(**broadcast_vocabulary.value))
        for urls in batches:
            yield pa.array(
                [
                    _find_term_matches(automaton, unquote(url).lower())
                    for url in urls.to_pylist()
                ],
                _TERM_MATCHES_TYPE,
            )

    hits_col_name = unique_column_name(pages, "hits")
    hits = F.col(hits_col_name)
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed = pages.withColumns({"host": ascii_lower(host), "path": path})
    with_rules = (
        _with_matching_rule_by_join(parsed, rules)
        if isinstance(rules, DataFrame)
        else _with_matching_rule(parsed, rules or {})
    )
    meets_soft_limit = (F.size(hits["soft"]) > 1) & (
        hits["weight"] >= vocabulary.soft_limit
    )
    term_verdict = F.when(
        (F.size(hits["strict"]) > 0) | meets_soft_limit, BLOCK
    ).otherwise(ALLOW)
    output_cols = {
        "strict_terms": hits["strict"],
        "soft_terms": hits["soft"],
        "verdict": F.coalesce("verdict", term_verdict),
    }
    return (
        with_rules.withColumn(hits_col_name, find_terms(url))
        .withColumns(output_cols)
        .drop(hits_col_name)
    )


def _with_matching_rule(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add the longest matching `rule` and its `verdict` for each `host` and `path`; both are null if none matches."""
    verdicts = _validate_rules(rules)
    is_blocked = F.col("rule").isin(
        [rule for rule, verdict in verdicts.items() if verdict == BLOCK]
    )
    verdict = F.when(is_blocked, BLOCK).when(F.isnotnull("rule"), ALLOW)
    return pages.withColumn("rule", _longest_matching_rule(verdicts)).withColumn(
        "verdict", verdict
    )


def _with_matching_rule_by_join(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the same columns as `_with_matching_rule`, using equi-joins against a rules table.

    Each distinct (host, path) is joined to the rule lengths of its parent domains, then truncated to each length to
    form a join key. It therefore matches at most one rule per length, regardless of how many rules a domain has.
    """
    valid_rules = _validate_rules_table(rules)
    rule_lengths = stage(
        project(
            valid_rules,
            domain=F.substring_index("rule", "/", 1),
            length=F.length("rule"),
        ).distinct()
    )
    max_labels = (
        rule_lengths.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    )
    parent_domains = F.array_distinct(
        F.array(*(F.substring_index("host", ".", -n) for n in range(1, max_labels + 1)))
    )
    host_paths = stage(pages.select("host", "path").distinct()).withColumn(
        "domain", F.explode(parent_domains)
    )

    candidates = salted_lookup_join(
        host_paths, rule_lengths, ["domain"], "inner", spread_by=["host", "path"]
    )
    domain_path = F.concat("domain", "path")
    prefixes = candidates.filter(F.length(domain_path) >= F.col("length")).withColumn(
        "rule", F.left(domain_path, "length")
    )
    matches = salted_lookup_join(
        stage(prefixes), valid_rules, ["rule"], "inner", spread_by=["host", "path"]
    )
    longest_match = F.max(F.struct("length", F.length("domain"), "rule", "verdict"))
    best_matches = matches.groupBy("host", "path").agg(
        *(longest_match[name].alias(name) for name in ("rule", "verdict"))
    )
    # Pack the caller's columns into a struct to avoid name collisions with the join's temporary columns.
    packed = project(pages.drop("rule", "verdict"), "host", "path", page=F.struct("*"))
    return salted_lookup_join(packed, stage(best_matches), ["host", "path"]).select(
        "page.*", "rule", "verdict"
    )


def _validate_rules_table(rules: DataFrame) -> DataFrame:
    """Validate the rules, lowercase their hosts and deduplicate to one `verdict` per `rule`."""
    non_null_rules = rules.select("rule", "verdict").dropna()
    if malformed := non_null_rules.filter(
        ~F.col("rule").rlike(r"\A[^/]+/") | ~F.col("verdict").isin(ALLOW, BLOCK)
    ).first():
        raise _invalid_rule_error(*malformed)
    host = F.substring_index("rule", "/", 1)
    rule = F.concat(ascii_lower(host), F.substr("rule", F.length(host) + 1)).alias(
        "rule"
    )
    verdict = F.when(F.bool_or(F.col("verdict") == BLOCK), BLOCK).otherwise(ALLOW)
    return stage(non_null_rules.groupBy(rule).agg(verdict.alias("verdict")))


def _validate_rules(rules: Mapping[str, str]) -> dict[str, str]:
    valid_rules = {}
    for rule, verdict in rules.items():
        host, slash, path = rule.partition("/")
        if not host or not slash or verdict not in (ALLOW, BLOCK):
            raise _invalid_rule_error(rule, verdict)
        valid_rules[f"{host.encode().lower().decode()}/{path}"] = verdict
    return valid_rules


def _invalid_rule_error(rule: str, verdict: str) -> ValueError:
    return ValueError(f"Not a host and path with allow or block: {rule!r}: {verdict!r}")


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    def match_rule(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        in_domain = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        return F.when(in_domain & F.col("path").startswith(slash + path), rule)

    rules_by_priority = sorted(rules, key=lambda rule: (-len(rule), -rule.index("/")))
    return F.coalesce(*map(match_rule, rules_by_priority), F.lit(None).cast("string"))


def _build_automaton(vocabulary: Vocabulary) -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton that yields (term, weight) per match; the weight is None for strict terms."""
    automaton = ahocorasick.Automaton()
    for term, weight in {**vocabulary.soft, **dict.fromkeys(vocabulary.strict)}.items():
        automaton.add_word(term.lower(), (term.lower(), weight))
    automaton.make_automaton()
    return automaton


def _find_term_matches(
    automaton: ahocorasick.Automaton, url: str
) -> tuple[list[str], list[str], float]:
    padded = f" {url} "
    strict_matches = set()
    soft_matches = {}
    for end_index, (term, weight) in automaton.iter(url) if len(automaton) else ():
        if (
            padded[end_index + 1 - len(term)].isalpha()
            or padded[end_index + 2].isalpha()
        ):
            continue
        if weight is None:
            strict_matches.add(term)
        else:
            soft_matches[term] = weight
    return sorted(strict_matches), sorted(soft_matches), sum(soft_matches.values())
