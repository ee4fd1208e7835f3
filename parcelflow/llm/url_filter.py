"""URL filtering with allow and block lists, using only the DataFrame API.

Evaluating every rule against every URL would require a cross join. Instead, each rule is indexed by its literal token
that appears in the fewest URLs. An equi-join on URL tokens retrieves the candidate rules, and only their regular
expressions are evaluated. The rules are a regular DataFrame and can be any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    concat,
    explode,
    explode_outer,
    isnotnull,
    length,
    lit,
    min_by,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    struct,
    when,
    zeroifnull,
)

from parcelflow.llm.expressions import ascii_lower, text_or_empty
from parcelflow.operators.skew import join_skewed

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_URL_TOKEN_PATTERN = r"[A-Za-z0-9]+"
# A rule token is guaranteed to be a complete token of a matching URL only if it is not adjacent to a wildcard.
_RULE_TOKEN_PATTERN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]+(?![A-Za-z0-9*])"
# Sentinel token added to every URL. It is the join key for rules with no literal tokens.
_MATCH_ALL_TOKEN = ""


def filter_urls(
    pages_df: DataFrame,
    rules_df: DataFrame,
    *,
    url: str = "url",
    default: str = "allow",
) -> DataFrame:
    """Add or replace the columns ``host``, ``path``, ``rule`` (the best match) and ``verdict`` for every row.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased; the path continues up
    to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Duplicate rows are preserved and get the
    same verdict.

    ``rules_df`` must have ``verdict``, ``host`` and ``path``. A rule matches its host and all subdomains when its path
    is a prefix of the URL's path. ``*`` matches any sequence of characters within the host or path, and a null or
    empty host or path matches anything. Rules with a null verdict are ignored. The longest matching rule takes
    precedence; ties prefer 'block' over 'allow', then the lexicographically last rule. If no rule matches, ``rule`` is
    null and the verdict is ``default``. Empty input returns no rows.
    """
    host, path = (
        regexp_extract(text_or_empty(url), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed_df = pages_df.withColumns({"host": ascii_lower(host), "path": path}).drop(
        "rule", "verdict"
    )
    verdicts_df = (
        find_candidate_rules(parsed_df, rules_df)
        .where(regexp_like(concat("host", "path"), "pattern"))
        .groupBy("host", "path")
        .agg(F.max(struct(length("rule"), "verdict", "rule")).alias("winner"))
        .select("host", "path", "winner.rule", "winner.verdict")
    )
    keyed_df = parsed_df.select("host", "path", struct("*").alias("page"))
    joined_df = join_skewed(keyed_df, verdicts_df, ["host", "path"], "left")
    return joined_df.select(
        "page.*", "rule", coalesce("verdict", lit(default)).alias("verdict")
    )


def find_candidate_rules(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Join each distinct ``host`` and ``path`` to its candidate rules by token, a superset of its matching rules."""
    tokens = array_append(
        _extract_tokens(concat("host", "path"), _URL_TOKEN_PATTERN), _MATCH_ALL_TOKEN
    )
    postings_df = (
        urls_df.select("host", "path").distinct().withColumn("token", explode(tokens))
    )
    return join_skewed(
        postings_df, _index(rules_df, postings_df.groupBy("token").count()), "token"
    )


def _index(rules_df: DataFrame, token_counts_df: DataFrame) -> DataFrame:
    """Return one row per distinct rule, with its rarest ``token`` and its regex ``pattern``."""
    host = ascii_lower(text_or_empty("host"))
    path = text_or_empty("path")
    path = when((path == "") | path.startswith("/"), path).otherwise(
        concat(lit("/"), path)
    )
    host_glob = coalesce(nullif(host, lit("")), lit("*"))
    pattern = concat(
        lit(r"(?s)\A(?:[^/]*\.)?"),
        _glob_to_regex(host_glob, "[^/]*"),
        lit(r"(?=/|\z)"),
        _glob_to_regex(path, ".*"),
    )
    # Paths match by prefix, which is equivalent to a trailing wildcard.
    rule_glob = concat(host, lit("/"), path, lit("*"))
    compiled_df = rules_df.where(isnotnull("verdict")).select(
        concat(host, path).alias("rule"),
        "verdict",
        pattern.alias("pattern"),
        explode_outer(_extract_tokens(rule_glob, _RULE_TOKEN_PATTERN)).alias("token"),
    )
    rarest_token = min_by("token", struct(zeroifnull("count"), "token"))
    return (
        join_skewed(compiled_df, token_counts_df, "token", "left")
        .groupBy("rule", "verdict", "pattern")
        .agg(coalesce(rarest_token, lit(_MATCH_ALL_TOKEN)).alias("token"))
    )


def _extract_tokens(text: Column, token_pattern: str) -> Column:
    return array_distinct(regexp_extract_all(text, lit(token_pattern), 0))


def _glob_to_regex(glob: Column, wildcard_regex: str) -> Column:
    """Convert ``glob`` to a regex, escaping punctuation and replacing each run of ``*`` with ``wildcard_regex``."""
    return regexp_replace(
        regexp_replace(glob, r"[\p{Punct}&&[^*]]", r"\\$0"), r"\*+", wildcard_regex
    )
