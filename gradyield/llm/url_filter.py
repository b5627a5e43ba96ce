"""Allow or block URLs by pattern rules, using only DataFrame functions.

Evaluating every rule against every URL does not scale to blocklists with millions of rules. Instead,
each rule is indexed by one literal token that all its matches must contain, choosing the token that
is rarest among the URLs. URLs are joined to this index on their tokens, and regexes are evaluated
only for the resulting candidate rules.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradyield.operators.joins import attach
from gradyield.session import materialize

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TOKEN_PATTERN = "[A-Za-z0-9]+"
# Skip rule tokens adjacent to a wildcard, since they may match only part of a URL token.
_WHOLE_TOKEN_PATTERN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?![*])"
# Added to every URL; used as the index key for rules that have no literal token.
_CATCH_ALL_TOKEN = ""


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", key: str = "page_id"
) -> DataFrame:
    """Return the ``key``, ``host``, ``path``, best matching ``rule`` and ``verdict`` of each page.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule matches its host and
    all subdomains when its path is a prefix of the URL's path. ``*`` matches any characters within
    either part. The longest matching rule wins; ties prefer block, then the first rule by name. If
    no rule matches, the rule is null and the verdict is ``default``.

    Host matching is ASCII case-insensitive; path matching is case-sensitive. A null URL, or one
    without ``://``, has an empty host and path. A rule with a null path matches all paths, and one
    without a host or a valid verdict is ignored. Rows are classified independently, so null and
    duplicate keys pass through.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", _URL_PARTS_PATTERN, n), F.lit(""))
        for n in (1, 2)
    )
    urls = materialize(
        pages.select(key, _ascii_lower(host).alias("host"), path.alias("path")), "urls"
    )
    urls = urls.withColumn("target", F.concat("host", "path"))
    targets = urls.select("target").distinct()
    url_tokens = targets.withColumn(
        "token", F.explode(_extract_tokens(F.col("target"), _TOKEN_PATTERN))
    )

    candidates = url_tokens.join(index_rules(rules, url_tokens), "token")
    precedence = F.struct(
        -F.length("rule"), F.col("verdict") != "block", "rule", "verdict"
    )
    matches = candidates.filter(F.regexp_like("target", "expression"))
    best_matches = matches.groupBy("target").agg(F.min(precedence).alias("best"))
    classified = attach(urls, best_matches, ["target"], "left")
    verdict = F.coalesce("best.verdict", F.lit(default))
    return classified.select(key, "host", "path", "best.rule", verdict.alias("verdict"))


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each ``rule`` with its ``verdict``, regex ``expression`` and rarest ``token``.

    The index is materialized so that Spark can use its actual size to choose between a broadcast
    join and a shuffle join.
    """
    rules = rules.filter("host != '' AND verdict IN ('allow', 'block')")
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    host_regex = F.concat(
        F.lit(r"(?s)\A(?:[^/]*\.)?"),
        _wildcard_to_regex(host, "[^/]*"),
        F.lit(r"(?=/|\z)"),
    )
    rule_regex = F.concat(host_regex, _wildcard_to_regex(path, ".*"))
    pattern = F.concat(host, F.lit("/"), path, F.lit("*"))
    rule_tokens = rules.select(
        F.concat(host, path).alias("rule"),
        "verdict",
        rule_regex.alias("expression"),
        F.explode(_extract_tokens(pattern, _WHOLE_TOKEN_PATTERN)).alias("token"),
    )
    with_counts = attach(
        rule_tokens, url_tokens.groupBy("token").count(), ["token"], "left"
    )
    sort_key = F.struct(
        F.col("token") == _CATCH_ALL_TOKEN, F.coalesce("count", F.lit(0)), "token"
    )
    rarest_token = F.min(sort_key)["token"].alias("token")
    return materialize(
        with_counts.groupBy("rule", "verdict", "expression").agg(rarest_token),
        "url-rules",
    )


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _extract_tokens(text: Column, pattern: str) -> Column:
    return F.array_union(
        F.regexp_extract_all(text, F.lit(pattern), 0), F.array(F.lit(_CATCH_ALL_TOKEN))
    )


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    """Escape ``pattern`` for use as a regex, replacing each ``*`` with ``wildcard_regex``."""
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    return F.replace(escaped, F.lit("*"), F.lit(wildcard_regex))
