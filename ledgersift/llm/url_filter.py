"""URL filtering with allow and block rules, using only built-in Spark functions.

Each rule is indexed by one of its required tokens: the one that is least frequent in the URLs.
URLs are joined to this index by token and only the candidate rules' regular expressions are
evaluated, so the cost scales with the number of candidate matches rather than the number of rules.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.llm.documents import unpack_rows
from ledgersift.operators.skew import skew_join
from ledgersift.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_URL_COLUMNS = ("host", "path")
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = "[A-Za-z0-9]+"
# Skip rule tokens next to a wildcard, since they may match only part of a URL token.
_WHOLE_TOKEN_PATTERN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?![*])"
# Catch-all token added to every URL. It is the join key for rules that have no complete token.
_ANY_TOKEN = ""


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str]]
) -> DataFrame:
    """Create the rules DataFrame for `apply_url_rules` from a short list of `(verdict, rule)` pairs."""
    pairs = F.array(*(F.struct(F.lit(verdict), F.lit(rule)) for verdict, rule in rules))
    return spark.range(1, numPartitions=1).select(
        F.inline(pairs.cast("array<struct<verdict: string, rule: string>>"))
    )


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _tokens(pattern: str) -> Column:
    """Return the distinct `host` tokens, slash-prefixed `path` tokens and the catch-all token."""
    host_tokens, path_tokens = (
        F.regexp_extract_all(column, F.lit(pattern), 0) for column in _URL_COLUMNS
    )
    prefixed_tokens = F.transform(
        path_tokens, lambda token: F.concat(F.lit("/"), token)
    )
    return F.array_distinct(F.concat(host_tokens, prefixed_tokens, F.lit([_ANY_TOKEN])))


def _wildcard_to_regex(pattern_col: str, wildcard_regex: str) -> Column:
    return F.regexp_replace(
        F.regexp_replace(pattern_col, r"[\p{Punct}&&[^*]]", r"\\$0"),
        r"\*+",
        wildcard_regex,
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Compile each valid rule to a regular expression, with one row per candidate index `token`."""
    host, path = (
        F.regexp_extract("rule", "(?s)([^/]*)(.*)", group) for group in (1, 2)
    )
    path_glob = F.when(path.endswith("$"), F.left(path, F.length(path) - 1)).otherwise(
        F.concat(path, F.lit("*"))
    )
    subdomains = F.when(F.col("host") == "", "(?s)^[^/]*").otherwise(
        r"(?s)^(?:[^/]*\.)?"
    )
    regex = F.concat(
        subdomains,
        _wildcard_to_regex("host", "[^/]*"),
        F.lit("(?![^/])"),
        _wildcard_to_regex("path", ".*"),
        F.lit(r"\z"),
    )
    return (
        rules.where(F.col("verdict").isin(ALLOW, BLOCK) & (F.col("rule") != ""))
        .select("rule", "verdict", _lower(host).alias("host"), path_glob.alias("path"))
        .select(
            "rule",
            "verdict",
            regex.alias("regex"),
            F.explode(_tokens(_WHOLE_TOKEN_PATTERN)).alias("token"),
        )
    )


def build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each distinct rule by its least frequent token in the URLs, returning `(rule, verdict, regex, token)`."""
    candidates = skew_join(
        _compile_rules(rules), url_tokens.groupBy("token").count(), ["token"], "left"
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    return candidates.groupBy("rule", "verdict", "regex").agg(
        F.min(sort_key)["token"].alias("token")
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the `host` and `path` of each row's `url`, the best matching `rule`, and the `verdict`.

    `rules` has a `verdict` (allow or block) and a `rule` such as `example.org/es/`. A rule matches by
    path prefix on its host and all subdomains, or on any host if it specifies none.
    `*` matches any characters within the host or the path, and a trailing `$` anchors the end of the path.
    The longest matching rule takes precedence. Ties go to block rules, then to the rule that sorts last.

    A URL that is null or lacks `://` has an empty host and path. If no rule matches, `rule` is null
    and the verdict is `default`. Null or empty rules and unknown verdicts are ignored. All rows are
    kept, including duplicates, and the four output columns replace input columns of the same name.
    """
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed_pages = pages.select(
        F.struct("*").alias("row"), _lower(host).alias("host"), path.alias("path")
    )
    url_tokens = (
        parsed_pages.select(*_URL_COLUMNS)
        .distinct()
        .withColumn("token", F.explode(_tokens(_TOKEN_PATTERN)))
    )

    # Materialize the index so Spark uses its actual size to decide whether to broadcast it.
    index = materialize(build_rule_index(rules, url_tokens))
    matches = skew_join(url_tokens, index, ["token"]).where(
        F.regexp_like(F.concat(*_URL_COLUMNS), F.col("regex"))
    )
    precedence = F.struct(
        F.length("rule"), F.col("verdict") == BLOCK, "rule", "verdict"
    )
    best_matches = matches.groupBy(*_URL_COLUMNS).agg(F.max(precedence).alias("winner"))
    return unpack_rows(
        skew_join(parsed_pages, best_matches, _URL_COLUMNS, "left"),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("winner.rule"),
        verdict=F.coalesce("winner.verdict", F.lit(default)),
    )
