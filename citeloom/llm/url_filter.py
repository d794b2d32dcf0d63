"""Classify URLs against large rule sets with few regex evaluations. Runs entirely in the JVM.

A token is a run of ASCII letters and digits. Each rule is indexed by one token that every matching
URL must contain, choosing the one that is rarest among the input URLs. A URL is tested only against
the candidate rules indexed by its own tokens.

Rules are DataFrame rows, so rule sets can be large. ``compile_site_rules`` and
``compile_pattern_rules`` return the same schema, so their results can be unioned. A large index is
joined to the distinct URLs; a small one is used as a per-row map lookup to avoid shuffling pages.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    explode_outer,
    flatten,
    length,
    lit,
    map_from_entries,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    transform,
    translate,
    when,
)

from citeloom.limits import INLINE_VALUES
from citeloom.operators.joins import Lookup
from citeloom.storage import stage

ALLOW, BLOCK = "allow", "block"

# Patterns for gambling, pharma spam and adult sites, login-gated pages, and executable downloads.
UNWANTED_PATTERNS = (
    "^casino^",
    "^poker^",
    "^bets^",
    "^pills^",
    "^viagra^",
    "^porn^",
    "^xxx^",
    "/wp-admin/",
    "/login^",
    "^sessionid=",
    ".exe|",
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN_PATTERN = "[a-z0-9]+"
# A token delimited on both sides within the pattern, so it cannot be part of a longer token.
_WHOLE_TOKEN_PATTERN = f"(?<=[^a-z0-9*]){_TOKEN_PATTERN}(?=[^a-z0-9*])"
# Added to every URL's tokens. Used as the index key for rules that contain no whole token.
_WILDCARD_TOKEN = ""
# Spark map lookups are linear scans, so a join is faster above this size.
_MAX_MAPPED_RULES = 256


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lower-casing A-Z."""
    return _ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile rows of ``verdict``, ``host`` and ``path`` into rules named by host plus path.

    A rule matches its host and all subdomains if its path is a case-sensitive prefix of the URL's
    path. A null or empty path matches every path. Rules with a missing host or an invalid URL path
    are ignored.
    """
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    valid_rules = rules.filter(
        host.rlike(r"\A[^/?#]+\z") & path.rlike(r"\A(/[^?#]*)?\z")
    )
    regex = concat(
        lit(r"\A([^/?]*\.)?"),
        _escape_regex(host),
        lit("(?![^/?])"),
        _escape_regex(path),
    )
    pattern = concat(lit("^"), host, lit("^"), path)
    return _compile_rules(valid_rules, concat(host, path), regex, pattern, is_site=True)


def compile_pattern_rules(rules: DataFrame) -> DataFrame:
    """Compile rows of ``verdict`` and ``pattern``; null and empty patterns are ignored.

    A pattern can match anywhere in the host, path and query, and is ASCII case-insensitive. ``*``
    matches any text, ``^`` matches a token boundary, and ``|`` anchors to the start or end.
    """
    pattern = col("pattern")
    regex = _escape_regex(pattern)
    metachar_to_regex = {"*": ".*", "^": r"(\A|[^a-z0-9]|\z)", "|": r"(\A|\z)"}
    for metachar, replacement in metachar_to_regex.items():
        regex = replace(regex, lit(f"\\{metachar}"), lit(replacement))
    valid_rules = rules.filter(pattern != "")
    return _compile_rules(
        valid_rules, pattern, concat(lit("(?is)"), regex), pattern, is_site=False
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``pattern`` and ``verdict`` to rows with a ``url``.

    ``rule`` is the longest matching site rule and ``pattern`` the longest matching pattern; block
    rules win ties. The verdict comes from the site rule, falling back to the pattern and then to
    ``default``. Duplicate rules have no effect, and rules without a valid verdict are ignored.

    A null or empty URL, or one without ``://``, has an empty host and path. Long URLs are not
    truncated, and duplicate rows are preserved. Empty input returns no rows. Other columns are
    passed through, except that any named like one of the five new columns are overwritten.
    """
    url = col("url")
    address = concat(extract_host(url), extract_path(url), _extract_url_part(url, 3))
    rows = pages.drop("host", "path", "rule", "pattern", "verdict").select(
        struct("*").alias("row"), address.alias("address")
    )
    tokens = array_append(
        _extract_tokens(col("address"), _TOKEN_PATTERN), _WILDCARD_TOKEN
    )
    postings = rows.select(explode(tokens).alias("token"))
    index = stage(index_rules(rules, postings))
    use_map_lookup = index.count() <= min(
        _MAX_MAPPED_RULES, INLINE_VALUES.of(pages.sparkSession)
    )
    return (_match_rules_by_map if use_map_lookup else _match_rules_by_join)(
        rows, tokens, index
    ).select(
        "row.*",
        extract_host(col("row.url")).alias("host"),
        extract_path(col("row.url")).alias("path"),
        col("site.name").alias("rule"),
        col("other.name").alias("pattern"),
        coalesce("site.verdict", "other.verdict", lit(default)).alias("verdict"),
    )


def index_rules(rules: DataFrame, postings: DataFrame) -> DataFrame:
    """Index each compiled rule by its least frequent ``token`` in ``postings``."""
    rule_tokens = rules.select("*", explode_outer("tokens").alias("token")).drop(
        "tokens"
    )
    token_lookup = Lookup(stage(rule_tokens.select("token").distinct()), "token")
    frequencies = stage(
        token_lookup.join(postings, "left_semi").groupBy("token").count()
    )
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    return (
        Lookup(frequencies, "token")
        .join(rule_tokens, "left")
        .groupBy("name", "verdict", "is_site", "regex")
        .agg(coalesce(min_by("token", sort_key), lit(_WILDCARD_TOKEN)).alias("token"))
    )


def _match_rules_by_map(rows: DataFrame, tokens: Column, index: DataFrame) -> DataFrame:
    grouped_rules = index.groupBy("token").agg(collect_list(struct("*")))
    rules_by_token = grouped_rules.agg(
        map_from_entries(collect_list(struct("*")))
    ).scalar()
    candidates = flatten(
        array_compact(transform(tokens, lambda token: col("by_token")[token]))
    )
    matches = F.filter(candidates, lambda rule: regexp_like("address", rule["regex"]))
    best_matches = {
        name: array_max(transform("fitting", _rule_priority(is_site)))
        for name, is_site in (("site", True), ("other", False))
    }
    return (
        rows.withColumn("by_token", rules_by_token)
        .withColumn("fitting", matches)
        .withColumns(best_matches)
    )


def _match_rules_by_join(
    rows: DataFrame, tokens: Column, index: DataFrame
) -> DataFrame:
    postings = stage(rows.select("address").distinct()).withColumn(
        "token", explode(tokens)
    )
    matches = (
        Lookup(index, "token").join(postings).filter(regexp_like("address", "regex"))
    )
    site_rule, pattern_rule = (
        F.max(_rule_priority(is_site)(struct(*index.columns)))
        for is_site in (True, False)
    )
    best_matches = matches.groupBy("address").agg(
        site_rule.alias("site"), pattern_rule.alias("other")
    )
    return Lookup(stage(best_matches), "address").join(rows, "left")


def _rule_priority(is_site: bool) -> Callable[[Column], Column]:
    """Return a sort key function for site or pattern rules; the key is null for the other type."""

    def sort_key(rule: Column) -> Column:
        fields = (
            length(rule["name"]),
            rule["verdict"].alias("verdict"),
            rule["name"].alias("name"),
        )
        return when(rule["is_site"] == is_site, struct(*fields))

    return sort_key


def _compile_rules(
    rules: DataFrame, name: Column, regex: Column, pattern: Column, is_site: bool
) -> DataFrame:
    return rules.filter(col("verdict").isin(ALLOW, BLOCK)).select(
        name.alias("name"),
        "verdict",
        lit(is_site).alias("is_site"),
        regex.alias("regex"),
        _extract_tokens(pattern, _WHOLE_TOKEN_PATTERN).alias("tokens"),
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group_index), lit(""))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_tokens(text: Column, token_pattern: str) -> Column:
    return array_distinct(regexp_extract_all(_ascii_lower(text), lit(token_pattern), 0))


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")
