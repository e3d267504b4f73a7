"""URL filtering with allowlists and blocklists of any size, using only built-in expressions.

Each rule is a regular expression plus the literal tokens that any matching URL must contain. The
rule is indexed by whichever of those tokens is rarest among the URLs. An equi-join on a URL's
tokens then finds its few candidate rules, and only their regular expressions are evaluated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    split,
    struct,
    when,
)

from candlemill.llm.frames import ascii_lower, left_join_as_struct, stage

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(.*)"
# Added to every URL as the join key for rules that have no literal token.
_WILDCARD_TOKEN = ""


def site_rules(sites: DataFrame) -> DataFrame:
    """Build rules from ``(verdict, host, path)`` rows, named by the concatenated host and path.

    A site rule matches its host and all subdomains when its path is a prefix of the URL's path. It
    takes precedence over every pattern rule. A null path is treated as empty, and rows with a null
    host or verdict are ignored.
    """
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    regex = concat(
        lit(r"^(?:[^/?#]*\.)?"),
        _escape_regex(host),
        lit("(?![^/?#])"),
        _escape_regex(path),
    )
    literal = concat(lit("."), host, lit("/"), path)
    return _build_rules(
        sites.filter(~path.rlike("[?#]")), concat(host, path), regex, literal, rank=1
    )


def pattern_rules(patterns: DataFrame) -> DataFrame:
    """Build rules from ``(verdict, pattern)`` rows that match anywhere after ``://``.

    Matching ignores ASCII case. In a pattern, ``*`` matches any text, and ``^`` matches either end
    or any character other than an ASCII letter or digit. Rows without a pattern or verdict are
    ignored.
    """
    pattern = col("pattern")
    regex = regexp_replace(pattern, r"[^\p{L}\p{N}*^]", r"\\$0")
    regex = replace(regex, lit("^"), lit(r"(?:\A|\P{Alnum}|\z)"))
    regex = concat(lit("(?si)"), regexp_replace(regex, r"\*+", ".*"))
    return _build_rules(patterns.filter(pattern != ""), pattern, regex, pattern, rank=0)


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"[^\p{L}\p{N}]", r"\\$0")


def _build_rules(
    df: DataFrame, name: Column, regex: Column, literal: Column, rank: int
) -> DataFrame:
    # An alphanumeric run at either end or next to a wildcard may be only part of a URL token.
    token_regex = "(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"
    tokens = regexp_extract_all(ascii_lower(literal), lit(token_regex), 0)
    return df.filter(name.isNotNull() & col("verdict").isNotNull()).select(
        name.alias("name"),
        "verdict",
        lit(rank).alias("rank"),
        regex.alias("regex"),
        tokens.alias("tokens"),
    )


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Evaluate each row's ``url`` against rules from :func:`site_rules` and :func:`pattern_rules`.

    Adds ``host`` (ASCII-lowercased), ``path``, the applied ``site_rule`` or ``pattern_rule``, and
    its ``verdict``, replacing columns with those names. Among matching rules of the same kind the
    longest applies, and ``block`` wins a tie with ``allow``. A URL that is null or has no ``://``
    has an empty host and path and matches no rule. If no rule matches, the verdict is ``default``.
    Duplicate rules count once. Duplicate URLs are evaluated once, and all input rows are preserved.
    """
    url = coalesce("url", lit(""))
    host, path, suffix = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    address = concat(ascii_lower(host), path, suffix)
    addresses = (
        pages.select(address.alias("address")).distinct().filter(col("address") != "")
    )
    tokens = split(ascii_lower(col("address")), "[^a-z0-9]+")
    url_tokens = addresses.withColumn(
        "token", explode(array_union(tokens, array(lit(_WILDCARD_TOKEN))))
    )

    candidates = url_tokens.join(build_rule_index(rules, url_tokens), "token")
    matches = candidates.filter(regexp_like("address", col("regex")))
    top_rule = F.max(struct("rank", length("name"), "verdict", "name")).alias("rule")
    # This side grows with the number of pages, so use a sort-merge join instead of a broadcast.
    best_matches = stage(matches.groupBy("address").agg(top_rule)).hint("merge")

    joined, match_col = left_join_as_struct(pages, best_matches, {"address": address})
    rule = col(match_col)["rule"]
    return joined.withColumns(
        {
            "host": ascii_lower(host),
            "path": path,
            "site_rule": when(rule["rank"] == 1, rule["name"]),
            "pattern_rule": when(rule["rank"] == 0, rule["name"]),
            "verdict": coalesce(rule["verdict"], lit(default)),
        }
    ).drop(match_col)


def build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each distinct rule by its rarest ``token`` among the URLs, the longest if tied.

    The index is materialized so that Spark knows its size when deciding whether to broadcast it.
    """
    rule_tokens = rules.withColumn("token", explode_outer("tokens")).fillna(
        _WILDCARD_TOKEN, "token"
    )
    with_counts = rule_tokens.join(
        url_tokens.groupBy("token").count(), "token", "left"
    ).fillna(0, "count")
    rarest_token = F.min(struct("count", -length("token"), "token"))["token"]
    return stage(
        with_counts.groupBy("name", "verdict", "rank", "regex").agg(
            rarest_token.alias("token")
        )
    )
