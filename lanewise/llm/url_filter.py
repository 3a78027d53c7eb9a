"""URL filtering by host and path allow/block rules, for rule lists of any size.

Each URL is expanded into the host-suffix and path-prefix combinations that could match a rule.
These candidates are equi-joined to the rules on the first four bytes of their SHA-256 digests, and
matches are verified against the full digest. No URL is tested against a rule it cannot match.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    left,
    lit,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
)

from lanewise.functions.literals import array_literal
from lanewise.functions.relational import broadcast_if_small, lookup
from lanewise.llm.frames import unique_column_name

RULE_SCHEMA = "host string, path string, verdict string"
VERDICTS = ("allow", "block")

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matching ``rule``, and its ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased.
    The path runs from there to ``?``, ``#`` or the end. Both are empty for a null URL or one
    without ``://``. A rule (:data:`RULE_SCHEMA`) matches its host and all subdomains when its path
    is a prefix of the URL's path. The longest rule takes precedence, then ``block``, then the
    longer host. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A rule with a null path matches every path. Rules with no host or an unknown verdict are
    ignored. All rows of ``pages`` are returned, including duplicates. Existing columns with the
    output names are replaced.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    url = coalesce("url", lit(""))
    parsed_df = pages.drop("rule", "verdict").withColumns(
        {
            "host": _ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)),
            "path": regexp_extract(url, _HOST_AND_PATH, 2),
        }
    )
    matched_df = _match_rules(
        parsed_df.select("host", "path").distinct(), _normalise_rules(rules)
    )
    join_key = unique_column_name(pages, "address")
    verdicts_df = matched_df.select(
        concat("host", "path").alias(join_key), "rule", "verdict"
    )
    joined_df = parsed_df.join(
        verdicts_df, concat("host", "path") == col(join_key), "left"
    ).drop(join_key)
    return joined_df.withColumn("verdict", coalesce("verdict", lit(default)))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalise_rules(rules: DataFrame) -> DataFrame:
    """Drop invalid rules, lower-case hosts and ensure non-empty paths start with a slash."""
    path = regexp_replace(coalesce("path", lit("")), "^(?=[^/])", "/")
    valid_df = rules.filter((col("host") != "") & col("verdict").isin(*VERDICTS))
    return valid_df.select(
        _ascii_lower(col("host")).alias("host"), path.alias("path"), "verdict"
    )


def _with_digest(df: DataFrame, input_col: str, digest_col: str) -> DataFrame:
    hashed_df = df.withColumn(digest_col, unhex(sha2(input_col, 256)))
    return hashed_df.withColumn(
        "prefix", conv(F.hex(substring(digest_col, 1, 4)), 16, 10).cast("long")
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    # The size of both collected sets is bounded by the length of the longest rule.
    host_depths, path_lengths = rules.agg(
        collect_set(size(split("host", r"\."))), collect_set(F.length("path"))
    ).first()
    host_suffixes = transform(
        array_literal(host_depths, "int"),
        lambda depth: call_function("substring_index", col("host"), lit("."), -depth),
    )
    path_prefixes = transform(
        array_literal(path_lengths, "int"), lambda length: left("path", length)
    )
    candidates = (
        urls.withColumn("suffix", explode(array_distinct(host_suffixes)))
        .withColumn("start", explode(array_distinct(path_prefixes)))
        .withColumn("rule", concat("suffix", "start"))
    )

    distinct_rules = rules.select(
        concat("host", "path").alias("rule"), "verdict"
    ).distinct()
    rule_index = broadcast_if_small(
        _with_digest(distinct_rules, "rule", "listed").drop("rule"), 64
    )
    prefix_matches = lookup(
        _with_digest(candidates, "rule", "digest"), rule_index, "prefix"
    )
    precedence = struct(F.length("rule"), "verdict", F.length("suffix"), "rule")
    best_matches = (
        prefix_matches.filter("digest = listed")
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("best"))
    )
    return best_matches.select("host", "path", "best.rule", "best.verdict")
