"""Match URLs against allowlists and blocklists with an equi-join, for any number of rules.

Each URL is expanded into candidate expressions: a host suffix followed by a path prefix. Candidates
are joined to the rules using a SHA-256 prefix as the join key, and matches are verified against the
full digest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode_outer,
    left,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Return the ``host``, ``path``, matched ``rule`` and ``verdict`` per ``page_id`` and ``url``.

    A rule (host, path, verdict) matches URLs on its host or any subdomain whose path starts with
    the rule's path. The longest match takes precedence; ties prefer block rules, then the longer
    host. If no rule matches, ``rule`` is null and the verdict is ``default``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased; the path
    runs from there to ``?`` or ``#``. Both are empty for a null URL or one without ``://``. Rows
    are deduplicated, null ids are treated like any other id, and other columns are ignored. A null
    rule path is treated as empty; rules with no host or an unknown verdict are ignored. If
    ``pages`` is empty, so is the result. If ``rules`` is empty, every page gets ``default``.
    """
    valid_rules = _normalize_rules(rules)
    # Expand only host depths and path lengths used by a rule; the longest rule bounds their number.
    depths, lengths = valid_rules.agg(
        collect_set("depth"), collect_set(F.length("path"))
    ).first()
    url = coalesce(col("url").cast("string"), lit(""))
    parsed = pages.select(
        "page_id",
        "url",
        _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    candidates = (
        parsed.withColumn("suffix", explode_outer(_host_suffixes(col("host"), depths)))
        .withColumn("prefix", explode_outer(_path_prefixes(col("path"), lengths)))
        .withColumn("digest", _digest("suffix", "prefix"))
        .withColumn("short", substring("digest", 1, prefix_bytes))
    )
    rule_index = valid_rules.select(
        substring(_digest("host", "path"), 1, prefix_bytes).alias("short"),
        _digest("host", "path").alias("rule_digest"),
        _precedence().alias("ranked"),
    )
    best_match = F.max(when(col("digest") == col("rule_digest"), col("ranked")))
    verdict = coalesce(best_match.verdict, lit(default))
    return (
        candidates.join(rule_index, "short", "left")
        .groupBy("page_id", "url", "host", "path")
        .agg(best_match.rule.alias("rule"), verdict.alias("verdict"))
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    return rules.where((col("host") != "") & col("verdict").isin(ALLOW, BLOCK)).select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
        size(split("host", r"\.")).alias("depth"),
    )


def _precedence() -> Column:
    rule = concat("host", "path")
    is_block = col("verdict") == BLOCK
    return struct(
        F.length(rule), is_block, F.length("host"), rule.alias("rule"), "verdict"
    )


def _ascii_lower(host: Column) -> Column:
    return translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _host_suffixes(host: Column, depths: list[int]) -> Column:
    labels = split(host, r"\.")
    valid_depths = F.filter(
        lit(depths).cast("array<int>"), lambda depth: depth <= size(labels)
    )
    return transform(
        valid_depths, lambda depth: concat_ws(".", F.slice(labels, -depth, depth))
    )


def _path_prefixes(path: Column, lengths: list[int]) -> Column:
    valid_lengths = F.filter(
        lit(lengths).cast("array<int>"), lambda length: length <= F.length(path)
    )
    return transform(valid_lengths, lambda length: left(path, length))


def _digest(host_col: str, path_col: str) -> Column:
    # The "#" separator cannot occur in a URL's host or path.
    return unhex(sha2(concat(host_col, lit("#"), path_col), 256))
