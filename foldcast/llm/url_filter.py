"""URL allowlist and blocklist filtering with Bloom filter cascades.

Each URL expands to lookup keys for the rules that could match it: a host suffix followed by a path
prefix. One cascade, built over all keys in the corpus, tests exactly whether a key has a rule. A
second, built over the rule keys, tests whether that rule blocks. Pages are classified map-side,
without a join.
"""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.functions.sql_text import literal_expr
from foldcast.llm.bloom_cascade import MAX_CASCADE_BYTES, BloomCascade
from foldcast.operators.bounded import collect_bounded
from foldcast.operators.joins import join_skewed
from foldcast.sources.scratch import checkpoint_df

ALLOW, BLOCK = "allow", "block"

_MAX_SHAPES = 100_000


def classify_urls(
    pages_df: DataFrame,
    rules: DataFrame,
    *,
    default: str = ALLOW,
    max_cascade_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Add the `host` and `path` of each `url`, the matching `rule` and the `verdict`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased. The path
    runs from there to `?` or `#`. Both are empty if the URL is null or has no `://`. All rows are
    preserved, including duplicates. Existing columns with an output column's name are replaced.

    Args:
        pages_df: Rows with a `url` column. Read twice, so it must not change between reads.
        rules: Rows with `host`, `path` and `verdict`. A rule matches its host and all subdomains
            when its path is a prefix of the URL's path. Rule paths must start with `/` or be empty
            or null. The longest rule wins; ties go to the longer host, then to block over allow.
            Rules without a host or a verdict are ignored.
        default: The verdict when no rule matches, in which case `rule` is null.
        max_cascade_bytes: Cascade size limit. Larger lists fall back to an equivalent join.
    """
    rules_df = _normalize_rules(rules)
    shapes = rules_df.select("labels", "chars").distinct()
    shapes = [
        row.asDict() for row in collect_bounded(shapes, _MAX_SHAPES, "lengths of rules")
    ]
    keys_expr = _lookup_keys_expr(
        sorted(shapes, key=lambda shape: (shape["labels"], shape["chars"]))
    )
    parsed_df = pages_df.drop("rule", "verdict").withColumns(
        {
            "host": F.expr(
                _lowercase_host("regexp_extract(coalesce(url, ''), '://([^/?#]*)')")
            ),
            "path": F.expr("regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)')"),
        }
    )

    # At this rate, the first level yields about as many false positives as it has members.
    error_rate = min(0.5, (rules_df.count() + 1) / (pages_df.count() * len(shapes) + 1))
    universe_df = parsed_df.selectExpr(f"inline({keys_expr})").select("key")
    rule_keys_df = rules_df.select("key")
    block_keys_df = rules_df.where(F.col("verdict") == BLOCK).select("key")
    rule_cascade = BloomCascade.build(
        rule_keys_df, universe_df, error_rate, max_cascade_bytes
    )
    block_cascade = BloomCascade.build(
        block_keys_df, rule_keys_df, max_bytes=max_cascade_bytes
    )
    if rule_cascade is None or block_cascade is None:
        return _join_verdicts(parsed_df, keys_expr, rules_df).fillna(
            {"verdict": default}
        )

    longest_match = f"array_max(filter({keys_expr}, _key -> {rule_cascade.contains('_key.key')})).key"
    rule_verdict = F.when(F.expr(block_cascade.contains("rule")), BLOCK).otherwise(
        ALLOW
    )
    verdict = F.when(F.col("rule").isNull(), default).otherwise(rule_verdict)
    return parsed_df.withColumn("rule", F.expr(longest_match)).withColumn(
        "verdict", verdict
    )


def _lowercase_host(host_expr: str) -> str:
    return f"translate({host_expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Validate and deduplicate rules into `key`, `verdict`, host `labels` and path `chars`."""
    error_expr = "raise_error('not a rule: ' || verdict || ' ' || host || ' ' || path)"
    is_valid = f"verdict IN ('{ALLOW}', '{BLOCK}') AND left(path, 1) IN ('', '/')"
    complete_df = rules.select("host", "path", "verdict").where(
        "host != '' AND verdict IS NOT NULL"
    )
    keyed_df = complete_df.fillna({"path": ""}).selectExpr(
        f"{_lowercase_host('host')} || path AS key",
        "size(split(host, '[.]')) AS labels",
        "length(path) AS chars",
        f"IF({is_valid} AND NOT contains(host, '/'), verdict, {error_expr}) AS verdict",
    )
    strictest_verdict = F.max("verdict").alias("verdict")
    return checkpoint_df(
        keyed_df.groupBy("key", "labels", "chars").agg(strictest_verdict)
    )


def _lookup_keys_expr(shapes: list[dict]) -> str:
    """Build SQL for a URL's lookup keys, one per rule shape, as structs that sort by precedence."""
    key_expr = "substring_index(host, '.', -_shape.labels) || left(path, _shape.chars)"
    prefix_length = "least(length(path), _shape.chars)"
    ranked_key = f"struct(length({key_expr}) AS length, -{prefix_length} AS path_order, {key_expr} AS key)"
    shapes_expr = literal_expr(shapes, "array<struct<labels: int, chars: int>>")
    return f"transform({shapes_expr}, _shape -> {ranked_key})"


def _join_verdicts(
    parsed_df: DataFrame, keys_expr: str, rules_df: DataFrame
) -> DataFrame:
    url_keys_df = (
        parsed_df.select("host", "path")
        .distinct()
        .selectExpr("*", f"inline({keys_expr})")
    )
    best_match = F.max(
        F.struct("length", "path_order", F.col("key").alias("rule"), "verdict")
    )
    matched_df = (
        join_skewed(url_keys_df, rules_df, ["key"])
        .groupBy("host", "path")
        .agg(best_match.alias("best"))
    )
    verdicts_df = matched_df.select("host", "path", "best.rule", "best.verdict")
    pages_df = parsed_df.select(F.struct("*").alias("page"), "host", "path")
    return join_skewed(pages_df, verdicts_df, ["host", "path"], "left").select(
        "page.*", "rule", "verdict"
    )
