"""URL filtering with allow and block rules on host and path, without joining pages to rules.

A rule's key is its host followed by its path, such as ``example.com/en/``. A URL can only match keys made of a suffix
of its host and a prefix of its path. These candidate keys, across all pages, form the universe of a Bloom filter
cascade, which provides an exact membership test for rule keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    transform,
    when,
)

from flatlens.llm.bloom_cascade import MAX_BYTES, BloomCascade, build_cascade
from flatlens.llm.columns import ascii_lower, let
from flatlens.llm.rows import with_struct_fields
from flatlens.session import checkpoint_to_shared_dir

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def split_url(url: Column) -> Column:
    """Parse a URL into ``host`` (ASCII-lowercased) and ``path``. Both are empty if it is null or has no ``://``."""
    host, path = (
        coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    return struct(let(host, ascii_lower).alias("host"), path.alias("path"))


def _candidate_rule_keys(parsed_url: Column, shapes: list[list[int]]) -> Column:
    """Return the keys a parsed URL could match, one per rule shape (host label count, path length)."""

    def build_key(shape: Column) -> Column:
        host_suffix = call_function(
            "substring_index", parsed_url["host"], lit("."), -shape[0]
        )
        return concat(host_suffix, left(parsed_url["path"], shape[1]))

    return transform(lit(shapes).cast("array<array<int>>"), build_key)


@dataclass(frozen=True)
class UrlFilter:
    """URL rules compiled for one corpus. Results are exact for that corpus or any subset, but not for other URLs."""

    shapes: list[list[int]]
    rules: BloomCascade
    blocking: BloomCascade

    def judge(self, pages: DataFrame, default: str = ALLOW) -> DataFrame:
        """Add ``host``, ``path``, the longest matching ``rule`` and its ``verdict``.

        Unmatched rows get a null rule and the ``default`` verdict. Ties in length go to the rule with more host
        labels. Each row is classified independently by its ``url``.
        """

        def keep_longest_match(best: Column, key: Column) -> Column:
            is_better = (
                best.isNull() | (length(key) >= length(best))
            ) & self.rules.contains(key)
            return when(is_better, key).otherwise(best)

        def classify_url(parsed_url: Column) -> Column:
            def with_verdict(rule: Column) -> Column:
                verdict = (
                    when(rule.isNull(), default)
                    .when(self.blocking.contains(rule), BLOCK)
                    .otherwise(ALLOW)
                )
                return parsed_url.withField("rule", rule).withField("verdict", verdict)

            candidate_keys = _candidate_rule_keys(parsed_url, self.shapes)
            return aggregate(
                candidate_keys,
                lit(None).cast("string"),
                keep_longest_match,
                with_verdict,
            )

        return with_struct_fields(pages, let(split_url(col("url")), classify_url))


def compile_rules(
    rules: DataFrame, pages: DataFrame, max_bytes: int = MAX_BYTES
) -> UrlFilter:
    """Compile ``rules`` (``host``, ``path``, ``verdict``) for the ``url`` values of ``pages``.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. A null path matches every
    path, and a missing leading slash is added. Rules with no host or an unknown verdict are skipped. If two rules
    differ only in their verdict, ``block`` takes precedence.
    """
    path = regexp_replace(coalesce("path", lit("")), "^(?=[^/])", "/")
    valid_rules = checkpoint_to_shared_dir(
        rules.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK)).select(
            concat(ascii_lower(col("host")), path).alias("key"),
            array(array_size(split("host", r"\.")), length(path)).alias("shape"),
            "verdict",
        )
    )
    shapes = sorted(
        row.shape for row in valid_rules.select("shape").distinct().collect()
    )
    candidate_keys = let(
        split_url(col("url")),
        lambda parsed_url: _candidate_rule_keys(parsed_url, shapes),
    )
    return UrlFilter(
        shapes,
        rules=build_cascade(
            valid_rules, pages.select(explode(candidate_keys).alias("key")), max_bytes
        ),
        blocking=build_cascade(
            valid_rules.filter(col("verdict") == BLOCK), valid_rules, max_bytes
        ),
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Compile ``rules`` for ``pages`` and apply :meth:`UrlFilter.judge`. With no rules, every page gets ``default``."""
    return compile_rules(rules, pages).judge(pages, default)
