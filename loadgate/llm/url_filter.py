"""URL allowlist and blocklist filtering using a broadcast trie.

A rule is a host with an optional path, such as ``example.net/en/``. It matches that host and all its
subdomains when the rule's path is a prefix of the URL's path. The trie is keyed on reversed host labels
and then on path segments, so lookup cost is independent of the number of rules.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadgate.frames import quoted
from loadgate.llm.runtime import (
    materialize,
    broadcast_with_worker_cache,
    make_text_udf,
    sanitize_text_column,
)

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_USER_PORT_OR_FINAL_DOT = r"^.*@|\.?(:[0-9]*)?\z"
# The fields are in order of precedence, and "block" sorts after "allow".
_MATCH_SCHEMA = "struct<labels: int, path_length: int, verdict: string, rule: string>"
Match = tuple[int, int, str, str]


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    default: str = ALLOW,
    bare_hosts: bool = True,
    rules_per_trie: int = 200_000,
) -> DataFrame:
    """Match pages against ``(rule, verdict)`` rules and return ``(id, host, path, rule, verdict)``.

    The longest match wins: most host labels, then longest path, then block over allow. If no rule
    matches, ``rule`` is null and the verdict is ``default``. A URL that is null or has no ``://`` gets an
    empty host and path. ``bare_hosts`` strips user info, port and trailing dot from the host so they cannot
    bypass a rule. Duplicate pages are each classified; other columns and null rules are ignored.

    Each trie holds up to roughly ``rules_per_trie`` rules. Larger lists are sharded and applied sequentially.
    """
    url = sanitize_text_column(url_column)
    host = _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1))
    classified = pages.select(
        F.col(quoted(id_column)).alias("id"),
        (
            F.regexp_replace(host, _USER_PORT_OR_FINAL_DOT, "") if bare_hosts else host
        ).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        F.lit(None).cast(_MATCH_SCHEMA).alias("best"),
    )
    parsed_rules = _parse_rules(rules)
    num_shards = math.ceil(parsed_rules.count() / rules_per_trie)
    for shard_id in range(num_shards):
        if shard_id:
            classified = materialize(classified).rows
        shard = parsed_rules.where(
            F.pmod(F.xxhash64("rule"), F.lit(num_shards)) == shard_id
        ).distinct()
        classified = classified.withColumn(
            "best",
            F.greatest("best", _find_longest_match(shard, F.concat("host", "path"))),
        )
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    return classified.select(
        F.col("id").alias(id_column), "host", "path", "best.rule", verdict
    )


class _Trie:
    """Trie of nested dicts. ``/`` and ``?`` never occur in a label or segment, so they are sentinel keys."""

    PATHS, ENDINGS = "/", "?"

    def __init__(self, rules: pa.Table):
        self.root: dict = {}
        for host, path, verdict, rule in zip(*rules.to_pydict().values()):
            labels = host.split(".")[::-1] if host else []
            *segments, last_segment = path.split("/")
            node = self.root
            for key in (
                *labels,
                self.PATHS,
                *segments,
                self.ENDINGS,
                len(last_segment),
            ):
                node = node.setdefault(key, {})
            node[last_segment] = max(
                node.get(last_segment, ()), (len(labels), len(path), verdict, rule)
            )

    def matches(self, host_and_path: str) -> Iterator[Match]:
        host, *segments = host_and_path.split("/")
        segments = ["", *segments]
        for host_node in self._descend(self.root, host.split(".")[::-1]):
            for path_node, segment in zip(
                self._descend(host_node.get(self.PATHS, {}), segments), segments
            ):
                # A rule's path may end in the middle of a segment.
                for length, prefixes in path_node.get(self.ENDINGS, {}).items():
                    if match := prefixes.get(segment[:length]):
                        yield match

    @staticmethod
    def _descend(node: dict, keys: list[str]) -> Iterator[dict]:
        yield node
        for key in keys:
            if (node := node.get(key)) is None:
                return
            yield node


def _parse_rules(rules: DataFrame) -> DataFrame:
    verdict_error = F.raise_error(
        F.concat(F.lit("The verdict is neither allow nor block: "), "rule")
    )
    return rules.where("rule IS NOT NULL").select(
        _ascii_lower(F.substring_index("rule", "/", 1)).alias("host"),
        F.regexp_extract("rule", "/[^?#]*", 0).alias("path"),
        F.when(F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict"))
        .otherwise(verdict_error)
        .alias("verdict"),
        "rule",
    )


def _find_longest_match(rules: DataFrame, host_and_path: Column) -> Column:
    get_trie = broadcast_with_worker_cache(rules.sparkSession, _Trie, rules.toArrow())

    def match_batch(urls: pa.Array) -> list[Match | None]:
        find_matches = get_trie().matches
        return [max(find_matches(url), default=None) for url in urls.to_pylist()]

    return make_text_udf(match_batch, _MATCH_SCHEMA)(host_and_path)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
