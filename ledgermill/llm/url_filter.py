"""URL filtering against allowlists and blocklists of any size.

There are two kinds of entry. A *rule* has a host, a path and a verdict, and matches URLs on that host
or its subdomains by path prefix. A *blocked URL* matches every URL with the same canonical form.
Each page's URL is expanded into a few candidate lookup keys, and a blocked Bloom filter built from
all entries discards nearly all non-matching keys. Pages with no remaining keys skip the join.
The remaining keys are hash-joined to the entries, which removes the false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_join,
    array_sort,
    bool_or,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    isnotnull,
    isnull,
    left,
    lit,
    monotonically_increasing_id,
    nullif,
    nvl,
    octet_length,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    translate,
)

from ledgermill.llm.support.bloom import MAX_FILTER_BYTES, BlockedBloomFilter
from ledgermill.sources.scratch import materialize, materialize_and_measure

ALLOW, BLOCK = "allow", "block"
MAX_BROADCAST_BYTES = 32 << 20
# Query parameters used only for visitor tracking.
TRACKING_PARAMETER = r"(?i)^(utm_[a-z_]*|fbclid|gclid|msclkid|ref)(=|$)"
_URL_PARTS = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_ENTRY_OVERHEAD_BYTES = 64


def url_host(url: Column) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``), ASCII-lowercased. Empty if absent."""
    return translate(_url_part(url, 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``)."""
    return _url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, default port, ``www.``, fragment, tracking parameters, ``.`` segments
    and duplicate or trailing slashes, lowercases the host, and sorts the remaining query parameters.
    """
    host = regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = regexp_replace(url_path(url), r"/\.?(?=/|\z)", "")
    parameters = F.filter(
        split(_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER),
    )
    query = nullif(array_join(array_sort(parameters), "&"), lit(""))
    return concat(nullif(host, lit("")), concat_ws("?", path, query))


class UrlFilter:
    """Evaluates URLs against ``rules`` (``host``, ``path``, ``verdict``) and ``blocked_urls`` (``url``).

    The longest matching rule applies, and block rules win ties. If no rule matches, a page is blocked
    when its canonical URL is on the blocklist and allowed otherwise. Rules without a host or a known
    verdict are ignored, a null path is treated as empty, and entries are deduplicated.

    Entries are broadcast for the join if their estimated size is at most ``max_broadcast_bytes``.
    Otherwise a shuffle hash join is used, and adaptive query execution splits partitions skewed by hot keys.
    """

    def __init__(
        self,
        rules: DataFrame,
        blocked_urls: DataFrame | None = None,
        max_filter_bytes: int = MAX_FILTER_BYTES,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        entries = _rule_entries(rules)
        if blocked_urls is not None:
            blocklist = blocked_urls.select(
                canonical_url(col("url")).alias("key"), lit(BLOCK).alias("verdict")
            )
            entries = entries.unionByName(blocklist.dropna(), allowMissingColumns=True)
        deduplicated = entries.groupBy("key", "rule", "n_labels", "path_length").agg(
            F.max("verdict").alias("verdict")
        )
        n_bytes = F.sum(2 * octet_length("key") + _ENTRY_OVERHEAD_BYTES)
        stats = struct(
            count("key"), n_bytes, collect_set("n_labels"), collect_set("path_length")
        )
        materialized, (n_entries, n_bytes, label_counts, path_lengths) = (
            materialize_and_measure(deduplicated, "url-list", stats)
        )

        self._label_counts = sorted(label_counts)
        self._path_lengths = sorted(path_lengths)
        self._bloom = BlockedBloomFilter(
            materialized.select("key"), n_entries, max_filter_bytes
        )
        join_hint = (
            "broadcast" if (n_bytes or 0) <= max_broadcast_bytes else "shuffle_hash"
        )
        self._entries = materialized.select("key", "rule", "verdict").hint(join_hint)

    def judge(self, pages: DataFrame) -> DataFrame:
        """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``listed`` (on the blocklist) per row.

        A null URL, or one without ``://``, gets an empty host and path and is allowed. Duplicate rows
        and null ids are preserved. Only ``page_id`` and ``url`` are read.
        """
        url = col("url")
        page_cols = ["page_id", "host", "path"]
        parsed = pages.select(
            "page_id", url, url_host(url).alias("host"), url_path(url).alias("path")
        )
        keys = array_compact(
            array_append(self._rule_keys(col("host"), col("path")), canonical_url(url))
        )
        keyed = parsed.select(
            *page_cols,
            keys.alias("keys"),
            monotonically_increasing_id().alias("row_no"),
        )
        probed = materialize(
            keyed.withColumn("keys", self._bloom.possible_keys(col("keys"))),
            "url-probes",
        )

        joined = probed.withColumn("key", explode("keys")).join(
            self._entries, "key", "left"
        )
        priority = struct(
            nvl(F.length("rule"), lit(0)).alias("length"), "verdict", "rule"
        )
        is_listed = isnull("rule") & isnotnull("verdict")
        best_matches = joined.groupBy("row_no", *page_cols).agg(
            F.max(priority).alias("best"), bool_or(is_listed).alias("listed")
        )
        bloom_hits = best_matches.select(
            *page_cols, "best.rule", "best.verdict", "listed"
        )
        bloom_misses = probed.where(size("keys") == 0).select(*page_cols)
        return bloom_hits.unionByName(bloom_misses, allowMissingColumns=True).fillna(
            {"verdict": ALLOW, "listed": False}
        )

    def _rule_keys(self, host: Column, path: Column) -> Column:
        """Build the candidate rule keys, using only the domain depths and path lengths that occur in the rules."""
        labels = split(host, r"\.")
        depths = F.filter(
            lit(self._label_counts).cast("array<int>"),
            lambda depth: depth <= size(labels),
        )
        lengths = F.filter(
            lit(self._path_lengths).cast("array<int>"),
            lambda length: length <= F.length(path),
        )
        domains = transform(
            depths, lambda depth: array_join(F.slice(labels, -depth, depth), ".")
        )

        def build_domain_keys(domain: Column) -> Column:
            return transform(
                lengths, lambda length: _rule_key(domain, left(path, length))
            )

        return flatten(transform(domains, build_domain_keys))


def _rule_entries(rules: DataFrame) -> DataFrame:
    host = translate("host", _UPPER, _LOWER)
    path = nvl("path", lit(""))
    return rules.where((host != "") & col("verdict").isin(ALLOW, BLOCK)).select(
        _rule_key(host, path).alias("key"),
        concat(host, path).alias("rule"),
        "verdict",
        size(split(host, r"\.")).alias("n_labels"),
        F.length(path).alias("path_length"),
    )


def _rule_key(host: Column, path: Column) -> Column:
    """Build a rule's join key. Keys cannot collide because no host, path or canonical URL contains ``#``."""
    return concat(host, lit("#"), path)


def _url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(nvl(url, lit("")), _URL_PARTS, group_index)
