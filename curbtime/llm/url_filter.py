"""Allow or block URLs using explicit rules, falling back to learned path templates.

Each host's paths form a tree that is processed top-down. Variable segments become a wildcard, and
branches whose labels do not differ significantly from their siblings' are merged into it along
with their subtrees. The result is a small set of templates such as `/shop/*/reviews`, each with
enough labelled pages to classify the unlabelled ones.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbtime.llm.joins import skew_join_totals
from curbtime.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"
WILDCARD = "*"

_COUNT_COLUMNS = ("pages", "labelled", "bad")


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a path prefix on a lowercase host and its subdomains."""

    verdict: str
    host: str
    path: str

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TreeConfig:
    """Parameters for building and scoring path templates.

    A segment stays literal if it has at least `min_pages` pages and either has no siblings or its
    bad-label rate differs from theirs by more than `min_z` standard errors. A template's purity is
    its bad-label rate after adding `smoothing` pseudo-counts at its parent's purity; hosts use the
    global rate as their prior. Templates above `max_purity` are blocked. Segments deeper than
    `max_depth` are collapsed into a single `**` branch.
    """

    min_pages: int = 5
    min_z: float = 3.0
    smoothing: float = 10.0
    max_purity: float = 0.6
    max_depth: int = 6


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host (after the first `://`, up to `/`, `?` or `#`) and path (up to `?` or `#`).

    Only ASCII letters in the host are lowercased. Both are empty if the URL is null or lacks `://`.
    """
    host, path = (
        F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group), F.lit(""))
        for group in (1, 2)
    )
    lowercase_host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return lowercase_host.alias("host"), path.alias("path")


def _normalized_path_segments(max_depth: int) -> Column:
    """Split `path` into segments, replacing hexadecimal ids and numbers with placeholders."""
    normalized = F.regexp_replace(
        F.regexp_replace("path", "[0-9a-fA-F-]{16,}", "{id}"), "[0-9]+", "{n}"
    )
    segments = F.array_remove(F.split(normalized, "/"), "")
    truncated = F.array_append(F.slice(segments, 1, max_depth), "**")
    return F.when(F.size(segments) > max_depth, truncated).otherwise(segments)


def _sum_counts(prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS]


def _smoothed_purity(prior: Column, config: TreeConfig) -> Column:
    weight = config.smoothing
    purity = F.try_divide(F.sum("bad") + weight * prior, F.sum("labelled") + weight)
    return F.coalesce(purity, prior).alias("purity")


def _differs_from_siblings(config: TreeConfig) -> Column:
    """Compare a branch to its siblings with a two-proportion z-test. `all_*` totals include it."""
    n_branch = F.col("labelled")
    n_siblings = F.col("all_labelled") - F.col("labelled")
    pooled = F.try_divide("all_bad", "all_labelled")
    rate_diff = F.try_divide("bad", n_branch) - F.try_divide(
        F.col("all_bad") - F.col("bad"), n_siblings
    )
    variance = F.try_divide(
        pooled * (1 - pooled) * (n_branch + n_siblings),
        n_branch.cast("double") * n_siblings,
    )
    is_significant = rate_diff * rate_diff > config.min_z**2 * variance
    has_no_siblings = F.col("pages") == F.col("all_pages")
    return (F.col("pages") >= config.min_pages) & (has_no_siblings | is_significant)


def _extend_templates(paths: DataFrame, depth: int, config: TreeConfig) -> DataFrame:
    """Extend the template by one level for each path with more than `depth` segments."""
    parent_keys = ["host", "template"]
    branch_keys = ["host", "template", "segment"]
    paths = paths.withColumn("segment", F.get("segments", depth))
    deeper_paths = paths.filter(F.col("segment").isNotNull())
    branches = deeper_paths.groupBy(*branch_keys).agg(
        *_sum_counts(), F.max("purity").alias("purity")
    )
    child_segment = F.when(_differs_from_siblings(config), F.col("segment")).otherwise(
        WILDCARD
    )
    siblings = skew_join_totals(
        branches, branches.groupBy(*parent_keys).agg(*_sum_counts("all_")), *parent_keys
    )
    with_child = siblings.withColumn(
        "child", F.concat_ws("/", "template", child_segment)
    )
    children = with_child.groupBy("host", "child").agg(
        _smoothed_purity(F.max("purity"), config)
    )
    child_lookup = skew_join_totals(
        with_child.select(*branch_keys, "child"), children, "host", "child"
    )
    extended = (
        deeper_paths.drop("purity")
        .join(child_lookup, branch_keys)
        .withColumn("template", F.col("child"))
    )
    return (
        paths.filter(F.col("segment").isNull())
        .unionByName(extended.drop("child"))
        .drop("segment")
    )


def _build_templates(urls: DataFrame, config: TreeConfig) -> DataFrame:
    """Compute the `template` and `purity` for each distinct (`host`, `segments`) pair.

    Pages are pre-aggregated by path and every step is an aggregation or a join, so no task has to
    hold an entire host.
    """
    path_counts = urls.groupBy("host", "segments").agg(
        F.count("*").alias("pages"),
        F.count("bad").alias("labelled"),
        F.count_if("bad").alias("bad"),
    )
    paths = materialize(path_counts, "url-paths")
    totals = paths.agg(*_sum_counts(), F.max(F.size("segments")).alias("depth")).first()
    prior = F.lit(totals.bad / totals.labelled if totals.labelled else 0.0)
    hosts = paths.groupBy("host").agg(
        F.lit("").alias("template"), _smoothed_purity(prior, config)
    )
    paths = skew_join_totals(paths, hosts, "host")
    for depth in range(totals.depth or 0):
        paths = _extend_templates(materialize(paths, "url-templates"), depth, config)
    return paths.select("host", "segments", "template", "purity")


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the name and verdict of the longest matching rule, preferring block rules on ties."""
    matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda r: (-len(r.name), r.verdict != BLOCK, r.name)
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule] = (), config: TreeConfig = TreeConfig()
) -> DataFrame:
    """Classify each row of `pages`, which has `page_id`, `url` and the nullable label `bad`.

    Returns `page_id`, `host`, `path`, the matching `rule` (or null), the `verdict`, and the path's
    `template` and `purity`. Rules take precedence over templates. Null and malformed URLs are
    grouped under the empty host. If there are no labels, only rules can block. Null ids are passed
    through, and duplicate rows are each counted and returned.
    """
    parsed = pages.select(
        "page_id", *parse_host_and_path(F.col("url")), F.col("bad").cast("boolean")
    )
    urls = materialize(
        parsed.withColumn("segments", _normalized_path_segments(config.max_depth)),
        "urls",
    )
    template_verdict = F.when(F.col("purity") > config.max_purity, BLOCK).otherwise(
        ALLOW
    )
    return (
        urls.join(_build_templates(urls, config), ["host", "segments"])
        .withColumn("fit", _longest_matching_rule(rules))
        .select(
            "page_id",
            "host",
            "path",
            F.col("fit.name").alias("rule"),
            F.coalesce("fit.verdict", template_verdict).alias("verdict"),
            "template",
            "purity",
        )
    )
