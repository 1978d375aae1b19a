"""Classify URLs with rules and a tree of path templates, using only built-in Spark functions.

Each host's paths form a tree with one level per segment. At each level, variable segments become
wildcards and branches with similar label distributions are merged. A few labelled URLs then
determine the verdict for every URL that matches their template.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    translate,
    try_divide,
    when,
)

from fleetlens.functions import ColumnOrName
from fleetlens.llm.frames import unique_column_name
from fleetlens.operators.joins import prepare_for_skew_join
from fleetlens.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Match hashes and UUIDs first, then plain numbers.
_IDENTIFIER_PATTERN = r"[0-9A-Fa-f][0-9A-Fa-f-]{15,}|[0-9]+"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, matching the path prefix `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building the template tree and scoring its templates.

    A segment shared by fewer than `min_support` distinct paths becomes a wildcard. Siblings with
    at least `min_labels` labels are merged if their bad URL rate is within `max_z` standard errors
    of the other siblings' rate. At level `max_depth`, the rest of the path is a single segment. A
    template's purity is its bad URL rate, smoothed towards `prior` with a pseudo-count of
    `prior_weight`. Templates with a purity of at least `min_purity` are blocked.
    """

    min_support: int = 3
    min_labels: int = 5
    max_z: float = 1.96
    max_depth: int = 6
    prior: float = 0.2
    prior_weight: float = 2.0
    min_purity: float = 0.7


def with_rules(pages: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """Add `host`, `path`, the longest matching `rule` and its `rule_verdict` (null if no match).

    The host follows the first `://`, with ASCII letters lowercased. The path runs from the host to
    `?` or `#`. Both are empty if the URL is null or has no `://`. Ties between rules of equal
    length go to the one listed first.
    """
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            lit([rule.name, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    return pages.withColumns(_parts(url)).withColumns(
        {"rule": best_match[0], "rule_verdict": best_match[1]}
    )


def filter_urls(
    pages: DataFrame,
    labelled_urls: DataFrame,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
    url: str = "url",
) -> DataFrame:
    """Add an allow or block `verdict` from each page's rule, falling back to its template.

    `labelled_urls` must have `url` and a boolean `bad` column. Also adds the `with_rules` columns,
    `template`, `purity` and `template_verdict`. Existing columns with these names are replaced;
    all others are preserved.

    No rows are dropped. Duplicate URLs count once in the tree, and conflicting labels for a path
    are averaged. Null labels and labels on URLs without a host are ignored. An unlabelled template
    uses the prior as its purity, so null and empty URLs are allowed by default.
    """
    unlabelled_urls = pages.select(
        col(url).alias("url"), lit(None).cast("boolean").alias("bad")
    )
    templates_df = learn_path_templates(
        unlabelled_urls.unionByName(labelled_urls.select("url", "bad")), settings
    )
    leaf = col(leaf_column := unique_column_name(pages, "_leaf"))
    join_condition = [
        col("host") == leaf["host"],
        _mask_identifiers("path") == leaf["shape"],
    ]
    template_verdict = when(leaf["purity"] >= settings.min_purity, BLOCK).otherwise(
        ALLOW
    )
    output_columns = {
        "template": leaf["template"],
        "purity": leaf["purity"],
        "template_verdict": template_verdict,
        "verdict": coalesce("rule_verdict", template_verdict),
    }
    # Adaptive query execution (AQE) handles the join skew from very common path shapes.
    leaves_df = templates_df.select(struct("*").alias(leaf_column))
    joined_df = with_rules(pages, rules, url).join(leaves_df, join_condition, "left")
    return joined_df.withColumns(output_columns).drop(leaf_column)


def learn_path_templates(
    urls: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Learn a `template` and its `purity` for each `host` and path `shape` from (url, bad) rows.

    A shape is a path with each number or hash replaced by `#`. A template additionally uses `*`
    for segments that were generalised or merged.
    """
    label = when(col("host") != "", col("bad").cast("int"))
    shapes_df = materialize(
        urls.withColumns(_parts("url"))
        .groupBy("host", "path")
        .agg(avg(label).alias("bad"))
        .groupBy("host", _mask_identifiers("path").alias("shape"))
        .agg(
            count("*").alias("paths"),
            count("bad").alias("labels"),
            coalesce(F.sum("bad"), lit(0.0)).alias("bad"),
        )
        .withColumn("segments", split("shape", "/", settings.max_depth + 1))
        .withColumn("template", lit(""))
    )
    for level in range(1, shapes_df.agg(F.max(size("segments"))).first()[0] or 0):
        shapes_df = materialize(_extend_templates(shapes_df, level, settings))
    pseudo_count = settings.prior_weight
    purity = (F.sum("bad") + settings.prior * pseudo_count) / (
        F.sum("labels") + pseudo_count
    )
    purity_df = prepare_for_skew_join(
        shapes_df.groupBy("host", "template").agg(purity.alias("purity"))
    )
    return shapes_df.select("host", "shape", "template").join(
        purity_df, ["host", "template"]
    )


def _extend_templates(
    shapes_df: DataFrame, level: int, settings: TreeSettings
) -> DataFrame:
    """Append the path segment at `level`, or a wildcard, to each template."""
    node_keys = ["host", "template"]
    count_columns = ["paths", "labels", "bad"]
    shapes_df = shapes_df.withColumn("segment", get("segments", level))
    branches_df = (
        shapes_df.filter(col("segment").isNotNull())
        .groupBy(*node_keys, "segment")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )
    nodes_df = branches_df.groupBy(*node_keys).agg(
        *(F.sum(name).alias(f"node_{name}") for name in count_columns)
    )
    is_wildcard = (col("paths") < settings.min_support) | _is_similar_to_siblings(
        settings
    )
    segment_mapping_df = branches_df.join(
        prepare_for_skew_join(nodes_df), node_keys
    ).select(
        *node_keys,
        "segment",
        when(is_wildcard, "*").otherwise(col("segment")).alias("step"),
    )
    return (
        shapes_df.join(segment_mapping_df, [*node_keys, "segment"], "left")
        .withColumn("template", concat_ws("/", "template", "step"))
        .drop("segment", "step")
    )


def _is_similar_to_siblings(settings: TreeSettings) -> Column:
    """Compare a branch to its siblings with a two-proportion z-test, if both have enough labels."""
    branch_labels = col("labels")
    sibling_labels = col("node_labels") - col("labels")
    pooled_rate = try_divide("node_bad", "node_labels")
    rate_diff = try_divide("bad", branch_labels) - try_divide(
        col("node_bad") - col("bad"), sibling_labels
    )
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * try_divide(try_divide("node_labels", branch_labels), sibling_labels)
    )
    has_enough_labels = least(branch_labels, sibling_labels) >= settings.min_labels
    return has_enough_labels & (rate_diff * rate_diff <= settings.max_z**2 * variance)


def _parts(url: ColumnOrName) -> dict[str, Column]:
    host, path = (
        coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    return {
        "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }


def _mask_identifiers(path: ColumnOrName) -> Column:
    return regexp_replace(path, _IDENTIFIER_PATTERN, "#")
