"""Allow or block URLs using explicit rules, falling back to a tree of path templates when no rule matches.

One tree is built per host, one path segment at a time. Numbers and hexadecimal IDs are replaced with placeholders.
At each node, branches with few URLs are treated as variable and collapsed into the wildcard ``*``. Branches whose
bad-label rate does not differ significantly from the median are merged into it too, along with their subtrees. A
template's *purity* is its bad-label rate smoothed towards its parent's, so sparsely labelled templates rely mostly
on their ancestors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskcube.llm.frames import (
    pack_passthrough,
    column,
    materialize,
    materialize_and_cleanup,
    text_or_empty,
    unpack_passthrough,
)
from riskcube.operators.lookup import lookup_join

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
HEX_ID_PATTERN = r"(?i)(?<![0-9a-z])(?=[a-f]*[0-9])(?=[0-9]*[a-f])[0-9a-f]{8,}(?:-[0-9a-f]{4,}){0,4}(?![0-9a-z])"
NODE_KEY_COLUMNS = ["host", "template"]


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Parameters for building the template trees and classifying their templates.

    A segment with fewer than ``min_urls`` URLs is treated as variable. A branch is merged if its bad-label rate is
    within ``merge_z`` standard errors of the median rate. ``smoothing`` is the pseudo-count given to the parent's
    purity. A template is rejected if its purity is at least ``reject_purity`` and it has at least ``min_labels``
    labels; an unlabelled template uses the label count of its nearest labelled ancestor. Paths are split into at
    most ``max_depth`` segments, with the last one holding the remainder.
    """

    min_urls: int = 5
    merge_z: float = 2.0
    smoothing: float = 4.0
    reject_purity: float = 0.75
    min_labels: int = 5
    max_depth: int = 6

    def shape(self, path: Column) -> Column:
        """Split a path into segments, replacing IDs and numbers with placeholders."""
        normalized_path = F.regexp_replace(
            F.regexp_replace(path, HEX_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
        )
        return F.array_remove(
            F.split(F.btrim(normalized_path, F.lit("/")), "/+", self.max_depth), ""
        )

    def grow(self, urls_df: DataFrame) -> DataFrame:
        """Build the template trees from ``(host, shape, bad)`` rows.

        Returns ``(host, shape, template, purity, rejected)`` for each distinct host and shape.
        """
        count_aggs = (
            F.count("*").alias("urls"),
            F.count("bad").alias("labels"),
            F.count_if("bad").alias("bad"),
        )
        leaves_df = materialize(urls_df.groupBy("host", "shape").agg(*count_aggs))
        roots_df = (
            leaves_df.groupBy("host")
            .agg(*_sum_count_columns())
            .select(
                "host",
                F.lit("").alias("template"),
                self._purity(F.lit(0.5)),
                F.col("labels").alias("evidence"),
            )
        )
        current_df = lookup_join(leaves_df, materialize(roots_df), ["host"])
        completed_dfs = []
        for depth in range(leaves_df.agg(F.max(F.size("shape"))).first()[0] or 0):
            completed_dfs.append(current_df.filter(F.size("shape") == depth))
            pending_df = current_df.filter(F.size("shape") > depth).withColumn(
                "segment", F.col("shape")[depth]
            )
            joined_df = lookup_join(
                pending_df.drop("purity", "evidence"),
                self._children(pending_df),
                [*NODE_KEY_COLUMNS, "segment"],
            )
            current_df = materialize(
                joined_df.withColumn("template", F.col("child")).drop(
                    "child", "segment"
                )
            )
        for completed_df in completed_dfs:
            current_df = current_df.unionByName(completed_df)
        is_rejected = (F.col("purity") >= self.reject_purity) & (
            F.col("evidence") >= self.min_labels
        )
        template = F.expr("if(template = '', '/', template) AS template")
        return current_df.select(
            "host", "shape", template, "purity", is_rejected.alias("rejected")
        )

    def _purity(self, prior: Column) -> Column:
        return (
            (F.col("bad") + self.smoothing * prior) / (F.col("labels") + self.smoothing)
        ).alias("purity")

    def _children(self, leaves_df: DataFrame) -> DataFrame:
        """Map each node and next segment to its ``child`` template, with the child's purity and evidence."""
        branches_df = materialize(
            leaves_df.groupBy(*NODE_KEY_COLUMNS, "purity", "evidence", "segment").agg(
                *_sum_count_columns()
            )
        )
        has_min_urls = F.col("urls") >= self.min_urls
        label_count = F.col("labels")

        # Round rates to two decimals to bound the median's aggregation state.
        median = F.expr(
            "percentile_disc(0.5) WITHIN GROUP (ORDER BY round((bad + 1) / (labels + 2), 2))"
        )
        medians_df = (
            branches_df.filter(has_min_urls & (label_count > 0))
            .groupBy(*NODE_KEY_COLUMNS)
            .agg(median.alias("typical"))
        )
        variance = F.greatest(F.expr("typical * (1 - typical)"), F.lit(0.01))
        is_similar = (label_count > 0) & (
            F.expr("abs(bad - labels * typical)")
            <= self.merge_z * F.sqrt(label_count * variance)
        )
        # Segments are never empty, so the empty string is a safe sentinel for the wildcard.
        group_key = F.when(~has_min_urls | is_similar, "").otherwise(F.col("segment"))
        grouped_df = materialize(
            lookup_join(
                branches_df, materialize(medians_df), NODE_KEY_COLUMNS
            ).withColumn("group", group_key)
        )

        child_name = F.when(
            (F.count("*") == 1) & F.every(has_min_urls), F.min("segment")
        ).otherwise("*")
        children_df = grouped_df.groupBy(
            *NODE_KEY_COLUMNS, "group", "purity", "evidence"
        ).agg(child_name.alias("name"), *_sum_count_columns())
        scored_df = children_df.select(
            *NODE_KEY_COLUMNS,
            "group",
            F.concat_ws("/", "template", "name").alias("child"),
            self._purity(F.col("purity")),
            F.expr("if(labels > 0, labels, evidence) AS evidence"),
        )
        return materialize(
            lookup_join(
                grouped_df.select(*NODE_KEY_COLUMNS, "segment", "group"),
                materialize(scored_df),
                [*NODE_KEY_COLUMNS, "group"],
            ).drop("group")
        )


def _sum_count_columns() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("urls", "labels", "bad")]


def extract_host(url: Column) -> Column:
    """Extract the text from the first ``://`` to ``/``, ``?`` or ``#``, lowercasing A-Z; empty without ``://``."""
    return F.translate(
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def extract_path(url: Column) -> Column:
    """Extract the text after the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2)


def match_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return ``(name, verdict)`` of the longest matching rule, or null if none matches. Block rules win ties."""
    cases = []
    for rule in sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule.verdict), reverse=True
    ):
        if rule.verdict not in ("allow", "block"):
            raise ValueError(f"A rule must allow or block: {rule}")
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        cases.append(
            F.when(
                is_match, F.struct(F.lit(rule.host + rule.path), F.lit(rule.verdict))
            )
        )
    return F.coalesce(*cases, F.lit(None)).cast("struct<name: string, verdict: string>")


def classify_urls(
    df: DataFrame,
    rules: Sequence[Rule] = (),
    tree_config: TemplateTreeConfig = TemplateTreeConfig(),
    url_col: str = "url",
    bad_col: str | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` (allow or block), ``template`` and ``purity``.

    The trees are built from all rows. Each row is labelled by the boolean ``bad_col``, falling back to the matching
    rule's verdict when that is null; rows with neither are unlabelled. A null URL, or one without ``://``, has an
    empty host and path. URLs are never truncated, duplicate rows are all counted, and empty input gives empty output.
    """
    url = text_or_empty(url_col)
    label = column(bad_col) if bad_col else F.lit(None).cast("boolean")
    parsed_df = df.select(
        pack_passthrough(df, keep), extract_host(url), extract_path(url), label
    ).toDF("carried", "host", "path", "bad")
    with_rule_df = parsed_df.withColumn(
        "fitting", match_rule(F.col("host"), F.col("path"), rules)
    )
    is_bad = F.expr("coalesce(bad, fitting.verdict = 'block')")
    urls_df = materialize(
        with_rule_df.withColumns(
            {"bad": is_bad, "shape": tree_config.shape(F.col("path"))}
        )
    )

    templates_df = materialize_and_cleanup(
        df.sparkSession, lambda: tree_config.grow(urls_df)
    )
    verdict = F.expr("coalesce(fitting.verdict, if(rejected, 'block', 'allow'))")
    classified_df = lookup_join(urls_df, templates_df, ["host", "shape"]).withColumns(
        {"rule": F.col("fitting.name"), "verdict": verdict}
    )
    return unpack_passthrough(
        classified_df, "host", "path", "rule", "verdict", "template", "purity"
    )
