"""Filter URLs by explicit rules, falling back to a per-host tree of path templates learned from labelled pages.

The tree is built level by level. Numbers and hexadecimal ids are normalized to ``{n}`` and ``{id}``, and rare
segments to the wildcard ``*``. A frequent segment is merged into the wildcard if a two-proportion z-test finds
no significant difference in their labels. Otherwise it is tested against the sibling that has the most labelled
pages and the same majority label, say ``en``, and merged into ``~en`` if they are similar. All other segments
keep their own branch. A template is rejected when its smoothed share of bad pages is high. All hosts are fitted
in parallel with aggregations and joins, so no task has to hold all of a host's data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    least,
    lit,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_replace,
    repeat,
    size,
    split,
    struct,
    try_divide,
    when,
)

from civicdesk.llm.frames import ascii_lower, text_or_empty
from civicdesk.operators.skew import lookup_join, salted_join
from civicdesk.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Words typical of gambling, pharmacy, adult and loan spam.
SPAM_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "jackpot",
    "lottery",
    "payday",
    "pills",
    "poker",
    "porn",
    "viagra",
)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_HEX_ID = "(?i)(?<![0-9a-z])(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,})(?![0-9a-z])"
_MARKUP = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*>"
_COUNT_COLUMNS = ("n_urls", "n_labelled", "n_bad")


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, applied to paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TemplateTree:
    """A fitted tree of path templates, with the smoothed share of bad pages per template and per host.

    ``levels`` holds one ``host, template, segment, branch`` DataFrame per level. Templates have up to ``depth``
    segments, and all segments beyond the last level are wildcards.
    """

    levels: list[DataFrame]
    depth: int
    templates: DataFrame
    hosts: DataFrame


def url_parts(url_column: str) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path`` that follow the first ``://``.

    Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        regexp_extract(text_or_empty(url_column), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return ascii_lower(host).alias("host"), path.alias("path")


def looks_like_spam(
    html: Column, spam_words: Sequence[str] = SPAM_WORDS, max_symbol_share: float = 0.15
) -> Column:
    """Flag pages whose visible text contains a spam word or too many symbols.

    This is a cheap, noisy heuristic. Returns null for a null page.
    """
    text = regexp_replace(html, _MARKUP, " ")
    n_symbols = regexp_count(text, lit(r"[^\p{L}\p{M}\p{N}\s]"))
    return text.rlike(rf"(?i)\b(?:{'|'.join(spam_words)})\b") | (
        n_symbols > max_symbol_share * F.length(text)
    )


def _normalize_path(path: Column) -> Column:
    """Split a path into non-empty segments, replacing ids and numbers with placeholders and escaping ``*``."""
    for pattern, replacement in ((_HEX_ID, "{id}"), ("[0-9]+", "{n}"), (r"\*", "%2A")):
        path = regexp_replace(path, pattern, replacement)
    return array_remove(split(path, "/"), "").alias("shape")


def _compute_depth_limits(paths: DataFrame, min_support: int) -> tuple[int, int]:
    """Return the maximum path depth and the maximum depth at which a host has a segment meeting ``min_support``."""
    segments = paths.select(
        "host", "n_urls", posexplode("shape").alias("level", "segment")
    )
    counts = segments.groupBy("host", "level", "segment").agg(
        F.sum("n_urls").alias("n")
    )
    depth = col("level") + 1
    path_depth, branch_depth = counts.agg(
        F.max(depth), F.max(when(col("n") >= min_support, depth))
    ).first()
    return path_depth or 1, branch_depth or 0


def _with_level_segment(paths: DataFrame, level: int, depth: int) -> DataFrame:
    """Add the ``segment`` at ``level``, empty if absent. At the tree's maximum depth it holds the rest of the path."""
    length = 1 if level + 1 < depth else size("shape")
    return paths.withColumn(
        "segment", array_join(F.slice("shape", level + 1, length), "/")
    )


def _descend_level(
    paths: DataFrame, branches: DataFrame, level: int
) -> tuple[DataFrame, DataFrame]:
    """Append each segment's branch to ``template``, then return the paths ending at this level and the deeper ones."""
    branch = when(col("segment") != "", coalesce("branch", lit("*")))
    joined = lookup_join(paths, branches, ["host", "template", "segment"])
    extended = materialize(
        joined.withColumn("template", concat_ws("/", "template", branch)).drop(
            "segment", "branch"
        )
    )
    has_more_segments = size("shape") > level + 1
    return extended.filter(~has_more_segments), extended.filter(has_more_segments)


def _finalize_templates(
    completed: list[DataFrame], remaining: DataFrame, depth: int
) -> DataFrame:
    """Union each level's ``completed`` paths with the ``remaining`` ones, adding a wildcard per unprocessed segment."""
    wildcards = repeat(lit("/*"), least(size("shape"), lit(depth)) - len(completed))
    return reduce(
        DataFrame.unionByName,
        completed,
        remaining.withColumn("template", concat("template", wildcards)),
    )


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _has_similar_bad_share(other: str, min_support: int, max_z: float) -> Column:
    """Compare a branch's share of bad pages with that of the struct column ``other`` by a two-proportion z-test.

    True if both have at least ``min_support`` labelled pages and the absolute z-score is at most ``max_z``.
    """
    n, bad, other_n, other_bad = (
        col(prefix + name)
        for prefix in ("", f"{other}.")
        for name in ("n_labelled", "n_bad")
    )
    pooled = try_divide(bad + other_bad, n + other_n)
    variance = (
        pooled * (1 - pooled) * (try_divide(lit(1), n) + try_divide(lit(1), other_n))
    )
    difference = try_divide(bad, n) - try_divide(other_bad, other_n)
    return (
        (n >= min_support)
        & (other_n >= min_support)
        & (difference * difference <= max_z**2 * variance)
    )


def _find_branches(paths: DataFrame, min_support: int, max_z: float) -> DataFrame:
    """Return ``host, template, segment, branch`` for the segments that are not merged into the wildcard."""
    children = (
        paths.filter("segment != ''")
        .groupBy("host", "template", "segment")
        .agg(*_sum_counts())
    )
    is_frequent = col("n_urls") >= min_support
    is_mostly_bad = 2 * col("n_bad") > col("n_labelled")

    def find_merge_target(is_candidate: Column) -> Column:
        target = F.max(when(is_candidate, struct("n_labelled", "segment", "n_bad")))
        return when(
            count_if(is_candidate & (col("n_labelled") >= min_support)) > 1, target
        )

    siblings = children.groupBy("host", "template").agg(
        struct(
            *(
                F.sum(when(~is_frequent, col(name))).alias(name)
                for name in _COUNT_COLUMNS
            )
        ).alias("wildcard"),
        array(
            find_merge_target(is_frequent & ~is_mostly_bad),
            find_merge_target(is_frequent & is_mostly_bad),
        ).alias("trunks"),
    )
    branch = (
        when(_has_similar_bad_share("wildcard", min_support, max_z), "*")
        .when(
            _has_similar_bad_share("trunk", min_support, max_z),
            concat(lit("~"), "trunk.segment"),
        )
        .otherwise(regexp_replace("segment", "^~", "%7E"))
    )
    candidates = salted_join(
        children.filter(is_frequent), siblings, ["host", "template"], ["segment"]
    )
    candidates = candidates.withColumn(
        "trunk", get("trunks", is_mostly_bad.cast("int"))
    )
    return materialize(
        candidates.select("host", "template", "segment", branch.alias("branch")).filter(
            "branch != '*'"
        )
    )


def fit_template_tree(
    pages: DataFrame,
    is_bad: Column,
    url_column: str = "url",
    max_depth: int | None = None,
    min_support: int = 5,
    max_z: float = 2.58,
    prior: float = 0.1,
    prior_weight: float = 2.0,
) -> TemplateTree:
    """Fit path templates for every host. Rows where ``is_bad`` is null only affect the tree's structure.

    A host's share of bad pages is smoothed towards ``prior`` with ``prior_weight`` pseudo-observations, and a
    template's share is smoothed towards its host's with the same weight. Duplicate rows are each counted, and
    rows without a host are ignored. The tree is as deep as the deepest path unless capped by ``max_depth``, in
    which case the rest of the path from that depth on is treated as one segment.
    """
    labelled = pages.select(*url_parts(url_column), is_bad.alias("bad")).filter(
        "host != ''"
    )
    counts = (
        count("*").alias("n_urls"),
        count("bad").alias("n_labelled"),
        count_if("bad").alias("n_bad"),
    )
    paths = materialize(
        labelled.groupBy("host", _normalize_path(col("path"))).agg(
            *counts, lit("").alias("template")
        )
    )
    path_depth, n_levels = _compute_depth_limits(paths, min_support)
    depth = min(path_depth, max_depth or path_depth)
    levels = []
    completed = []
    for level in range(min(n_levels, depth)):
        paths = _with_level_segment(paths, level, depth)
        levels.append(_find_branches(paths, min_support, max_z))
        completed_at_level, paths = _descend_level(paths, levels[-1], level)
        completed.append(completed_at_level)

    def smooth_share(prior_share: Column | float) -> Column:
        return (col("n_bad") + prior_weight * prior_share) / (
            col("n_labelled") + prior_weight
        )

    templates = (
        _finalize_templates(completed, paths, depth)
        .groupBy("host", "template")
        .agg(*_sum_counts())
    )
    hosts = (
        templates.groupBy("host")
        .agg(*_sum_counts())
        .select("host", smooth_share(prior).alias("host_bad_share"))
    )
    templates = salted_join(templates, hosts, ["host"], ["template"])
    scored = templates.select(
        "host", "template", smooth_share(col("host_bad_share")).alias("bad_share")
    )
    return TemplateTree(levels, depth, scored, hosts)


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the ``name, verdict`` of the longest rule matching ``host, path``. Ties go to the first rule listed."""
    rule_matches = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )


def classify_urls(
    pages: DataFrame,
    tree: TemplateTree,
    rules: Sequence[Rule] = (),
    id_column: str = "page_id",
    url_column: str = "url",
    block_threshold: float = 0.75,
) -> DataFrame:
    """Classify each row's URL, returning its id and ``host, path, rule, verdict, template, bad_share``.

    The longest matching rule takes precedence. Otherwise a URL is blocked if its template's ``bad_share`` is at
    least ``block_threshold``; unseen templates fall back to the host's share. Unseen hosts have no share and are
    allowed, as are null, empty and schemeless URLs. Duplicate rows get the same verdict, and empty input returns
    no rows. Only the id and URL columns are read.
    """
    urls = pages.select(col(id_column).alias("id"), *url_parts(url_column)).select(
        "*", _normalize_path(col("path"))
    )
    paths = urls.select("host", "shape").distinct().withColumn("template", lit(""))
    completed = []
    for level, branches in enumerate(tree.levels):
        completed_at_level, paths = _descend_level(
            _with_level_segment(paths, level, tree.depth), branches, level
        )
        completed.append(completed_at_level)
    paths = _finalize_templates(completed, paths, tree.depth)
    scored = lookup_join(
        lookup_join(paths, tree.templates, ["host", "template"]), tree.hosts, ["host"]
    )
    scored = scored.select(
        "host",
        "shape",
        "template",
        coalesce("bad_share", "host_bad_share").alias("bad_share"),
    )
    rule = _longest_matching_rule(rules)
    prediction = when(col("bad_share") >= block_threshold, BLOCK).otherwise(ALLOW)
    return lookup_join(urls, scored, ["host", "shape"]).select(
        col("id").alias(id_column),
        "host",
        "path",
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], prediction).alias("verdict"),
        "template",
        "bad_share",
    )
