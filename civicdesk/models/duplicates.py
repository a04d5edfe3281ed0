"""Detect duplicate requests across documents with different identifiers, schemas and spellings.

Many citizens report the same incident on the same day, so service, location and day are only used for blocking.
The comment and time of day distinguish a resubmitted request from an independent report. Candidate pairs are scored
with Fellegi-Sunter record linkage: expectation-maximization estimates how often those two fields agree, exactly or
approximately, among matches and non-matches, as well as the prior match probability for each block size.

A block (the ``crowd`` column) holds the documents that share a day, service and location. Any two documents from the
same day are candidates unless their service or location clearly differs, regardless of block size. Documents with
identical fields are collapsed into one profile, and only pairs that agree on comment or time are compared, using
join keys that cover every such pair. The model cannot distinguish the remaining candidates, so they are only counted,
by block and by ``kind``: a bitmask of whether the comment and the time are present.

The number of pairs is quadratic in the documents per day. Pairs are generated after one shuffle and aggregated before
the next, so only matching pairs are ever written.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    levenshtein,
    lit,
    log2,
    md5,
    nullif,
    pmod,
    regexp_replace,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from civicdesk.functions.text import fold
from civicdesk.operators.components import label_groups
from civicdesk.operators.harmonize import harmonize
from civicdesk.operators.skew import (
    build_key_filter,
    lookup_join,
    estimate_task_count,
    ensure_min_parallelism,
)
from civicdesk.session import create_literal_df
from civicdesk.sources.scratch import materialize

log = logging.getLogger(__name__)

SAME, NEAR, DIFFERENT, MISSING = range(4)
TIME_TOLERANCE_SECONDS = 120

_BLOCKING_COLUMNS = ("type", "commune", "quartier")
_TEXT_COLUMNS = (*_BLOCKING_COLUMNS, "comment")
# Join key sentinels. They cannot collide with normalized text, which has no punctuation and is never empty.
_ANY, _ABSENT = "*", ""
_PATTERN_COLUMNS = ("stratum", "comment_level", "comment_rarity", "time_level")
# Bit flags of the ``kind`` column, and the number of combinations.
_TIMED, _COMMENTED, _N_KINDS = 1, 2, 4
_DOCUMENTS_PER_TASK = 50_000
# Priors for the m- and u-probabilities of SAME, NEAR and DIFFERENT, weighted as a pseudo-count of 20 pairs.
_IF_DUPLICATE = np.array([0.85, 0.14, 0.01])
_BY_CHANCE = np.array([0.002, 0.003, 0.995])
_ASSUMED_PAIRS = 20


def _hash_key(*columns: str) -> Column:
    return unhex(md5(to_json(struct("day", *columns))))


def _normalize_documents(documents: DataFrame) -> DataFrame:
    """Normalize the fields of documents that have a date and add their ``profile`` key."""
    return materialize(
        harmonize(ensure_min_parallelism(documents, "_id"), keep=["_id", "comment"])
        .filter("date is not null")
        .select(
            "_id",
            "date",
            *(nullif(fold(name), lit("")).alias(name) for name in _TEXT_COLUMNS),
        )
        .withColumn("day", expr("left(date, 10)"))
        # Treat midnight as a missing time of day.
        .withColumn(
            "second",
            expr(
                "nullif(timestampdiff(second, to_timestamp_ntz(day), to_timestamp_ntz(date)), 0)"
            ),
        )
        .drop("date")
    ).withColumn("profile", _hash_key(*_TEXT_COLUMNS, "second"))


def _repartition_by_key(df: DataFrame, n_partitions: int, *keys: str) -> DataFrame:
    """Hash-partition ``df`` by ``keys``. Joins, aggregations and windows keyed on ``part`` need no further shuffle."""
    return df.withColumn(
        "part", pmod(F.hash(*keys), lit(n_partitions))
    ).repartitionById(n_partitions, "part")


def _text_agreement_level(name: str) -> Column:
    """Return a text column's agreement level for a pair, where NEAR means the values differ by a typo.

    Different digits never count as a typo, because they identify another house or district.
    """
    a, b = col(f"a.{name}"), col(f"b.{name}")
    same_digits = regexp_replace(a, r"\D+", "") == regexp_replace(b, r"\D+", "")
    is_near = (
        levenshtein(a, b, 2).between(1, floor(greatest(F.length(a), F.length(b)) / 4))
        & same_digits
    )
    return (
        when(a.isNull() | b.isNull(), MISSING)
        .when(a == b, SAME)
        .when(is_near, NEAR)
        .otherwise(DIFFERENT)
    )


def _assign_stratum(levels: list[Column]) -> Column:
    """Encode a pair's stratum from its larger block's ``scale`` and its service and location agreement levels."""
    return 16 * greatest("a.scale", "b.scale") + sum(levels)


def _find_typo_variants(normalized: DataFrame) -> DataFrame:
    """Return ``day, field, text, typos``, listing each text's near matches within the same field and day.

    Candidates are found by splitting the shorter text into three segments. Two edits leave the first or last segment
    intact, or else shift the middle one by at most one position.
    """
    length = col("length")
    length_diff = col("fewer")

    def segment_key(segment: int, shift: Column | int) -> Column:
        start, end = ((length * n / 3).cast("int") for n in (segment, segment + 1))
        key = xxhash64(
            "scope",
            length,
            lit(segment),
            col("text").substr(start + shift + 1, end - start),
        )
        return struct(
            key.alias("key"), ((length_diff == 0) & (lit(shift) == 0)).alias("is_own")
        )

    texts = (
        normalized.unpivot("day", list(_TEXT_COLUMNS), "field", "text")
        .filter("text is not null")
        .distinct()
        .withColumn(
            "scope", xxhash64("day", "field", regexp_replace("text", r"\D+", ""))
        )
        .withColumn("fewer", explode(lit([0, 1, 2])))
        .withColumn("length", F.length("text") - length_diff)
    )
    segment_keys = array(
        *(
            segment_key(segment, shift)
            for segment, shift in ((0, 0), (1, -1), (1, 0), (1, 1), (2, length_diff))
        )
    )
    indexed_texts = collect_list(when(col("is_own"), struct("text"))).over(
        Window.partitionBy("key", "part")
    )
    return materialize(
        _repartition_by_key(
            texts,
            estimate_task_count(normalized, _DOCUMENTS_PER_TASK),
            "scope",
            "length",
        )
        .select("part", "day", "field", "text", inline(segment_keys))
        .withColumn("owners", indexed_texts)
        .select("day", "field", struct("text").alias("a"), explode("owners").alias("b"))
        .filter(_text_agreement_level("text") == NEAR)
        .selectExpr(
            "day", "field", "inline(array(struct(a, b), struct(b as a, a as b)))"
        )
        .groupBy("day", "field", "a.text")
        .agg(sort_array(collect_set("b.text")).alias("typos"))
    )


def _get_field_typos(typos: DataFrame, name: str) -> DataFrame:
    return (
        typos.filter(col("field") == name)
        .select("day", "text", "typos")
        .toDF("day", name, f"{name}_typos")
    )


def _spelling_variants(name: str) -> Column:
    """Return an array of a field's value and its typo variants. Requires a prior join with ``_get_field_typos``."""
    return array_append(coalesce(f"{name}_typos", array()), col(name))


def _build_profiles(normalized: DataFrame, typos: DataFrame) -> DataFrame:
    """Collapse identical documents into one row with ``n_copies``, the minimum ``_id``, ``kind`` and ``crowd``.

    ``scale`` (block size) and ``rarity`` (inverse comment frequency) are log2 buckets.
    """
    block_size = F.sum("n_copies").over(Window.partitionBy("day", *_BLOCKING_COLUMNS))
    profiles = materialize(
        normalized.repartition("day", *_BLOCKING_COLUMNS)
        .groupBy("day", *_TEXT_COLUMNS, "second")
        .agg(F.min("_id").alias("_id"), count("*").alias("n_copies"))
        .withColumn("scale", floor(log2(greatest(block_size, lit(2)) - 1)).cast("int"))
    )
    commented = profiles.filter("comment is not null")
    comment_counts = materialize(
        commented.groupBy("comment").agg(
            count_distinct(struct("day", *_BLOCKING_COLUMNS)).alias("n_uses")
        )
    )
    n_comments = comment_counts.agg(F.sum("n_uses")).first()[0] or 1
    enriched = lookup_join(commented, comment_counts.filter("n_uses > 1"), ["comment"])
    enriched = enriched.withColumn(
        "rarity", expr(f"int(-log2(coalesce(n_uses, 1) / {n_comments}))")
    ).drop("n_uses")
    enriched = materialize(
        lookup_join(enriched, _get_field_typos(typos, "comment"), ["day", "comment"])
    )
    kind = _COMMENTED * isnotnull("comment").cast("int") + _TIMED * isnotnull(
        "second"
    ).cast("int")
    keys = {
        "profile": _hash_key(*_TEXT_COLUMNS, "second"),
        "crowd": _hash_key(*_BLOCKING_COLUMNS),
        "kind": kind,
    }
    return enriched.unionByName(
        profiles.filter("comment is null"), allowMissingColumns=True
    ).withColumns(keys)


def _build_block_pairs(
    profiles: DataFrame, typos: DataFrame, n_partitions: int
) -> DataFrame:
    """Pair each block (``crowd``) with every ``partner`` block of compatible service and location, including itself.

    ``sizes`` holds the partner's document counts by kind. A task holds one row per block for its days, regardless
    of block size.
    """
    kind_counts = (
        F.sum(when(col("kind") == kind, col("n_copies")).otherwise(0))
        for kind in range(_N_KINDS)
    )
    blocks = materialize(
        profiles.groupBy("day", *_BLOCKING_COLUMNS, "scale").agg(
            array(*kind_counts).alias("sizes")
        )
    )
    block = struct(
        _hash_key(*_BLOCKING_COLUMNS).alias("crowd"),
        *_BLOCKING_COLUMNS,
        "scale",
        "sizes",
    )
    probes, index = (
        _repartition_by_key(blocks, n_partitions, "day").withColumn(side, block)
        for side in "ab"
    )
    for name in _BLOCKING_COLUMNS:
        field_typos = _repartition_by_key(
            _get_field_typos(typos, name), n_partitions, "day"
        )
        probes = probes.join(
            field_typos.hint("shuffle_hash"), ["part", "day", name], "left"
        )
    for name in _BLOCKING_COLUMNS:
        probe_keys = array_append(_spelling_variants(name), _ABSENT)
        probes = probes.withColumn(
            name, explode(when(isnull(name), array(lit(_ANY))).otherwise(probe_keys))
        )
        index = index.withColumn(
            name, explode(array(coalesce(name, lit(_ABSENT)), lit(_ANY)))
        )

    def agreement_level(name: str) -> Column:
        is_equal = col(f"a.{name}") == col(f"b.{name}")
        return when(is_equal, SAME).when(~is_equal, NEAR).otherwise(MISSING)

    join_keys = ["part", "day", *_BLOCKING_COLUMNS]
    stratum = _assign_stratum([agreement_level(name) for name in _BLOCKING_COLUMNS])
    pairs = probes.select(*join_keys, "a").join(
        index.select(*join_keys, "b").hint("shuffle_hash"), join_keys
    )
    return pairs.select(
        "part",
        "a.crowd",
        col("b.crowd").alias("partner"),
        stratum.alias("stratum"),
        "b.sizes",
    )


def _count_candidates_by_stratum(block_pairs: DataFrame) -> DataFrame:
    """Return ``crowd, stratum, sizes``: document counts by kind, summed over a block's partners in each stratum."""
    kind_counts = array(*(F.sum(col("sizes")[kind]) for kind in range(_N_KINDS)))
    stratum_counts = block_pairs.groupBy("part", "crowd", "stratum").agg(
        kind_counts.alias("sizes")
    )
    return materialize(stratum_counts.drop("part"))


def _find_agreeing_pairs(probes: DataFrame, profiles: DataFrame) -> DataFrame:
    """Pair each profile ``a`` in ``probes`` with its candidates ``b`` in ``profiles`` that agree on comment or time.

    Agreement may be exact or near. Each ``b`` represents ``n_partners`` documents of ``partner_kind`` in the block
    ``partner``.
    """

    def explode_join_keys(
        df: DataFrame,
        side: str,
        comments: Column,
        offsets: tuple[int, ...],
        *extra_columns: str,
    ) -> DataFrame:
        time_buckets = (
            concat(
                lit("@"),
                (floor(col("second") / TIME_TOLERANCE_SECONDS) + n).cast("string"),
            )
            for n in offsets
        )
        profile = struct(
            "_id", *_TEXT_COLUMNS, "second", "scale", "n_copies", *extra_columns
        ).alias(side)
        return df.select(
            "day",
            profile,
            explode(array_compact(concat(comments, array(*time_buckets)))).alias("key"),
        )

    def hash_side(side: str, *columns: str) -> Column:
        return _hash_key(*(f"{side}.{name}" for name in columns))

    index = explode_join_keys(profiles, "b", array("comment"), (0,), "kind")
    pairs = explode_join_keys(
        probes, "a", _spelling_variants("comment"), (-1, 0, 1), "rarity"
    ).join(index.hint("merge"), ["day", "key"])
    for name in _BLOCKING_COLUMNS:
        pairs = pairs.filter(_text_agreement_level(name) != DIFFERENT)
    time_diff = F.abs(col("a.second") - col("b.second"))
    comment_level = col("comment_level")
    time_level = (
        when(time_diff == 0, SAME)
        .when(time_diff <= TIME_TOLERANCE_SECONDS, NEAR)
        .when(time_diff > 0, DIFFERENT)
        .otherwise(MISSING)
    )
    return (
        pairs.withColumns(
            {
                "comment_level": _text_agreement_level("comment"),
                "time_level": time_level,
            }
        )
        # Deduplicate pairs that agree on both fields by keeping the row joined on the comment key.
        .filter(
            ~col("key").startswith("@")
            | ((time_diff <= TIME_TOLERANCE_SECONDS) & (comment_level > NEAR))
        )
        .withColumn(
            "comment_rarity", when(comment_level == SAME, col("a.rarity")).otherwise(0)
        )
        .withColumn(
            "stratum",
            _assign_stratum(
                [_text_agreement_level(name) for name in _BLOCKING_COLUMNS]
            ),
        )
        .withColumn("n_partners", expr("b.n_copies - int(a._id = b._id)"))
        .filter("n_partners > 0")
        .withColumns(
            {
                "profile": hash_side("a", *_TEXT_COLUMNS, "second"),
                "crowd": hash_side("a", *_BLOCKING_COLUMNS),
            }
        )
        .withColumns(
            {
                "partner": hash_side("b", *_BLOCKING_COLUMNS),
                "partner_kind": col("b.kind"),
            }
        )
        .withColumns(
            {"n_copies": col("a.n_copies"), "a": col("a._id"), "b": col("b._id")}
        )
        .select(
            "a",
            "profile",
            "crowd",
            "n_copies",
            "b",
            "partner",
            "partner_kind",
            "n_partners",
            *_PATTERN_COLUMNS,
        )
    )


def _count_agreeing_candidates(profiles: DataFrame) -> DataFrame:
    """Sum ``n_partners`` from ``_find_agreeing_pairs`` by profile, ``_PATTERN_COLUMNS`` and ``partner_kind``."""
    grouped = _find_agreeing_pairs(profiles, profiles).groupBy(
        "crowd", "profile", "a", "n_copies", "partner_kind", *_PATTERN_COLUMNS
    )
    return materialize(grouped.agg(F.sum("n_partners").alias("n_partners")))


def _count_remaining_candidates(
    profiles: DataFrame,
    stratum_counts: DataFrame,
    agreeing_counts: DataFrame,
    n_partitions: int,
) -> DataFrame:
    """Count each profile's candidates that agree on neither comment nor time, as the total minus those that agree.

    The result has the same schema as ``_count_agreeing_candidates``.
    """
    join_keys = ["part", "profile", "stratum", "partner_kind"]
    agreeing_totals = (
        _repartition_by_key(agreeing_counts, n_partitions, "crowd")
        .groupBy(*join_keys)
        .agg(F.sum("n_partners").alias("n_agreeing"))
    )
    self_stratum = 16 * col("scale") + sum(
        when(isnull(name), MISSING).otherwise(SAME) for name in _BLOCKING_COLUMNS
    )
    profile_strata = profiles.select(
        "crowd",
        "profile",
        col("_id").alias("a"),
        "n_copies",
        "kind",
        self_stratum.alias("own"),
    )

    def different_or_missing(flag: int) -> Column:
        return when(expr(f"kind & partner_kind & {flag} > 0"), DIFFERENT).otherwise(
            MISSING
        )

    return (
        _repartition_by_key(profile_strata, n_partitions, "crowd")
        .join(
            _repartition_by_key(stratum_counts, n_partitions, "crowd").hint(
                "shuffle_hash"
            ),
            ["part", "crowd"],
        )
        .selectExpr("*", "posexplode(sizes) as (partner_kind, size)")
        .filter("size > 0")
        .join(agreeing_totals.hint("shuffle_hash"), join_keys, "left")
        .withColumn(
            "n_partners",
            expr(
                "size - int(stratum = own and partner_kind = kind) - coalesce(n_agreeing, 0)"
            ),
        )
        .filter("n_partners > 0")
        .withColumns(
            {
                "comment_level": different_or_missing(_COMMENTED),
                "time_level": different_or_missing(_TIMED),
            }
        )
        .withColumn("comment_rarity", lit(0))
        .select(*agreeing_counts.columns)
    )


def _build_cohort_edges(
    matched: DataFrame,
    agreeing_pairs: DataFrame,
    profiles: DataFrame,
    block_pairs: DataFrame,
) -> DataFrame:
    """Build edges ``a, b`` with the same connectivity as the ``matched`` rows of ``_count_remaining_candidates``.

    A cohort is the set of documents sharing a block and kind. ``agreeing_pairs`` holds the pairs those rows exclude.
    """
    cohort_keys = ["partner", "partner_kind"]
    pair_keys = ["a", "partner", "partner_kind"]
    members = profiles.selectExpr(
        "crowd as partner", "kind as partner_kind", "_id as b"
    ).hint("merge")
    representatives = members.groupBy(*cohort_keys).agg(F.min("b").alias("head"))
    cohort_matches = materialize(
        matched.join(block_pairs.hint("merge"), ["crowd", "stratum"])
        .join(representatives.hint("merge"), cohort_keys)
        .join(
            agreeing_pairs.groupBy(*pair_keys).count().hint("merge"), pair_keys, "left"
        )
        .selectExpr(*pair_keys, "head", "count is null as is_whole")
    )
    # Matching a full cohort connects all its members, so a star graph around its representative replaces those pairs.
    full_matches = cohort_matches.filter("is_whole")
    star_edges = members.join(
        full_matches.select(*cohort_keys, "head").distinct(), cohort_keys
    )["b", "head"]
    partial_edges = (
        cohort_matches.filter("not is_whole")
        .join(members, cohort_keys)["a", "b"]
        .subtract(agreeing_pairs["a", "b"])
    )
    return (
        full_matches["a", "head"].union(star_edges).union(partial_edges).toDF("a", "b")
    )


def estimate_match_probabilities(
    patterns: np.ndarray, n_pairs: np.ndarray, n_iterations: int = 100
) -> np.ndarray:
    """Estimate the match probability of each comparison pattern by expectation-maximization.

    Each row of ``patterns`` holds ``_PATTERN_COLUMNS`` values, and ``n_pairs`` gives its number of candidate pairs.
    """
    stratum, comment_level, rarity, time_level = patterns.T

    def likelihood(
        levels: np.ndarray, weights: np.ndarray, level_prior: np.ndarray
    ) -> np.ndarray:
        counts = (
            np.bincount(levels, weights, MISSING + 1)[:MISSING]
            + _ASSUMED_PAIRS * level_prior
        )
        # Cap the disagreement rate among matches, or the match class would absorb all reports of the same incident.
        if level_prior is _IF_DUPLICATE:
            counts[DIFFERENT] = min(
                counts[DIFFERENT], level_prior[DIFFERENT] * counts[:DIFFERENT].sum()
            )
        return np.append(counts / counts.sum(), 1)[levels]

    n_informative = n_pairs * ((comment_level != MISSING) | (time_level != MISSING))
    posterior = ((comment_level != DIFFERENT) & (time_level != DIFFERENT)).astype(float)
    for _ in range(n_iterations):
        matches = n_pairs * posterior
        non_matches = n_pairs * (1 - posterior)
        global_prior = ((n_informative * posterior).sum() + 0.5) / (
            n_informative.sum() + 1
        )
        prior = (
            (np.bincount(stratum, n_informative * posterior) + global_prior)
            / (np.bincount(stratum, n_informative) + 1)
        )[stratum]
        m_prob = likelihood(comment_level, matches, _IF_DUPLICATE) * likelihood(
            time_level, matches, _IF_DUPLICATE
        )
        u_prob = np.where(
            comment_level == SAME,
            0.5**rarity,
            likelihood(comment_level, non_matches, _BY_CHANCE),
        )
        u_prob = u_prob * likelihood(time_level, non_matches, _BY_CHANCE)
        posterior = (
            prior * m_prob / (prior * m_prob + np.maximum(1 - prior, 0.01) * u_prob)
        )
    log.info(
        "about %.0f of %d candidate pairs are duplicates",
        (n_pairs * posterior).sum(),
        n_pairs.sum(),
    )
    return posterior


def match_duplicate_requests(documents: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Return every document that has a candidate, with its highest ``match_probability``, for review or merging.

    Matches at or above ``threshold`` are grouped into connected components. ``duplicate_of`` is the minimum ``_id``
    in the group, which is the document's own ``_id`` when ``group_size`` is 1.
    """
    normalized = _normalize_documents(documents)
    typos = _find_typo_variants(normalized)
    n_partitions = estimate_task_count(normalized, _DOCUMENTS_PER_TASK)
    profiles = _build_profiles(normalized, typos)
    block_pairs = _build_block_pairs(profiles, typos, n_partitions)
    agreeing_counts = _count_agreeing_candidates(profiles)
    remaining_counts = _count_remaining_candidates(
        profiles,
        _count_candidates_by_stratum(block_pairs),
        agreeing_counts,
        n_partitions,
    )
    candidates = agreeing_counts.union(remaining_counts)
    # Safe to collect: a pattern is four small integers, so there are at most a few thousand.
    n_pairs = candidates.groupBy(*_PATTERN_COLUMNS).agg(
        expr("sum(n_copies * n_partners) div 2")
    )
    pattern_counts = np.array(sorted(n_pairs.collect()), np.int64).reshape(
        -1, len(_PATTERN_COLUMNS) + 1
    )
    probabilities = estimate_match_probabilities(
        pattern_counts[:, :-1], pattern_counts[:, -1]
    ).tolist()
    scored_patterns = [
        (*row[:-1], prob)
        for row, prob in zip(pattern_counts.tolist(), probabilities, strict=True)
    ]
    schema = (
        ", ".join(f"{name} int" for name in _PATTERN_COLUMNS) + ", probability double"
    )
    patterns = create_literal_df(documents.sparkSession, scored_patterns, schema)
    pairs = candidates.join(broadcast(patterns), list(_PATTERN_COLUMNS))
    profile_scores = pairs.groupBy("profile", "a").agg(
        F.max("probability").alias("match_probability")
    )
    nodes = normalized.selectExpr("_id as node", "profile")
    node_scores = materialize(
        nodes.join(profile_scores.hint("merge"), "profile")
        .filter("a is not null")
        .drop("profile")
    )

    # Rerun the joins only for profiles that have a match, to identify which profiles they match.
    match_patterns = broadcast(patterns.filter(col("probability") >= threshold))
    matched = node_scores.filter(col("match_probability") >= threshold)
    agreeing_pairs = _find_agreeing_pairs(
        profiles.transform(build_key_filter(matched.selectExpr("a as _id"))), profiles
    )
    edges = agreeing_pairs.join(match_patterns, list(_PATTERN_COLUMNS))["a", "b"].union(
        matched.filter("a != node")["a", "node"]
    )
    if any(
        min(comment_level, time_level) > NEAR and prob >= threshold
        for _, comment_level, _, time_level, prob in scored_patterns
    ):
        edges = edges.union(
            _build_cohort_edges(
                remaining_counts.join(match_patterns, list(_PATTERN_COLUMNS)),
                agreeing_pairs,
                profiles,
                block_pairs,
            )
        )
    groups = label_groups(node_scores.select("node"), edges).join(
        node_scores["node", "match_probability"], "node"
    )
    return groups.toDF("_id", "duplicate_of", "group_size", "match_probability")
