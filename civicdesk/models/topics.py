"""Extract recurring themes from citizens' comments that cut across service types.

A theme is a group of collocations linked by a shared content word, such as "depuis trois jours" and "depuis
des semaines". A phrase qualifies as a collocation if it is frequent, cohesive (its parts rarely occur apart),
maximal (not just a fragment of a longer phrase) and nearly independent of the requested service, so that a
report by service type would not reveal it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    flatten,
    get,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from civicdesk.functions.text import fold
from civicdesk.operators.components import label_groups
from civicdesk.operators.harmonize import resolve_field
from civicdesk.operators.skew import lookup_join, ensure_min_parallelism
from civicdesk.sources.scratch import materialize

MIN_COMMENTS = 5

# For every two-way split, a phrase must occur in at least this fraction of the comments containing its rarer part.
MIN_COHESION = 0.4

# A phrase is a fragment if a phrase one word longer occurs in at least this fraction of its comments.
FRAGMENT_SHARE = 0.8

# Maximum KL divergence, in nats, of a phrase's service distribution from that of all comments.
MAX_SERVICE_DIVERGENCE = 0.1

# Stop words for greetings and thanks, which are frequent but indicate no topic.
COURTESY_WORDS = (
    "bonjour",
    "bonsoir",
    "cordialement",
    "hello",
    "merci",
    "please",
    "svp",
    "thanks",
)

# Shorter words are mostly articles and prepositions, which would link unrelated phrases.
MIN_CONTENT_WORD_LENGTH = 5

_LETTER_PATTERN = r"[\pL\pM'’]"
_WINDOW_SIZE = 6


def _build_word_windows() -> Column:
    """Build sliding windows of up to ``_WINDOW_SIZE`` words, one per word of ``text``, stopping at punctuation."""
    return regexp_extract_all(
        "text",
        lit(
            rf"(?=({_LETTER_PATTERN}++(?: {_LETTER_PATTERN}++){{0,{_WINDOW_SIZE - 1}}})){_LETTER_PATTERN}++"
        ),
        1,
    )


def _extract_phrases(frequent_windows: list[str]) -> Column:
    """Extract a comment's distinct phrases, plus the empty phrase if it has any.

    Phrases are the prefixes of its ``windows`` and the maximal runs of consecutive ``frequent_windows``, of any length.
    """

    def build_prefixes(window: Column) -> Column:
        return array(
            *(
                substring_index(window, " ", n_words)
                for n_words in range(_WINDOW_SIZE + 1)
            )
        )

    def build_run_segment(window: Column, index: Column) -> Column:
        continues_run = get("windows", index - 1).isin(frequent_windows)
        segment = when(continues_run, regexp_extract(window, " [^ ]+$", 0)).otherwise(
            concat(lit(";"), window)
        )
        return when(window.isin(frequent_windows), segment)

    runs = array_remove(
        split(array_join(transform("windows", build_run_segment), ""), ";"), ""
    )
    return array_union(flatten(transform("windows", build_prefixes)), runs)


def _find_frequent_phrases(
    comments: DataFrame, phrases: Column, min_share: float
) -> tuple[DataFrame, int]:
    """Find the phrases that occur in at least ``min_share`` of the comments.

    Returns a DataFrame of ``phrase, n_comments, service_divergence`` and the number of comments with any phrase.
    """
    counts = materialize(
        comments.select("service", explode(phrases).alias("phrase"))
        .groupBy("phrase", "service")
        .agg(count("*").alias("n"))
    )
    service_counts = counts.filter("phrase = ''").selectExpr(
        "service", "n as n_service"
    )
    n_total = service_counts.agg(F.sum("n_service")).first()[0] or 1
    frequent_phrases = (
        counts.filter("phrase != ''")
        .groupBy("phrase")
        .agg(F.sum("n").alias("n_comments"))
        .filter(col("n_comments") >= max(MIN_COMMENTS, min_share * n_total))
    )
    # Kullback-Leibler divergence, corrected for sampling bias.
    divergence = f"(sum(n * ln(n / n_comments / (n_service / {n_total}))) - (count(*) - 1) / 2) / n_comments"
    grouped = (
        counts.join(frequent_phrases, "phrase")
        .join(service_counts, "service")
        .groupBy("phrase", "n_comments")
    )
    return (
        materialize(
            grouped.agg(expr(f"greatest({divergence}, 0) as service_divergence"))
        ),
        n_total,
    )


def _select_collocations(frequent_phrases: DataFrame) -> DataFrame:
    phrase_counts = frequent_phrases.select("phrase", "n_comments")
    # Subphrases of a frequent phrase are also frequent, so their counts are already available.
    subphrases = materialize(
        phrase_counts.selectExpr("*", "split(phrase, ' ') as words")
        .selectExpr("*", "posexplode(words) as (cut, word)")
        .filter("cut > 0")
        .selectExpr(
            "*",
            "explode(array(slice(words, 1, cut), slice(words, cut + 1, size(words)))) as part_words",
        )
        .withColumn("part", array_join("part_words", " "))
        .join(phrase_counts.toDF("part", "n_part"), "part")
        .selectExpr("phrase", "cut", "part", "n_comments / n_part as of_part")
    )
    split_cohesion = subphrases.groupBy("phrase", "cut").agg(
        F.max("of_part").alias("cohesion")
    )
    low_cohesion = split_cohesion.filter(col("cohesion") < MIN_COHESION).select(
        "phrase"
    )
    windows = expr(
        f"transform(split(phrase, ' '), (word, i) -> slice(split(phrase, ' '), i + 1, {_WINDOW_SIZE}))"
    )
    inner_windows = (
        phrase_counts.withColumn("part_words", explode(windows))
        .withColumn("part", array_join("part_words", " "))
        .join(phrase_counts.toDF("part", "n_part"), "part")
        .filter("part != phrase")
        .selectExpr("part", "n_comments / n_part as of_part")
    )
    fragments = (
        subphrases.select(*inner_windows.columns)
        .union(inner_windows)
        .filter(col("of_part") >= FRAGMENT_SHARE)
        .select("part")
    )
    # Keep a unigram only if no cohesive phrase contains it, which excludes articles and prepositions.
    used_words = subphrases.join(low_cohesion, "phrase", "left_anti").selectExpr(
        "explode(split(phrase, ' '))"
    )
    return materialize(
        frequent_phrases.join(
            low_cohesion.union(fragments).union(used_words), "phrase", "left_anti"
        )
        .filter(col("service_divergence") <= MAX_SERVICE_DIVERGENCE)
        .filter(~col("phrase").isin(*COURTESY_WORDS))
    )


def comment_topics(documents: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return each ``theme``, named after its top phrase, with its comment count and ``phrases``, most frequent first.

    A phrase must occur in at least ``min_share`` of the comments. A comment is counted once per theme, even if it
    contains several of the theme's phrases.
    """
    comments = materialize(
        ensure_min_parallelism(documents.filter("comment is not null"), "_id")
        .withColumn("text", regexp_replace(lower("comment"), r"\h+", " "))
        .select(
            "_id",
            "text",
            coalesce(fold(resolve_field(documents, "type")), lit("")).alias("service"),
        )
    ).withColumn("windows", _build_word_windows())
    phrases = _extract_phrases([])
    frequent_phrases, n_total = _find_frequent_phrases(comments, phrases, min_share)
    # Safe to collect: bounded by the mean words per comment divided by ``min_share``, regardless of comment count.
    if (
        full_windows := frequent_phrases.filter(
            size(split("phrase", " ")) == _WINDOW_SIZE
        )
        .select("phrase")
        .collect()
    ):
        phrases = _extract_phrases([row.phrase for row in full_windows])
        frequent_phrases, n_total = _find_frequent_phrases(comments, phrases, min_share)

    collocations = _select_collocations(frequent_phrases)
    word_edges = collocations.selectExpr(
        "phrase as a", "explode(split(phrase, ' ')) as b"
    )
    components = label_groups(
        collocations.selectExpr("phrase as node"),
        word_edges.filter(length("b") >= MIN_CONTENT_WORD_LENGTH),
    )
    members = components.selectExpr("node as phrase", "group_id").join(
        collocations, "phrase"
    )
    ranked_phrases = sort_array(collect_list(struct(-col("n_comments"), "phrase")))[
        "phrase"
    ]
    themes = materialize(
        members.groupBy("group_id").agg(ranked_phrases.alias("listed"))
    )
    theme_lookup = themes.selectExpr(
        "explode(listed) as phrase",
        "listed[0] as theme",
        "array_join(listed, ', ') as phrases",
    )
    return (
        lookup_join(
            comments.select("_id", explode(phrases).alias("phrase")),
            theme_lookup,
            ["phrase"],
        )
        .filter("theme is not null")
        .groupBy("theme", "phrases")
        .agg(count_distinct("_id").alias("n_comments"))
        .select(
            "theme",
            "n_comments",
            (col("n_comments") / n_total).alias("share"),
            "phrases",
        )
        .orderBy(desc("n_comments"), "theme")
    )
