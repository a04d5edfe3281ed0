"""Queries that run each corpus operator on a data directory with production settings.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality), ``benchmark`` (item_id,
text) and ``pages`` (page_id, url, html) as ``<name>.parquet``.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    broadcast,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    transform,
    xxhash64,
)

from civicdesk.llm.decontamination import find_overlaps, mark_contaminated
from civicdesk.llm.exact_dedup import mark_exact_duplicates
from civicdesk.llm.frames import materialize_with_join_hint, text_or_empty, word_count
from civicdesk.llm.license_scan import find_licenses
from civicdesk.llm.mixing import Mix, mix_sources
from civicdesk.llm.pseudo_likelihood import fit_masked_model, score_documents
from civicdesk.llm.quality import (
    ACCEPT_THRESHOLD,
    QualityModel,
    fit_quality_model,
    quality_score,
)
from civicdesk.llm.secret_scan import PATTERNS, bootstrap_secret_tagger, find_secrets
from civicdesk.llm.sharding import assign_shards
from civicdesk.llm.simhash import group_near_duplicates
from civicdesk.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    fit_template_tree,
    classify_urls,
    looks_like_spam,
)
from civicdesk.session import create_literal_df
from civicdesk.sources.datasets import dataset_path

N_SHARDS = 40
RECORD_HEADER_BYTES = 16
SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)

# DuckDB SQL equivalent of ``exact_copies``.
EXACT_DUPLICATES_SQL = r"""
WITH normalized AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM normalized WINDOW same AS (PARTITION BY text)
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(dataset_path(data_dir, name))


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a classifier on the labelled documents, holding out the ~20% whose id's CRC-32 is a multiple of 5."""
    train_labels_df = labels.filter(~_is_held_out()).select("doc_id", "quality")
    return fit_quality_model(
        docs.select("doc_id", "text").join(
            materialize_with_join_hint(train_labels_df.distinct()), "doc_id"
        )
    )


def build_weighted_mix(docs: DataFrame) -> Mix:
    """Build a mix targeting 1.5x the word count of ``docs``, cycling through ``SOURCE_WEIGHTS`` in source order."""

    def assign_weights(sources: list[str | None]) -> dict[str | None, int]:
        return dict(zip(sources, cycle(SOURCE_WEIGHTS), strict=False))

    size = word_count(text_or_empty("text"))
    return mix_sources(
        docs,
        array("source"),
        size,
        assign_weights,
        BUDGET_SHARE,
        MAX_EPOCHS,
        identity=("doc_id", "text"),
    )


def _record_size() -> Column:
    return octet_length(text_or_empty("text")).cast("long") + RECORD_HEADER_BYTES


def assign_shuffled_shards(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Assign ``docs`` to ``N_SHARDS`` shards of roughly equal byte size, ordered by the hash of ``doc_id``."""
    return assign_shards(
        docs, xxhash64("doc_id"), _record_size() if size is None else size, N_SHARDS
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per pattern, a digest of the pattern spans, and all spans as a string."""
    docs = read_table(spark, data_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_secrets(docs, bootstrap_secret_tagger(docs), whole_matches=True).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label, and whether it was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"))
    scored_df = docs.select(
        "doc_id", _is_held_out().alias("held_out"), quality_score(model).alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= ACCEPT_THRESHOLD).cast("int")
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot.

    Shards are balanced by bytes, so assignments do not carry over to a larger shard count and ``grown_shard`` is null.
    """
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        _record_size().alias("size"),
        crc32(text_or_empty("text")).alias("text_crc32"),
    )
    return assign_shuffled_shards(records, col("size")).select(
        *records.columns,
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's total and target word counts, and its sampled words and copies."""
    mix = build_weighted_mix(read_table(spark, data_dir, "documents"))
    # Safe to broadcast: building the mix already checked that the number of sources is small.
    sources = [
        (name, size, mix.targets[name]) for name, size in mix.source_sizes.items()
    ]
    sources = broadcast(
        create_literal_df(
            spark, sources, "name string, source_size long, target double"
        )
    )
    size = word_count(text_or_empty("text")).alias("size")
    copies = F.size(mix.credits).alias("copies")
    joined_df = mix.rows.select("doc_id", "source", size, copies).join(
        sources, expr("source <=> name")
    )
    return joined_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies as taken",
        "source",
        "copies",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's masked pseudo-likelihood under a model trained on the whole corpus."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(docs, fit_masked_model(docs))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, positions and labels of each document's license name matches, plus template match labels."""
    name_matches = F.filter("licenses", lambda match: match["by_name"])

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    return find_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("long").alias("n_base"),
        array_min(name_matches["start_word"]).alias("first_word"),
        array_max(name_matches["start_word"]).alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(col("licenses")).alias("labels"),
        col("license_score").alias("score"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to the spam rate of its URL template."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(
        pages, fit_template_tree(pages, looks_like_spam(col("html"))), URL_RULES
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates after whitespace normalization and mark the document to keep in each group."""
    return mark_exact_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items, and longest overlap."""
    docs = read_table(spark, data_dir, "documents")
    return mark_contaminated(
        docs, find_overlaps(docs, read_table(spark, data_dir, "benchmark"))
    )
