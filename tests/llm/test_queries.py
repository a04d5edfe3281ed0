"""Tests for the built-in queries and the corpus pipeline, using sample data extended with edge-case rows."""

import hashlib
import os
import re
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from civicdesk.llm import queries
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, preserves_input_columns
from tests.llm.test_simhash import fingerprint
from tests.support import assert_same_rows, read_input_rows, collect_records

TABLES = ("documents", "labels", "benchmark", "pages")
# Fake credentials, for testing only.
TEXT_WITH_CREDENTIALS = f'é token = "{"0a" * 20}" and AKIA{"X7" * 8}'


def sample(table_name):
    return pq.read_table(
        os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", f"{table_name}.parquet")
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {name: sample(name) for name in TABLES}
    edge_case_rows = [
        {"doc_id": -1 - n, "text": text}
        for n, text in enumerate([*EDGE_CASE_TEXTS[:-1], TEXT_WITH_CREDENTIALS])
    ]
    tables["documents"] = pa.concat_tables(
        [
            tables["documents"],
            pa.Table.from_pylist(edge_case_rows, tables["documents"].schema),
        ]
    )
    for name, table in tables.items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def docs(folder):
    return {
        row["doc_id"]: {**row, "text": row["text"] or ""}
        for row in read_input_rows(folder, "documents")
    }


def pair_rows_with_text(result_df, docs):
    rows = collect_records(result_df)
    assert sorted(row["doc_id"] for row in rows) == sorted(docs)
    return [(row, docs[row["doc_id"]]["text"]) for row in rows]


def test_exact_copies_match_sql(spark, folder):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        assert_same_rows(
            queries.exact_copies(spark, folder),
            pa.table(connection.sql(queries.EXACT_DUPLICATES_SQL)),
        )


def test_secret_spans(spark, folder, docs):
    assignment_regex = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = (
        ("assign", assignment_regex, 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    )
    rows = pair_rows_with_text(queries.secret_spans(spark, folder), docs)
    for row, text in rows:
        matches = [
            (kind, *m.span())
            for kind, pattern, min_len in rules
            for m in re.finditer(pattern, text)
            if len(m[1]) >= min_len
        ]
        expected_spans = [
            ":".join(map(str, span))
            for span in sorted(matches, key=lambda span: span[1])
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(expected_spans)
        assert set(expected_spans) <= set(row["spans"].split(","))
    assert (
        any(row["n_hex"] for row, _ in rows)
        and sum("tagged" in row["spans"] for row, _ in rows) <= 2
    )


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    # Fake credentials, for testing only.
    text = f"é😀 Token = '{'a1' * 12}' passwd=abc12 secret:AKIA{'Z' * 16}"
    spark.createDataFrame([(1, text)], "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    row = queries.secret_spans(spark, str(tmp_path)).first()
    expected_spans = "assign:3:36,hex:12:36,assign:51:78,access:58:78"
    assert [
        span for span in row.spans.split(",") if not span.startswith("tagged")
    ] == expected_spans.split(",")
    assert row[1:5] == (2, 1, 1, hashlib.sha256(expected_spans.encode()).hexdigest())


def test_quality_scores_on_held_out_labels(spark, folder, docs):
    labels = {
        row["doc_id"]: row["quality"] for row in read_input_rows(folder, "labels")
    }
    rows = [
        row
        for row, _ in pair_rows_with_text(queries.quality_scores(spark, folder), docs)
    ]
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    correct = [
        row["predicted"] == labels[row["doc_id"]]
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert sum(correct) >= 0.9 * len(correct) > 0


def test_held_out_labels_do_not_leak_into_training(spark, folder):
    docs_df, labels_df = (
        queries.read_table(spark, folder, name) for name in ("documents", "labels")
    )
    flipped_df = labels_df.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) as quality"
    )
    baseline_model, flipped_model = (
        queries.train_quality_model(docs_df, df) for df in (labels_df, flipped_df)
    )
    assert (baseline_model.weights == flipped_model.weights).all() and baseline_model[
        2:
    ] == flipped_model[2:]


def test_shard_manifest(spark, folder, docs):
    for row, text in pair_rows_with_text(queries.shard_manifest(spark, folder), docs):
        assert (row["size"], row["text_crc32"]) == (
            len(text.encode()) + 16,
            zlib.crc32(text.encode()),
        )
        assert 0 <= row["shard"] < 40


def test_near_copies_formats_fingerprints_as_unsigned_hex(spark, folder, docs):
    for row, text in pair_rows_with_text(queries.near_copies(spark, folder), docs):
        assert row["fingerprint"] == f"{fingerprint(text) % 2**64:016x}"


def test_source_mix(spark, folder, docs):
    sizes = Counter()
    sampled_tokens = Counter()
    targets = {}
    max_doc_sizes = Counter()
    for row, text in pair_rows_with_text(queries.source_mix(spark, folder), docs):
        assert row["size"] == len(text.encode().split()) and row["taken"] in (
            0,
            row["size"],
            2 * row["size"],
        )
        sizes[row["source"]] += row["size"]
        sampled_tokens[row["source"]] += row["taken"]
        targets[row["source"]], max_doc_sizes[row["source"]] = row["target"], max(
            max_doc_sizes[row["source"]], row["size"]
        )
    assert sum(targets.values()) == pytest.approx(1.5 * sizes.total())
    weights = dict(
        zip([*sorted(set(sizes) - {None}), None], [5, 2, 1] * 9, strict=False)
    )
    scale = max(targets[source] / weight for source, weight in weights.items())
    assert targets == pytest.approx(
        {source: min(2 * sizes[source], scale * weights[source]) for source in sizes}
    )
    assert all(
        abs(sampled_tokens[source] - targets[source]) <= max_doc_sizes[source] / 2 + 1
        for source in sizes
    )


def test_language_model_scores(spark, folder, docs):
    for row, text in pair_rows_with_text(
        queries.language_model_scores(spark, folder), docs
    ):
        assert row["n_tokens"] == len(text.encode().split())


def test_license_labels(spark, folder, docs):
    licenses = {
        "gnu general public license": "gpl",
        "apache license": "apache",
        "cc by": "cc-by",
        "mit license": "mit",
    }
    for row, text in pair_rows_with_text(queries.license_labels(spark, folder), docs):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        ngrams = [" ".join(words[i : i + 4]) + " " for i in range(len(words))]
        matches = {
            i: licenses[name]
            for i, ngram in enumerate(ngrams)
            for name in licenses
            if ngram.startswith(name + " ")
        }
        assert (row["n_words"], row["n_base"]) == (len(words), len(matches))
        assert (row["first_word"], row["last_word"]) == (
            min(matches, default=None),
            max(matches, default=None),
        )
        assert row["base_labels"] == ",".join(sorted(set(matches.values())))
        assert set(matches.values()) <= set(row["labels"].split(","))


def test_url_verdicts(spark, folder):
    rows = collect_records(queries.url_verdicts(spark, folder))
    assert len(rows) == len(sample("pages")) and {
        row["verdict"] for row in rows if row["rule"] == "net/"
    } == {"block"}


def test_benchmark_leaks(spark, folder, docs):
    benchmark_items = [
        " ".join(re.findall(r"\w+", item.lower()))
        for item in sample("benchmark")["text"].to_pylist()
    ]
    rows = pair_rows_with_text(queries.benchmark_leaks(spark, folder), docs)
    for row, text in rows:
        normalized_text = " ".join(re.findall(r"\w+", text.lower()))
        assert row["contaminated"] == any(
            item in normalized_text for item in benchmark_items
        )
    assert any(row["contaminated"] for row, _ in rows)


def test_pipeline_applies_every_stage(spark, folder, docs):
    rows = collect_records(corpus_pipeline.run(spark, folder))
    copy_counts = Counter(row["doc_id"] for row in rows)
    assert set(copy_counts.values()) == {1, 2} and len(
        {(row["shard"], row["slot"]) for row in rows}
    ) == len(rows)
    assert (
        len({fingerprint(docs[doc_id]["text"]) for doc_id in copy_counts})
        == len(copy_counts)
        > len(docs) / 2
    )
    assert not any(
        item in row["text"]
        for row in rows
        for item in sample("benchmark")["text"].to_pylist()
    )
    assert (
        sum(
            row["doc_id"] in copy_counts
            for row in read_input_rows(folder, "labels")
            if not row["quality"]
        )
        <= 1
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, folder, docs, stage
):
    rows = [(n, docs[n]["text"], docs[n]["source"]) for n in (*range(40), 1, 1)]
    rows += [
        (None, docs[50]["text"], None),
        *((-1 - n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    input_df = make_documents_df(spark, rows, "doc_id long, text string, source string")
    assert preserves_input_columns(
        input_df, stage(spark, input_df, folder).orderBy("doc_id")
    )


def test_pipeline_on_empty_tables(spark, tmp_path):
    for name in TABLES:
        pq.write_table(sample(name)[:0], tmp_path / f"{name}.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and result_df.columns == [
        *sample("documents").column_names,
        "shard",
        "slot",
    ]
