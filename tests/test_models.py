"""Tests that models beat their baselines on held-out rows and recover patterns injected into synthetic data."""

import json
import random
from collections import Counter, defaultdict
from hashlib import md5
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from civicdesk.models import (
    closure,
    duplicates,
    field_mappings,
    forecast,
    segments,
    service_type,
    topics,
)
from civicdesk.plans import learning
from civicdesk.plans.inputs import read_clean
from civicdesk.schemas import REQUEST_DOCS, REQUEST_FEED
from civicdesk.sources.datasets import read_dataset
from tests.support import (
    assert_same_rows,
    make_clean_df,
    read_input_rows,
    collect_records,
    run_sql,
    collect_tuples,
    utc,
)


def _assign_split(record_id):
    return "test" if md5(record_id.encode()).hexdigest()[0] in "012" else "train"


def test_service_type_is_learned_from_comments(spark, sample_dir, tmp_path):
    documents_df = read_dataset(spark, sample_dir, "request_docs")
    result = service_type.predict_missing_type(documents_df, str(tmp_path / "model"))
    rows = collect_records(result.rows)

    assert len(rows) == sum(
        bool((row["comment"] or "").strip(" "))
        for row in read_input_rows(sample_dir, "request_docs")
    )
    assert all(
        row["subset"]
        == ("missing" if row["known_type"] is None else _assign_split(row["_id"]))
        for row in rows
    )
    label_counts = Counter(
        row["known_type"] for row in rows if row["subset"] == "train"
    )
    assert all(
        row["predicted_type"] in label_counts and 0 <= row["confidence"] <= 1
        for row in rows
    )
    test_rows = [row for row in rows if row["subset"] == "test"]
    assert result.score == pytest.approx(
        fmean(row["predicted_type"] == row["known_type"] for row in test_rows)
    )
    assert result.baseline == pytest.approx(
        fmean(
            label_counts.most_common(1)[0][0] == row["known_type"] for row in test_rows
        )
    )
    assert result.score >= result.baseline + 0.45

    uppercase_df = service_type.tokenize_comments(
        documents_df.selectExpr("* except (comment)", "upper(comment) as comment")
    )
    assert_same_rows(
        service_type.score_comments(
            PipelineModel.load(str(tmp_path / "model")), uppercase_df
        ),
        result.rows,
    )


@pytest.mark.parametrize(
    "known, predicted", [(None, None), ("", "")], ids=["no training rows", "one class"]
)
def test_service_type_handles_empty_or_single_class_training_set(
    spark, tmp_path, known, predicted
):
    documents_df = spark.createDataFrame(
        [{"_id": "A", "type": known, "comment": "?"}, {"_id": "B", "comment": "x"}],
        REQUEST_DOCS,
    )
    predictions_df = service_type.predict_missing_type(
        documents_df, str(tmp_path / "model")
    ).rows
    assert collect_tuples(predictions_df.select("predicted_type")) == [(predicted,)] * 2


def test_predicts_rare_service_from_out_of_vocabulary_words(spark, tmp_path):
    # Synthetic comments.
    examples = [("eau", f"fuite rue{n % 150}") for n in range(3000)]
    examples += [
        (spelling, "essaim guêpes frelons ruche")
        for spelling in ["Nuisibles"] * 3 + ["nuisibles"] * 9 + [None]
    ]
    rows = [
        {"_id": str(i), "type": service, "comment": comment}
        for i, (service, comment) in enumerate(examples)
    ]
    result = service_type.predict_missing_type(
        spark.createDataFrame(rows, REQUEST_DOCS), f"{tmp_path}/model", 100
    )
    assert (
        result.rows.filter("subset = 'missing'").first().predicted_type == "nuisibles"
    )


def test_closure_model_beats_base_rate(spark, sample_dir, tmp_path):
    result = closure.predict_resolution(
        read_clean(spark, sample_dir), str(tmp_path / "model")
    )
    rows = collect_records(result.rows)

    assert len(rows) == run_sql(sample_dir, "process_raw_zone").num_rows
    assert all(
        row["subset"] == _assign_split(row["id"]) and 0 <= row["p_closed"] <= 1
        for row in rows
    )
    base_rate = fmean(row["is_closed"] for row in rows if row["subset"] == "train")
    test_rows = [row for row in rows if row["subset"] == "test"]
    assert result.score == pytest.approx(
        fmean((row["p_closed"] - row["is_closed"]) ** 2 for row in test_rows)
    )
    assert result.baseline == pytest.approx(
        fmean((base_rate - row["is_closed"]) ** 2 for row in test_rows)
    )
    assert result.score <= 0.98 * result.baseline

    unseen_df = make_clean_df(
        spark, [{"type": "new", "commune": None, "date": "2040-01-01 00:00:00"}]
    )
    assert (
        0
        < closure.score_requests(PipelineModel.load(str(tmp_path / "model")), unseen_df)
        .first()
        .p_closed
        < 1
    )


def test_forecast_uses_training_months_only_and_beats_the_mean(spark, sample_dir):
    counts = defaultdict(Counter)
    for row in collect_records(run_sql(sample_dir, "process_raw_zone")):
        counts[row["commune"], row["type_service"]][
            (row["annee"] - 2023) * 12 + row["mois"] - 1
        ] += 1
    expected = [
        (
            *series_key,
            utc(2025, month, 1).date(),
            monthly_counts[23 + month],
            fmean(monthly_counts[i] for i in range(33)),
        )
        for series_key, monthly_counts in counts.items()
        for month in (10, 11, 12)
        if series_key[0] is not None
        and sum(monthly_counts[i] > 0 for i in range(33)) >= 12
    ]
    clean_df = read_clean(spark, sample_dir)
    result = forecast.forecast_monthly_demand(clean_df)
    assert_same_rows(result.rows.drop("forecast"), expected)
    assert result.score < result.baseline
    train_only_result = forecast.forecast_monthly_demand(
        clean_df.filter("annee * 100 + mois < 202510")
    )
    assert_same_rows(
        train_only_result.rows.drop("n_actual"), result.rows.drop("n_actual")
    )


def test_assigns_each_commune_to_nearest_centroid(spark, data_dir):
    rows = collect_records(learning.segment_communes(spark, data_dir))
    requests = collect_tuples(
        run_sql(data_dir, "process_raw_zone").select(["commune", "type_service"])
    )
    pair_counts, commune_counts, type_counts = Counter(requests), *map(
        Counter, zip(*requests, strict=True)
    )
    top_types = sorted(type_counts, key=lambda name: (-type_counts[name], name))[:10]
    assert {row["commune"]: row["n_requests"] for row in rows} == {
        c: n for c, n in commune_counts.items() if n >= 20 and c is not None
    }
    assert {row["segment"] for row in rows} == set(range(5))
    centroids = np.array(
        [
            np.mean([row["service_mix"] for row in rows if row["segment"] == i], axis=0)
            for i in range(5)
        ]
    )
    for row in rows:
        assert row["service_mix"] == [
            pair_counts[row["commune"], name] / row["n_requests"] for name in top_types
        ]
        distances = np.linalg.norm(centroids - row["service_mix"], axis=1)
        assert [distances[row["segment"]], distances.min()] == pytest.approx(
            [row["distance"]] * 2, abs=1e-8
        )


def test_identical_service_mixes_share_a_segment(spark):
    rows = [
        {"commune": commune, "type": name}
        for commune, name in (("A", "eau"), ("B", "eau"), ("C", "voirie"))
    ] * 20
    assignments = dict(
        collect_tuples(
            segments.segment_communes(make_clean_df(spark, rows)).select(
                "commune", "segment"
            )
        )
    )
    assert assignments["A"] == assignments["B"] == 1 - assignments["C"]


def test_extracts_topics_from_phrases_shared_across_services(spark):
    # Synthetic comments.
    rng = random.Random(5)
    subjects = {
        "eau": "borne fontaine",
        "voirie": "nid de poule",
        "déchets": "poubelle",
    }
    states = ["hors service", "en mauvais état", "à remplacer", "sans aucun suivi"]
    places = ["devant le stade", "près de l'école", "au carrefour", "sous le pont"]
    documents = []
    for i in range(900):
        service = rng.choice(list(subjects))
        comment = f"{rng.choice(['', '', 'URGENT : '])}{subjects[service]} {rng.choice(states)} {rng.choice(places)}."
        documents.append(
            {
                "_id": str(i),
                "type": service,
                "comment": "mot. " * (500 if i == 0 else 0) + comment,
            }
        )
    documents += [{"_id": "none"}, {"_id": "blank", "comment": " "}]

    topics_df = topics.comment_topics(spark.createDataFrame(documents, REQUEST_DOCS))
    counts = {
        theme: sum(theme in d.get("comment", "").lower() for d in documents)
        for theme in [*states, *places, "urgent"]
    }
    assert_same_rows(
        topics_df.select("theme", "n_comments", "share"),
        [(theme, n, n / 900) for theme, n in counts.items()],
    )


def test_topics_merge_related_phrases_and_keep_long_phrases_intact(spark):
    # Synthetic comments.
    long_phrase = "personne ne vient jamais voir ce qui se passe ici"
    suffixes = ["depuis trois jours"] * 3 + [
        "depuis des semaines",
        "depuis des semaines, depuis trois jours",
        long_phrase,
    ]
    subjects = {
        "eau": "robinet",
        "voirie": "trottoir",
        "déchets": "poubelle",
        "marché": "étal",
        "bus": "abri",
    }
    examples = [
        (service, f"Bonjour, {subjects[service]} {suffix}")
        for service in subjects
        for suffix in suffixes
    ] * 6
    rows = [
        {"_id": str(i), "type": service, "comment": comment}
        for i, (service, comment) in enumerate(examples)
    ]
    assert collect_tuples(
        topics.comment_topics(
            spark.createDataFrame(rows, REQUEST_DOCS), min_share=0.05
        ).drop("share")
    ) == [
        ("depuis trois jours", 150, "depuis trois jours, depuis des semaines"),
        (long_phrase, 30, long_phrase),
    ]


def _generate_requests_with_duplicates(rng, n_requests, n_duplicates):
    """Generate synthetic documents, duplicating the first ``n_duplicates`` with a different schema and spelling."""
    documents = []
    for n in range(n_requests):
        service = f"sérvice {rng.randrange(12)}"
        commune = f"Côte-{rng.randrange(60)}"
        district = f"Q{rng.randrange(20)}"
        month = rng.randint(1, 12)
        day = rng.randint(1, 28)
        comment = rng.choice(
            [None, "RAS", f"fuite devant le numéro {n}", f"fuite devant le numéro {n}"]
        )
        location = {"city": commune, "district": district}
        documents.append(
            {
                "_id": f"A{n}",
                "type": service,
                **location,
                "created": f"2025-{month:02}-{day:02}",
                "comment": comment,
            }
        )
        if n < n_duplicates:
            payload = {
                "type": service.upper(),
                "commune": commune.replace("ôte-", "ote "),
                "quartier": district,
            }
            extra_fields = {
                "created_at": f"{day:02}/{month:02}/2025",
                "comment": comment and comment.title() + " !",
            }
            documents.append(
                {"_id": f"B{n}", "event": {"payload": payload}, **extra_fields}
            )
    return documents


def test_detects_injected_duplicates(spark):
    documents = _generate_requests_with_duplicates(random.Random(6), 1500, 150)
    exact_copies = [{**documents[0], "_id": f"C{n}"} for n in range(12)]
    matches = collect_records(
        duplicates.match_duplicate_requests(
            spark.createDataFrame(
                [*documents, *exact_copies, {"_id": ""}], REQUEST_DOCS
            )
        )
    )
    actual_pairs = {
        (row["_id"], row["duplicate_of"])
        for row in matches
        if row["_id"] != row["duplicate_of"]
    }
    expected_pairs = {(f"B{n}", f"A{n}") for n in range(150)} | {
        (doc["_id"], "A0") for doc in exact_copies
    }
    assert len(actual_pairs & expected_pairs) >= 0.95 * max(
        len(actual_pairs), len(expected_pairs)
    )
    assert all(
        (0.9 <= row["match_probability"] <= 1) == (row["group_size"] > 1)
        for row in matches
    )


def test_matches_resubmissions_with_typos_but_not_distinct_reports_of_same_incident(
    spark,
):
    # Synthetic reports.
    def make_report(request_id, offset_seconds, comment, commune="Bréval"):
        payload = {"type": "eau", "commune": commune, "quartier": "Port"}
        return {
            "_id": request_id,
            "event": {"timestamp": 1_740_000_000 + offset_seconds, "payload": payload},
            "comment": comment,
        }

    subjects = ("robinet", "forage", "conduite", "vanne", "compteur")
    states = ("cassé", "à sec", "qui fuit", "bouché")
    comments = (
        [f"{subject} {state}" for subject in subjects for state in states]
        + ["RAS"] * 8
        + [None] * 12
    )
    incident_reports = [
        make_report(f"I{i:02}", 200 * i, comment) for i, comment in enumerate(comments)
    ]
    resubmissions = [
        make_report("J00", 0, "robinnet cassé"),
        make_report("J05", 1000, "Forage à sec !", "Brévall"),
    ]
    other_requests = _generate_requests_with_duplicates(random.Random(6), 600, 60)
    documents_df = spark.createDataFrame(
        [*other_requests, *incident_reports, *resubmissions], REQUEST_DOCS
    )
    matches_df = duplicates.match_duplicate_requests(documents_df).filter(
        "_id > 'I' and group_size > 1"
    )
    assert_same_rows(
        matches_df["_id", "duplicate_of"],
        [("I00", "I00"), ("J00", "I00"), ("I05", "I05"), ("J05", "I05")],
    )


def test_infers_field_mappings_for_new_schema_from_values(spark, sample_dir):
    feed = []
    for i, row in enumerate(collect_records(run_sql(sample_dir, "process_raw_zone"))):
        document = {
            "numero": row["id"],
            "nature": row["type_service"].upper(),
            "lieu": {"ville": row["commune"], "secteur": row["quartier"]},
            "etat": row["statut"],
            "jour": row["date_demande"].strftime("%m/%d/%Y"),
            "instant": int(row["date_demande"].timestamp()),
            "etage": i,
            "urgent": False,
            "status": "open",
        }
        feed.append((i, utc(2025, 1, 1), json.dumps(document)))
    feed = spark.createDataFrame([*feed, (-1, utc(2025, 1, 1), None)], REQUEST_FEED)
    suggestions_df = field_mappings.suggest_field_mappings(
        feed, read_dataset(spark, sample_dir, "stored_docs")
    )
    assert_same_rows(
        suggestions_df.select("field_path", "target", "date_format"),
        [
            ("numero", "id", None),
            ("nature", "type", None),
            ("lieu.ville", "commune", None),
            ("lieu.secteur", "quartier", None),
            ("etat", "statut", None),
            ("jour", "date", "MM/dd/yyyy"),
            ("instant", "date", "epoch seconds"),
            ("etage", None, None),
            ("urgent", None, None),
        ],
    )
