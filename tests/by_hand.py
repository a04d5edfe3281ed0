"""Brute-force reference implementations in plain Python for the JSON rules that SQL cannot express."""

import json
import re
from collections import Counter, namedtuple
from datetime import datetime, timedelta
from hashlib import md5
from types import SimpleNamespace

from tests.support import read_input_rows

Harmonized = namedtuple("Harmonized", "id type commune quartier date statut")

ABSENT = object()
OPEN_STATUSES = {"ouverte", "open", "ouvert", "pending", "en_cours"}
CLOSED_STATUSES = {"fermée", "closed", "resolu", "terminé"}


def parse_json(text, expected_type=dict):
    """Parse standard JSON, returning None if the text is invalid or the value is not of ``expected_type``."""
    try:
        value = json.loads(text or "", parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, expected_type) else None


def to_canonical_json(value):
    return json.dumps(value, ensure_ascii=False, sort_keys=True, separators=(",", ":"))


def get_at_path(value, path):
    for name in path.split("."):
        value = value.get(name, ABSENT) if isinstance(value, dict) else ABSENT
    return value


def without_id(document):
    return {name: value for name, value in document.items() if name != "_id"}


def derive_key(document):
    """Return a document's key, the source of that key, and the document's hash."""
    digest = md5(json.JSONEncoder(sort_keys=True).encode(document).encode()).hexdigest()
    candidates = {
        path: get_at_path(document, path) for path in ("_id", "event.id", "request_id")
    } | {"hash": digest}
    source = next(
        path
        for path, value in candidates.items()
        if value is not ABSENT and (value or path != "_id")
    )
    return str(candidates[source]), source, digest


def read_stored_collection(data_dir):
    return {
        row["_id"]: without_id(parse_json(row["doc"]) or {})
        for row in read_input_rows(data_dir, "stored_docs")
    }


def load(data_dir, collection, file_filter=lambda file: True):
    """Upsert the uploads in ``data_dir`` field by field. Return the resulting collection, per-file counts and change log."""
    state = dict(collection)
    file_stats = []
    changes = []
    uploads = filter(file_filter, read_input_rows(data_dir, "upload_files"))
    for file in sorted(uploads, key=lambda row: (row["received_at"], row["file_id"])):
        elements = parse_json(file["content"], list)
        accepted = elements is not None and all(
            isinstance(element, dict) for element in elements
        )
        outcomes = Counter()
        for pos, document in enumerate(elements if accepted else []):
            key = derive_key(document)[0]
            existing = state.get(key)
            state[key] = {**(existing or {}), **without_id(document)}
            if existing is None:
                outcomes["inserted"] += 1
                continue
            outcomes[
                (
                    "modified"
                    if to_canonical_json(existing) != to_canonical_json(state[key])
                    else "same"
                )
            ] += 1
            for name, value in state[key].items():
                old_json = (
                    to_canonical_json(existing[name]) if name in existing else None
                )
                if old_json != to_canonical_json(value):
                    changes.append(
                        (
                            file["file_id"],
                            pos,
                            name,
                            key,
                            "changed" if old_json else "added",
                            old_json,
                            to_canonical_json(value),
                        )
                    )
        counts = (
            outcomes.total(),
            outcomes["inserted"],
            outcomes["modified"] + outcomes["same"],
            outcomes["modified"],
        )
        file_stats.append((file["file_id"], accepted, *counts, len(state)))
    return SimpleNamespace(collection=state, files=file_stats, changes=changes)


def read_deliveries(data_dir):
    """Return the feed's JSON objects in delivery order, as (row, document) pairs."""
    rows = sorted(
        read_input_rows(data_dir, "request_feed"),
        key=lambda row: (row["sent_at"], row["feed_id"]),
    )
    return [
        (row, document)
        for row in rows
        if (document := parse_json(row["doc"])) is not None
    ]


def replay_feed(data_dir):
    """Return the merged document, delivery count and last delivery time for each key in the feed."""
    state = {}
    for row, document in read_deliveries(data_dir):
        key = derive_key(document)[0]
        existing, n_deliveries, _ = state.get(key, ({}, 0, None))
        state[key] = existing | without_id(document), n_deliveries + 1, row["sent_at"]
    return state


def _parse_date(text, pattern):
    match = re.fullmatch(
        pattern.format(
            y="(?P<year>[0-9]{4})", m="(?P<month>[0-9]{2})", d="(?P<day>[0-9]{2})"
        ),
        text or "",
    )
    try:
        return match and str(
            datetime(
                **{name: int(digits) for name, digits in match.groupdict().items()}
            )
        )
    except ValueError:
        return None


def _parse_epoch(seconds):
    try:
        return (
            str(datetime(1970, 1, 1) + timedelta(seconds=seconds))
            if type(seconds) is int
            else None
        )
    except OverflowError:
        return None


def harmonize_document(key, document):
    """Map a JSON document to the raw zone columns."""

    def get_text(path):
        value = get_at_path(document, path)
        return (
            None
            if value in (None, ABSENT)
            else value if isinstance(value, str) else to_canonical_json(value)
        )

    def coalesce(paths, *fallbacks):
        return next(
            (
                value
                for value in [*map(get_text, paths.split()), *fallbacks]
                if value is not None
            ),
            None,
        )

    place_match = re.fullmatch(
        "[A-Za-zÀ-ÿ ]+(\r\n|[\n\r\x85\u2028\u2029])?", get_text("localisation") or ""
    )
    patterns = {"created_at": "{d}/{m}/{y}", "event_date": "{y}/{m}/{d}"}
    date_fields = (
        "created_at",
        "date_creation",
        "event_date",
        "created",
        "date_signalement",
    )
    dates = [
        _parse_date(get_text(name), patterns.get(name, "{y}-{m}-{d}"))
        for name in date_fields
    ]
    return Harmonized(
        coalesce("event.id request_id", key),
        coalesce("event.payload.type type type_demande service category service_type"),
        coalesce(
            "event.payload.commune city location.commune",
            place_match and place_match.string,
        ),
        coalesce("event.payload.quartier district"),
        coalesce("", _parse_epoch(get_at_path(document, "event.timestamp")), *dates),
        coalesce("status statut state", "ouverte"),
    )


def compute_location_summary(collection):
    statuses_by_group = {}
    for key, document in collection.items():
        _, service, commune, _, date, status = harmonize_document(key, document)
        if None not in (service, commune, date):
            statuses_by_group.setdefault((service, commune), []).append(status)
    counts = {
        group: (
            len(statuses),
            sum(s in OPEN_STATUSES for s in statuses),
            sum(s in CLOSED_STATUSES for s in statuses),
        )
        for group, statuses in statuses_by_group.items()
    }
    return [
        (*group, n, n_open, n_closed, n_closed / n * 100)
        for group, (n, n_open, n_closed) in counts.items()
    ]


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        smaller, larger = sorted((components[a], components[b]), key=len)
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    min_nodes = {
        id(component): min(component)
        for component in {
            id(component): component for component in components.values()
        }.values()
    }
    return {node: min_nodes[id(component)] for node, component in components.items()}
