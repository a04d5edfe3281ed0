"""Generate a small synthetic dataset covering the edge cases that the schemas allow.

A third of each input is skewed to one key or location, timestamps have ties, and text is deliberately corrupted.
"""

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")
TIMESTAMP_TYPE = pa.timestamp("us", "UTC")

TYPES = [
    "eau",
    "eau",
    "voirie",
    "éclairage",
    "Éclairage",
    "e\u0301clairage",
    "EAU ",
    "",
    "--",
    "x" * 101,
    "🚧" * 100,
]
COMMUNES = [
    "Aval",
    "Bréval",
    "Breval",
    "BRÉVAL\u00a0",
    "Côte-Nord",
    "Cote Nord",
    "Avl",
    "",
    " ",
    "\uffee",
    "🙂",
    "y" * 101,
]
DISTRICTS = ["Centre", "Centre", "Port", "", "z" * 101]
STATUSES = [
    "ouverte",
    "open",
    "ouvert",
    "pending",
    "en_cours",
    "fermée",
    "closed",
    "resolu",
    "terminé",
]
STATUSES += ["Résolu", "EN COURS", "doublon", "", "s" * 51]
INVALID_TIMES = [
    None,
    "",
    "inconnue",
    "2025-02-29 00:00:00",
    "2025-03-01",
    "2025-3-01 00:00:00",
    "2025-03-01 24:00:00",
]
INVALID_TIMES += [
    "2025-03-01T00:00:00",
    " 2025-03-01 00:00:00",
    "2025-03-01 00:00:00\n",
    "2025-03-01 00:00:60",
]
INVALID_TIMES += [
    "0000-01-01 00:00:00",
    "2025-03-01 00:00:00.5",
    "２０２５-03-01 00:00:00",
]
EXTREME_TIMES = [
    "0001-01-03 00:00:00",
    "1582-10-10 12:00:00",
    "1969-12-31 23:59:59",
    "9999-12-29 23:59:59",
]
EXTREME_TIMES += [
    "2025-09-28 03:00:00",
    "2024-02-29 23:59:59",
    "2024-03-15 12:00:00",
    "2024-12-31 23:59:59",
]
INVALID_POINTS = [
    (None, None),
    (15.0, None),
    (0.0, 0.0),
    (-0.0, 0.0),
    (NAN, -42.0),
    (INF, 1.0),
    (-42.0, 15.0),
    (15e6, -42e6),
]
INVALID_POINTS += [
    (999.99999994, 1.0),
    (999.99999996, 1.0),
    (15.00000005, -42.00000005),
    (91.0, 0.0),
]
BOUNDARY_POINTS = [
    (90.0, 10.0),
    (90.0, -170.0),
    (10.0, 180.0),
    (10.0, -179.9999),
    (0.0, 0.0004),
    (-0.0004, 0.0),
]
DATE_STRINGS = [
    "01/03/2025",
    "2025-03-01",
    "2025/03/02",
    "1/3/2025",
    "31/02/2025",
    "2025-3-1",
    "  2025/3/01 08:30",
    "",
    "hier",
]
DATE_STRINGS += [
    "2025-03-01T10:00",
    "0000-01-01",
    "0001-01-01",
    "29/02/2024",
    "2025-03-01\n",
    "25-03-01",
]
EPOCHS = [
    0,
    -1,
    1740787200,
    1740873599,
    1740787200123,
    253402300799,
    253402300800,
    -62135596801,
    2**63 - 1,
    -(2**63),
]
LOCATIONS = [
    "Aval",
    "Aval\n",
    "Aval\r",
    "Côte-Nord",
    " ",
    "",
    "15.5,-42",
    " 15.5 , -42.25 ",
    "0,0",
    "95,10",
    "1.,2",
    "77",
]
LOCATIONS += [
    '{"lon": -42, "lat": 1.5e1}',
    '{"lat": "15", "lon": -42}',
    '{"lat": 15, "lon": 1} x',
    '{"lat": 0, "lon": 0}',
]
NON_OBJECT_PAYLOADS = [
    "",
    "null",
    "[]",
    '[{"_id": "A"}]',
    '"{}"',
    "7",
    '{"_id": "A"',
    '{"_id": "A"} x',
    '{"_id":"A"}\n{"_id":"B"}',
]
NON_OBJECT_PAYLOADS += [
    "{'_id': 'A'}",
    '{"_id":"A"},{"_id":"B"}',
    '{"status": "open", "_id": "A", "event": 3, }x',
]

TEXT_FIELDS = {
    **dict.fromkeys(
        ["type", "type_demande", "service", "category", "service_type"], TYPES
    ),
    **dict.fromkeys(
        [
            "created_at",
            "event_date",
            "date_creation",
            "created",
            "date_signalement",
            "date",
        ],
        DATE_STRINGS,
    ),
    **dict.fromkeys(["status", "statut", "state"], STATUSES),
    "city": COMMUNES,
    "district": DISTRICTS,
    "localisation": LOCATIONS,
    "comment": [
        "",
        " ",
        "RAS",
        'on nous dit "bientôt"\n🙏',
        "fuite d'eau devant le stade",
        "Fuite d'EAU devant le stade",
    ],
}


def _random_timestamp(rng, days=400):
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(
        hours=12 * rng.randrange(2 * days), microseconds=rng.choice([0, 0, 7])
    )


def _fields(rng, fill_rate):
    fields = {
        name: rng.choice(values)
        for name, values in TEXT_FIELDS.items()
        if rng.random() < fill_rate
    }
    if rng.random() < fill_rate:
        fields["location"] = {"commune": rng.choice([None, *COMMUNES])}
    if rng.random() < fill_rate:
        payload = {
            "type": rng.choice(TYPES),
            "commune": rng.choice([None, *COMMUNES]),
            "quartier": rng.choice(DISTRICTS),
        }
        fields["event"] = {
            "timestamp": rng.choice([None, *EPOCHS]),
            "payload": rng.choice([None, payload, payload]),
        }
    return fields


def _random_document(rng):
    """Generate a document or patch whose fields may be null or have an unexpected type."""
    document = _fields(rng, rng.choice([0, 0.1, 0.3]))
    if rng.random() < 0.7:
        document["status"] = rng.choice(STATUSES)
    if rng.random() < 0.3:
        name = rng.choice(
            [
                "status",
                "type",
                "city",
                "event",
                "location",
                "tags",
                "a.b",
                "a",
                'quo"te',
                "é",
                "\uffee",
                "🙂",
                "",
            ]
        )
        document[name] = rng.choice(
            [
                None,
                3,
                "3",
                1.5,
                True,
                [],
                [1, {"b": 2}],
                {"b": {"c": None}},
                {"timestamp": "86400"},
            ]
        )
    key = (
        "HOT"
        if rng.random() < 1 / 3
        else rng.choice(
            [f"K-{rng.randrange(60)}"] * 8 + [rng.randrange(4), None, "", 'é"\\']
        )
    )
    key_field = rng.choice(["_id", "_id", "request_id", "event", "id"])
    if key_field != "event":
        document[key_field] = key
    elif isinstance(document.setdefault("event", {}), dict):
        document["event"]["id"] = key
    return document


def _serialize(rng, value):
    return json.dumps(
        value,
        ensure_ascii=rng.random() < 0.5,
        sort_keys=rng.random() < 0.5,
        indent=rng.choice([None, 1]),
    )


def upload_files(rng):
    contents = [
        _serialize(rng, [_random_document(rng) for _ in range(rng.randrange(12))])
        for _ in range(70)
    ]
    contents += [
        "",
        "{}",
        "[]",
        " [ ] ",
        "[{}, null]",
        "[3, {}]",
        "[{}] x",
        "[{}][{}]",
        "[{},]",
        '[{"a": NaN}]',
        '["{}"]',
    ]
    contents += [
        '[{"_id": "HOT", "a": 1, "a": {"b": 1, "b": 2}}]',
        '[{"_id": false}, {}, {"_id": "ALONE"}]',
    ]
    rng.shuffle(contents)
    rows = [
        (-n, "same.json", _random_timestamp(rng, 20) + timedelta(days=170), content)
        for n, content in enumerate(contents)
    ]
    return {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "received_at": TIMESTAMP_TYPE,
        "content": pa.string(),
    }, rows


def stored_docs(rng):
    docs = (
        [_serialize(rng, _random_document(rng)) for _ in range(40)]
        + NON_OBJECT_PAYLOADS
        + ['{"a.b": 1, "a": {"b": 2}}']
    )
    rng.shuffle(docs)
    rows = [(f"K-{n + 30}", doc) for n, doc in enumerate(docs)] + [
        ("HOT", '{"kept": true, "status": "open"}')
    ]
    return {"_id": pa.string(), "doc": pa.string()}, rows


def request_feed(rng):
    documents = [_random_document(rng) for _ in range(500)]
    payloads = (
        [_serialize(rng, document) for document in documents + documents[:60]]
        + NON_OBJECT_PAYLOADS
        + ["{}", " { } "]
    )
    rng.shuffle(payloads)
    rows = [
        (-n, _random_timestamp(rng, 90), payload) for n, payload in enumerate(payloads)
    ] + [(2**40, datetime(2026, 1, 9, tzinfo=UTC), None)]
    return {"feed_id": pa.int64(), "sent_at": TIMESTAMP_TYPE, "doc": pa.string()}, rows


def request_docs(rng):
    payload_type = pa.struct(
        dict.fromkeys(["type", "commune", "quartier"], pa.string())
    )
    schema = dict.fromkeys(
        ["_id", "request_id", "ref", "id", *TEXT_FIELDS], pa.string()
    )
    schema["event"] = pa.struct(
        {"id": pa.string(), "timestamp": pa.int64(), "payload": payload_type}
    )
    schema["location"] = pa.struct({"commune": pa.string()})
    rows = []
    for key in ["", " ", "\uffee", "🙂", *(f"D-{n}" for n in range(500))]:
        document = {"_id": key, **_fields(rng, 0.25)}
        shared_id = (
            "HOT"
            if rng.random() < 1 / 3
            else rng.choice([None, "", "  ", "\t", f"D-{rng.randrange(600)}"])
        )
        document[rng.choice(["request_id", "ref", "id"])] = shared_id
        rows.append(tuple(document.get(name) for name in schema))
    return schema, rows


def raw_requests(rng):
    def make_row():
        is_hot_key = rng.random() < 1 / 3
        nearby_point = round(
            15 + rng.gauss(0, 0.002 if is_hot_key else 0.03), 6
        ), round(-42 + rng.gauss(0, 0.002 if is_hot_key else 0.03), 6)
        requested_at = datetime(2025, 2, 1) + timedelta(
            days=rng.choice([9, 20, rng.randrange(70)]), hours=rng.choice([0, 0, 6, 17])
        )
        return (
            (
                "HOT"
                if rng.random() < 0.2
                else rng.choice([f"R-{rng.randrange(700)}"] * 30 + ["", "i" * 256])
            ),
            "eau" if is_hot_key else rng.choice([None, *TYPES]),
            "Aval" if is_hot_key else rng.choice([None, None, *COMMUNES]),
            "Centre" if is_hot_key else rng.choice([None, *DISTRICTS]),
            rng.choice(
                [str(requested_at)] * 5 + [rng.choice(INVALID_TIMES + EXTREME_TIMES)]
            ),
            *rng.choice(
                [nearby_point] * 3 + [rng.choice(INVALID_POINTS + BOUNDARY_POINTS)]
            ),
            rng.choice(STATUSES),
            rng.choice(["mobile", "mobile", "guichet", "Mobile", "", "o" * 51]),
            _random_timestamp(rng),
        )

    rows = [make_row() for _ in range(1200)]
    schema = dict.fromkeys(["id", "type", "commune", "quartier", "date"], pa.string())
    schema |= {
        "latitude": pa.float64(),
        "longitude": pa.float64(),
        "statut": pa.string(),
        "source_donnees": pa.string(),
    }
    return schema | {"date_ingestion": TIMESTAMP_TYPE}, rows + rows[:100]


def commune_registry(rng):
    schema = {
        "commune_id": pa.int64(),
        "commune": pa.string(),
        "region_name": pa.string(),
        "population": pa.int64(),
    }
    return schema | {"latitude": pa.float64(), "longitude": pa.float64()}, [
        (7, "Aval", "Ouest", 1200, 15.0, -42.0),
        (3, "Aval", "Est", 800, 15.0, -42.0),
        (4, "Bréval", "Ouest", None, 15.05, -42.05),
        (5, "Côte-Nord", None, 300, 14.9, -41.95),
        (6, "Breval", "Sud", 0, None, -42.0),
        (8, "Ax", "Ouest", -5, NAN, INF),
        (9, "", "Est", 50, 0.0, 0.0),
        (10, "Antipode", "Est", 10, 10.0, 179.95),
    ]


def write_data_folder(folder, on_top_of=None, seed=7, empty=False):
    """Write the six input tables to ``folder``. ``on_top_of`` adds another folder's rows; ``empty`` omits the synthetic ones."""
    for generate_table in (
        upload_files,
        stored_docs,
        request_feed,
        request_docs,
        raw_requests,
        commune_registry,
    ):
        schema, rows = generate_table(random.Random(seed))
        rows = [] if empty else [dict(zip(schema, row, strict=True)) for row in rows]
        if on_top_of:
            rows += pq.read_table(
                f"{on_top_of}/{generate_table.__name__}.parquet"
            ).to_pylist()
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)),
            f"{folder}/{generate_table.__name__}.parquet",
        )
    return str(folder)
