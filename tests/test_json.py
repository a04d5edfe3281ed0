"""Tests for JSON canonicalization and strict field parsing on synthetic malformed and edge-case input."""

import json
import tracemalloc
from hashlib import md5
from inspect import isgeneratorfunction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sort_array

from civicdesk.analytics.lifecycle import read_deliveries
from civicdesk.functions import json_text
from civicdesk.functions.json_fields import parse_object
from civicdesk.functions.json_text import canonical_object
from civicdesk.jobs.load import load_documents
from civicdesk.operators.intake import FEED_ORDER, add_delivery_keys
from civicdesk.operators.json_shapes import with_array_check, with_object_paths
from civicdesk.operators.upsert import collapse_batch
from civicdesk.schemas import REQUEST_FEED, UPLOAD_FILES
from tests.awkward import NON_OBJECT_PAYLOADS
from tests.support import assert_same_rows, collect_tuples, utc

NON_STANDARD_JSON = [
    '{"a":NaN}',
    '{"a":-Infinity}',
    '{"a":01}',
    '{"a":1,}',
    '{"a":"x\ty"}',
    '{"a":"\\x"}',
    "\ufeff{}",
    "{a:1}",
]
NON_STANDARD_JSON += [
    '{"a":1}]}',
    '{"a":1},{"_end_mark":true}]}',
    '{"event":"x","a":[1,,2]}',
    '{"a":1 /* */}',
    '{"a":+1}',
    None,
]

CANONICAL_JSON_CASES = {
    ' { "b" : [ 1 , {"z":null,"y":true} ] , "a" : "\\u00e9\\/" } ': '{"a":"é/","b":[1,{"y":true,"z":null}]}',
    '{"a":1,"a":{"x":1,"x":2}}': '{"a":{"x":2}}',
    '{"n":[1.0,1.50,1e3,-0,-0.0,1.5E-7,100,0.10]}': '{"n":[1,1.5,1000,0,0,0.00000015,100,0.1]}',
    '{"n":123456789012345678901234567890123456789012345.50}': '{"n":123456789012345678901234567890123456789012345.5}',
    '{"n":1e999999999}': '{"n":1e999999999}',
    '{"n":[10e999,0.1E+1001,-12.50e-2000,-12.5e-1]}': '{"n":[1e1000,1e1000,-125e-2001,-1.25]}',
    '{"\\ud83d\\ude00":1,"\\uffff":2,"z":3}': '{"z":3,"\uffff":2,"😀":1}',
    '{"s":"\\u0008\\u001F\\u007f\\u2028\\ud83d"}': '{"s":"\\b\\u001f\x7f\u2028\\ud83d"}',
    '{"a b":1,"a":2,"a\\"":3,"a\\n":4,"a#":5,"":6}': '{"":6,"a":2,"a\\n":4,"a b":1,"a\\"":3,"a#":5}',
    '{"deep":' + "[" * 900 + "]" * 900 + "}": '{"deep":' + "[" * 900 + "]" * 900 + "}",
}


def _make_nested_json(depth):
    return "[" * depth + "]" * depth


def _make_feed_df(spark, payloads):
    return spark.createDataFrame(
        [(i, utc(2025, 1, 1), text) for i, text in enumerate(payloads)], REQUEST_FEED
    )


def _collect_in_feed_order(df, *columns):
    return collect_tuples(df.orderBy("feed_id").select(*columns))


@pytest.mark.parametrize(
    "read",
    [
        canonical_object,
        lambda doc: parse_object(doc, {}),
        lambda doc: parse_object(doc, {"event.id": "variant"}),
    ],
    ids=["canonical", "no fields", "nested field"],
)
def test_accepts_only_single_valid_json_object(spark, read):
    invalid = NON_OBJECT_PAYLOADS + NON_STANDARD_JSON
    valid = [*CANONICAL_JSON_CASES, "{}", '{"event":""}', '{"event":[{"id":1}]}']
    rows = _collect_in_feed_order(
        _make_feed_df(spark, invalid + valid), "doc", read(col("doc")).isNotNull()
    )
    assert [text for text, is_accepted in rows if is_accepted] == valid


def test_canonicalizes_json(spark):
    assert _collect_in_feed_order(
        _make_feed_df(spark, CANONICAL_JSON_CASES), "doc", canonical_object("doc")
    ) == list(CANONICAL_JSON_CASES.items())


def test_collapse_batch_produces_canonical_json(spark):
    collapsed_df = collapse_batch(
        add_delivery_keys(_make_feed_df(spark, CANONICAL_JSON_CASES)), FEED_ORDER
    )
    assert sorted(doc for _, doc in collect_tuples(collapsed_df)) == sorted(
        CANONICAL_JSON_CASES.values()
    )


def test_hash_key_preserves_number_literals_and_escapes_to_ascii(spark):
    payloads = [
        '{"b":[1.50,1E3],"a":"é😀\\n\x7f"}',
        '{ "a":"\\u00E9\\ud83d\\ude00\\u000a\\u007f", "b":[1.50, 1E3] }',
    ]
    digest = md5(
        b'{"a": "\\u00e9\\ud83d\\ude00\\n\\u007f", "b": [1.50, 1E3]}'
    ).hexdigest()
    assert (
        _collect_in_feed_order(
            add_delivery_keys(_make_feed_df(spark, payloads)), "_id", "key_source"
        )
        == [(digest, "hash")] * 2
    )


def test_key_precedence(spark):
    cases = {
        '{"_id":"A","event":{"id":"B"},"request_id":"C"}': ("A", "_id"),
        '{"_id":"0"}': ("0", "_id"),
        '{"_id":"null"}': ("null", "_id"),
        '{"_id":"a\\"\\u00e9\\n"}': ('a"é\n', "_id"),
        '{"_id":-12345678901234567890123}': ("-12345678901234567890123", "_id"),
        '{"_id":0,"event":{"id":7},"request_id":"C"}': ("7", "event.id"),
        '{"_id":false,"event":{"id":null},"request_id":"C"}': ("None", "event.id"),
        '{"_id":"","event":{"id":""}}': ("", "event.id"),
        '{"_id":null,"event":{"payload":{"id":"B"}},"request_id":0}': (
            "0",
            "request_id",
        ),
        '{"event":"{\\"id\\":\\"B\\"}","request_id":null}': ("None", "request_id"),
        '{"event":[{"id":"B"}],"request_id":"C"}': ("C", "request_id"),
        '{"_id":"A","_id":"","request_id":"C"}': ("C", "request_id"),
    }
    assert _collect_in_feed_order(
        add_delivery_keys(_make_feed_df(spark, cases)), "_id", "key_source"
    ) == list(cases.values())


def test_read_deliveries_accepts_only_strings_and_integers(spark):
    cases = {
        '{"_id":7,"status":3,"statut":null,"state":"open"}': ("7", "open"),
        '{"_id":0,"event":{"id":""},"request_id":"0","status":""}': ("0", ""),
        '{"_id":1.0,"event":"B","request_id":true,"status":["open"]}': (None, None),
        '{"_id":12345678901234567890123,"status":"a","status":"b"}': (
            "12345678901234567890123",
            "b",
        ),
        '{"event":{"id":"A","id":"B"},"other":{"x":1,"x":2},"status":"a","status":null}': (
            "B",
            None,
        ),
        '{"_id":"A","status":"open"} trailing': (None, None),
        f'{{"event":{{"id":{"9" * 1200}}},"status":"open"}}': ("9" * 1200, "open"),
        f'{{"_id":5,"status":"open","deep":{_make_nested_json(1100)}}}': ("5", "open"),
    }
    assert _collect_in_feed_order(
        read_deliveries(_make_feed_df(spark, cases)), "request_key", "statut"
    ) == list(cases.values())


def test_handles_deeply_nested_json(spark):
    text = f'{{"deep":{_make_nested_json(30_000)}}}'
    assert _collect_in_feed_order(
        _make_feed_df(spark, [text, text[:-2] + "}"]), canonical_object("doc")
    ) == [(text,), (None,)]


def test_json_shapes_match_python_udfs_and_skip_fallback_for_typical_input(
    spark, monkeypatch
):
    typical_docs = [
        "{}",
        '{"a":{"b":{"c":7}},"s":"{\\"x\\":1}","n":null,"t":true,"l":[{"z":1}],"e":{}}',
    ]
    payloads = [
        *typical_docs,
        *CANONICAL_JSON_CASES,
        *NON_OBJECT_PAYLOADS,
        *NON_STANDARD_JSON,
        '{"a":{"b":{"c":{"d":1}}}}',
        "{} x",
        "{},1",
    ]
    feed_df = _make_feed_df(
        spark,
        [
            *payloads,
            *(f"[{{}},{text}]" for text in payloads),
            "[]",
            "[] []",
            "[],1",
            '"[]"',
        ],
    )

    def collect_shapes(df):
        return _collect_in_feed_order(
            with_array_check(with_object_paths(df, "doc"), "doc"),
            sort_array("paths"),
            "parsed",
        )

    assert collect_shapes(feed_df) == _collect_in_feed_order(
        feed_df, sort_array(json_text.object_paths("doc")), json_text.check_array("doc")
    )
    for name in ("object_paths", "check_array"):
        stub_col = getattr(json_text, name)(lit(""))
        monkeypatch.setattr(json_text, name, lambda text, stub_col=stub_col: stub_col)
    assert (None, None) not in collect_shapes(
        _make_feed_df(spark, [*typical_docs, "[]", f"[{typical_docs[1]},3]"])
    )


@pytest.mark.parametrize("parse", [json_text.split_array, json_text.object_members])
def test_large_batch_is_not_fully_materialized_as_python_objects(monkeypatch, parse):
    monkeypatch.setattr(F, "arrow_udf", lambda func, _: lambda text: func)
    udf_func = parse("text")
    document = {"_id": "A", "comment": "x" * 10_000}
    batch = pa.array(
        [json.dumps([document] if parse is json_text.split_array else document), None]
        * 2_000
    )
    tracemalloc.start()
    try:
        results = (
            udf_func(iter([batch]))
            if isgeneratorfunction(udf_func)
            else [udf_func(batch)]
        )
        assert sum(map(len, results)) == len(batch)
        assert tracemalloc.get_traced_memory()[1] < batch.nbytes / 4
    finally:
        tracemalloc.stop()


def test_udf_results_stay_row_aligned_across_batch_slices(spark):
    doc_expr = "if(id % 7 = 0, null, to_json(named_struct('n', id, 'pad', repeat('é', int(id % 5) * 200000)))) as doc"
    df = (
        spark.range(30, numPartitions=1)
        .selectExpr("id", doc_expr)
        .selectExpr("*", "concat('[', doc, ']') as file")
    )
    result_df = df.select(
        "id",
        json_text.object_members("doc")["n"].alias("of_object"),
        json_text.split_array("file")["documents"][0]["members"]["n"].alias("of_file"),
    )
    assert_same_rows(
        result_df, [(n, *[str(n) if n % 7 else None] * 2) for n in range(30)]
    )


def _profile_parser_memory(monkeypatch, parse, text):
    """Run the parser UDF on one file and return its result and peak Python memory usage per input byte."""
    monkeypatch.setattr(F, "arrow_udf", lambda func, _: lambda text: func)
    udf_func, batch = parse("text"), pa.array([text])
    tracemalloc.start()
    try:
        (results,) = udf_func(iter([batch]))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    return results[0].as_py(), peak_bytes / batch.nbytes


def _make_large_json_payload():
    return ",".join(
        f'{{"_id":"R{n}","place":{{"lat":1.50}},"comment":"réverbère cassé 🙏"}}'
        for n in range(40_000)
    )


@pytest.mark.parametrize(
    ("layout", "expected"),
    [
        ("[%s", None),
        ("[%s,]", None),
        ("[%s] []", None),
        ('{"requests":[%s]}', None),
        (
            "[%s,3,{},null]",
            {"n_elements": 40_003, "first_bad_pos": 40_000, "documents": None},
        ),
        ("[[%s]]", {"n_elements": 1, "first_bad_pos": 0, "documents": None}),
    ],
)
def test_rejects_large_invalid_file_without_materializing_documents(
    monkeypatch, layout, expected
):
    parsed, memory_ratio = _profile_parser_memory(
        monkeypatch, json_text.split_array, layout % _make_large_json_payload()
    )
    assert parsed == expected
    assert memory_ratio < 1.5


def test_chunks_large_file_losslessly_within_memory_budget(monkeypatch):
    payload = _make_large_json_payload()
    chunks, memory_ratio = _profile_parser_memory(
        monkeypatch, lambda text: json_text.chunk_array(text, 10_000), f"[{payload}]"
    )
    assert ",".join(chunk["content"][1:-1] for chunk in chunks) == payload
    assert all(
        chunk["content"].startswith(f'[{{"_id":"R{chunk["first_pos"]}"')
        for chunk in chunks
    )
    assert max(len(chunk["content"]) for chunk in chunks) < 10_100
    assert memory_ratio < 2.5


def test_split_array_handles_document_larger_than_chunk_size(monkeypatch):
    comment = "é🙏" * 500_000
    parsed, _ = _profile_parser_memory(
        monkeypatch, json_text.split_array, f'[{{"_id":"A","comment":"{comment}"}}]'
    )
    assert [document["members"] for document in parsed["documents"]] == [
        [("_id", '"A"'), ("comment", f'"{comment}"')]
    ]
