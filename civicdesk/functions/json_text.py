"""Arrow-batched helpers that serialize JSON with an unknown schema to canonical text.

Stored documents are compared as text and stored keys are hashes of text, so the output must be byte-exact.
Spark's JSON writer is unsuitable: it reformats numbers, sorts keys by UTF-16 code unit and
cannot escape to ASCII. To read known fields, use ``json_fields`` instead.

Canonical text has no whitespace, keys sorted by code point at every depth, only the mandatory
escapes, and numbers in their shortest plain form. For duplicate keys, the last value is kept. Nesting
depth and number size are unlimited.
"""

import hashlib
import json
import re
import sys
from collections.abc import Callable, Iterator, Mapping
from json.encoder import encode_basestring, encode_basestring_ascii
from json.scanner import py_make_scanner
from operator import methodcaller
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so that workers do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Number(str):
    """A JSON number that preserves its source text."""


# Coercion modes for ``select_paths``: TEXT stringifies any value, STRING keeps only strings, INTEGER keeps
# only integers, and IDENTIFIER keeps strings and stringifies non-zero integers.
TEXT = "text"
STRING = "string"
INTEGER = "integer"
IDENTIFIER = "identifier"

# Parsed JSON uses many times the memory of its text, so batches are parsed in slices of about this size.
_SLICE_BYTES = 1 << 20
# A larger file most likely could not be chunked, so it is validated before being fully parsed.
_MAX_UNCHECKED_BYTES = 2 * _SLICE_BYTES

_MAX_ZEROS = 1000
_LITERALS = {None: "null", True: "true", False: "false"}
_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    _Number: "number",
    bool: "boolean",
    type(None): "null",
}
_MEMBERS_TYPE = pa.map_(pa.string(), pa.string())
_DOCUMENT_TYPE = pa.struct(
    {"members": _MEMBERS_TYPE, "event_id": pa.string(), "content_hash": pa.string()}
)
_CHUNKS_TYPE = pa.list_(pa.struct({"first_pos": pa.int32(), "content": pa.string()}))
_ARRAY_CHECK_FIELDS = {"n_elements": pa.int64(), "first_bad_pos": pa.int64()}

# JSON array delimiters, including surrounding whitespace.
_ARRAY_START = re.compile(r"[ \t\n\r]*\[[ \t\n\r]*")
_COMMA = re.compile(r"[ \t\n\r]*,[ \t\n\r]*")
_ARRAY_END = re.compile(r"[ \t\n\r]*][ \t\n\r]*")

# Lone surrogates cannot be encoded as UTF-8, so they stay escaped.
_encode_utf8 = methodcaller("encode", "utf-8", "backslashreplace")


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


class _Decoder(json.JSONDecoder):
    """Strict JSON decoder that preserves number text and falls back to the Python scanner for deeply nested input."""

    def __init__(self, object_hook: Callable[[dict], Any] | None = None):
        super().__init__(
            object_hook=object_hook,
            parse_float=_Number,
            parse_int=_Number,
            parse_constant=_reject_constant,
        )
        # The serializer must handle any nesting depth that the C scanner accepts.
        sys.setrecursionlimit(max(sys.getrecursionlimit(), 25_000))
        sys.set_int_max_str_digits(0)

    def raw_decode(self, s: str, idx: int = 0) -> tuple[Any, int]:
        try:
            return super().raw_decode(s, idx)
        except RecursionError:
            sys.setrecursionlimit(
                max(sys.getrecursionlimit(), 25_000 + 3 * (s.count("[") + s.count("{")))
            )
            fallback_decoder = _Decoder(self.object_hook)
            fallback_decoder.scan_once = py_make_scanner(fallback_decoder)
            return json.JSONDecoder.raw_decode(fallback_decoder, s, idx)

    def value_or_none(self, text: str | None) -> Any:
        try:
            return self.decode(text or "")
        except ValueError:
            return None


def _canonicalize_number(number: str) -> str:
    """Normalize a number to plain notation, or to exponent notation if it would need 1,000 or more padding zeros."""
    if number.isdigit() and len(number) <= _MAX_ZEROS:
        return number
    mantissa, _, exponent = number.lower().partition("e")
    sign, (int_part, _, fraction) = "-" * mantissa.startswith("-"), mantissa.lstrip(
        "-"
    ).partition(".")
    significant = (int_part + fraction).rstrip("0")
    digits = significant.lstrip("0")
    shift = int(exponent or 0) + len(int_part) - len(significant)
    if not digits:
        return "0"
    if max(shift, -shift - len(digits)) >= _MAX_ZEROS:
        return f"{sign}{digits}e{shift}"
    if shift >= 0:
        return sign + digits + "0" * shift
    return f"{sign}{digits[:shift] or 0}.{digits[shift:].zfill(-shift)}"


def _make_serializer(
    quote: Callable, format_number: Callable, comma: str, colon: str
) -> Callable[[Any], str]:
    def serialize(value: Any) -> str:
        value_type = type(value)
        if value_type is str:
            return quote(value)
        if value_type is dict:
            members = [
                f"{quote(k)}{colon}{quote(v) if type(v := value[k]) is str else serialize(v)}"
                for k in sorted(value)
            ]
            return f"{{{comma.join(members)}}}"
        if value_type is list:
            return f"[{comma.join([serialize(element) for element in value])}]"
        return format_number(value) if value_type is _Number else _LITERALS[value]

    return serialize


_serialize_canonical = _make_serializer(
    encode_basestring, _canonicalize_number, ",", ":"
)
_serialize_for_hash = _make_serializer(encode_basestring_ascii, str, ", ", ": ")


def _iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``_SLICE_BYTES``; a single oversized text is never split."""
    start, n_bytes = 0, 0
    for end, size in enumerate(pc.binary_length(texts).fill_null(0).to_pylist()):
        if n_bytes and n_bytes + size > _SLICE_BYTES:
            yield texts[start:end]
            start, n_bytes = end, 0
        n_bytes += size
    yield texts[start:]


def _map_slices(
    text: Column | str,
    transform: Callable[[pa.Array], pa.Array],
    result_type: pa.DataType,
    whole_files: bool,
) -> Column:
    """Apply ``transform`` to each slice. Batches of ``whole_files`` are large, so their results are yielded per slice."""

    def rewrite_json(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [transform(batch_slice) for batch_slice in _iter_slices(texts)]
        )

    def rewrite_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(transform, _iter_slices(texts))

    return arrow_udf(
        rewrite_files if whole_files else rewrite_json, from_arrow_type(result_type)
    )(text)


def _map_json(
    text: Column | str, convert: Callable[[Any], Any], result_type: pa.DataType
) -> Column:
    """Parse each text and apply ``convert``. Anything other than a single valid JSON value is parsed as null."""

    def convert_slice(texts: pa.Array) -> pa.Array:
        decode = _Decoder().value_or_none
        return pa.array(
            [
                convert(decode(raw_json))
                for raw_json in texts.to_numpy(zero_copy_only=False)
            ],
            result_type,
        )

    return _map_slices(text, convert_slice, result_type, whole_files=False)


def _serialize_members(value: dict) -> list[tuple[bytes, bytes]]:
    return [
        (
            _encode_utf8(encode_basestring(name))[1:-1],
            _encode_utf8(
                encode_basestring(v) if type(v) is str else _serialize_canonical(v)
            ),
        )
        for name, v in value.items()
    ]


def _split_object(value: Any, always_hash: bool) -> tuple | None:
    if type(value) is not dict:
        return None
    doc_id = value.get("_id")
    event = value.get("event")
    event_id = (
        _encode_utf8(_serialize_canonical(event["id"]))
        if type(event) is dict and "id" in event
        else None
    )
    if not always_hash and (
        type(doc_id) is str and doc_id or event_id or "request_id" in value
    ):
        return _serialize_members(value), event_id, None
    return (
        _serialize_members(value),
        event_id,
        hashlib.md5(
            _serialize_for_hash(value).encode(), usedforsecurity=False
        ).hexdigest(),
    )


def _check_array(value: Any) -> tuple | None:
    if type(value) is not list:
        return None
    return len(value), next(
        (pos for pos, element in enumerate(value) if type(element) is not dict), None
    )


def _decode_bytewise(file: pa.StringScalar) -> str:
    """Decode a file as Latin-1, which preserves JSON syntax and keeps an emoji from quadrupling the string's memory."""
    return str(file.as_buffer(), "latin-1")


def _iter_element_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield each element's start and end offsets, discarding its value; raise ``ValueError`` if not a JSON array."""
    decode_value = _Decoder(object_hook=bool).raw_decode
    delimiter = _ARRAY_START.match(text)
    if not delimiter:
        raise ValueError("not an array")
    if _ARRAY_END.fullmatch(text, delimiter.end()):
        return
    while delimiter:
        end = decode_value(text, delimiter.end())[1]
        yield delimiter.end(), end
        delimiter = _COMMA.match(text, end)
    if not _ARRAY_END.fullmatch(text, end):
        raise ValueError("not one whole array")


def _check_array_incrementally(text: str) -> tuple | None:
    """Compute the ``_check_array`` result one element at a time, for text too large to parse at once."""
    n_elements, first_bad_pos = 0, None
    try:
        for start, _ in _iter_element_spans(text):
            if first_bad_pos is None and text[start] != "{":
                first_bad_pos = n_elements
            n_elements += 1
    except ValueError:
        return None
    return n_elements, first_bad_pos


def _iter_array_chunks(text: str, max_chars: int) -> Iterator[tuple[int, str]]:
    """Yield chunks of a non-empty array of objects, parsing one at a time; raise ``ValueError`` on other input."""
    first_pos, chunk_start, chunk_end = 0, None, None
    for pos, (start, end) in enumerate(_iter_element_spans(text)):
        if text[start] != "{":
            raise ValueError("not an array of objects")
        if chunk_start and chunk_end - chunk_start >= max_chars:
            yield first_pos, f"[{text[chunk_start:chunk_end]}]"
            first_pos, chunk_start = pos, None
        chunk_start, chunk_end = chunk_start or start, end
    if not chunk_start:
        raise ValueError("an empty array")
    yield first_pos, f"[{text[chunk_start:chunk_end]}]"


def _walk_paths(document: dict) -> Iterator[tuple]:
    stack = [("", document)]
    while stack:
        prefix, value = stack.pop()
        for name, member in value.items():
            yield _encode_utf8(prefix + name), _TYPE_NAMES[type(member)], (
                _encode_utf8(member) if isinstance(member, str) else None
            )
            if type(member) is dict:
                stack.append((f"{prefix}{name}.", member))


def _coerce_to_form(value: Any, form: str) -> Any:
    is_integer = type(value) is _Number and value.lstrip("-").isdigit()
    if form == INTEGER:
        return value if is_integer and len(value) <= 20 else None
    if value is None or type(value) is str:
        return value
    if form == IDENTIFIER:
        return str(value) if is_integer and value.strip("-0") else None
    return str(_serialize_canonical(value)) if form == TEXT else None


def select_paths(text: Column, forms_by_path: Mapping[str, str]) -> Column:
    """Project a JSON object onto the given dotted paths, coercing each value to its form; null for other input."""

    def convert(document: Any) -> bytes | None:
        if type(document) is not dict:
            return None
        selected = {}
        for path, form in forms_by_path.items():
            *parents, name = path.split(".")
            source, target = document, selected
            for parent in parents:
                source = source[parent] if type(source.get(parent)) is dict else {}
                target = target.setdefault(parent, {})
            target[name] = _coerce_to_form(source.get(name), form)
        return _encode_utf8(_serialize_canonical(selected))

    return _map_json(text, convert, pa.string())


def canonical_object(text: Column | str, without: str | None = None) -> Column:
    """Return a JSON object's canonical text, dropping the member named by ``without``; null for other input."""

    def convert(value: Any) -> bytes | None:
        if type(value) is not dict:
            return None
        value.pop(without, None)
        return _encode_utf8(_serialize_canonical(value))

    return _map_json(text, convert, pa.string())


def object_members(text: Column | str) -> Column:
    """Return a map of a JSON object's top-level keys, still escaped, to canonical values; empty for other input."""
    return _map_json(
        text,
        lambda value: _serialize_members(value) if type(value) is dict else [],
        _MEMBERS_TYPE,
    )


def split_object(text: Column | str, always_hash: bool = False) -> Column:
    """Parse a JSON object into ``struct<members, event_id, content_hash>``; null for other input.

    ``members`` and ``event_id`` hold canonical JSON. ``content_hash`` is the MD5 of the object serialized
    with sorted keys, a space after each comma and colon, ASCII escapes, and the original number text, which
    is the format used to hash existing stored keys. Unless ``always_hash`` is set, the hash is skipped for
    documents that clearly have an identifier.
    """
    return _map_json(
        text, lambda value: _split_object(value, always_hash), _DOCUMENT_TYPE
    )


def check_array(text: Column | str) -> Column:
    """Validate a JSON array and return ``struct<n_elements, first_bad_pos>``; null for other input.

    ``first_bad_pos`` is the index of the first element that is not an object.
    """
    return _map_json(text, _check_array, pa.struct(_ARRAY_CHECK_FIELDS))


def split_array(text: Column | str) -> Column:
    """Return the ``check_array`` fields plus ``documents``: a ``split_object`` struct per element, if all are objects."""
    result_type = pa.struct(
        {**_ARRAY_CHECK_FIELDS, "documents": pa.list_(_DOCUMENT_TYPE)}
    )

    def split_file(file: pa.StringScalar, decoder: _Decoder) -> tuple | None:
        if file.is_valid and file.as_buffer().size > _MAX_UNCHECKED_BYTES:
            check_result = _check_array_incrementally(_decode_bytewise(file))
            if check_result is None:
                return None
            if check_result[1] is not None:
                return *check_result, None
        value = decoder.value_or_none(file.as_py())
        if type(value) is not list:
            return None
        n_elements, first_bad_pos = _check_array(value)
        documents = (
            [_split_object(element, always_hash=False) for element in value]
            if first_bad_pos is None
            else None
        )
        return n_elements, first_bad_pos, documents

    def split_arrays(texts: pa.Array) -> pa.Array:
        decoder = _Decoder()
        return pa.array([split_file(file, decoder) for file in texts], result_type)

    return _map_slices(text, split_arrays, result_type, whole_files=True)


def chunk_array(text: Column | str, max_bytes: int) -> Column:
    """Split a JSON array of objects into arrays of about ``max_bytes``, each with the index of its first element.

    Any other input is returned as a single chunk.
    """

    def chunk_file(content: str) -> list[tuple[int, bytes]]:
        try:
            return [
                (first_pos, chunk.encode("latin-1"))
                for first_pos, chunk in _iter_array_chunks(content, max_bytes)
            ]
        except ValueError:
            return [(0, content.encode("latin-1"))]

    def chunk_arrays(texts: pa.Array) -> pa.Array:
        return pa.array(map(chunk_file, map(_decode_bytewise, texts)), _CHUNKS_TYPE)

    return _map_slices(text, chunk_arrays, _CHUNKS_TYPE, whole_files=True)


def object_paths(text: Column | str) -> Column:
    """Flatten a JSON object's members at every depth into ``array<struct<field_path, json_type, value>>``.

    Nested objects are traversed but arrays are not; ``value`` is set for strings and numbers.
    Returns null if the input is not a JSON object.
    """
    member_type = pa.struct(
        {"field_path": pa.string(), "json_type": pa.string(), "value": pa.string()}
    )
    return _map_json(
        text,
        lambda value: list(_walk_paths(value)) if type(value) is dict else None,
        pa.list_(member_type),
    )
