"""License detection by license name and by word-for-word matching of required license text.

Names and templates are both compiled to automata, which run map-side without a shuffle. An automaton
runs only on texts that contain all of its mandatory words.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists, size, when
from pyspark.sql.pandas.types import from_arrow_type

from civicdesk.llm.frames import unique_column_name, text_or_empty
from civicdesk.llm.license_templates import LICENSE_NAMES, TEMPLATES
from civicdesk.llm.template_automaton import compile_template, split_words
from civicdesk.llm.tokens import map_texts

_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "by_name": pa.bool_(),
        "start_word": pa.int64(),
        "end_word": pa.int64(),
    }
)
_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "licenses": pa.list_(_MATCH_TYPE)})


def find_licenses(
    docs: DataFrame,
    text_column: str = "text",
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    names: Mapping[str, str] = LICENSE_NAMES,
) -> DataFrame:
    """Scan each row's full text and add ``n_words``, ``licenses`` and ``license_score`` columns.

    ``licenses`` lists every match as ``label, by_name, start_word, end_word``, sorted by start and then label.
    Word offsets are zero-based and end-exclusive. The score is 1 for a template match, 0.5 for a name-only
    match, and 0 otherwise. A null or empty text has no words and no matches. Duplicate rows get the same
    result, empty input returns no rows, and existing columns with these three names are overwritten.
    """
    automata = [
        (label, True, compile_template(phrase)) for label, phrase in names.items()
    ]
    automata += [
        (label, False, compile_template(markup)) for label, markup in templates
    ]

    def scan_text(text: bytes) -> tuple[int, list[tuple]]:
        vocabulary = set(words := split_words(text))
        matches = [
            (label, by_name, start, end)
            for label, by_name, automaton in automata
            if automaton.mandatory <= vocabulary
            for start, end in automaton.matches(words)
        ]
        return len(words), sorted(matches, key=lambda match: (match[2], match))

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array([scan_text(text) for text in texts.to_pylist()], _RESULT_TYPE)

    result_column = unique_column_name(docs, "result")
    licenses = col(result_column)["licenses"]
    score = when(exists(licenses, lambda match: ~match["by_name"]), 1.0).when(
        size(licenses) > 0, 0.5
    )
    columns = {
        "n_words": col(result_column)["n_words"],
        "licenses": licenses,
        "license_score": score.otherwise(0.0),
    }
    scanned = docs.withColumn(
        result_column,
        map_texts(
            scan_batch,
            from_arrow_type(_RESULT_TYPE),
            text_or_empty(text_column).cast("binary"),
        ),
    )
    return scanned.withColumns(columns).drop(result_column)
