"""Test template automata against equivalent regular expressions, and the bundled templates on synthetic notices."""

import random
import re

import pytest

from civicdesk.llm.license_scan import find_licenses
from civicdesk.llm.template_automaton import compile_template, split_words
from tests.llm.corpus import LONG_TEXT, make_documents_df, preserves_input_columns
from tests.support import collect_tuples

MIT_LICENSE = """Copyright (c) 2021 Nobody. Permission is hereby granted, free of charge, to any person obtaining a copy
 * of this software and associated documentation files (the "Software"), to deal in the Software without
 * restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute,
 * sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do
 * so, subject to the following conditions: The above copyright notice and this permission notice shall be
 * included in all copies or substantial portions of the Software."""
BSD_LICENSE = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. * Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution. {} THIS SOFTWARE IS PROVIDED BY NOBODY "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES"""
BSD_THIRD_CLAUSE = """(c) Neither the name of Nobody nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
TEMPLATE_PART_PATTERNS = {
    "a": "a",
    "b c": "bc",
    "<<beginOptional>>b <<beginOptional>>a<<endOptional>><<endOptional>>": "(ba?)?",
    '<<var;name="x";original="y";match="a b|c|">>': "(ab|c|)",
    '<<var;name="x";match=".{1,3}">>': ".{1,2}",
    '<<var;name="x";match=".*">>': ".*",
}


@pytest.mark.parametrize("seed", range(40))
def test_automaton_matches_equivalent_regex(seed):
    rng = random.Random(seed)
    parts = rng.sample(["a", *rng.choices(list(TEMPLATE_PART_PATTERNS), k=3)], 4)
    text = "".join(rng.choices("abc", k=30))
    pattern = "".join(TEMPLATE_PART_PATTERNS[part] for part in parts)
    all_spans = [
        (i, j)
        for i in range(30)
        for j in range(i, 31)
        if re.fullmatch(pattern, text[i:j])
    ]
    maximal_spans = [
        (i, j)
        for i, j in all_spans
        if sum(a <= i and j <= b for a, b in all_spans) == 1
    ]
    assert (
        compile_template(" ".join(parts)).matches(split_words(" ".join(text).encode()))
        == maximal_spans
    )


@pytest.mark.parametrize(
    "markup",
    ["a <<beginOptional>> b", "a <<endOptional>>", "a <<other>>", '<<var;name="x">>'],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        compile_template(markup)


def test_mandatory_wording_must_match_exactly(spark):
    cases = {
        MIT_LICENSE: (["mit-text"], 1),
        MIT_LICENSE.replace("without\n * restriction", "with restriction"): ([], 0),
        MIT_LICENSE.replace("sell copies", "copies sell"): ([], 0),
        BSD_LICENSE.format(""): (["bsd-2-clause"], 1),
        BSD_LICENSE.format(BSD_THIRD_CLAUSE): (["bsd-3-clause"], 1),
        BSD_LICENSE.format("3. No commercial use."): ([], 0),
        "Licensed under the Apache License, Version 2.0.": (
            ["apache-2.0", "apache"],
            1,
        ),
        "Licensed under CC BY-NC 4.0.": (["cc-by-nc-4.0", "cc-by"], 1),
        "licensed under the GNU General Public License, version 3.": (
            ["gpl-3.0", "gpl"],
            1,
        ),
        "under the terms of the GNU Lesser General Public License v2.1": (
            ["lgpl-2.1"],
            1,
        ),
        "under the terms of the GNU Lesser General Public License v3": (
            ["lgpl-3.0"],
            1,
        ),
        "Is the MIT_LICENSE a mit license? Submit license, mit licenseé.": (
            ["mit", "mit"],
            0.5,
        ),
    }
    result = (
        find_licenses(make_documents_df(spark, cases))
        .orderBy("doc_id")
        .select("licenses.label", "license_score")
    )
    assert collect_tuples(result) == list(cases.values())


def test_edge_case_rows_and_empty_table(spark):
    rows = [
        (None, "cc by"),
        (0, None),
        (1, ""),
        (2, "É\xa0İ 😀-cc"),
        (3, f"{LONG_TEXT} CC BY"),
    ]
    docs = make_documents_df(spark, rows + [(4, "cc by")] * 2).selectExpr(
        "*", "'stale' as n_words"
    )
    result = find_licenses(docs)
    assert collect_tuples(
        result.orderBy("doc_id").select("n_words", "licenses.start_word")
    ) == [
        *[(2, [0]), (0, []), (0, []), (3, [])],
        *[(220_002, [220_000]), (2, [0]), (2, [0])],
    ]
    assert (
        preserves_input_columns(docs, result)
        and find_licenses(make_documents_df(spark, [])).isEmpty()
    )
