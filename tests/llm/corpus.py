"""Helpers for building small test corpora. All text, including the low-quality samples, is synthetic."""

import random

from civicdesk.session import create_literal_df

SYLLABLES = ("ba", "ko", "ri", "né", "tu", "sa", "mi", "lo", "ve", "zu", "ß", "an")
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "id code digest winner keep_id kept size draw label pattern credits range serial key row rank other_id host path "
    "shape template result partial fingerprint component_id item_id n_items score"
).split()


def prose(seed, n_words=60):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def junk(seed, n_words=60):
    words = prose(seed, n_words).split()
    return (
        " | ".join(words),
        "!! ".join(words).upper(),
        "### ".join(words),
        f"{words[0]} " * n_words,
    )[seed % 4]


LONG_TEXT = prose("long", 220_000)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "two words",
    "a\xa0b\x1cc\x85d \x00",
    "É İ ſ K 😀 漢字",
    LONG_TEXT,
)


def make_documents_df(spark, rows, schema="doc_id long, text string"):
    """Build a multi-partition DataFrame from tuples or auto-numbered texts, adding columns with conflicting names."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    df = create_literal_df(spark, rows, schema).repartition(3)
    return df.selectExpr(
        "*",
        *(
            f"'mine' as `{name}`"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def preserves_input_columns(input_df, output_df):
    extra_columns = [name for name in CONFLICTING_COLUMNS if name in input_df.columns]
    return output_df.columns[: len(input_df.columns)] == input_df.columns and set(
        output_df.select(*extra_columns).first()
    ) == {"mine"}
