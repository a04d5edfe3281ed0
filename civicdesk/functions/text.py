"""Text validation, and normalization (folding) for matching spelling variants of a name."""

import sys

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, when

# Pickle this module by value so that workers do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A free-form location must match this pattern to be treated as a commune name.
PLACE_NAME_PATTERN = "^[A-Za-zÀ-ÿ ]+$"


def validate_place_name(text: Column, pattern: str = PLACE_NAME_PATTERN) -> Column:
    """Return ``text`` if it matches ``pattern``, otherwise null. A single trailing line break is accepted."""
    return when(text.rlike(pattern), text)


def _fold(texts: pa.Array) -> pa.Array:
    unaccented = pc.replace_substring_regex(
        pc.utf8_normalize(texts, "NFD"), r"\pM+", ""
    )
    return pc.utf8_trim(
        pc.replace_substring_regex(pc.utf8_lower(unaccented), r"[^\pL\pN]+", " "), " "
    )


def fold(text: Column | str) -> Column:
    """Lowercase ``text``, strip accents and punctuation, and separate words with single spaces.

    Spark has no Unicode decomposition, so this uses vectorized Arrow kernels. For columns with
    repeated values, group first so that each distinct value is normalized once.
    """
    return arrow_udf(_fold, "string")(text)


def fold_words(words: tuple[str, ...]) -> tuple[str, ...]:
    """Apply the same normalization as ``fold`` to string constants."""
    return tuple(_fold(pa.array(words, pa.string())).to_pylist())
