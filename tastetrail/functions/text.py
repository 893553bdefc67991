"""Text normalisation."""

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_ASCII_SPACE = re.compile(r"\s+", re.ASCII)


def normalize_text(text: str) -> str:
    """Lowercase the text, strip diacritics, and collapse and trim ASCII whitespace."""
    text = text.lower()
    if not text.isascii():
        decomposed = unicodedata.normalize("NFD", text).replace("đ", "d")
        text = "".join(c for c in decomposed if unicodedata.category(c) != "Mn")
    return _ASCII_SPACE.sub(" ", text).strip(" ")


def _normalize_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        [text and normalize_text(text) for text in texts.to_pylist()], pa.string()
    )


def folded(column: Column | str) -> Column:
    """Apply :func:`normalize_text` to a column.

    Spark has no Unicode decomposition, so this runs as a Python UDF. Apply it to distinct
    keywords rather than raw searches.
    """
    return F.arrow_udf(_normalize_batch, "string")(column)
