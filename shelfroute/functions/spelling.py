"""Text normalisation for encoding errors and inconsistent accents or whitespace."""

from __future__ import annotations

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    length,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    trim,
    when,
)

# Matches a two-byte UTF-8 sequence for a Latin-1 character that was decoded as two characters.
_MOJIBAKE_PATTERN = re.compile(r"[\xc2\xc3][\x80-\xbf]")
_WHITESPACE_PATTERN = r"[ \t\r\n\xa0]+"


def normalize_text(text: Column) -> Column:
    """Fix one layer of mojibake, apply NFC normalisation, and collapse and trim whitespace.

    Spark has no built-in Unicode normalisation, so non-ASCII text is processed by a Python UDF.
    """

    @arrow_udf("string")
    def normalize_unicode(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and _fix_encoding_and_normalize(text) for text in texts.to_pylist()],
            pa.string(),
        )

    non_ascii_text = when(octet_length(text) != length(text), make_valid_utf8(text))
    return trim(
        regexp_replace(
            coalesce(normalize_unicode(non_ascii_text), text), _WHITESPACE_PATTERN, " "
        )
    )


def _fix_encoding_and_normalize(text: str) -> str:
    decoded = _MOJIBAKE_PATTERN.sub(
        lambda match: match[0].encode("latin-1").decode(), text
    )
    return unicodedata.normalize("NFC", decoded)
