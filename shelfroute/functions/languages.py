"""Expressions that extract the language codes from an ``editions`` row.

Codes are case-sensitive three-character substrings, so free text produces spurious codes:
``German,Latin`` yields ``Ger``, ``man`` and ``,La``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, array_except, length, lit, substring, when

CODE_LENGTH = 3
ALTERNATIVE_SLOTS = 3


def language_codes_by_slot() -> list[Column]:
    """Return the main language code followed by each alternative, with null for empty slots."""
    main_code = substring("main_language", 1, CODE_LENGTH)
    alt_codes = [
        substring("alt_languages", 1 + slot * CODE_LENGTH, CODE_LENGTH)
        for slot in range(ALTERNATIVE_SLOTS)
    ]
    return [
        when(main_code != "", main_code),
        *[when(length(code) == CODE_LENGTH, code) for code in alt_codes],
    ]


def distinct_language_codes() -> Column:
    """Return an array of the edition's distinct non-null language codes."""
    return array_except(
        array(*language_codes_by_slot()), array(lit(None).cast("string"))
    )
