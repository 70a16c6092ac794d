"""Text column helpers and the word definition shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Words are delimited by ASCII whitespace, matching ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str) -> Column:
    """Convert the column to valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def unpack_row_with_text(df: DataFrame, text: Column) -> DataFrame:
    """Unpack :func:`row_struct`, updating ``text`` and ``n_chars`` unless the new text is null."""
    updates = {"text": text, "n_chars": length(text).cast("long")}
    row = col("row")
    columns = [
        (coalesce(updates[name], row[name]) if name in updates else row[name]).alias(
            name
        )
        for name in df.schema["row"].dataType.names
    ]
    return df.select(columns)


def map_texts(func: Callable[[str], object], column: str, result_type: str) -> Column:
    """Apply a Python function to each value of a text column using an Arrow UDF."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], arrow_type)

    # Mark the UDF nondeterministic so that filtering on its result does not evaluate it twice.
    return apply.asNondeterministic()(text_or_empty(column))
