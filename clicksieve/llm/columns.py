"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    lit,
    replace,
    sha2,
    split,
    struct,
    unhex,
    xxhash64,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_KEY = ["id_hash", "text_hash"]


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    # Splitting on a single literal character is several times faster than matching a regex.
    for separator in WHITE_SPACE[1:]:
        text = replace(text, lit(separator), lit(" "))
    return array_remove(split(text, " "), "")


def row_key() -> dict[str, Column]:
    """Return the ``ROW_KEY`` columns, a join key that works even with null or duplicate ids."""
    return {"id_hash": xxhash64("doc_id"), "text_hash": xxhash64(text_or_empty())}


def fingerprint(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the text, for exact matching."""
    return unhex(sha2(text, 256))


def pack_row(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``temp_cols`` without name collisions."""
    return df.select(
        struct("*").alias("row"), *(c.alias(name) for name, c in temp_cols.items())
    )


def unpack_row(packed_df: DataFrame, **result_cols: Column) -> DataFrame:
    """Undo :func:`pack_row` and add ``result_cols``, replacing any columns with the same name."""
    names = packed_df.schema["row"].dataType.names
    row_cols = {name.lower(): col("row")[name].alias(name) for name in names}
    return packed_df.select(
        *(row_cols | {name: c.alias(name) for name, c in result_cols.items()}).values()
    )
