"""Line-level deduplication of cross-document boilerplate such as licences, menus and signatures."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from clicksieve.functions.arrays import bind
from clicksieve.llm.columns import (
    ROW_KEY,
    WHITE_SPACE,
    pack_row,
    row_key,
    text_or_empty,
    unpack_row,
)
from clicksieve.llm.skew import salted_join_aggregate, observed_salts
from clicksieve.operators.joins import join_lookup
from clicksieve.sources.scratch import materialize, workspace

_LINE_KEY = ["line_hash", "line_check"]


def drop_shared_lines(
    docs: DataFrame, *, min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents, except in the one with the highest id.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z. Normalised lines
    shorter than ``min_chars`` code points are always kept. Counting shuffles only 128-bit hashes
    and positions; each text is then rebuilt from its remaining positions.

    Returns every row with the updated ``text``, ``n_lines`` (original count) and ``n_dropped``,
    replacing any columns of the same name. A null or empty text counts as one empty line. Rows
    with the same ``doc_id`` count as one document. Rows with a null id do not count towards
    ``min_docs``, but still have shared lines removed.
    """
    rows = pack_row(docs, doc_id=col("doc_id"), **row_key())
    lines = split(text_or_empty("row.text"), "\n")
    with workspace(docs.sparkSession) as store:
        hashed_lines = store(_hash_lines(rows, lines, min_chars))
        positions_to_drop = materialize(_find_positions_to_drop(hashed_lines, min_docs))

    dropped_positions = coalesce("dropped", array().cast("array<int>"))
    return unpack_row(
        join_lookup(rows, positions_to_drop, ROW_KEY, "left"),
        text=bind(
            lines, lambda doc_lines: _join_remaining_lines(doc_lines, dropped_positions)
        ),
        n_lines=size(lines).cast("long"),
        n_dropped=size(dropped_positions).cast("long"),
    )


def _hash_lines(rows: DataFrame, lines: Column, min_chars: int) -> DataFrame:
    exploded = rows.select(
        "doc_id", *ROW_KEY, posexplode(lines).alias("position", "line")
    )
    trimmed = exploded.withColumn("line", btrim("line", lit(WHITE_SPACE)))
    normalised = trimmed.filter(length("line") >= min_chars).withColumn(
        "key", _lower_ascii("line")
    )
    return normalised.select(
        "doc_id",
        *ROW_KEY,
        "position",
        xxhash64("key").alias("line_hash"),
        xxhash64(lit(1), "key").alias("line_check"),
    )


def _find_positions_to_drop(hashed_lines: DataFrame, min_docs: int) -> DataFrame:
    line_stats = hashed_lines.groupBy(*_LINE_KEY).agg(
        count_distinct("doc_id").alias("holders"),
        F.max("doc_id").alias("keeper"),
        observed_salts("doc_id"),
    )
    shared_lines = salted_join_aggregate(
        hashed_lines, line_stats.filter(col("holders") >= min_docs), _LINE_KEY, "doc_id"
    )
    duplicate_lines = shared_lines.filter(~col("doc_id").eqNullSafe(col("keeper")))
    return duplicate_lines.groupBy(*ROW_KEY).agg(
        collect_set("position").alias("dropped")
    )


def _lower_ascii(col_name: str) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster than ``translate``, but only safe for ASCII lines."""
    translated = translate(col_name, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(col_name) == octet_length(col_name), lower(col_name)).otherwise(
        translated
    )


def _join_remaining_lines(lines: Column, dropped_positions: Column) -> Column:
    remaining_positions = array_except(
        sequence(lit(0), size(lines) - 1), dropped_positions
    )
    return array_join(
        transform(remaining_positions, lambda position: lines[position]), "\n"
    )
