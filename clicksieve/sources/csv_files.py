"""Read and write CSV with a header row, doubled inner quotes and nulls as empty fields."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from clicksieve.functions.parsing import parse_value
from clicksieve.schemas import COUNTERS, DOUBLE, TEXT, enforce_schema, schema

_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
# Gzip files aren't splittable, so limit the number of rows per file.
_COMPRESSED = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 100_000,
}
_NOT_FINITE = ("inf", "-inf", "Infinity", "-Infinity", "NaN")


def write_csv(df: DataFrame, path: str, *, compressed: bool = False) -> None:
    """Append ``df`` to a folder as CSV files with headers, serializing nested columns as JSON.

    With ``compressed``, write ``.csv.gz`` files, which the readers here decompress transparently.
    """
    nested = [
        f.name
        for f in df.schema
        if isinstance(f.dataType, ArrayType | MapType | StructType)
    ]
    serialized = df.withColumns({name: to_json(name) for name in nested})
    gzip_options = _COMPRESSED if compressed else {}
    serialized.write.mode("append").options(
        **_DIALECT, **gzip_options, emptyValue=""
    ).csv(path)


def read_stage(spark: SparkSession, path: str, columns: StructType) -> DataFrame:
    """Read files written by :func:`write_csv`, failing on a header mismatch or invalid value."""
    options = {
        **_DIALECT,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "positiveInf": "inf",
        "negativeInf": "-inf",
    }
    return spark.read.schema(columns).options(**options).csv(path)


def read_export(spark: SparkSession, path: str, columns: StructType) -> DataFrame:
    """Read a well-formed CSV export, resolving its columns by name.

    Quoted values may contain line breaks. Counters may end in ``.0``, which is how tools that store
    missing values as NaN write integers; IDs may not, since they would already have lost precision.
    All files must have the same header. A malformed record or invalid value fails the job; use the
    validating loaders for exports that may be corrupt.
    """
    options = {
        "header": True,
        "escape": '"',
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    raw_df = spark.read.csv(
        path, multiLine=_has_quoted_line_breaks(spark, path), **options
    )

    def parse_field(field: StructField) -> Column:
        text = col(field.name)
        cleaned = (
            regexp_replace(text, r"\.0+\z", "") if field.name in COUNTERS else text
        )
        candidates = [parse_value(cleaned, field.dataType)]
        if field.dataType == DOUBLE:
            candidates.append(when(text.isin(*_NOT_FINITE), text.cast(DOUBLE)))
        error_message = concat(lit(f"unfit {field.name} in {path}: "), text)
        return coalesce(*candidates, when(text.isNotNull(), raise_error(error_message)))

    selected_df = enforce_schema(
        raw_df, schema(**dict.fromkeys(columns.names, TEXT)), path
    )
    return selected_df.withColumns(
        {f.name: parse_field(f) for f in columns if f.dataType != TEXT}
    )


def _has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Check whether any quoted value spans multiple lines.

    This is worth an extra scan: Spark can split a large file across tasks only without ``multiLine``.
    """
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    return not spark.read.text(path).filter(quote_count % 2 == 1).isEmpty()
