"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from clicksieve.small import create_literal_df

WORD = re.compile(r"[^\x20\x09-\x0D]+")
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "key",
    "piece",
    "size",
    "words",
    "kept",
    "draw",
    "id_hash",
    "a.b",
)
_SYLLABLES = "ka lo mi nu pe ra si to vu we ya zo bé dü ñi ga".split()


def table(spark, rows, schema="doc_id long, text string"):
    return create_literal_df(spark, rows, StructType.fromDDL(schema))


def documents(spark, texts):
    return table(spark, enumerate(texts))


def with_conflicting_columns(docs):
    """Add columns whose names collide with the operators' intermediate columns."""
    return docs.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def words(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def random_text(n_words, seed):
    return " ".join(words(n_words, seed))


def replace_words(text, n_replacements, seed):
    """Return the text with `n_replacements` randomly chosen words replaced."""
    tokens = text.split(" ")
    for position in random.Random(seed).sample(range(len(tokens)), n_replacements):
        tokens[position] = f"new{seed}x{position}"
    return " ".join(tokens)


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))
