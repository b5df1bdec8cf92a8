"""Helpers for building small test corpora. All texts, names, numbers and keys are synthetic."""

import os
import random
import re

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "id",
    "spans",
    "cuts",
    "kept",
    "host",
    "content",
    "revised",
    "ids",
    "start",
    "a.b",
)


def table(spark, schema, rows):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def make_documents(spark, texts):
    return table(spark, DOCUMENT_SCHEMA, list(enumerate(texts)))


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"map('{name}', 1) AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def make_unique_words(seed, count):
    """Generate random words that are very unlikely to collide with those of another seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randrange(4, 9)))
        for _ in range(count)
    ]


def replace_words(words, seed, num_edits):
    """Return a copy of ``words`` with ``num_edits`` randomly chosen words replaced."""
    edited, rng = list(words), random.Random(seed)
    for index, word in zip(
        rng.sample(range(len(words)), num_edits),
        make_unique_words(f"edit {seed}", num_edits),
    ):
        edited[index] = word
    return edited


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def vocabulary_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def assert_no_python_udfs(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|InArrow", plan)
