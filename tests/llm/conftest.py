"""Fixtures for small corpora. All test texts are synthetic, and any corruption is intentional."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stallwise.llm.jobs import default_ranks_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "decision decision_key _decision document fingerprint first count row line tokens score ids "
    "shard slot size curve_index draw share word rare matches c0 c1 a.b"
).split()


@pytest.fixture
def rng():
    return random.Random(11)


@pytest.fixture(scope="session")
def ranks_path():
    return default_ranks_path()


@pytest.fixture
def corpus(spark, tmp_path_factory):
    """Write tuples to the four corpus tables and return the directory. Missing values are null."""

    def write_corpus(**tables) -> str:
        folder = tmp_path_factory.mktemp("corpus")
        for name, ddl in SCHEMAS.items():
            schema = to_arrow_schema(StructType.fromDDL(ddl))
            rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
            pq.write_table(
                pa.Table.from_pylist(rows, schema), Path(folder, f"{name}.parquet")
            )
        return str(folder)

    return write_corpus


@pytest.fixture
def documents(spark, corpus):
    """Return a factory for documents in three partitions, with columns to test name collisions."""

    def create_documents(rows):
        df = spark.read.parquet(f"{corpus(documents=list(rows))}/documents.parquet")
        return df.repartition(3).select(
            "*", *[lit(n).alias(n) for n in CONFLICTING_COLUMN_NAMES]
        )

    return create_documents
