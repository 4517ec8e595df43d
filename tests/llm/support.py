"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayfill.llm.tables import CORPUS_TABLES
from stayfill.sources.tables import table_path

# Column names that the operators create, added to test inputs to expose name collisions.
CONFLICTING_COLUMN_NAMES = """text_hash row key first base terms risky term kind score threshold rejected fingerprint component_id
kept start length ids size shard slot part position count found spans vector node docs unwanted facts lookup""".split()


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from the rows, adding a placeholder column for each conflicting name not in the schema."""
    df = spark.createDataFrame(make_arrow_table(rows, schema))
    return df.withColumns(
        {
            name: lit("clash")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (id, text) or (id, text, language) tuples."""
    return table(spark, rows, CORPUS_TABLES["documents"])


def write_corpus(data_dir, **tables: Iterable[tuple]) -> str:
    """Write all corpus tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in CORPUS_TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), table_path(data_dir, name)
        )
    return str(data_dir)


def generate_text(seed: int, num_words: int) -> str:
    """Generate random pseudo-words so that texts with different seeds share no word sequences."""
    rng = random.Random(str(seed))
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiouü"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
