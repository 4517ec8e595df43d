"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last preserve
their input columns, including any extra ones. Null text is treated as empty, ids may be null or duplicated,
and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from stayfill.llm.decontamination import drop_contaminated
from stayfill.llm.packing import pack_documents
from stayfill.llm.pii import sanitise_documents
from stayfill.llm.queries import training_labels
from stayfill.llm.simhash import drop_near_duplicates
from stayfill.llm.tables import read_corpus_table
from stayfill.llm.toxicity import drop_toxic
from stayfill.runtime import checkpoint_to_parquet


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    return drop_toxic(docs, training_labels(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping a single row with the smallest id per group. Blank texts form one group."""
    return drop_near_duplicates(docs, shingle=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def sanitise_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and terms that reveal it, without dropping any documents."""
    return sanitise_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning each chunk's token ids and position."""
    chunks = pack_documents(docs, capacity=1024, end_id=0).withColumn(
        "ids_crc32", crc32("ids")
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", reject_toxic),
    ("simhash_dedup", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("pii", sanitise_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing to Parquet after each stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs
