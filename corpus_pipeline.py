"""Build training sequences from raw documents: filter, deduplicate, decontaminate, redact and pack.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
except the last preserve their input columns, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, when, xxhash64

from freightlake.llm.decontamination import drop_contaminated
from freightlake.llm.frames import temp_column_name, materialize_to_scratch
from freightlake.llm.packing import bucket_sequences
from freightlake.llm.quality import filter_by_quality
from freightlake.llm.queries import (
    MIN_QUALITY,
    split_documents,
    train_quality_model,
    read_table,
)
from freightlake.llm.secret_scan import BlobLedger
from freightlake.llm.simhash import drop_near_duplicates
from freightlake.runtime.scratch import scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model, including those with no words."""
    return filter_by_quality(docs, train_quality_model(spark, sf_dir), MIN_QUALITY)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` where the text changed."""
    original_hash_col = temp_column_name()
    ledger = BlobLedger(spark, scratch_folder(spark))
    redacted = ledger.redact(docs.withColumn(original_hash_col, xxhash64("text")))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(xxhash64("text") != col(original_hash_col), length).otherwise(
            col("n_chars")
        )
        redacted = redacted.withColumn("n_chars", n_chars)
    return redacted.drop(original_hash_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into token id sequences, numbered across equal-length buckets."""
    return bucket_sequences(split_documents(docs)).withColumn(
        "ids_crc32", crc32("token_ids")
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_scratch(stage(spark, docs, sf_dir))
    return docs
