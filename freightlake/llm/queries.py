"""Reports that run each corpus operator on a data directory with production settings.

The directory holds the Parquet tables ``documents``, ``labels``, ``benchmark``, ``embeddings`` and
``pages``. The reports replace long texts with digests, so that two runs are easy to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    substring_index,
    transform,
)

from freightlake.llm import packing, warc
from freightlake.llm.decontamination import find_contamination
from freightlake.llm.embedding_dedup import group_by_embedding
from freightlake.llm.language import fit_language_model, identify_languages
from freightlake.llm.quality import QualityModel, fit_quality_model, score_quality
from freightlake.llm.secret_rules import BASE_RULES
from freightlake.llm.secret_scan import BlobLedger
from freightlake.llm.simhash import group_by_simhash
from freightlake.llm.substring_dedup import remove_repeated_passages
from freightlake.llm.toxicity import fit_toxicity_model, score_toxicity
from freightlake.runtime.scratch import scratch_folder

TOKENIZER_NAME = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
MIN_QUALITY = 0.5
MIN_TOXICITY = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive and return the records read back from it."""
    archive_dir = scratch_folder(spark)
    warc.write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.resolve_revisits(warc.read_archive(spark, archive_dir)).select(
        "page_id",
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def split_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents using the production tokenizer, loaded from ``TOKENIZER_DIR`` by default."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    return packing.decompose_documents(documents, tokenizer_file, END_OF_DOCUMENT_ID)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the training sequences of all documents, each with a checksum of its token ids."""
    sequences = split_documents(read_table(spark, data_dir, "documents"))
    checksum = crc32("token_ids").alias("ids_crc32")
    return packing.bucket_sequences(
        sequences.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and the items they match."""
    documents, benchmark = (
        read_table(spark, data_dir, n) for n in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate each document's secrets, starting from an empty ledger."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        parts = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    ledger = BlobLedger(spark, scratch_folder(spark))
    return ledger.find(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality model, using documents labelled good and not held out as positives."""
    trusted = read_table(spark, data_dir, "labels").where(col("quality") == 1)
    documents = read_table(spark, data_dir, "documents")
    return fit_quality_model(documents, trusted.where(~_is_held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality."""
    documents = read_table(spark, data_dir, "documents")
    return _build_predictions(
        score_quality(documents, train_quality_model(spark, data_dir)), MIN_QUALITY
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label by cosine similarity."""
    return group_by_embedding(read_table(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words that substring deduplication removes per document, and hash the rest."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document with a model trained on three quarters of them."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    return identify_languages(
        documents, fit_language_model(documents.where(~held_out))
    ).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "is_reliable")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    groups = group_by_simhash(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    scored = score_toxicity(documents, fit_toxicity_model(documents, labels))
    return _build_predictions(scored, MIN_TOXICITY)


REPORTS = (
    warc_round_trip,
    packed_sequences,
    benchmark_overlap,
    secret_findings,
    quality_scores,
    embedding_duplicates,
    repeated_passages,
    document_languages,
    simhash_duplicates,
    toxicity_scores,
)


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _is_held_out() -> Column:
    """Flag the held-out third of documents, whose labels must not be used for training."""
    return _assign_fold(3) == 1


def _build_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)
