"""Queries over the ``documents``, ``labels``, ``benchmark`` and ``pages`` tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe, warc
from tallyhouse.llm.columns import text_or_empty
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.jaccard_join import group_near_duplicates
from tallyhouse.llm.language_id import fit_languages, identify_languages
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tallyhouse.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tallyhouse.llm.words import WHITESPACE_CHARS
from tallyhouse.sources import storage


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training for evaluation."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _in_fold(4, 2).alias("held_out")
    )
    predictions = identify_languages(docs, fit_languages(docs.filter("NOT held_out")))
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC to ``output_dir`` (default: a new shared directory) and read back the record metadata."""
    archive_dir = output_dir or storage.new_work_folder(spark, "archive")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    unprefixed_digest = F.substring_index("payload_digest", ":", -1).alias(
        "payload_digest"
    )
    records = warc.read_archives(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", unprefixed_digest, "record_type", "refers_to"
    )


def encoded_documents(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token IDs and decoded bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode(
        docs, bpe.Vocabulary.load(ranks_path), packed=True, with_decoded=True
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return encoded.select("doc_id", "n_tokens", *digests)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses named or quoted in each document, with their match offsets."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "licenses", "license_matches"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's total and removed word counts and remaining-text digest."""
    normalized_text = F.trim(
        F.regexp_replace(text_or_empty(), f"[{WHITESPACE_CHARS}]+", " ")
    )
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out one fifth of them."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_in_fold(5, 0))
    return fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether it was ``held_out`` from training."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _in_fold(5, 0).alias("held_out"), "score", "predicted", "margin"
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return group_near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that overlap the benchmark, with the matching item IDs and overlap locations."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select("doc_id", "contaminated", "item_ids", "overlaps")


def _in_fold(n_folds: int, fold_index: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. A null ID belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold_index)
