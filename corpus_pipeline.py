"""Five-stage pipeline that turns raw documents into a tokenized training corpus.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT_DIR

The data directory contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. Each stage takes the
session, the previous stage's output and that directory. All stages but the last preserve the input columns.

Null and empty texts pass every filter and produce no tokens. Nulls in other columns, and extra columns of any name,
pass through unchanged. Duplicate rows are deduplicated if their text contains words. Empty input gives empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.queries import read_table, toxicity_model
from tallyhouse.llm.steps import run_materialized_stages
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tallyhouse.llm.toxicity import score_toxicity
from tallyhouse.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table."""
    return (
        score_toxicity(_wrap_rows(docs), toxicity_model(spark, sf_dir))
        .filter("predicted = 0")
        .select("row.*")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest ``doc_id`` in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages, update ``n_chars``, and drop documents whose words were all removed."""
    deduped_df = remove_repeated_passages(_wrap_rows(docs)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return deduped_df.select(
        F.when(F.col("n_removed") > 0, updated_row).otherwise(F.col("row")).alias("row")
    ).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated with text from the ``benchmark`` table."""
    flagged_df = find_contamination(
        _wrap_rows(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the ids decode to the text)."""
    round_trips = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    encoded_df = bpe.encode(
        _wrap_rows(docs), bpe.Vocabulary.load(), with_decoded=True
    ).withColumn("round_trips", round_trips)
    new_cols = ("token_ids", "n_tokens", "round_trips")
    return encoded_df.select(
        *[
            F.col("row")[name].alias(name)
            for name in docs.drop("text", *new_cols).columns
        ],
        *new_cols
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each as Parquet in the checkpoint directory."""
    stages = [
        lambda docs, stage=stage: stage(spark, docs, sf_dir) for _, stage in STAGES
    ]
    return run_materialized_stages(
        read_table(spark, sf_dir, "documents"), stages, "corpus"
    )


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and a ``row`` struct of all input columns, so operators cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


if __name__ == "__main__":
    data_dir, output_dir = sys.argv[1:]
    run(build_session(), data_dir).write.parquet(output_dir)
