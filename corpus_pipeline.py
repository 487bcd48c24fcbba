"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the table directory. All but the last are
filters that preserve every input column, regardless of its name. Every stage treats null text as empty,
processes long texts without truncation, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from lakewarden.llm.decontamination import drop_contaminated
from lakewarden.llm.exact_dedup import drop_exact_duplicates
from lakewarden.llm.jaccard_join import drop_near_duplicates
from lakewarden.llm.packing import pack_pieces
from lakewarden.llm.quality import drop_low_quality, fit_quality
from lakewarden.llm.queries import SEQUENCE_LENGTH, read_table, build_training_pieces
from lakewarden.sources.scratch import stored


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the documents in `labels` and drop low-scoring documents.

    Without labels, nothing is dropped. Rows with null or duplicate ids are scored on their text like any other.
    """
    return drop_low_quality(
        docs, fit_quality(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping one row with the lowest id (nulls last)."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, by lowest id (nulls last). Rows with no words are always kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that contains a `benchmark` item, regardless of its id."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents, regardless of id. Return one row per piece with its token `ids` and sequence position."""
    return pack_pieces(build_training_pieces(docs), SEQUENCE_LENGTH)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`. Each result is written as Parquet under `spark.checkpoint.dir` and reread."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
