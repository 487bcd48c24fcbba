"""Queries that run each operator with its production settings, given a SparkSession and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    greatest,
    lit,
    sha2,
    size,
    transform,
)

from lakewarden.llm import quality
from lakewarden.llm.decontamination import detect_contamination
from lakewarden.llm.exact_dedup import find_exact_duplicates, normalised_text
from lakewarden.llm.jaccard_join import jaccard_join
from lakewarden.llm.language_id import fit_language_identifier, identify_languages
from lakewarden.llm.language_model import fit_language_model, score_texts
from lakewarden.llm.packing import pack_pieces
from lakewarden.llm.secret_scan import RULE_KINDS, scan_secrets
from lakewarden.llm.tasks import resolve_vocabulary_path
from lakewarden.llm.token_counts import count_tokens
from lakewarden.llm.token_pieces import tokenize_into_pieces
from lakewarden.sources.extracts import extract_path, repartition_input

SEQUENCE_LENGTH = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir` without enforcing a schema."""
    return repartition_input(spark.read.parquet(extract_path(data_dir, name)))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    return detect_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def secret_spans(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's secret counts per rule, a digest of rule matches, and all spans as `kind:start:end`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    ranks_path = resolve_vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    return scan_secrets(read_table(spark, data_dir, "documents"), ranks_path).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_KINDS
        ),
        sha2(format_spans(filter_spans(*RULE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return which exact duplicate is kept for each document. The digest is reported but not used for matching."""
    digest = sha2(normalised_text(), 256).alias("text_sha256")
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), carry=[digest]
    ).drop("group")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and match count at 75% Jaccard similarity of five-word shingles."""
    return jaccard_join(read_table(spark, data_dir, "documents")).drop(
        "text_hash", "group"
    )


def build_training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize each document, append end token id 0, and split the ids into pieces that fit a sequence."""
    tokenizer_path = resolve_vocabulary_path("word_bpe_49k.json", tokenizer_dir)
    pieces = tokenize_into_pieces(
        documents, tokenizer_path, SEQUENCE_LENGTH, end_id=0, word_by_word=True
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's token id checksum and its position in a training sequence."""
    return pack_pieces(
        build_training_pieces(
            read_table(spark, data_dir, "documents"), tokenizer_dir
        ).drop("ids"),
        SEQUENCE_LENGTH,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality. Labels for a fifth of them are held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = quality.fit_quality(
        documents, read_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (col("score") >= quality.THRESHOLD).cast("int").alias("predicted")
    return quality.score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on the corpus. A seventh is held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = fit_language_model(documents.where(~held_out))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    return score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using both the best-scoring segmentation and the vocabulary's native encoder."""
    model_path = resolve_vocabulary_path("piece_bpe_32k.model", tokenizer_dir)
    return count_tokens(
        read_table(spark, data_dir, "documents"), model_path, compare_encoder=True
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary language and number of language switches. A third is held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    predictions = identify_languages(
        documents, fit_language_identifier(documents.where(~held_out))
    )
    num_switches = greatest(size("spans") - 1, lit(0)).cast("long").alias("n_switches")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", num_switches
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to `fold`, where `of` is the number of folds. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
