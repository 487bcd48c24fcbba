"""Word-level and document-level language identification for text that may switch languages."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
)

from lakewarden.llm.corpus import text_hash, sanitised_text
from lakewarden.llm.ragged import to_list_array, concat_ranges, segment_sums
from lakewarden.llm.tasks import map_texts
from lakewarden.llm.word_crf import WordCrf, encode_words, train_crf
from lakewarden.sources.scratch import stored

UNDETERMINED = "und"
_MAX_LANGUAGES = 256
_NUM_SHARDS = 200
# Limits how much text a task labels at once. Divided by the number of languages to get the slice size.
_SLICE_BUDGET = 12 << 20
# Training phrases have at most twelve words of at most 40 characters.
_PHRASE_PATTERN = r"\S{1,40}(?:\s\S{1,40}){0,11}"


@dataclass(frozen=True)
class LanguageIdentifier:
    """The sorted `languages` and the CRF (`field`) whose labels index them. `field` is None if there are none."""

    languages: list[str]
    field: WordCrf | None


def fit_language_identifier(
    documents: DataFrame, sample_documents: int = 1000, sample_phrases: int = 32_000
) -> LanguageIdentifier:
    """Train on a sample of `text` and `lang`, ignoring rows where either is null or the text has no letters.

    Sampling is by hash over all rows: first up to `sample_documents` distinct texts per language, then up to
    `sample_phrases` short phrases from anywhere in those texts, split evenly by language. Duplicate rows count once.
    """
    labelled = documents.where(isnotnull("lang")).select(
        col("lang").cast("string"), sanitised_text()
    )
    labelled = labelled.where(col("text").rlike(r"\p{L}")).withColumn(
        "text_hash", text_hash()
    )
    sampled_keys = stored(
        _sample_per_language(
            labelled.select("lang", "text_hash").distinct(), sample_documents
        ),
        "drawn-texts",
    )
    languages = sorted(
        row.lang
        for row in sampled_keys.select("lang")
        .distinct()
        .limit(_MAX_LANGUAGES + 1)
        .collect()
    )
    if len(languages) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} values")
    if not languages:
        return LanguageIdentifier([], None)

    texts = labelled.join(broadcast(sampled_keys), ["lang", "text_hash"], "left_semi")
    phrases = texts.select(
        "lang",
        explode(regexp_extract_all("text", lit(_PHRASE_PATTERN), 0)).alias("text"),
    )
    phrases = (
        phrases.where(col("text").rlike(r"\p{L}"))
        .distinct()
        .withColumn("text_hash", text_hash())
    )
    sample = _sample_per_language(
        phrases, max(sample_phrases // len(languages), 1)
    ).toArrow()
    sample = sample.sort_by([("text_hash", "ascending"), ("lang", "ascending")])
    labels = np.array(
        [languages.index(language) for language in sample["lang"].to_pylist()]
    )
    return LanguageIdentifier(
        languages, train_crf(sample["text"].combine_chunks(), labels)
    )


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, its `score` and the language `spans` (`lang`, `start`, `end`) for each row.

    The prediction is the language with the largest expected fraction of the text's words, and the score is that
    fraction. Ties are broken alphabetically. Span offsets count only words containing a letter and are end-exclusive.
    Texts are not truncated. Null texts and texts without letters get `und`, score 0 and no spans, as do all texts
    if there was no training data. Each row is classified independently, using only its text.
    """
    identifier_bc = documents.sparkSession.sparkContext.broadcast(identifier)
    schema = "lang_pred string, score double, spans array<struct<lang: string, start: long, end: long>>"
    texts_df = documents.select("doc_id", sanitised_text())
    slice_limit = _SLICE_BUDGET // max(len(identifier.languages), 1)
    return map_texts(
        texts_df,
        lambda texts: _predict_languages(texts, identifier_bc.value),
        schema,
        slice_limit,
    )


def _sample_per_language(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows per language, taking the lowest hashes in each shard. Sharding avoids skew."""
    num_shards = min(max_rows, _NUM_SHARDS)
    rank = row_number().over(
        Window.partitionBy("lang", pmod("text_hash", lit(num_shards))).orderBy(
            "text_hash"
        )
    )
    return (
        df.withColumn("rank", rank)
        .where(col("rank") <= max_rows // num_shards)
        .drop("rank")
    )


def _predict_languages(texts: pa.Array, identifier: LanguageIdentifier) -> list:
    if identifier.field is None:
        return [[UNDETERMINED] * len(texts), np.zeros(len(texts)), [[]] * len(texts)]
    label_names = pa.array([*identifier.languages, UNDETERMINED])
    spellings, words = encode_words(texts)
    posterior, _ = identifier.field.posteriors(
        identifier.field.features(spellings), words
    )
    lang_fractions = (
        segment_sums(posterior, words.lengths)
        / np.maximum(words.lengths, 1)[:, np.newaxis]
    )
    predictions = np.where(
        words.lengths > 0, lang_fractions.argmax(axis=1), len(identifier.languages)
    )

    labels = posterior.argmax(axis=1)
    positions = concat_ranges(0, words.lengths)
    is_span_start = (positions == 0) | (labels != np.roll(labels, 1))
    starts = np.flatnonzero(is_span_start)
    fields = (
        label_names.take(labels[starts]),
        positions[starts],
        positions[starts] + np.diff(starts, append=len(labels)),
    )
    spans = pa.StructArray.from_arrays(fields, ["lang", "start", "end"])
    return [
        label_names.take(predictions),
        lang_fractions.max(axis=1).clip(0, 1),
        to_list_array(spans, segment_sums(is_span_start, words.lengths)),
    ]
