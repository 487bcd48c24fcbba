"""Document scoring with a hidden Markov language model and an add-one smoothed unigram baseline.

Each text is tokenized into words, with A-Z lowercased, followed by an end token. The states emit symbols: one for the
end token, one per frequent word, and a suffix class for all other words. Within a class, word probabilities come from
exact corpus counts with add-one smoothing and one pseudocount reserved for unseen words, so the score is the
probability of the actual words.

The full word counts stay in a table. Only a bounded set of the most frequent words is broadcast; the long tail is
looked up with a join.
"""

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    log10,
    monotonically_increasing_id,
    zeroifnull,
)

from lakewarden.llm.corpus import collect_most_frequent, sanitised_text
from lakewarden.llm.hidden_markov import SYMBOL_DTYPE, HiddenMarkovModel, baum_welch
from lakewarden.llm.ragged import Ragged, to_list_array, offsets, segment_sums
from lakewarden.llm.tasks import map_texts, map_slices
from lakewarden.llm.words import Words, as_list, hash_words, split_words
from lakewarden.sources.scratch import stored

# Symbol id layout: suffix classes, then the end token, then the frequent words.
_NUM_SUFFIX_CLASSES = 512
_END_SYMBOL = _NUM_SUFFIX_CLASSES
_FIRST_WORD_SYMBOL = _END_SYMBOL + 1
# Limits how much text a task scores at once. Divided by the number of states to get the slice size.
_SLICE_BUDGET = 24 << 20


@dataclass(frozen=True)
class Lexicon:
    """The `hashes` and `counts` of the most frequent words, in descending order of frequency.

    `masses` holds, for each symbol, the sum of the add-one smoothed counts of the tokens mapped to it.
    """

    hashes: pd.Index
    counts: np.ndarray
    masses: np.ndarray

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and count. The count is 0 for words not in the lexicon."""
        rank = self.hashes.get_indexer(hash_words(words))
        has_symbol = (rank >= 0) & (rank < len(self.masses) - _FIRST_WORD_SYMBOL)
        return (
            np.where(has_symbol, _FIRST_WORD_SYMBOL + rank, _suffix_classes(words)),
            np.append(self.counts, 0)[rank],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model with its full `word_counts` table and the total (`tokens`) and `distinct` token counts."""

    word_counts: DataFrame
    tokens: int
    distinct: int
    lexicon: Lexicon
    chain: HiddenMarkovModel


def fit_language_model(
    documents: DataFrame,
    num_states: int = 8,
    iterations: int = 6,
    symbol_words: int = 16_000,
    broadcast_words: int = 500_000,
) -> LanguageModel:
    """Count all words and train an HMM with `num_states` hidden states on all documents using Baum-Welch.

    Up to `symbol_words` words that occur at least five times get a dedicated symbol. `broadcast_words` only affects
    performance, provided it is at least `symbol_words`. Null texts are treated as empty and duplicate rows are all
    counted. Empty input produces a model that treats every token as unseen.
    """
    if _FIRST_WORD_SYMBOL + symbol_words > np.iinfo(SYMBOL_DTYPE).max:
        raise ValueError(
            f"at most {np.iinfo(SYMBOL_DTYPE).max - _FIRST_WORD_SYMBOL} words can have a symbol of their own"
        )
    texts = documents.select(sanitised_text())
    partial_counts = map_slices(
        texts, _count_words, "word string, ending int, count long"
    )
    counts = stored(
        partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count")),
        "word-counts",
    )

    token_counts = np.zeros(_FIRST_WORD_SYMBOL, np.int64)
    distinct_counts = np.zeros(_FIRST_WORD_SYMBOL, np.int64)
    for suffix_class, *totals in (
        counts.groupBy("ending").agg(F.sum("count"), count("*")).collect()
    ):
        token_counts[suffix_class], distinct_counts[suffix_class] = totals
    masses = token_counts + distinct_counts + 1
    masses[_END_SYMBOL] = token_counts[_END_SYMBOL] + 1
    word_counts = counts.where(col("ending") != _END_SYMBOL)
    lexicon = _build_lexicon(
        collect_most_frequent(_hash_repeated_words(word_counts), broadcast_words),
        masses,
        symbol_words,
    )
    lexicon_bc = texts.sparkSession.sparkContext.broadcast(lexicon)

    def encode(batch: pa.Array) -> list:
        words = _words(batch)
        symbols, _ = lexicon_bc.value.look_up(words.distinct)
        return [
            [
                sequence.tobytes()
                for sequence in _build_symbol_sequences(words, symbols).each()
            ]
        ]

    sequences = stored(map_texts(texts, encode, "symbols binary"), "symbols")
    hmm = baum_welch(
        sequences,
        HiddenMarkovModel.initial(lexicon.masses, num_states),
        lexicon.masses,
        iterations,
    )
    return LanguageModel(
        word_counts.select("word", "count"),
        int(token_counts.sum()),
        int(distinct_counts.sum()),
        lexicon,
        hmm,
    )


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` (seen in training), unigram `base_score` and HMM `score` for each row.

    Both scores are log10 probabilities of the whole text; scaling prevents underflow at any length. A null or empty
    text is just the end token. Each row is scored independently, regardless of its id. Empty input returns no rows.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(
        (model.lexicon, model.chain)
    )
    schema = "n_tokens long, n_known long, log_counts double, score double, unlisted array<string>"
    texts_df = documents.select("doc_id", sanitised_text())
    slice_limit = _SLICE_BUDGET // len(model.chain.start)
    partial_scores = map_texts(
        texts_df,
        lambda texts: _score_batch(texts, *model_bc.value),
        schema,
        slice_limit,
    )
    partial_scores = stored(
        partial_scores.withColumn("row", monotonically_increasing_id()),
        "partial-scores",
    )

    tail_counts = partial_scores.select("row", explode("unlisted").alias("word")).join(
        model.word_counts, "word"
    )
    tail_counts = tail_counts.groupBy("row").agg(
        count("*").alias("n_tail"), F.sum(log10(col("count") + 1)).alias("log_tail")
    )
    log_total = float(np.log10(model.tokens + model.distinct + 1))
    return partial_scores.join(tail_counts, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + zeroifnull("n_tail")).alias("n_known"),
        (
            col("log_counts") + zeroifnull("log_tail") - col("n_tokens") * log_total
        ).alias("base_score"),
        (col("score") + zeroifnull("log_tail")).alias("score"),
    )


def _words(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts))


def _suffix_classes(words: pa.Array) -> np.ndarray:
    suffixes = pc.utf8_slice_codeunits(words, -2).dictionary_encode()
    classes = [
        zlib.crc32(suffix.encode()) % _NUM_SUFFIX_CLASSES
        for suffix in as_list(suffixes.dictionary)
    ]
    return np.array(classes, np.int32)[suffixes.indices.to_numpy()]


def _count_words(batch: pa.RecordBatch) -> list:
    """Count the words in a batch. The end token is counted as an empty string with its own class."""
    words = _words(batch["text"])
    return [
        pa.concat_arrays([words.distinct, pa.array([""], words.distinct.type)]),
        np.append(_suffix_classes(words.distinct), _END_SYMBOL),
        np.append(np.bincount(words.codes), len(batch)),
    ]


def _hash_repeated_words(word_counts: DataFrame) -> DataFrame:
    """Keep the words that occur more than once and replace each with a `hash`, since word length is unbounded."""
    repeated_words = word_counts.where(col("count") > 1).withColumnRenamed(
        "word", "text"
    )
    return stored(
        map_texts(
            repeated_words,
            lambda words: [hash_words(words).view(np.int64)],
            "hash long",
        ),
        "hashes",
    )


def _build_lexicon(
    top_words: pa.Table, class_masses: np.ndarray, symbol_words: int
) -> Lexicon:
    """Build the lexicon, subtracting the mass of each word with a dedicated symbol from its suffix class."""
    top_words = top_words.sort_by([("count", "descending"), ("hash", "ascending")])
    counts = top_words["count"].to_numpy()
    num_word_symbols = min(symbol_words, int((counts >= 5).sum()))
    masses = np.concatenate([class_masses, counts[:num_word_symbols] + 1])
    np.subtract.at(
        masses,
        top_words["ending"].to_numpy()[:num_word_symbols],
        counts[:num_word_symbols] + 1,
    )
    return Lexicon(
        pd.Index(top_words["hash"].to_numpy().view(np.uint64)), counts, masses
    )


def _build_symbol_sequences(words: Words, symbols: np.ndarray) -> Ragged:
    """Return each text's symbol sequence with the end token appended."""
    return Ragged(
        np.insert(
            symbols.astype(SYMBOL_DTYPE)[words.codes],
            offsets(words.lengths)[1:],
            _END_SYMBOL,
        ),
        words.lengths + 1,
    )


def _score_batch(texts: pa.Array, lexicon: Lexicon, hmm: HiddenMarkovModel) -> list:
    """Score texts, treating out-of-lexicon words as unseen, and return those words for the long-tail join."""
    words = _words(texts)
    symbols, counts = lexicon.look_up(words.distinct)
    log_counts = np.log10(counts + 1)
    word_stats = np.column_stack(
        [counts > 0, log_counts, log_counts - np.log10(lexicon.masses[symbols])]
    )
    num_known, log_count_sums, within_symbol_log_probs = segment_sums(
        word_stats[words.codes], words.lengths
    ).T
    out_of_lexicon = Ragged(words.codes, words.lengths).where(
        (counts == 0)[words.codes]
    )
    return [
        words.lengths + 1,
        num_known.astype(np.int64) + (lexicon.masses[_END_SYMBOL] > 1),
        log_count_sums + np.log10(lexicon.masses[_END_SYMBOL]),
        hmm.log10_likelihoods(_build_symbol_sequences(words, symbols))
        + within_symbol_log_probs,
        to_list_array(
            words.distinct.take(out_of_lexicon.values), out_of_lexicon.lengths
        ),
    ]
