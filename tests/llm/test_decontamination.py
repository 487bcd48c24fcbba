"""Decontamination must detect benchmark items at any offset, with no false positives."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import lit

from lakewarden.llm import decontamination
from lakewarden.llm.decontamination import (
    Search,
    find_benchmark_matches,
    detect_contamination,
    drop_contaminated,
)
from lakewarden.llm.queries import benchmark_contamination
from lakewarden.llm.simhash import hamming_join, with_fingerprint
from lakewarden.sources.scratch import stored
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    ids,
    generate_words,
    stored_table,
)
from tests.samples import get_query_plan, make_df_from_tuples


def benchmark(spark, items):
    return make_df_from_tuples(spark, items, "item_id long, text string").withColumn(
        "words", lit("extra")
    )


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def test_fingerprint_is_bitwise_majority_of_hashes(spark):
    rng = Random(1)
    windows = [[rng.getrandbits(64) for _ in range(size)] for size in range(1, 64, 2)]
    windows_df = make_df_from_tuples(
        spark,
        [(len(w), list(map(signed, w))) for w in windows],
        "size int, window array<long>",
    )
    expected = {
        len(window): signed(
            sum(
                1 << bit
                for bit in range(64)
                if 2 * sum(h >> bit & 1 for h in window) > len(window)
            )
        )
        for window in windows
    }
    assert dict(with_fingerprint(windows_df, 63).collect()) == expected


@pytest.mark.parametrize("radius", [3, 7, 9])
def test_hamming_join_returns_each_pair_within_radius_once(spark, radius):
    rng = Random(radius)
    indexed = [rng.getrandbits(64) for _ in range(20)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 11)))
        for _ in range(3000)
    ]
    probes = [rng.choice(indexed) ^ bits for bits in flip_masks]

    def make_fingerprints_df(id_column: str, fingerprints: list[int]):
        rows = [(i, 1, signed(bits)) for i, bits in enumerate(fingerprints)]
        return make_df_from_tuples(
            spark, rows, f"{id_column} int, size int, fingerprint long"
        )

    matches_df = hamming_join(
        make_fingerprints_df("probe", probes),
        make_fingerprints_df("entry", indexed),
        radius,
    ).select("probe", "entry")
    expected = [
        (p, e)
        for p in range(3000)
        for e in range(20)
        if (probes[p] ^ indexed[e]).bit_count() <= radius
    ]
    assert sorted(map(tuple, matches_df.collect())) == expected


def test_contamination_matches_substring_search_on_sample_data(spark, small_dir):
    def normalize(text: str) -> str:
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    items = [
        normalize(text)
        for text in stored_table(small_dir, "benchmark")["text"].to_pylist()
    ]
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in stored_table(small_dir, "documents").to_pylist()
    }
    actual = dict(
        benchmark_contamination(spark, small_dir)
        .select("doc_id", "contaminated")
        .collect()
    )
    assert any(actual.values()) and actual == {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }


def test_finds_exact_copies_at_every_offset_and_length_across_shards(
    spark, no_broadcasts
):
    lengths = [1, 2, 4, 5, 8, 12, 13, 18, 25, 26, 36, 51, 77, 78, 300]
    items = {
        length: generate_words(length, length, "zy xo qu wa je fi gu ho")
        for length in lengths
    }
    texts = [
        (
            1000 * length + offset,
            " ".join(
                generate_words(offset, offset) + words + generate_words(0, offset % 3)
            ),
        )
        for length, words in items.items()
        for offset in range(17)
    ]
    benchmark_df = benchmark(
        spark, [(length, " ".join(words)) for length, words in items.items()]
    )
    matches_df = find_benchmark_matches(
        make_documents_df(spark, texts), benchmark_df, Search(index_rows=15_000)
    )
    expected = {
        (doc_id, length)
        for doc_id, text in texts
        for length in lengths
        if f" {' '.join(items[length])} " in f" {text} "
    }
    assert {(row.doc_id, row.item_id) for row in matches_df.collect()} == expected


def make_edited_copies(words: list[str]) -> list[list[str]]:
    # Synthetic edits: substitution, deletion, insertion, rotation and truncation.
    half = len(words) // 2
    third = len(words) // 3
    fifth = len(words) // 5
    replaced_positions = [
        {half},
        {half - 1, half, half + 1},
        {1, third},
        {third, 2 * third},
    ]
    return [
        *(
            ["changed" if i in positions else word for i, word in enumerate(words)]
            for positions in replaced_positions
        ),
        words[:half] + words[half + 1 :],
        words[:half] + ["added"] * fifth + words[half:],
        words[half:] + words[:half],
        words[:-fifth],
        words[fifth:],
        words[:-third],
    ]


def compute_reference_similarities(
    texts: list[list[str]], items: list[list[str]]
) -> dict[tuple[int, int], float]:
    """Compute similarities by brute force, comparing every passage of every text with every item."""

    def get_shingles(words: list[str]) -> set[tuple[str, ...]]:
        return set(zip(*(words[i:] for i in range(5))))

    item_counts = Counter(shingle for item in items for shingle in get_shingles(item))
    similarities = {}
    for item_id, item in enumerate(items):
        weights, margin = {
            shingle: 1 / item_counts[shingle] for shingle in get_shingles(item)
        }, len(item) // 8 + 2
        for doc_id, text in enumerate(texts):
            passages = (
                text[start : start + len(item) + 3 * margin]
                for start in range(0, len(text), margin)
            )
            max_overlap = max(
                sum(weights.get(shingle, 0) for shingle in get_shingles(passage))
                for passage in passages
            )
            similarities[doc_id, item_id] = max_overlap / sum(weights.values())
    return similarities


@pytest.mark.parametrize(
    "search", [Search(), Search(radius=3, threshold=0.5, index_rows=400)]
)
def test_results_for_edited_and_truncated_copies_match_brute_force_at_every_offset(
    spark, search
):
    items = [
        generate_words(length, length, "zy xo qu wa je fi gu ho")
        for length in (8, 12, 19, 27, 37, 52, 79)
    ]
    items += [generate_words(100, 20) + generate_words(101 + i, 16) for i in range(2)]
    copies = [copy for item in items for copy in make_edited_copies(item)]
    texts = [
        generate_words(offset, offset) + copy + generate_words(0, offset % 3 * 9)
        for copy in copies
        for offset in range(17)
    ]
    docs_df = make_documents_df(spark, [" ".join(text) for text in texts])
    matches = find_benchmark_matches(
        docs_df, benchmark(spark, list(enumerate(map(" ".join, items)))), search
    ).collect()
    expected = {
        pair: score
        for pair, score in compute_reference_similarities(texts, items).items()
        if score >= search.threshold
    }
    assert len(matches) == len(expected) and search.threshold in expected.values()
    assert {
        (row.doc_id, row.item_id): row.similarity for row in matches
    } == pytest.approx(expected)


def test_scores_edits_by_weighted_overlap_and_handles_edge_cases(spark):
    shared_prefix = generate_words(1, 40)
    question = generate_words(2, 60)
    prompts = [" ".join(shared_prefix + generate_words(10 + i, 8)) for i in range(30)]
    benchmark_df = benchmark(
        spark,
        [
            *enumerate(prompts),
            *[(50, " ".join(question))] * 2,
            (51, " ".join(question)),
            (52, None),
        ],
    )
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_TEXTS,
            (100, " ".join(shared_prefix + generate_words(3, 8))),
            (101, " ".join(question[:30])),
            (102, " ".join([*question[:50], "changed", *question[51:]])),
            *[(None, ",\n".join(question).upper())] * 2,
            (None, "clean"),
            (103, " ".join(generate_words(4, 200_000) + [prompts[3]])),
        ],
    )
    result_df = detect_contamination(docs_df, benchmark_df)
    matches = (
        result_df.where("contaminated")
        .select("doc_id", "n_items", "item_id", "similarity")
        .orderBy("doc_id")
        .collect()
    )
    assert result_df.count() == docs_df.count()
    assert list(map(tuple, matches)) == [
        *[(None, 2, 50, 1)] * 2,
        (102, 2, 50, pytest.approx(51 / 56)),
        (103, 1, 3, 1),
    ]

    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and ids(clean_df) == [
        None,
        *range(len(EDGE_CASE_TEXTS)),
        100,
        101,
    ]


def test_detects_very_long_benchmark_item(spark):
    item = " ".join(generate_words(1, 5000))
    docs_df = make_documents_df(spark, [item[: len(item) // 2], item])
    assert ids(drop_contaminated(docs_df, benchmark(spark, [(None, item)]))) == [0]


def test_query_plans_avoid_python_udfs_cross_joins_and_shuffling_document_text(
    spark, tiny_dir, monkeypatch
):
    def stored_spy(df, purpose):
        plans.append(get_query_plan(df))
        return stored(df, purpose)

    plans = []
    monkeypatch.setattr(decontamination, "stored", stored_spy)
    plans.append(get_query_plan(benchmark_contamination(spark, tiny_dir)))
    (scan_plan,) = [plan for plan in plans[:-1] if "documents.parquet" in plan]
    assert not re.search(
        "Python|Pandas|Arrow|CartesianProduct|NestedLoopJoin", "".join(plans)
    )
    assert not re.search(r"\) Exchange\nInput .*\b(text|words)#", scan_plan)


def test_empty_corpus_or_benchmark_reports_no_contamination(spark):
    assert detect_contamination(
        make_documents_df(spark, []), benchmark(spark, [(1, "a b")])
    ).isEmpty()
    assert (
        not detect_contamination(
            make_documents_df(spark, ["a b"]), benchmark(spark, [])
        )
        .first()
        .contaminated
    )
