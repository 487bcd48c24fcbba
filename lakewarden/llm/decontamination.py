"""Finding benchmark items inside documents, in built-in functions only.

1. Windows sized to the items slide over every document, and each gets a SimHash of its words.
2. A multi-index over the items' own windows returns every fingerprint within the Hamming radius.
3. An edit can move a fingerprint any distance, so every shingle of a document is also looked up among the
   items' anchors: shingles that weigh so much together that no match can lack them all.
4. The passages around either kind of hit are compared exactly with the item, on weighted word shingles.

Items of similar length share a window size, so the work per word does not grow with the number of
lengths. An item is indexed at every offset, which lets documents be read in strides: wherever a copy of
the item lies, a whole window falls inside it. The corpus is read in place; only candidate passages move.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    avg,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from lakewarden.functions.rows import union_all
from lakewarden.llm.corpus import (
    broadcast_if_small,
    text_hash,
    sanitised_text,
    exclude_documents,
)
from lakewarden.llm.simhash import (
    entries_per_fingerprint,
    hamming_join,
    with_fingerprint,
)
from lakewarden.sources.scratch import stored

# Window sizes in words, odd so that no vote ties, each with its stride through the documents.
_STRIDE_BY_WINDOW_SIZE = {
    1: 1,
    3: 1,
    5: 1,
    7: 2,
    11: 3,
    15: 4,
    21: 6,
    29: 8,
    41: 11,
    63: 16,
}
_SHORT_WORD_BYTES = 3
_FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Search:
    """How alike a passage and an item must be.

    Candidates lie within `radius` of 64 bits or hold an anchor. A match holds `threshold` of the weight of the item's
    shingles of `shingle_words` words. A larger index than `index_rows` is searched in shards, with two scans for each.
    """

    radius: int = 7
    shingle_words: int = 5
    threshold: float = 0.75
    index_rows: int = 1_000_000


def find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, search: Search = Search()
) -> DataFrame:
    """Each document (`doc_id`, `text_hash`) with each `item_id` in it, and the best `passage` and `similarity`.

    `benchmark` has `item_id` and `text`. Words are runs of letters and digits in lower case. A shingle that
    n items share weighs 1/n, so that common wording such as instructions counts for little. An item shorter
    than a shingle must occur whole. Every passage that reaches the threshold is found, in a text of any length,
    and any stretch up to a quarter longer than the item lies within a passage. Null and wordless texts match
    nothing. Null ids are ids like any other, and repeated rows of either table count once.
    """
    items = _prepare_benchmark_items(benchmark)
    weighted = _weighted_shingles(items, search.shingle_words)
    anchors = _select_anchor_shingles(items, weighted, search)
    windows = F.sum(F.size("words") - col("size") + 1).alias("windows")
    sizes = dict(items.groupBy("size").agg(windows).collect()) or {1: 1}
    entries = (
        sum(sizes.values()) * entries_per_fingerprint(search.radius) + anchors.count()
    )
    shards = -(-entries // search.index_rows)
    probes = _document_windows(documents, sorted(sizes))
    indexed = _item_windows(items, max(sizes))

    def candidates(shard: int) -> DataFrame:
        def part(index: DataFrame) -> DataFrame:
            return index.where(pmod(xxhash64(*index.columns), lit(shards)) == shard)

        near = _find_simhash_candidates(probes, part(indexed), search.radius)
        anchored = _find_anchor_candidates(
            documents, part(anchors), search.shingle_words
        )
        return stored(near.union(anchored).distinct(), "passages")

    found = union_all([candidates(shard) for shard in range(shards)])
    scored = _with_similarity(found, items, weighted, search.shingle_words)
    best = scored.groupBy("doc_id", "text_hash", "item_id").agg(
        F.max(struct("similarity", "passage")).alias("best")
    )
    return best.select("doc_id", "text_hash", "item_id", "best.*").where(
        col("similarity") >= search.threshold
    )


def detect_contamination(
    documents: DataFrame, benchmark: DataFrame, search: Search = Search()
) -> DataFrame:
    """Per input row: `doc_id`, `contaminated`, `n_items` found, and the closest `item_id` with its `similarity`.

    Of equally close items the least id is named. A clean row has no item and a similarity of 0; with an empty
    benchmark all are clean. See `benchmark_matches` for the other cases.
    """
    closest = F.min(struct((-col("similarity")).alias("rank"), "item_id"))[
        "item_id"
    ].alias("item_id")
    summary = (
        count("*").alias("n_items"),
        closest,
        F.max("similarity").alias("similarity"),
    )
    matches = find_benchmark_matches(documents, benchmark, search)
    found = stored(
        matches.groupBy(struct("doc_id", "text_hash").alias("row")).agg(*summary),
        "contaminated",
    )
    rows = documents.select(struct("doc_id", text_hash()).alias("row"))
    return rows.join(broadcast_if_small(found), "row", "left").select(
        "row.doc_id",
        isnotnull("n_items").alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "item_id",
        zeroifnull("similarity").alias("similarity"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, search: Search = Search()
) -> DataFrame:
    """The rows, with all their columns and repeats, in which `benchmark_matches` finds no item."""
    return exclude_documents(
        documents, find_benchmark_matches(documents, benchmark, search)
    )


def _words() -> Column:
    return regexp_extract_all(
        lower(sanitised_text()), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    ).alias("words")


def _shingles(widest: int) -> Column:
    """The runs of `width` of the `words`, where that is at most `widest`. There must be that many."""

    def shingle(start: Column) -> Column:
        return concat_ws(
            " ",
            *(
                when(col("width") > at, get("words", start + at))
                for at in range(widest)
            ),
        )

    return transform(sequence(lit(0), F.size("words") - col("width")), shingle)


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Each numbered `item` with its `words` and the largest window `size` that a stride cannot step over."""
    fitting = [
        when(F.size("words") >= size + stride, size)
        for size, stride in _STRIDE_BY_WINDOW_SIZE.items()
    ]
    size = greatest(lit(1), *fitting)
    items = benchmark.select("item_id", _words()).where(F.size("words") > 0).distinct()
    return stored(
        items.withColumns({"size": size, "item": monotonically_increasing_id()}),
        "items",
    )


def _with_word_hashes(rows: DataFrame) -> DataFrame:
    """Add a hash per word. A short one is hashed with the word before, or "the" and "of" would outvote the rest."""

    def feature(word: Column, at: Column) -> Column:
        return xxhash64(
            word, when(octet_length(word) <= _SHORT_WORD_BYTES, get("words", at - 1))
        )

    return rows.withColumn("hashes", transform("words", feature))


def _fingerprint_windows(rows: DataFrame, longest: int) -> DataFrame:
    """One row per window of `size` of the `hashes`, every `stride` words, with its `start` and `fingerprint`."""
    last = F.size("hashes") - col("size")
    starts = rows.withColumn(
        "start", explode(when(last >= 0, sequence(lit(0), last, "stride")))
    )
    lone_word = when(col("size") == 1, array(xxhash64(get("words", "start"))))
    windows = starts.withColumn(
        "window", lone_word.otherwise(F.slice("hashes", col("start") + 1, col("size")))
    )
    return with_fingerprint(windows.drop("hashes", "stride"), longest)


def _document_windows(documents: DataFrame, sizes: list[int]) -> DataFrame:
    shapes = [
        struct(
            lit(size).alias("size"), lit(_STRIDE_BY_WINDOW_SIZE[size]).alias("stride")
        )
        for size in sizes
    ]
    hashed = _with_word_hashes(documents.select("doc_id", text_hash(), _words()))
    return _fingerprint_windows(hashed.select("*", inline(array(*shapes))), max(sizes))


def _item_windows(items: DataFrame, longest: int) -> DataFrame:
    """The windows at every `offset`, except that the hash of an item's first word may depend on what precedes it."""
    every_offset = _with_word_hashes(items).withColumns(
        {"length": F.size("words"), "stride": lit(1)}
    )
    windows = _fingerprint_windows(every_offset, longest).where(
        (col("start") > 0) | (col("length") == 1)
    )
    return stored(
        windows.select(
            "item", "length", "size", col("start").alias("offset"), "fingerprint"
        ),
        "windows",
    )


def _passage_margin() -> Column:
    return expr("length div 8 + 2")


def _extract_passages(hits: DataFrame, first: Column) -> DataFrame:
    """The words from `first` on: the item's `length`, and three margins for inserted words.

    Passages start at multiples of the margin, so that the many hits on one copy give the same few.
    """
    passage = F.slice(
        "words",
        (col("first") + 1).cast("int"),
        (col("length") + 3 * _passage_margin()).cast("int"),
    )
    placed = hits.withColumn("first", first)
    return placed.select(
        "doc_id", "text_hash", "item", array_join(passage, " ").alias("passage")
    )


def _find_simhash_candidates(
    probes: DataFrame, indexed: DataFrame, radius: int
) -> DataFrame:
    """The passage where a fingerprint within the radius says that an item lies."""
    margin = _passage_margin()
    estimate = col("start") - col("offset")
    first = greatest(estimate - pmod(estimate, margin) - margin, lit(0))
    return _extract_passages(hamming_join(probes, indexed, radius), first)


def _select_anchor_shingles(
    items: DataFrame, weighted: DataFrame, search: Search
) -> DataFrame:
    """The `key`s of each item's shingles, heaviest first, until the rest cannot reach the threshold on their own.

    Of equal weights the longest go first, being the least likely to occur by chance. An item shorter than a
    shingle needs no anchor: only a verbatim copy matches it, and its windows find that.
    """
    tiers = weighted.where(col("width") == search.shingle_words).select(
        "item", inline("tiers")
    )
    held = tiers.select("item", "weight", explode("shingles").alias("shingle"))
    of_item = Window.partitionBy("item")
    from_lightest = of_item.orderBy("weight", octet_length("shingle"), "shingle")
    ranked = held.withColumn(
        "reach", F.sum("weight").over(from_lightest) / F.sum("weight").over(of_item)
    )
    needed = ranked.where(col("reach") >= search.threshold - _FLOAT_TOLERANCE)
    keys = needed.select(
        "item", _shingle_key(split("shingle", " "), lit(0), search.shingle_words)
    )
    return stored(
        keys.join(items.select("item", F.size("words").alias("length")), "item"),
        "anchors",
    )


def _shingle_key(words: Column, start: Column, width: int) -> Column:
    return xxhash64(*(get(words, start + at) for at in range(width))).alias("key")


def _find_anchor_candidates(
    documents: DataFrame, anchors: DataFrame, width: int
) -> DataFrame:
    """Every passage that holds an anchor of an item. The anchors are broadcast: the caller bounds them."""
    last = F.size("words") - width
    start = col("start")
    margin = _passage_margin()
    texts = documents.select("doc_id", text_hash(), _words())
    starts = texts.withColumn("start", explode(when(last >= 0, sequence(lit(0), last))))
    hits = starts.select("*", _shingle_key(col("words"), start, width)).join(
        broadcast(anchors), "key"
    )
    earliest = greatest(start + width - col("length") - 3 * margin, lit(0))
    return _extract_passages(
        hits, explode(sequence(start - start % margin, earliest, -margin))
    )


def _weighted_shingles(items: DataFrame, shingle_words: int) -> DataFrame:
    """Per `item`, the `width` of its shingles and their `tiers`: the `shingles` of each `weight`."""
    sized = items.withColumn("width", least(F.size("words"), lit(shingle_words)))
    shingle = explode(array_distinct(_shingles(shingle_words))).alias("shingle")
    held = sized.select("item", "item_id", "width", shingle)
    weights = held.groupBy("shingle").agg((1 / count("*")).alias("weight"))
    tiers = held.join(weights, "shingle").groupBy("item", "item_id", "width", "weight")
    tiers = tiers.agg(collect_list("shingle").alias("shingles")).groupBy(
        "item", "item_id", "width"
    )
    return stored(
        tiers.agg(
            sort_array(collect_list(struct("weight", "shingles"))).alias("tiers")
        ),
        "shingles",
    )


def _with_similarity(
    passages: DataFrame, items: DataFrame, weighted: DataFrame, shingle_words: int
) -> DataFrame:
    """Add the share of the item's shingle weight that occurs in the passage."""

    def weight(count_of) -> Column:
        return aggregate(
            "tiers",
            lit(0.0),
            lambda total, tier: total + tier["weight"] * count_of(tier["shingles"]),
        )

    shingle_bytes = shingle_words * octet_length(
        array_join("words", " ")
    ) + 16 * F.size("words")
    mean_bytes = items.agg(zeroifnull(avg(shingle_bytes))).first()[0]
    paired = passages.join(broadcast_if_small(weighted, mean_bytes), "item")
    paired = paired.withColumn("words", split("passage", " ")).where(
        F.size("words") >= col("width")
    )
    paired = paired.withColumn("present", _shingles(shingle_words))
    shared = weight(lambda shingles: F.size(array_intersect(shingles, "present")))
    return paired.withColumn("similarity", shared / weight(F.size))
