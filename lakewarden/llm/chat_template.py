r"""Format conversations as training text with a loss mask, and parse that text back into turns.

Each turn is rendered as `### role: text</turn>` followed by a newline. In roles and texts, backslashes, `#` and the
slash in `</` are backslash-escaped; in roles, colons are too. As a result, `###` and `</turn>` appear only as
delimiters, and unescaping restores the original content.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    isnull,
    lead,
    length,
    lit,
    posexplode,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakewarden.llm.chat_layouts import LAYOUTS, ChatLayout, parse_chat_records
from lakewarden.llm.corpus import broadcast_if_small
from lakewarden.llm.tasks import prepare_workers
from lakewarden.sources.scratch import stored

_OPEN, _SEPARATOR, _CLOSE = "### ", ": ", "</turn>\n"
_TEXT_SPECIAL_CHARS_PATTERN = r"[\\#]|(?<=<)/"
_TURN_PATTERN = re.compile(
    rf"{_OPEN}((?:[^\\:]|\\.)*+){_SEPARATOR}(.*?){_CLOSE}", re.DOTALL
)
_ESCAPE_SEQUENCE_PATTERN = re.compile(r"\\(.)")
_SUMMARY_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def format_chats(
    records: DataFrame,
    layouts: Sequence[ChatLayout] = LAYOUTS,
    turns_per_part: int = 256,
) -> DataFrame:
    """Return the formatted `text` and assistant `loss_spans` (`start`, `end`) for each `conv_id` and `part`.

    `records` must have `conv_id`, `position` and `record` (see `parse_chat_records`). Spans are end-exclusive code
    point offsets. Each conversation yields one row, flagged `is_whole`, unless its positions or turn count exceed
    `turns_per_part`. It is then split into parts, ordered by `part` and built in separate tasks to bound task size.

    Turns are sorted by position (nulls last), then by index within the record, role and text. Duplicate rows
    produce duplicate turns. All null ids are treated as one conversation. Texts are never truncated. Input with
    no turns produces no rows.
    """
    turns = parse_chat_records(records, layouts).select(
        "conv_id", "position", posexplode("turns").alias("place", "turn")
    )
    position_bucket = coalesce(floor(col("position") / turns_per_part), lit(2**63 - 1))
    turn_window = Window.partitionBy("conv_id", "stretch").orderBy(
        "position", "place", "turn"
    )
    order_columns = {
        "number": row_number().over(turn_window) - 1,
        "is_last": isnull(lead("place").over(turn_window)),
    }
    numbered = turns.withColumn("stretch", position_bucket).withColumns(order_columns)

    header = concat(
        lit(_OPEN),
        _escape("turn.role", f"{_TEXT_SPECIAL_CHARS_PATTERN}|:"),
        lit(_SEPARATOR),
    )
    rendered = numbered.withColumns(
        {"head": header, "body": _escape("turn.text", _TEXT_SPECIAL_CHARS_PATTERN)}
    )
    turn = struct(
        "number", "head", "body", (col("turn.role") == "assistant").alias("learned")
    )
    parts = rendered.groupBy(
        "conv_id", "stretch", floor(col("number") / turns_per_part).alias("overflow")
    )
    parts = parts.agg(
        sort_array(collect_list(turn)).alias("turns"),
        bool_or("is_last").alias("is_last"),
    )
    long_conversations = _find_long_conversations(
        records.select("conv_id", position_bucket.alias("stretch"))
    )
    return parts.join(
        long_conversations, col("conv_id").eqNullSafe(col("long_id")), "left"
    ).select(
        "conv_id",
        struct("stretch", "overflow").alias("part"),
        (isnull("is_long") & (col("overflow") == 0) & col("is_last")).alias("is_whole"),
        array_join(
            transform("turns", lambda t: concat(t["head"], t["body"], lit(_CLOSE))), ""
        ).alias("text"),
        _loss_spans(col("turns")).alias("loss_spans"),
    )


def parse_chat(text: str) -> list[tuple[str, str]]:
    """Parse a formatted chat into one (role, text) pair per turn."""
    return [
        (unescape(role), unescape(body)) for role, body in _TURN_PATTERN.findall(text)
    ]


def unescape(escaped: str) -> str:
    """Remove the backslash escaping from a formatted role or text."""
    return _ESCAPE_SEQUENCE_PATTERN.sub(r"\1", escaped)


def audit_chats(formatted: DataFrame) -> DataFrame:
    """Compute counts and checksums for validating formatted chats and their loss masks against the source.

    Returns one row per `conv_id` with `n_turns`, `turns_sha256` (over each turn's newline-terminated role and text),
    `loss_chars` and `loss_sha256` (over the unescaped text in the loss spans), and `formatted_chars`. Single-part
    conversations are processed without a shuffle. SHA-256 is sequential, so the parts of a longer conversation are
    streamed in order through one task, without holding the whole conversation in memory.
    """
    schema = StructType.fromDDL(
        f"{formatted.select('conv_id').schema.toDDL()}, {_SUMMARY_SCHEMA}"
    )
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[offset : offset + 100]
            for batch in batches
            for offset in range(0, len(batch), 100)
        )
        parts = (part for chunk in chunks for part in chunk.to_pylist())
        summaries = (
            (conv_id, *_summarise_chat(conv_parts))
            for conv_id, conv_parts in groupby(parts, itemgetter("conv_id"))
        )
        while rows := list(islice(summaries, 10_000)):
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    prepare_workers(formatted.sparkSession)
    multipart_chats = (
        formatted.where(~col("is_whole"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return (
        formatted.where("is_whole")
        .mapInArrow(audit_partition, schema)
        .union(multipart_chats.mapInArrow(audit_partition, schema))
    )


def _find_long_conversations(position_buckets: DataFrame) -> DataFrame:
    """Return the `long_id` of each conversation that spans multiple `stretch` buckets, without reading any text."""
    conversations = position_buckets.groupBy(col("conv_id").alias("long_id")).agg(
        (F.min("stretch") < F.max("stretch")).alias("is_long")
    )
    return broadcast_if_small(
        stored(conversations.where("is_long"), "long-conversations")
    )


def _escape(column: str, pattern: str) -> Column:
    return regexp_replace(column, pattern, r"\\$0")


def _loss_spans(turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(turn["head"])
        end = start + length(turn["body"])
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["learned"], extended_spans).otherwise(acc["spans"])
        return struct((end + len(_CLOSE)).alias("length"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: long, end: long>>").alias("spans")
    return aggregate(
        turns,
        struct(lit(0).cast("long").alias("length"), empty_spans),
        accumulate_spans,
    )["spans"]


def _summarise_chat(parts: Iterable[dict]) -> tuple[int, str, int, str, int]:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in parse_chat(part["text"]):
            n_turns += 1
            turns_digest.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_digest.update(loss_text.encode())
    return (
        n_turns,
        turns_digest.hexdigest(),
        loss_chars,
        loss_digest.hexdigest(),
        formatted_chars,
    )
