"""Normalize chat records with different layouts into canonical turns.

A record's fingerprint is a hash of its nested field paths. The layout is detected once per fingerprint and cached
for all records with the same schema. To support a new source, declare a `ChatLayout`; no parsing code is needed.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, to_json

from lakewarden.llm.tasks import map_slices
from lakewarden.llm.words import as_list


@dataclass(frozen=True)
class TurnSpec:
    """Extracts one turn with a fixed `role` by joining the non-empty values at `paths` with blank lines."""

    role: str
    paths: tuple[str, ...]

    def read(self, record: object) -> Iterator[tuple[str, str]]:
        """Yield the turn as (role, text), or nothing if every path is missing or null."""
        texts = [
            _to_text(value)
            for path in self.paths
            for value in _get_path_values(record, path)
            if value is not None
        ]
        if texts:
            yield self.role, "\n\n".join(filter(None, texts))


@dataclass(frozen=True)
class MessageListSpec:
    """Extracts one turn per message at `path`. `role` and `text` are relative paths; `names` maps role aliases."""

    path: str
    role: str
    text: str
    names: Mapping[str, str] = field(default_factory=dict)

    def read(self, record: object) -> Iterator[tuple[str, str]]:
        """Yield each turn as (role, text), using empty strings for missing fields."""
        for message in _get_path_values(record, self.path):
            role, text = (
                "".join(map(_to_text, _get_path_values(message, path)))
                for path in (self.role, self.text)
            )
            yield self.names.get(role, role), text


@dataclass(frozen=True)
class ChatLayout:
    """Matches records that contain every path in `needs`. Paths are dot-separated keys; `[]` expands a list."""

    name: str
    needs: tuple[str, ...]
    turns: tuple[TurnSpec | MessageListSpec, ...]


_SYSTEM_TURN = TurnSpec("system", ("system", "system_prompt"))
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}


def _multi_turn_layout(name: str, path: str, role: str, text: str) -> ChatLayout:
    return ChatLayout(
        name,
        (f"{path}.{role}", f"{path}.{text}"),
        (_SYSTEM_TURN, MessageListSpec(path, role, text, _ROLE_ALIASES)),
    )


def _single_turn_layout(
    name: str, prompt_paths: tuple[str, ...], response_path: str
) -> ChatLayout:
    return ChatLayout(
        name,
        (prompt_paths[0], response_path),
        (
            _SYSTEM_TURN,
            TurnSpec("user", prompt_paths),
            TurnSpec("assistant", (response_path,)),
        ),
    )


LAYOUTS = (
    _multi_turn_layout("messages", "messages[]", "role", "content"),
    _multi_turn_layout("speakers", "conversations[]", "from", "value"),
    _multi_turn_layout("contents", "contents[]", "role", "parts[].text"),
    _single_turn_layout("instruction_output", ("instruction", "input"), "output"),
    _single_turn_layout("instruction_response", ("instruction", "context"), "response"),
    _single_turn_layout("prompt_completion", ("prompt",), "completion"),
    _single_turn_layout("prompt_response", ("prompt",), "response"),
    _single_turn_layout("question_answer", ("question",), "answer"),
    ChatLayout("single_turn", ("role", "text"), (MessageListSpec("", "role", "text"),)),
)


def to_json_records(
    df: DataFrame, conv_id_col: str, position_col: str | None = None
) -> DataFrame:
    """Convert typed rows to `conv_id`, `position` and a JSON `record` of all other columns, including nulls."""
    fields = struct(
        *(f"`{name}`" for name in df.columns if name not in (conv_id_col, position_col))
    )
    position: Column = col(position_col) if position_col else lit(0)
    record = to_json(fields, {"ignoreNullFields": "false"}).alias("record")
    return df.select(
        col(conv_id_col).alias("conv_id"),
        position.cast("long").alias("position"),
        record,
    )


def parse_chat_records(
    records_df: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Parse each record into `conv_id`, `position`, `fingerprint`, the first matching `layout`, and `turns`.

    A conversation may span multiple records. Records that are null, invalid JSON or match no layout get a null
    layout and no turns, so they can be counted and quarantined. Each turn is (role, text), with nulls replaced by
    empty strings. Duplicate records are preserved.
    """

    def parse_batch(batch: pa.RecordBatch) -> list:
        layout_cache: dict[str, ChatLayout | None] = {}
        parsed_rows = []
        for line in as_list(batch["text"]):
            record, paths = _parse_record(line)
            schema_hash = fingerprint(paths)
            if schema_hash not in layout_cache:
                layout_cache[schema_hash] = next(
                    (layout for layout in layouts if paths.issuperset(layout.needs)),
                    None,
                )
            layout = layout_cache[schema_hash]
            turns = (
                [turn for spec in layout.turns for turn in spec.read(record)]
                if layout
                else []
            )
            parsed_rows.append((schema_hash, layout and layout.name, turns))
        return [batch["conv_id"], batch["position"], *zip(*parsed_rows)]

    text = make_valid_utf8(coalesce("record", lit(""))).alias("text")
    key_schema = records_df.select("conv_id", "position").schema.toDDL()
    output_schema = f"{key_schema}, fingerprint string, layout string, turns array<struct<role: string, text: string>>"
    return map_slices(
        records_df.select("conv_id", "position", text), parse_batch, output_schema
    )


def fingerprint(paths: frozenset[str]) -> str:
    """Hash a record's field paths. The result is independent of values, key order and list lengths."""
    return xxhash.xxh3_64_hexdigest(json.dumps(sorted(paths)).encode())


def _parse_record(line: str) -> tuple[object, frozenset[str]]:
    try:
        record = json.loads(line)
        return record, frozenset(_iter_paths(record, ""))
    except (ValueError, RecursionError):
        return None, frozenset()


def _iter_paths(value: object, path: str) -> Iterator[str]:
    if isinstance(value, dict):
        for key, child in value.items():
            yield (child_path := f"{path}.{key}" if path else key)
            yield from _iter_paths(child, child_path)
    elif isinstance(value, list):
        for child in value:
            yield from _iter_paths(child, f"{path}[]")


def _get_path_values(record: object, path: str) -> list:
    """Return all values at `path` in the record."""
    matches = [record]
    for segment in filter(None, path.split(".")):
        key = segment.removesuffix("[]")
        matches = [
            value[key] for value in matches if isinstance(value, dict) and key in value
        ]
        if key != segment:
            matches = [
                child for value in matches if isinstance(value, list) for child in value
            ]
    return matches


def _to_text(value: object) -> str:
    """Convert a value to text, concatenating lists of content parts and replacing lone surrogates with `?`."""
    if isinstance(value, list):
        return "".join(
            _to_text(part.get("text") if isinstance(part, dict) else part)
            for part in value
        )
    if isinstance(value, str):
        return value.encode(errors="replace").decode()
    return "" if value is None else json.dumps(value)
