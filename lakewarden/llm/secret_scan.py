"""Secret detection using regex rules and token efficiency.

A BPE vocabulary learns the common character sequences of natural language and code, so those encode to few tokens.
A random string lacks such sequences and splits into tokens of one or two characters. Digests and identifiers
tokenize just as inefficiently but are not secrets, so their known formats are excluded before the check. Any
single-case run of letters looks like a word, so it is excluded only up to a plausible word length.
"""

import base64
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from lakewarden.llm.corpus import sanitised_text
from lakewarden.llm.tasks import map_texts, broadcast_vocabulary

# Regex rules as (kind, pattern, minimum secret length). Each pattern's only capture group is the secret.
RULES = (
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    ("access", r"(AKIA[A-Z0-9]{12,})", 16),
    ("hex", r"([0-9a-f]{32,})", 32),
)
RULE_KINDS = tuple(kind for kind, _, _ in RULES)
RANDOM_KIND = "random"

_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{%d,}={0,2}"
# Digests and ids: integrity hashes, content ids and ULIDs; then UUIDs and hex strings of object id, MD5 or SHA length.
_FULL_DIGEST_PATTERN = re.compile(
    r"sha(?:1|256|384|512)-.+|Qm[1-9A-HJ-NP-Za-km-z]{44}|0[0-9A-HJKMNP-TV-Z]{25}"
)
_HEX_DIGEST_PATTERN = re.compile(
    r"(?<![0-9a-z])(?:H{8}(?:-H{4}){3}-H{12}|H{24}|H{32}|H{40}|H{56}|H{64}|H{96}|H{128})(?![0-9a-z])".replace(
        "H", "[0-9a-f]"
    ),
    re.IGNORECASE,
)
# One segment of an identifier or path: a single-case or camelCase word, a number, or a timestamp.
_IDENTIFIER_PART_PATTERN = re.compile(
    r"[0-9]*+(?:[A-Z]++|[a-z]*+(?:[0-9]{0,4}+[A-Z]{1,5}+[a-z]{2,}+|[A-Z][aeiouydfnst](?![a-z]))*+[A-Z]{0,4}+)"
    r"[0-9]*+Z?"
)
# Single-case letter runs that are too long to treat as a word without checking token efficiency.
_LONG_LETTER_RUN_PATTERN = re.compile(r"[a-z]{16,}|[A-Z]{16,}")
# The pre-tokenization regex that byte-level BPE applies before merging.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long>>"

SecretMatch = tuple[str, re.Match[str]]


def scan_secrets(
    documents: DataFrame,
    ranks_path: str,
    min_length: int = 20,
    max_chars_per_token: float = 1.9,
    mask: str | None = None,
) -> DataFrame:
    """Return `doc_id` and the `spans` (`kind`, `start`, `end`) of detected secrets for each row.

    Span offsets are in code points and end-exclusive. Spans are sorted by start, then by kind in `RULES` order, with
    `random` last. Each rule yields its leftmost non-overlapping matches; spans of different kinds may overlap.
    A span covers the whole match, so an assignment's span runs from its name to the end of its value.

    A string of at least `min_length` key characters is flagged as `random` if the whole string, or a single-case run
    of 16 or more letters in it, averages at most `max_chars_per_token` under the tiktoken ranks at `ranks_path`.
    Digests are excluded, as are identifier-like strings without such a run, so a key made up only of shorter
    letter groups is not detected.

    If `mask` is set, a `redacted` column holds the text with each secret replaced by it; assignments keep their names.

    Texts are not truncated. Null and empty texts have no spans. Each row is scanned independently, regardless of id.
    """
    ranks_bc = broadcast_vocabulary(documents.sparkSession, ranks_path)
    candidate_pattern = _CANDIDATE_PATTERN % min_length
    prefilter_pattern = "|".join(
        [candidate_pattern, *(pattern for _, pattern, _ in RULES)]
    )

    def scan_batch(texts: pa.Array) -> list:
        encoding = _load_encoding(ranks_bc.value)
        matches_by_row: list[list[SecretMatch]] = [[] for _ in range(len(texts))]
        for row_idx in np.flatnonzero(
            pc.match_substring_regex(texts, prefilter_pattern)
        ).tolist():
            text = texts[row_idx].as_py()
            matches = _find_rule_matches(text) + [
                (RANDOM_KIND, match)
                for match in re.finditer(candidate_pattern, text)
                if _is_random(match[0].rstrip("="), encoding, max_chars_per_token)
            ]
            matches_by_row[row_idx] = sorted(
                matches, key=lambda secret_match: secret_match[1].start()
            )
        spans = [
            [(kind, *match.span()) for kind, match in matches]
            for matches in matches_by_row
        ]
        if mask is None:
            return [spans]
        return [
            spans,
            [
                _redact(text, matches, mask)
                for text, matches in zip(texts.to_pylist(), matches_by_row)
            ],
        ]

    schema = _SPANS_SCHEMA if mask is None else f"{_SPANS_SCHEMA}, redacted string"
    return map_texts(documents.select("doc_id", sanitised_text()), scan_batch, schema)


@lru_cache(maxsize=1)
def _load_encoding(rank_file: bytes) -> tiktoken.Encoding:
    lines = (line.split() for line in rank_file.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "secret-scan",
        pat_str=_PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def _find_rule_matches(text: str) -> list[SecretMatch]:
    return [
        (kind, match)
        for kind, pattern, min_length in RULES
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]


def _is_random(
    candidate: str, encoding: tiktoken.Encoding, max_chars_per_token: float
) -> bool:
    without_digests = _HEX_DIGEST_PATTERN.sub("", candidate)
    letter_runs = _LONG_LETTER_RUN_PATTERN.findall(without_digests)
    if _FULL_DIGEST_PATTERN.fullmatch(candidate) or (
        not letter_runs
        and all(
            map(
                _IDENTIFIER_PART_PATTERN.fullmatch, re.split(r"[+/_-]", without_digests)
            )
        )
    ):
        return False
    # Also check each letter run separately so that a readable prefix cannot hide it.
    return any(
        _has_high_token_density(segment, encoding, max_chars_per_token)
        for segment in {candidate, *letter_runs}
    )


def _has_high_token_density(
    text: str, encoding: tiktoken.Encoding, max_chars_per_token: float
) -> bool:
    # BPE merging is quadratic in the length of an unbroken run, so tokenize long strings in chunks.
    num_tokens = sum(
        len(encoding.encode_ordinary(text[start : start + 1024]))
        for start in range(0, len(text), 1024)
    )
    return len(text) <= max_chars_per_token * num_tokens


def _redact(text: str, matches: list[SecretMatch], mask: str) -> str:
    """Mask each match's capture group, or the whole match if it has none. Overlapping secrets share one mask."""
    parts, cursor = [], 0
    for start, end in sorted(match.span(match.lastindex or 0) for _, match in matches):
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
