"""Detect credentials using three fixed patterns and a compressibility test on strings near sensitive keywords.

A variable name or path repeats the surrounding code or consists of common identifiers, so it adds few
bytes to a Zstandard frame primed with both. A generated key adds roughly its own length. The ratio of
added bytes to length is the string's *novelty*.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegauge.llm.batches import apply_text_kernel
from linegauge.llm.words import to_code_point_offsets

PATTERN_KINDS = ("assign", "access", "hex")
NOVEL_KIND = "novel"

# Patterns for credential assignments (matched against lowercased text), cloud access key ids and hex strings.
_ASSIGNMENT_PATTERN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
)
_MIN_ASSIGNED_VALUE_LENGTH = 12
_ACCESS_KEY_PATTERN = re.compile(rb"AKIA[A-Z0-9]{14,}")
_HEX_PATTERN = re.compile(rb"[0-9a-f]{16,}")

# Keywords and vendor token prefixes that may precede a secret (matched against lowercased text).
_SENSITIVE_KEYWORD_PATTERN = re.compile(
    rb"auth|bearer|cookie|credential|key|pass|pwd|secret|session|signature|token|gh[opsu]_|xox[abp]-"
)
_CANDIDATE_PATTERN = re.compile(rb"[A-Za-z0-9+/_~!#$%^&*-]{16,}={0,2}")

# Words commonly used in identifiers and placeholders.
IDENTIFIER_WORDS = """
    access account address admin algorithm application argument attribute authentication authorization backend
    bearer buffer builder cache callback certificate change client config configuration connection content
    context controller cookie create credentials current custom database decrypt default delete description
    directory encoded encryption endpoint environment error example exception expired expiry factory field file
    format from function generate handler header here identifier identity index information initialize input
    insert instance interface internal invalid length load local location login manager message method middleware
    missing model module name number object options output parameter parse password path placeholder private
    production profile project property provider public refresh register replace repository request required
    reset resource response result secret security server service session settings signature source storage store
    string system target template timeout token update user username validate validator value variable verify
    version with your
""".split()

# Pad the input: Zstandard stores very short frames uncompressed and skips matching in a frame's last bytes.
_CONTEXT_PREFIX = " ".join(IDENTIFIER_WORDS[::8]).encode() + b" " * 32
_CONTEXT_SUFFIX = b" " * 16

_COMPOUND_IDENTIFIER_PATTERN = (
    r"\b[A-Za-z][a-z]{1,15}+(?:_[a-z]{2,16}+|[A-Z][a-z]{2,15}+){1,6}\b"
)
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "novelty": pa.float64(),
        }
    )
)


@dataclass(frozen=True)
class NoveltyConfig:
    """Novelty detection settings. A string is reported if a sensitive keyword starts in it or up to `reach` bytes
    before it, and it adds at least `threshold` compressed bytes per character given `context` bytes on each side.
    """

    threshold: float = 0.72
    reach: int = 48
    context: int = 512


def find_common_identifiers(
    documents: DataFrame, limit: int = 2000, min_documents: int = 3
) -> list[str]:
    """Return the most common snake_case and camelCase identifiers, by descending document frequency.

    Only identifiers made of plain words qualify, so a key leaked into many documents is still detected.
    """
    names = F.array_distinct(
        F.regexp_extract_all("text", F.lit(_COMPOUND_IDENTIFIER_PATTERN), 0)
    )
    doc_counts = (
        documents.select(F.explode(names).alias("name")).groupBy("name").count()
    )
    top_identifiers = (
        doc_counts.filter(F.col("count") >= min_documents)
        .orderBy(F.desc("count"), "name")
        .limit(limit)
    )
    return [row.name for row in top_identifiers.collect()]


def find_secrets(
    documents: DataFrame,
    *,
    identifiers: Sequence[str] | None = None,
    novelty: NoveltyConfig = NoveltyConfig(),
) -> DataFrame:
    """Scan each row for secrets, returning `doc_id` and `spans`, each with `kind`, `start`, `end` and `novelty`.

    Pattern matches (leftmost and non-overlapping within a kind) are always reported. A high-novelty
    string is added unless a match covers it. Spans are code point offsets, end exclusive, ordered by
    start, then kind as in `PATTERN_KINDS`. The compression dictionary is built from `IDENTIFIER_WORDS`
    and `identifiers`, which defaults to `find_common_identifiers(documents)`.

    Texts are never truncated, and null or empty texts have no spans. Duplicate rows and rows with a null
    id are processed normally. Empty input gives empty output. Other columns are ignored.
    """
    names = (
        find_common_identifiers(documents) if identifiers is None else list(identifiers)
    )
    return_type = (
        "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, novelty: DOUBLE>>"
    )
    return documents.select(
        "doc_id",
        apply_text_kernel(
            lambda: _SecretScanner(names, novelty).scan, return_type
        ).alias("spans"),
    )


class _SecretScanner:
    def __init__(self, identifiers: list[str], novelty: NoveltyConfig):
        snake_case = "_".join(["", *IDENTIFIER_WORDS, ""])
        variants = [
            snake_case.upper(),
            snake_case.replace("_", "-"),
            snake_case.title().replace("_", ""),
            snake_case,
        ]
        # Put the most common identifiers last, since references to the end of the dictionary are cheapest.
        content = " ".join([*variants, *reversed(identifiers)]).encode()
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(level=16)
        self._compressor = zstandard.ZstdCompressor(
            level=16, dict_data=dictionary, write_content_size=False
        )
        self._settings = novelty

    def scan(self, texts: list[bytes]) -> pa.Array:
        return pa.array([self._spans(text) for text in texts], _SPANS_TYPE)

    def _spans(self, text: bytes) -> list[tuple[str, int, int, float]]:
        lower_text = text.lower()
        spans = [
            (kind, start, end, self._novelty(text, value_start, end))
            for kind, start, value_start, end in _iter_pattern_matches(text, lower_text)
        ]
        match_mask = bytearray(len(text))
        for _, start, end, _ in spans:
            match_mask[start:end] = b"\1" * (end - start)
        for start, end in self._candidates(text, lower_text):
            if (
                0 in match_mask[start:end]
                and (novelty := self._novelty(text, start, end))
                >= self._settings.threshold
            ):
                spans.append((NOVEL_KIND, start, end, novelty))
        if not spans:
            return []
        spans.sort(key=lambda span: span[1])
        offsets = to_code_point_offsets(
            text, np.array([span[1:3] for span in spans])
        ).tolist()
        return [
            (kind, start, end, novelty)
            for (kind, _, _, novelty), (start, end) in zip(spans, offsets)
        ]

    def _candidates(self, text: bytes, lower_text: bytes) -> Iterator[tuple[int, int]]:
        keyword_starts = [
            match.start() for match in _SENSITIVE_KEYWORD_PATTERN.finditer(lower_text)
        ]
        for match in _CANDIDATE_PATTERN.finditer(text) if keyword_starts else ():
            if bisect_left(
                keyword_starts, match.start() - self._settings.reach
            ) < bisect_left(keyword_starts, match.end()):
                yield match.span()

    def _novelty(self, text: bytes, start: int, end: int) -> float:
        value = text[start:end]
        width = self._settings.context
        # Remove other occurrences of the value, or a key pasted twice would compress against its own copy.
        context = _CONTEXT_PREFIX + (
            text[end : end + width] + text[max(start - width, 0) : start]
        ).replace(value, b"")
        compress = self._compressor.compress
        return (
            len(compress(context + value + _CONTEXT_SUFFIX))
            - len(compress(context + _CONTEXT_SUFFIX))
        ) / len(value)


def _iter_pattern_matches(
    text: bytes, lower_text: bytes
) -> Iterator[tuple[str, int, int, int]]:
    """Yield `(kind, start, value_start, end)` for each pattern match, in `PATTERN_KINDS` order."""
    for match in _ASSIGNMENT_PATTERN.finditer(lower_text):
        if len(match[2]) >= _MIN_ASSIGNED_VALUE_LENGTH:
            yield "assign", match.start(), match.start(2), match.end()
    for kind, pattern in (("access", _ACCESS_KEY_PATTERN), ("hex", _HEX_PATTERN)):
        for match in pattern.finditer(text):
            yield kind, match.start(), match.start(), match.end()
