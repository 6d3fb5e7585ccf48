"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton, in one pass and without a shuffle.

Texts are normalised into words: A-Z is lower-cased, and non-alphanumeric ASCII characters are treated as
delimiters. Each benchmark item is split into half-window keys and added to the automaton. Every window of
an item contains a complete key, so an exact lookup of the windows around each match finds all occurrences.
Each benchmark word is therefore added to the automaton once, rather than once per window that contains it.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linegauge.llm.batches import apply_text_kernel, struct_array, text_bytes
from linegauge.llm.documents import unpack_extra_columns, pack_extra_columns
from linegauge.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    Words,
    to_code_point_offsets,
    merge_spans,
)
from linegauge.sources.scratch import materialize

_ItemIdsByWindow = dict[str, list[str | None]]
_Window = tuple[int, int, str]

_SPANS_TYPE = pa.list_(
    pa.struct(dict.fromkeys(["start", "end", "start_word", "end_word"], pa.int64()))
)
_MATCHES_TYPE = """STRUCT<n_words: BIGINT, item_ids: ARRAY<STRING>,
    spans: ARRAY<STRUCT<start: BIGINT, end: BIGINT, start_word: BIGINT, end_word: BIGINT>>>"""
_COVERED_WORDS_SQL = """aggregate(
    spans,
    struct(0L AS covered, 0L AS reach),
    (so_far, span) -> struct(
        so_far.covered + greatest(span.end_word - greatest(span.start_word, so_far.reach), 0) AS covered,
        greatest(span.end_word, so_far.reach) AS reach
    )
).covered"""


class ContaminationDetector:
    """Checks documents for overlap with `benchmark`, which has an `item_id` and the `text_columns` of each item.

    A window is `window_words` consecutive words of a benchmark text; a shorter text with at least one word
    is a single window. A document word is a hit if it falls within an occurrence of a window, and a
    document is contaminated if it has hits covering at least `hit_percent` percent of its words.

    Every Python worker holds the automaton in memory, at about 70 times the size of its source texts. A
    benchmark larger than `automaton_bytes` is therefore split into blocks of about that size. Each block takes
    one pass, and the counts are unaffected. Null texts have no words. Duplicate items count once, and items
    with a null id are matched but omitted from `item_ids`. An empty benchmark flags no documents.
    """

    def __init__(
        self,
        benchmark: DataFrame,
        *,
        text_columns: Sequence[str] = ("text",),
        window_words: int = 13,
        hit_percent: int = 5,
        automaton_bytes: int = 4 << 20,
    ):
        texts = F.explode(F.array(*map(text_bytes, text_columns))).alias("text")
        self._items = (
            benchmark.select(F.col("item_id").cast("string"), texts)
            .filter(F.length("text") > 0)
            .distinct()
        )
        (total_bytes,) = self._items.select(
            F.zeroifnull(F.sum(F.length("text")))
        ).first()
        self._blocks = max(math.ceil(total_bytes / automaton_bytes), 1)
        self._window_words = window_words
        self._hit_percent = hit_percent

    def report(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_words`, `n_hit`, `item_ids` (sorted strings), `spans` and `contaminated` per input row.

        `spans` are the ranges of matched words, as code point offsets into the original text and as word
        offsets, both end-exclusive. Texts are never truncated, and null or empty texts are not contaminated.
        Duplicate rows and rows with a null id are included. Empty input returns an empty result. Other
        columns are ignored.
        """
        screened = self._screen(pack_extra_columns(documents.select("doc_id", "text")))
        return screened.select(
            "doc_id", "n_words", "n_hit", "item_ids", "spans", "contaminated"
        )

    def drop_contaminated(self, documents: DataFrame) -> DataFrame:
        """Filter out contaminated rows, preserving all columns."""
        return unpack_extra_columns(
            self._screen(pack_extra_columns(documents)).filter("NOT contaminated"),
            documents,
        )

    def _screen(self, df: DataFrame) -> DataFrame:
        screened = df.withColumn("hits", self._hits(0)).select(*df.columns, "hits.*")
        if self._blocks > 1:
            screened = self._with_other_blocks(screened, df)
        return screened.withColumn("n_hit", F.expr(_COVERED_WORDS_SQL)).withColumn(
            "contaminated",
            F.expr(f"n_hit > 0 AND 100 * n_hit >= {self._hit_percent} * n_words"),
        )

    def _hits(self, block: int) -> Column:
        items = self._items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(self._blocks)) == block
        ).collect()
        width = self._window_words
        broadcast_index = self._items.sparkSession.sparkContext.broadcast(
            _build_automaton(items, width)
        )
        return apply_text_kernel(
            lambda: partial(_scan_texts, *broadcast_index.value, width), _MATCHES_TYPE
        )

    def _with_other_blocks(self, screened: DataFrame, df: DataFrame) -> DataFrame:
        """Materialize the few matches from each remaining block, keyed by text digest, and merge them into `screened`."""
        digest = F.sha2(text_bytes(), 256).alias("digest")

        def scan_block(block: int) -> DataFrame:
            matches = df.select(digest, self._hits(block).alias("hits")).filter(
                "size(hits.spans) > 0"
            )
            return materialize(matches.dropDuplicates(["digest"]), "benchmark-hits")

        def merge_arrays(name: str) -> Column:
            return F.expr(
                f"array_sort(array_union({name}, coalesce(flatten(others.{name}), array())))"
            )

        matches = reduce(DataFrame.union, map(scan_block, range(1, self._blocks)))
        other_hits = materialize(
            matches.groupBy("digest").agg(F.collect_list("hits").alias("others")),
            "benchmark-hits",
        )
        joined = screened.select("*", digest).join(other_hits, "digest", "left")
        return joined.withColumns(
            {name: merge_arrays(name) for name in ("item_ids", "spans")}
        )


def _to_padded_phrase(words: list[bytes]) -> str:
    """Join words with spaces and pad both ends so that the phrase only matches on word boundaries."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _key_word_count(window_words: int) -> int:
    return (window_words + 1) // 2


def _build_automaton(
    items: Sequence[tuple[str | None, bytes]], window_words: int
) -> tuple[ahocorasick.Automaton, _ItemIdsByWindow]:
    """Build an automaton that maps each key to its word count, and a lookup from window to item ids.

    Neither references a class from this package, so executors can deserialize the broadcast without it.
    """
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    items_of = {}
    for item_id, text in items:
        words = bytes(text).translate(PUNCTUATION_SPLIT_TABLE).split()
        if not words:
            continue
        width = min(len(words), window_words)
        for start in range(len(words) - width + 1):
            items_of.setdefault(
                _to_padded_phrase(words[start : start + width]), []
            ).append(item_id)
        step = _key_word_count(width) if width == window_words else width
        for start in range(0, len(words) - step + 1, step):
            automaton.add_word(_to_padded_phrase(words[start : start + step]), step)
    automaton.make_automaton()
    return automaton, items_of


def _iter_candidate_windows(
    automaton: ahocorasick.Automaton, width: int, text: str, space_offsets: np.ndarray
) -> Iterator[_Window]:
    """Yield each match in a normalised text, which may itself be a short item, and the `width`-word windows around it."""
    positions, lengths = (
        np.fromiter(chain.from_iterable(automaton.iter(text)), np.int64)
        .reshape(-1, 2)
        .T
    )
    if not len(positions):
        return
    offsets = space_offsets.tolist()
    for end, length in zip(
        np.searchsorted(space_offsets, positions).tolist(), lengths.tolist()
    ):
        yield end - length, end, text[offsets[end - length] : offsets[end] + 1]
        if length == _key_word_count(width):
            for stop in range(
                max(end, width), min(end - length + width + 1, len(offsets))
            ):
                yield stop - width, stop, text[
                    offsets[stop - width] : offsets[stop] + 1
                ]


def _scan_texts(
    automaton: ahocorasick.Automaton,
    items_of: _ItemIdsByWindow,
    width: int,
    texts: list[bytes],
) -> pa.StructArray:
    words = Words(texts, PUNCTUATION_SPLIT_TABLE)
    normalised = words.single_spaced().decode("latin-1")
    batch_space_offsets = np.append(0, np.cumsum(words.ends - words.starts + 1))
    item_ids = [[]] * len(texts)
    spans = [[]] * len(texts)

    for row, (first_word, stop_word) in enumerate(words.ranges() if items_of else ()):
        space_offsets = batch_space_offsets[first_word : stop_word + 1]
        matched_ranges = []
        matched_windows = set()
        text = normalised[space_offsets[0] : space_offsets[-1] + 1]
        for start, end, window in _iter_candidate_windows(
            automaton, width, text, space_offsets - space_offsets[0]
        ):
            if window in items_of:
                matched_ranges.append((start, end))
                matched_windows.add(window)
        if not matched_ranges:
            continue
        starts, ends = merge_spans(*(first_word + np.array(matched_ranges).T))
        item_ids[row] = sorted(
            set().union(*map(items_of.get, matched_windows)) - {None}
        )
        byte_offsets = (
            np.column_stack([words.starts[starts], words.ends[ends - 1]])
            - words.origins[row]
        )
        bounds = np.column_stack(
            [
                to_code_point_offsets(texts[row], byte_offsets),
                starts - first_word,
                ends - first_word,
            ]
        )
        spans[row] = list(map(tuple, bounds.tolist()))

    return struct_array(
        n_words=np.diff(words.bounds),
        item_ids=pa.array(item_ids, pa.list_(pa.string())),
        spans=pa.array(spans, _SPANS_TYPE),
    )
