"""Compare candidates that share a source, since variants of a passage may match each other but not the source.

Cells with the same signature are aligned to the same source position, and therefore to each other.
"""

from collections.abc import Iterator
from functools import cached_property
from itertools import takewhile

import numpy as np
import pyarrow as pa
import xxhash

from linegauge.llm.compact_windows import PassageMatchConfig
from linegauge.llm.passage_checks import (
    PASSAGE,
    PLACE_BITS,
    PLACE_MASK,
    Excerpt,
    aligned_passages,
    prefix_sums,
    fewest_others,
    longer_passages,
    may_extend_coverage,
    sorted_position_keys,
    find_candidate_ranges,
    find_candidate_starts,
    find_previous_occurrences,
    rolling_distinct_counts,
    unpack_shingles,
)
from linegauge.llm.shared_runs import (
    find_whole_passage_candidates,
    find_aligned_passage_candidates,
    find_shared_runs,
)
from linegauge.llm.words import sorted_distinct

MEMBERS = pa.schema(
    {
        **dict.fromkeys(
            ["doc_id", "source_id", "region", "shift", "first", "last", "origin"],
            pa.int64(),
        ),
        "smallest_set": pa.int64(),
        "shingles": pa.binary(),
        "uncut": pa.binary(),
        "is_open": pa.bool_(),
        "fingerprint": pa.binary(),
    }
)
FOUND = pa.schema([pa.field("doc_id", pa.int64()), *PASSAGE])

_BATCH_MEMBERS = 512
_REMEMBERED_OVERLAPS = 100_000

# A shingle gets a dense row (one cell per member) if at least one in this many members contains it.
_CELLS_PER_HOLDER = 16


def member_excerpts(
    settings: PassageMatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build one row per candidate, with the shingles within `settings.reach` and a bitmask of their uncut words.

    `smallest_set` is the minimum distinct shingle count of any window in the excerpt.
    """
    rows = []
    for batch in batches:
        for document in batch.to_pylist():
            for row in _iter_tile_members(settings, **document):
                rows.append(row)
                if len(rows) == _BATCH_MEMBERS:
                    yield _to_record_batch(rows, MEMBERS)
                    rows = []
    yield _to_record_batch(rows, MEMBERS)


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def _iter_tile_members(
    settings: PassageMatchConfig,
    doc_id: int,
    candidates: list[dict],
    shingles: bytes,
    spans: list[list[int]] | None,
) -> Iterator[tuple]:
    doc_shingles = unpack_shingles(shingles)
    tail_words = settings.shingle_words - 1
    uncut = np.ones(len(doc_shingles) + tail_words, bool)
    distinct_counts = rolling_distinct_counts(doc_shingles, settings.span)
    for start, end in spans or ():
        uncut[start:end] = False
    for source_id, region, shift, first, last in map(dict.values, candidates):
        origin = max(first - settings.reach, 0)
        stop = last + settings.span + settings.reach
        min_distinct = distinct_counts[origin : stop - settings.span + 1].min()
        excerpt = doc_shingles[origin:stop].tobytes()
        uncut_mask = uncut[origin : stop + tail_words]
        alignment_key = np.array(
            [source_id, region, origin + shift, first + shift, last + shift]
        )
        fingerprint = xxhash.xxh3_128_digest(alignment_key.tobytes() + excerpt)
        uncut_bits = np.packbits(uncut_mask).tobytes()
        is_open = doc_id != source_id and bool(uncut_mask.any())
        yield doc_id, source_id, region, shift, first, last, origin, min_distinct, excerpt, uncut_bits, is_open, fingerprint


def match_tile(settings: PassageMatchConfig, members: pa.Table) -> pa.Table:
    """Match open members against members of earlier documents and return the passages that cover additional words."""
    tile = _Tile(
        settings,
        members.sort_by([("doc_id", "ascending"), ("shift", "ascending")]).to_pylist(),
    )
    rows = [
        row
        for member_idx, member in enumerate(tile.members)
        if member["is_open"]
        for row in tile.passages(member_idx)
    ]
    return pa.Table.from_batches([_to_record_batch(rows, FOUND)])


class _Tile:
    """Members sorted by document ID, with an inverted index from each shingle to the members that contain it."""

    def __init__(self, settings: PassageMatchConfig, members: list[dict]):
        self.settings, self.members = settings, members
        self.excerpts = [
            Excerpt(row["doc_id"], row["origin"], unpack_shingles(row["shingles"]))
            for row in members
        ]
        self.doc_ids, firsts, lasts, origins, shifts = (
            np.array([row[name] for row in members])
            for name in ("doc_id", "first", "last", "origin", "shift")
        )
        self.firsts = firsts + shifts
        self.lasts = lasts + shifts
        self.origins = origins + shifts
        sizes = [len(excerpt.shingles) for excerpt in self.excerpts]
        self.bounds = np.cumsum([0, *sizes])
        keys = sorted_position_keys(
            np.concatenate([excerpt.shingles for excerpt in self.excerpts])
        )
        order = np.int32(keys & PLACE_MASK)
        keys >>= PLACE_BITS
        is_first = np.append(True, keys[1:] != keys[:-1])
        member_indices = np.repeat(np.arange(len(members), dtype=np.int32), sizes)[
            order
        ]
        is_posting = is_first | np.append(
            True, member_indices[1:] != member_indices[:-1]
        )
        self.holders = member_indices[is_posting]
        self.list_bounds = np.flatnonzero(np.append(is_first[is_posting], True))
        self.first_ids = self.doc_ids[member_indices[is_first]]
        self.lists = np.empty_like(order)
        self.lists[order] = np.cumsum(is_first, dtype=np.int32) - 1
        # At a shingle's first position in a member, store the running distinct count at its first and last occurrence.
        first_positions = order[is_posting]
        last_positions = order[np.append(is_posting[1:], True)]
        self.ranks = np.zeros((2, len(order)), np.int32)
        self.ranks[0][first_positions] = 1
        self.ranks[:] = self.ranks[0].cumsum(dtype=np.int32)
        repeated = (first_positions != last_positions).nonzero()[0]
        self.ranks[1][first_positions[repeated]] = self.ranks[0][
            last_positions[repeated]
        ]
        self.places = (first_positions + 1 - self.bounds[self.holders]).astype(
            np.min_scalar_type(-2 * max(sizes) - 1)
        )
        self.places[repeated] *= -1
        self.smallest_sets = np.array([row["smallest_set"] for row in members])
        self.is_distinct = np.zeros(len(members), bool)
        self.is_distinct[
            np.unique([row["fingerprint"] for row in members], return_index=True)[1]
        ] = True
        self._sets: dict[int, bytes] = {}
        self._overlaps: dict[tuple[int, bytes], tuple[int, int]] = {}

    def passages(self, member_idx: int) -> Iterator[tuple]:
        """Yield a member's matches against earlier members that have the shingles needed to extend its coverage."""
        settings = self.settings
        member = self.members[member_idx]
        ours = self.excerpts[member_idx]
        uncut_bits = np.frombuffer(member["uncut"], np.uint8)
        uncut = np.unpackbits(
            uncut_bits, count=len(ours.shingles) + settings.shingle_words - 1
        ).view(bool)
        windows = ours.part(member["first"], member["last"] + settings.span)
        # Members that share a signature both overlap its anchor in the source.
        is_pending = self.is_distinct & (self.doc_ids < ours.doc_id)
        is_pending &= self.firsts < self.lasts[member_idx] + settings.span
        is_pending &= self.lasts > self.firsts[member_idx] - settings.span
        while partners := self._partners(member_idx, is_pending, uncut):
            prev_uncut_count = np.count_nonzero(uncut)
            for partner_idx in partners:
                is_pending[partner_idx] = False
                if self._are_unlike_cycles(member_idx, partner_idx):
                    continue
                theirs = self.excerpts[partner_idx]
                shift = member["shift"] - self.members[partner_idx]["shift"]
                for start, end, *source in aligned_passages(
                    settings, windows, theirs, shift
                ):
                    if (
                        uncut_mask := uncut[start - ours.origin : end - ours.origin]
                    ).any():
                        uncut_mask[:] = False
                        yield ours.doc_id, start, end, *source
                for passage in longer_passages(settings, ours, theirs, shift, uncut):
                    yield ours.doc_id, *passage
                if np.count_nonzero(uncut) < prev_uncut_count:
                    break

    def _are_unlike_cycles(self, member_idx: int, partner_idx: int) -> bool:
        """Check whether both members are repetitive, with too many unshared shingles per window to match at any shift.

        A repetitive document has one member per shift, nearly all with the same shingle set, so the bound is
        usually cached.
        """
        if not (self._cycle_set(member_idx) and self._cycle_set(partner_idx)):
            return False
        (intersection, member_unshared), (_, partner_unshared) = self._overlap(
            member_idx, partner_idx
        ), self._overlap(partner_idx, member_idx)
        return 100 * intersection < self.settings.percent * (
            intersection + member_unshared + partner_unshared
        )

    def _cycle_set(self, member_idx: int) -> bytes:
        """Return a member's packed distinct shingles if they occur more than twice on average, else empty bytes."""
        if member_idx not in self._sets:
            distinct = sorted_distinct(shingles := self.excerpts[member_idx].shingles)
            self._sets[member_idx] = (
                distinct.tobytes() if 2 * len(distinct) < len(shingles) else b""
            )
        return self._sets[member_idx]

    def _overlap(self, member_idx: int, partner_idx: int) -> tuple[int, int]:
        """Return the distinct shared shingle count and a lower bound on the member's unshared shingles per window."""
        key = member_idx, self._sets[partner_idx]
        if key not in self._overlaps:
            if len(self._overlaps) == _REMEMBERED_OVERLAPS:
                self._overlaps.clear()
            common = np.intersect1d(
                unpack_shingles(self._sets[member_idx]),
                unpack_shingles(self._sets[partner_idx]),
                assume_unique=True,
            )
            self._overlaps[key] = len(common), fewest_others(
                self.excerpts[member_idx].shingles, common, self.settings.span
            )
        return self._overlaps[key]

    def _partners(
        self, member_idx: int, is_pending: np.ndarray, uncut: np.ndarray
    ) -> list[int]:
        """Return the pending members not pruned by upper bounds on the Jaccard index, most promising first.

        A passage with an uncut word cannot start and end in the same run of cut words, so a partner must
        contain a shingle outside the most widely shared run.
        """
        settings = self.settings
        member = self.members[member_idx]
        shingle_ids = self.lists[self.bounds[member_idx] : self.bounds[member_idx + 1]]
        in_earlier_doc = self.first_ids[shingle_ids] < member["doc_id"]
        if (
            not is_pending.any()
            or 100 * np.count_nonzero(in_earlier_doc)
            < settings.percent * member["smallest_set"]
        ):
            return []
        if not may_extend_coverage(settings, in_earlier_doc.nonzero()[0], uncut):
            return []
        prev_positions = find_previous_occurrences(self.excerpts[member_idx].shingles)
        window = self._window(member_idx)
        candidate_ranges = takewhile(
            lambda bounds: bounds[0] < window.stop,
            find_candidate_ranges(settings, in_earlier_doc, prev_positions, uncut),
        )
        overlapping_ranges = (
            (start, end) for start, end in candidate_ranges if end > window.start
        )
        if not (first_range := next(overlapping_ranges, None)):
            return []

        shared_idx = in_earlier_doc.nonzero()[0]
        uncut_counts = prefix_sums(uncut)
        is_first = prev_positions < 0
        positions = self._places(shingle_ids[shared_idx], member_idx)
        candidates = (
            is_pending[:member_idx]
            & positions[self._outside(shingle_ids, shared_idx, uncut_counts)].any(
                axis=0
            )
        ).nonzero()[0]
        positions = positions.T[candidates]
        # Skip run-based pruning for repetitive text, where every shingle forms its own run.
        if len(candidates) and 2 * np.count_nonzero(is_first) >= len(is_first):
            adds_coverage = self._gaining(
                member_idx, candidates, positions, shared_idx, is_first, uncut_counts
            )
            candidates = candidates[adds_coverage]
            positions = positions[adds_coverage]
        if not len(candidates):
            return []

        is_shared = positions != 0
        in_range = np.zeros(len(shingle_ids), bool)
        # The other bounds count every occurrence of a shingle, so they prune little in repetitive text.
        has_min_overlap = is_shared[:, is_first[shared_idx]].sum(
            axis=1
        ) >= self._needed(member_idx, candidates)
        for start, end in (first_range, *overlapping_ranges):
            in_range[start:end] = True
        if not len(in_range_idx := in_range[shared_idx].nonzero()[0]):
            return []
        shared_idx = shared_idx[in_range_idx]
        shared_counts = np.zeros(len(is_pending), np.int64)
        shared_counts[candidates] = (
            is_shared[
                :, in_range_idx[self._outside(shingle_ids, shared_idx, uncut_counts)]
            ].sum(axis=1)
            * has_min_overlap
        )
        if not len(selected := shared_counts[candidates].nonzero()[0]):
            return []

        positions = positions[selected][:, in_range_idx]
        rows, columns = positions.nonzero()
        candidates = candidates[selected][rows]
        shared_idx = shared_idx[columns]
        flat_positions = self.bounds[candidates] + abs(positions[rows, columns]) - 1
        is_viable = np.zeros(len(is_pending), bool)
        is_viable[
            self._by_stretches(member_idx, candidates, shared_idx, uncut_counts)
        ] = True
        is_viable[
            self._as_a_whole(flat_positions, candidates, shared_idx, is_first, uncut)
        ] = True
        is_pending &= is_viable
        partners = np.flatnonzero(is_viable)
        return partners[np.argsort(-shared_counts[partners], kind="stable")].tolist()

    def _window(self, member_idx: int) -> range:
        """Return the shingle range covered by a member's candidate windows, relative to its origin."""
        member = self.members[member_idx]
        return range(
            member["first"] - member["origin"],
            member["last"] + self.settings.span - member["origin"],
        )

    @cached_property
    def _common_places(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a dense table of `places` for the long posting lists, and the row index of each list.

        The table has one column per member. Row 0 is empty.
        """
        sizes = self.list_bounds[1:] - self.list_bounds[:-1]
        frequent_ids = (
            (sizes > 1) & (sizes * _CELLS_PER_HOLDER >= len(self.members))
        ).nonzero()[0]
        table = np.zeros((len(frequent_ids) + 1, len(self.members)), self.places.dtype)
        rows = np.zeros(len(sizes), np.int32)
        rows[frequent_ids] = np.arange(1, len(table))
        postings = _concat_ranges(self.list_bounds[frequent_ids], sizes[frequent_ids])
        table[
            rows[frequent_ids].repeat(sizes[frequent_ids]), self.holders[postings]
        ] = self.places[postings]
        return table, rows

    def _places(self, shingle_ids: np.ndarray, count: int) -> np.ndarray:
        """Look up each shingle's position in the first `count` members, encoded as `find_shared_runs` expects."""
        table, rows = self._common_places
        rows = rows[shingle_ids]
        positions = table[rows, :count]
        if len(sparse_rows := (rows == 0).nonzero()[0]):
            starts = self.list_bounds[shingle_ids[sparse_rows]]
            sizes = self.list_bounds[shingle_ids[sparse_rows] + 1] - starts
            postings = _concat_ranges(starts, sizes)
            is_earlier = self.holders[postings] < count
            postings = postings[is_earlier]
            positions[sparse_rows.repeat(sizes)[is_earlier], self.holders[postings]] = (
                self.places[postings]
            )
        return positions

    def _outside(
        self, shingle_ids: np.ndarray, at: np.ndarray, runs: np.ndarray
    ) -> np.ndarray:
        """Flag the shingle positions in `at` that fall outside the most widely shared run of cut words."""
        shingle_ids = shingle_ids[at]
        uncut_before = runs[at]
        is_cut = uncut_before == runs[at + self.settings.shingle_words]
        sizes = self.list_bounds[shingle_ids + 1] - self.list_bounds[shingle_ids]
        return ~is_cut | (
            uncut_before != np.bincount(uncut_before, sizes * is_cut).argmax()
        )

    def _gaining(
        self,
        member_idx: int,
        candidates: np.ndarray,
        positions: np.ndarray,
        at: np.ndarray,
        is_first: np.ndarray,
        runs: np.ndarray,
    ) -> np.ndarray:
        """Flag the candidates whose shared runs with a member could form a passage containing an uncut word."""
        shared_runs = find_shared_runs(at, positions)
        adds_coverage = np.zeros(len(candidates), bool)
        ranks = self.ranks.take(
            self.bounds[candidates][shared_runs.partners] + shared_runs.places, axis=1
        )
        adds_coverage[
            find_whole_passage_candidates(
                self.settings, shared_runs, ranks, prefix_sums(is_first), runs
            )
        ] = True
        offsets = self.origins[member_idx] - self.origins[candidates]
        min_overlap = self._needed(member_idx, candidates)
        adds_coverage[
            find_aligned_passage_candidates(
                self.settings,
                shared_runs,
                self._window(member_idx),
                offsets,
                min_overlap,
                runs,
            )
        ] = True
        return adds_coverage

    def _needed(self, member_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return the minimum overlap each candidate needs with a member for their smallest shingle sets to match."""
        percent = self.settings.percent
        return -(
            -percent
            * (self.smallest_sets[candidates] + self.smallest_sets[member_idx])
            // (100 + percent)
        )

    def _by_stretches(
        self, member_idx: int, candidates: np.ndarray, at: np.ndarray, runs: np.ndarray
    ) -> np.ndarray:
        """Return the candidates with enough overlap in some windows to form a passage containing an uncut word."""
        span = self.settings.span
        min_overlap = self._needed(member_idx, candidates)
        keys = candidates << PLACE_BITS | at
        stops = np.arange(len(at)) + min_overlap
        is_dense = (stops <= len(at)) & (
            keys.take(stops - 1, mode="clip") - keys < span
        )
        dense_idx = np.flatnonzero(
            np.maximum.accumulate(stops * is_dense) > np.arange(len(at))
        )
        if not len(dense_idx):
            return dense_idx
        gaps = np.diff(keys[dense_idx]) > 2 * (span - min_overlap[dense_idx[1:]]) + 1
        firsts = dense_idx[np.append(True, gaps)]
        lasts = dense_idx[np.append(gaps, True)]
        adds_coverage = runs[at[lasts] + self.settings.shingle_words] > runs[at[firsts]]
        return candidates[firsts[adds_coverage & (at[lasts] - at[firsts] + 1 >= span)]]

    def _as_a_whole(
        self,
        flat_positions: np.ndarray,
        candidates: np.ndarray,
        at: np.ndarray,
        is_first: np.ndarray,
        uncut: np.ndarray,
    ) -> np.ndarray:
        """Return candidates with few enough unshared shingles between two shared ones for a longer passage to match."""
        member_unshared = is_first.cumsum()[at] - is_first[at].cumsum()
        ranks = self.ranks.take(flat_positions, axis=1)
        keys = candidates << PLACE_BITS | ranks
        min_unshared, max_unshared = ranks - sorted_distinct(keys[0]).searchsorted(
            keys, "right"
        )
        return candidates[
            find_candidate_starts(
                self.settings,
                candidates,
                at,
                member_unshared + min_unshared,
                member_unshared + max_unshared,
                uncut,
            )
        ]


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.arange(sizes.sum()) + np.repeat(starts - sizes.cumsum() + sizes, sizes)
