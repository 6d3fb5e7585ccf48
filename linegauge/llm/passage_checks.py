"""Task-level logic for passage removal: verify candidate passages and remove them from the text."""

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from linegauge.llm.batches import iter_text_batches
from linegauge.llm.compact_windows import PassageMatchConfig
from linegauge.llm.words import (
    Words,
    merge_spans,
    mix64,
    rolling_hashes,
    sorted_distinct,
)

SHINGLE_BYTES = 4
_SHINGLE = np.dtype("<u4")
PLACE_BITS = 31
PLACE_MASK = (1 << PLACE_BITS) - 1
_TABLE_CELLS = 4_000_000

PASSAGE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "source_id": pa.int64(),
        "source_start": pa.int64(),
        "similarity": pa.float64(),
    }
)
VERIFIED = pa.schema(
    {
        "doc_id": pa.int64(),
        "passages": pa.list_(PASSAGE),
        "open_starts": pa.list_(pa.int64()),
        "open_hashes": pa.list_(pa.int64()),
    }
)
CUT = pa.struct(
    {"text": pa.string(), "n_passages": pa.int64(), "removed_words": pa.int64()}
)


class Excerpt(NamedTuple):
    """A slice of a document's shingles, starting at word offset `origin`."""

    doc_id: int
    origin: int
    shingles: np.ndarray

    def part(self, start: int, stop: int) -> "Excerpt":
        return Excerpt(
            self.doc_id, start, self.shingles[start - self.origin : stop - self.origin]
        )


def unpack_shingles(shingles: bytes) -> np.ndarray:
    return np.frombuffer(shingles, _SHINGLE)


def packed_shingles(settings: PassageMatchConfig, texts: list[bytes]) -> pa.Array:
    """Return each text's shingle hashes in order, packed as bytes.

    32 bits are enough because hashes are only compared within a single passage.
    """
    words = Words(texts)
    shingles = rolling_hashes(words.hashes(), settings.shingle_words).astype(_SHINGLE)
    tail_words = settings.shingle_words - 1
    return pa.array(
        [
            shingles[first : max(stop - tail_words, first)].tobytes()
            for first, stop in words.ranges()
        ]
    )


def verify_documents(
    settings: PassageMatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, _ in iter_text_batches(batch["shingles"]):
            yield pa.RecordBatch.from_pylist(
                [
                    _verify_candidates(settings, **row)
                    for row in batch[row_slice].to_pylist()
                ],
                VERIFIED,
            )


def _verify_candidates(
    settings: PassageMatchConfig, doc_id: int, shingles: bytes, candidates: list[dict]
) -> dict:
    """Return a document's confirmed passages and its open windows (candidates with no exact match).

    In the source document, a window stays open only if it contains a shingle that the document repeats.
    Otherwise, every copy of the window is aligned with it and detected.
    """
    doc_shingles = unpack_shingles(shingles)
    span = settings.span
    is_candidate, is_exact_match, is_source = np.zeros(
        (3, len(doc_shingles) - span + 1), bool
    )
    uncut = np.ones(len(doc_shingles) + settings.shingle_words - 1, bool)
    distinct_counts = rolling_distinct_counts(doc_shingles, span)
    passages = []
    pairs = []
    for source_id, shift, first, last, excerpt in sorted(
        tuple(candidate.values()) for candidate in candidates
    ):
        if source_id == doc_id:
            is_source[first : last + 1] = True
            continue
        is_candidate[first : last + 1] = True
        origin = max(first - settings.reach, 0)
        ours = Excerpt(
            doc_id, origin, doc_shingles[origin : last + span + settings.reach]
        )
        theirs = Excerpt(
            source_id, max(first + shift - settings.reach, 0), unpack_shingles(excerpt)
        )
        windows = ours.part(first, last + span)
        start, left, right = _overlap(windows, theirs, shift)
        window_matches = _moving_sum(left == right, span) == span
        is_exact_match[start : start + len(window_matches)] |= window_matches
        min_distinct = distinct_counts[origin : last + settings.reach + 1].min()
        if (
            window_matches.any()
            or 100 * _count_common(ours.shingles, theirs.shingles)
            >= settings.percent * min_distinct
        ):
            passages += aligned_passages(settings, windows, theirs, shift)
            pairs.append((ours, theirs, shift))
    for start, end, *_ in passages:
        uncut[start:end] = False
    seen_pairs = set()
    for ours, theirs, shift in pairs:
        # The shift only matters for choosing between occurrences of a shingle that repeats in `theirs`.
        pair_key = (
            ours.origin,
            len(ours.shingles),
            theirs.doc_id,
            theirs.origin,
            len(theirs.shingles),
        )
        if pair_key not in seen_pairs or len(sorted_distinct(theirs.shingles)) < len(
            theirs.shingles
        ):
            seen_pairs.add(pair_key)
            passages += longer_passages(
                settings, ours, theirs, shift, uncut[ours.origin :]
            )

    if is_source.any():
        prev_positions = find_previous_occurrences(doc_shingles)
        is_repeated = prev_positions >= 0
        is_repeated[prev_positions[is_repeated]] = True
        is_candidate |= is_source & (_moving_sum(is_repeated, span) > 0)
    hashes = starts = (is_candidate & ~is_exact_match).nonzero()[0]
    if len(starts):
        open_shingles = doc_shingles[starts[0] : starts[-1] + span].astype(np.uint64)
        hashes = rolling_hashes(mix64(open_shingles), span)[starts - starts[0]].view(
            np.int64
        )
    return {
        "doc_id": doc_id,
        "passages": passages,
        "open_starts": starts,
        "open_hashes": hashes,
    }


def _count_common(ours: np.ndarray, theirs: np.ndarray) -> int:
    """Count the distinct shingles present in both arrays."""
    keys = np.concatenate([ours, theirs], dtype=np.int64) << 1
    keys[len(ours) :] |= 1
    keys.sort()
    return np.count_nonzero(keys[1:] ^ keys[:-1] == 1)


def prefix_sums(amounts: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of a boolean or integer array, followed by the total."""
    sums = np.zeros(len(amounts) + 1, np.int64)
    sums[1:] = amounts
    return sums.cumsum(out=sums)


def _moving_sum(flags: np.ndarray, span: int) -> np.ndarray:
    totals = prefix_sums(flags)
    return totals[span:] - totals[:-span]


def sorted_position_keys(shingles: np.ndarray) -> np.ndarray:
    """Return sorted composite keys with the shingle in the high bits and its position in the low `PLACE_BITS`."""
    keys = shingles.astype(np.int64)
    keys <<= PLACE_BITS
    keys |= np.arange(len(shingles))
    keys.sort()
    return keys


def find_previous_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Return the position of each shingle's previous occurrence, or -1 if there is none."""
    keys = sorted_position_keys(shingles)
    prev_positions = np.full(len(shingles), -1)
    duplicates = (keys[1:] ^ keys[:-1] <= PLACE_MASK).nonzero()[0]
    prev_positions[keys[duplicates + 1] & PLACE_MASK] = keys[duplicates] & PLACE_MASK
    return prev_positions


def rolling_distinct_counts(shingles: np.ndarray, span: int) -> np.ndarray:
    """Count the distinct shingles in each sliding window of length `span`."""
    size = len(shingles)
    keys = sorted_position_keys(shingles)
    duplicates = (keys[1:] - keys[:-1] < span).nonzero()[0]
    if not len(duplicates):
        return np.full(size - span + 1, span)
    deltas = np.bincount(
        np.maximum((keys[duplicates + 1] & PLACE_MASK) - span + 1, 0), minlength=size
    )
    deltas -= np.bincount((keys[duplicates] & PLACE_MASK) + 1, minlength=size)
    return span - deltas[: size - span + 1].cumsum()


def may_extend_coverage(
    settings: PassageMatchConfig, at: np.ndarray, uncut: np.ndarray
) -> bool:
    """Check whether an `uncut` word lies in a shared shingle, or between two that could fit in one passage.

    `at` contains the positions of the shared shingles.
    """
    if not len(at):
        return False
    gaps = (at[1:] - at[:-1] >= 2 * settings.span).nonzero()[0]
    chains = zip([at[0], *at[gaps + 1]], [*at[gaps], at[-1]])
    uncut_masks = (
        uncut[first : last + settings.shingle_words] for first, last in chains
    )
    return any(len(mask) >= settings.min_words and mask.any() for mask in uncut_masks)


def find_candidate_ranges(
    settings: PassageMatchConfig,
    is_shared: np.ndarray,
    prev_positions: np.ndarray,
    uncut: np.ndarray,
) -> Iterator[tuple[int, int]]:
    """Yield shingle ranges that cover every possible passage with an `uncut` word.

    Only shingles flagged in `is_shared` can match. A passage starts and ends with shared shingles, and at least
    `percent` percent of its distinct shingles are shared. Extending it to complete runs of shared shingles
    preserves both properties, so only run boundaries are checked.
    """
    padded = np.concatenate([[False], is_shared, [False]])
    edges = (padded[1:] != padded[:-1]).nonzero()[0]
    starts, ends = edges[::2], edges[1::2]
    scores = 100 * is_shared - settings.percent
    uncut_positions = uncut.nonzero()[0]
    # Counting repeats only when shared gives an upper bound on the score and needs just one prefix sum for all starts.
    bound_sums = prefix_sums(scores * (is_shared | (prev_positions < 0)))[edges]
    suffix_max = np.maximum.accumulate(bound_sums[::-2])[::-1].tolist()
    stops = ends.tolist()
    last_end = 0
    for start, uncut_idx, start_sum in zip(
        starts.tolist(),
        uncut_positions.searchsorted(starts).tolist(),
        bound_sums[::2].tolist(),
    ):
        if uncut_idx == len(uncut_positions):
            return
        low = bisect_left(
            stops,
            max(
                start + settings.span,
                int(uncut_positions[uncut_idx]) - settings.shingle_words + 2,
                last_end + 1,
            ),
        )
        if low == len(stops):
            return
        if suffix_max[low] < start_sum:
            continue
        cumulative_scores = (scores[start:] * (prev_positions[start:] < start)).cumsum()
        if len(
            valid_ends := ends[low:][cumulative_scores[ends[low:] - (start + 1)] >= 0]
        ):
            last_end = int(valid_ends[-1])
            yield start, last_end


def _overlap(
    ours: Excerpt, theirs: Excerpt, shift: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the start word and both shingle slices of the overlap, aligning word i in `ours` with i + `shift`."""
    offset = ours.origin + shift - theirs.origin
    left = ours.shingles[max(-offset, 0) :]
    right = theirs.shingles[max(offset, 0) :]
    return ours.origin + max(-offset, 0), left[: len(right)], right[: len(left)]


def aligned_passages(
    settings: PassageMatchConfig, ours: Excerpt, theirs: Excerpt, shift: int
) -> Iterator[tuple]:
    """Yield passages merged from similar windows, trimmed to shared shingles, with their minimum Jaccard index."""
    span = settings.span
    tail_words = settings.shingle_words - 1
    origin, left, right = _overlap(ours, theirs, shift)
    if len(left) < span:
        return
    if (left == right).all():
        yield origin, origin + len(
            left
        ) + tail_words, theirs.doc_id, origin + shift, 1.0
        return
    union = rolling_distinct_counts(np.array([left, right]).ravel("F"), 2 * span)[::2]
    # Each set has at most `span` shingles, so a union this large leaves too small an intersection.
    if (100 + settings.percent) * union.min() > 200 * span:
        return
    intersection = (
        rolling_distinct_counts(left, span)
        + rolling_distinct_counts(right, span)
        - union
    )
    starts = np.flatnonzero(100 * intersection >= settings.percent * union)
    for low, high in zip(*merge_spans(starts, starts + span)) if len(starts) else ():
        source, positions = right[low:high], range(low, high)
        first, last = (
            origin + next(pos for pos in order if left[pos] in source)
            for order in (positions, positions[::-1])
        )
        if last - first + 1 >= span:
            window_starts = starts[(low <= starts) & (starts < high)]
            similarity = (intersection[window_starts] / union[window_starts]).min()
            yield first, last + 1 + tail_words, theirs.doc_id, first + shift, similarity


def longer_passages(
    settings: PassageMatchConfig,
    ours: Excerpt,
    theirs: Excerpt,
    shift: int,
    uncut: np.ndarray,
) -> Iterator[tuple]:
    """Yield the longest matching passage starting at each run of shared shingles.

    A passage must meet the similarity threshold as a whole and contain an `uncut` word.
    The `uncut` mask starts at `ours.origin` and is cleared in place for the words of each passage.
    """
    span = settings.span
    tail_words = settings.shingle_words - 1
    uncut = uncut[: len(ours.shingles) + tail_words]
    if not uncut.any():
        return
    match_positions = _find_nearest_positions(
        ours.shingles, theirs.shingles, ours.origin + shift - theirs.origin
    )
    shared_idx = (match_positions >= 0).nonzero()[0]
    if (
        not may_extend_coverage(settings, shared_idx, uncut)
        or np.ptp(match_positions[shared_idx]) + 1 < span
    ):
        return
    prev_positions = find_previous_occurrences(ours.shingles)
    may_start = np.zeros(len(match_positions), bool)
    common = ours.shingles[shared_idx[prev_positions[shared_idx] < 0]]
    if 2 * len(common) < len(shared_idx):
        # In repetitive text, the bounds below count every repetition of a shared shingle and prune nothing.
        min_unshared = sum(
            fewest_others(excerpt.shingles, common, span) for excerpt in (ours, theirs)
        )
        if 100 * len(common) < settings.percent * (len(common) + min_unshared):
            return
    if len(common) == len(shared_idx):
        # No shared shingle repeats, so `find_candidate_starts` counts each once and prunes just as much.
        may_start[:] = True
    else:
        for start, end in find_candidate_ranges(
            settings, match_positions >= 0, prev_positions, uncut
        ):
            may_start[start : end - span + 1] = True
    if not may_start.any():
        return
    only_ours = (match_positions < 0) & (prev_positions < 0)
    only_theirs = _unshared_mask(theirs.shingles, common) & (
        find_previous_occurrences(theirs.shingles) < 0
    )
    unshared_counts = (
        only_ours.cumsum()[shared_idx]
        + only_theirs.cumsum()[match_positions[shared_idx]]
    )
    may_start[shared_idx] &= find_candidate_starts(
        settings,
        np.zeros_like(shared_idx),
        shared_idx,
        unshared_counts,
        unshared_counts,
        uncut,
    )
    if not may_start[shared_idx].any():
        return
    is_boundary = np.ones(len(shared_idx) + 1, bool)
    source_positions = match_positions[shared_idx]
    is_boundary[1:-1] = (shared_idx[1:] - shared_idx[:-1] != 1) | (
        source_positions[1:] - source_positions[:-1] != 1
    )
    firsts = shared_idx[is_boundary[:-1]]
    lasts = shared_idx[is_boundary[1:]]
    runs = np.array(
        [firsts, lasts + 1, match_positions[firsts], match_positions[lasts] + 1]
    ).T
    split_points = ((firsts[1:] - lasts[:-1] > span).nonzero()[0] + 1).tolist()
    for chain in (
        runs[low:high]
        for low, high in zip([0, *split_points], [*split_points, len(runs)])
    ):
        run_indices = may_start[chain[:, 0]].nonzero()[0]
        if len(run_indices) > 1 and 2 * len(common) < len(shared_idx):
            run_indices = _filter_viable_starts(
                settings, ours.shingles, theirs.shingles, chain, run_indices, uncut
            )
        for run_idx, (start, _, source_start, _) in zip(
            run_indices.tolist(), chain[run_indices].tolist()
        ):
            if not uncut[start : chain[-1, 1] + tail_words].any():
                break
            if longest_match := _longest_from(
                settings, ours.shingles, theirs.shingles, chain[run_idx:], uncut
            ):
                end, similarity = longest_match
                uncut[start:end] = False
                yield ours.origin + start, ours.origin + end, theirs.doc_id, theirs.origin + source_start, similarity


def fewest_others(shingles: np.ndarray, common: np.ndarray, span: int) -> int:
    """Return a lower bound on the number of distinct shingles not in `common` in any window of length `span`."""
    return _min_unshared_count(shingles.tobytes(), np.sort(common).tobytes(), span)


@lru_cache(maxsize=256)
def _min_unshared_count(packed: bytes, packed_common: bytes, span: int) -> int:
    """Compute the bound for `fewest_others`. Cached because repetitive text has the same inputs at every shift."""
    shingles = unpack_shingles(packed)
    common = unpack_shingles(packed_common)
    return (
        int(
            rolling_distinct_counts(
                np.where(_unshared_mask(shingles, common), shingles, common[0]), span
            ).min()
        )
        - 1
    )


def _unshared_mask(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    sorted_common = np.sort(common)
    return (
        sorted_common.take(sorted_common.searchsorted(shingles), mode="clip")
        != shingles
    )


def find_candidate_starts(
    settings: PassageMatchConfig,
    pairs: np.ndarray,
    at: np.ndarray,
    fewest: np.ndarray,
    most: np.ndarray,
    uncut: np.ndarray,
) -> np.ndarray:
    """Flag the shared shingles that could start a passage that is similar as a whole and contains an `uncut` word.

    Inputs are sorted by excerpt pair (`pairs`), then by position in the target excerpt (`at`). `fewest` and `most`
    bound the number of distinct unshared shingles before each position, giving an upper bound on the Jaccard index.
    """
    uncut_positions = np.append(np.flatnonzero(uncut), 2 * len(uncut))
    positions = np.arange(len(uncut))
    earliest_ends = np.maximum(
        positions + settings.span - 1,
        uncut_positions[uncut_positions.searchsorted(positions)]
        - settings.shingle_words
        + 1,
    )
    ends = (pairs << PLACE_BITS | at).searchsorted(
        pairs << PLACE_BITS | earliest_ends[at]
    )
    # Offset each pair's scores far below the previous pair's so that no passage ends in a later pair.
    scores = (100 - settings.percent) * np.arange(len(at)) - (pairs << PLACE_BITS)
    suffix_max = np.maximum.accumulate(
        (scores + 100 - settings.percent * (1 + fewest))[::-1]
    )[::-1]
    return (ends < len(at)) & (
        suffix_max.take(ends, mode="clip") >= scores - settings.percent * most
    )


def _find_nearest_positions(
    ours: np.ndarray, theirs: np.ndarray, offset: int
) -> np.ndarray:
    """Return the position in `theirs` of each shingle in `ours`, or -1 if it is absent.

    If there are several matches, use the one closest to the shingle's own position plus `offset`.
    """
    keys = sorted_position_keys(theirs)
    lookup_keys = ours.astype(np.int64) << PLACE_BITS | np.maximum(
        np.arange(offset, offset + len(ours)), 0
    )
    insertion_points = keys.searchsorted(lookup_keys)
    lower = keys.take(insertion_points - 1, mode="clip")
    upper = keys.take(insertion_points, mode="clip")
    nearest = np.where(lookup_keys - lower < upper - lookup_keys, lower, upper)
    return np.where(nearest ^ lookup_keys <= PLACE_MASK, nearest & PLACE_MASK, -1)


def _coverage_gain_masks(
    settings: PassageMatchConfig, runs: np.ndarray, uncut: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: runs that contain an `uncut` word, and runs that add one when joined to the previous run."""
    (starts, ends, source_starts, _), uncut_counts = runs.T, prefix_sums(uncut)
    uncut_before = uncut_counts[starts]
    shifts = source_starts - starts
    has_uncut = uncut_counts[ends + (settings.shingle_words - 1)] > uncut_before
    adds_uncut = has_uncut.copy()
    # Substitutions leave adjacent runs at the same shift and justify a passage; insertions alone do not.
    adds_uncut[1:] |= (shifts[1:] == shifts[:-1]) & (
        uncut_before[1:] > uncut_counts[ends[:-1]]
    )
    return has_uncut, adds_uncut


def _filter_viable_starts(
    settings: PassageMatchConfig,
    ours: np.ndarray,
    theirs: np.ndarray,
    runs: np.ndarray,
    run_indices: np.ndarray,
    uncut: np.ndarray,
) -> np.ndarray:
    """Filter `run_indices` to the runs from which `_longest_from` may find a passage.

    Repetitive text has many runs but few distinct shingles, so all its passages can be evaluated in one matrix.
    If the matrix would exceed `_TABLE_CELLS`, return `run_indices` unfiltered.
    """
    (starts, ends, source_starts, source_ends), distinct = runs.T, sorted_distinct(
        np.concatenate([ours, theirs])
    )
    if len(run_indices) * len(runs) * len(distinct) > _TABLE_CELLS:
        return run_indices
    has_uncut, adds_uncut = _coverage_gain_masks(settings, runs, uncut)
    sizes = ends - starts[run_indices, None]
    source_sizes = source_ends - source_starts[run_indices, None]
    cumulative_gains = adds_uncut.cumsum()
    is_candidate = (
        cumulative_gains > (cumulative_gains - has_uncut)[run_indices, None]
    ) & (np.minimum(sizes, source_sizes) >= settings.span)
    if not len(rows := is_candidate.nonzero()[0]):
        return rows

    def build_membership_matrix(
        shingles: np.ndarray, run_starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        keys = sorted_position_keys(shingles)
        lookup_keys = (
            distinct[:, None].astype(np.int64) << PLACE_BITS | run_starts[run_indices]
        )
        distances = (
            keys.take(keys.searchsorted(lookup_keys), mode="clip") - lookup_keys
        ).view(np.uint64)
        dtype = np.min_scalar_type(len(shingles))
        return (
            np.minimum(distances, len(shingles)).T.astype(dtype, order="C")[rows]
            < lengths[is_candidate].astype(dtype)[:, None]
        )

    left = build_membership_matrix(ours, starts, sizes)
    right = build_membership_matrix(theirs, source_starts, source_sizes)
    is_similar = 100 * (left & right).sum(axis=1) >= settings.percent * (
        left | right
    ).sum(axis=1)
    return run_indices[sorted_distinct(rows[is_similar])]


def _longest_from(
    settings: PassageMatchConfig,
    ours: np.ndarray,
    theirs: np.ndarray,
    runs: np.ndarray,
    uncut: np.ndarray,
) -> tuple[int, float] | None:
    """Return the end word and Jaccard index of the longest match from the first run to the end of any run, or None.

    Each row of `runs` contains a run's start and end in `ours`, followed by its start and end in `theirs`.
    """
    (start, _, source_start, _), tail_words = runs[0], settings.shingle_words - 1
    sizes = runs[:, 1] - start
    source_sizes = runs[:, 3] - source_start
    _, adds_coverage = _coverage_gain_masks(settings, runs, uncut)
    adds_coverage = np.logical_or.accumulate(adds_coverage) & (
        np.minimum(sizes, source_sizes) >= settings.span
    )
    if not adds_coverage.any():
        return None
    sizes = sizes[adds_coverage, None]
    source_sizes = source_sizes[adds_coverage, None]
    left, left_positions = np.unique(
        ours[start : start + sizes.max()], return_index=True
    )
    right, right_positions = np.unique(
        theirs[source_start : source_start + source_sizes.max()], return_index=True
    )
    _, left_idx, right_idx = np.intersect1d(
        left, right, assume_unique=True, return_indices=True
    )
    intersection = (
        (left_positions[left_idx] < sizes) & (right_positions[right_idx] < source_sizes)
    ).sum(axis=1)
    union = (
        (left_positions < sizes).sum(axis=1)
        + (right_positions < source_sizes).sum(axis=1)
        - intersection
    )
    if not len(
        matches := np.flatnonzero(100 * intersection >= settings.percent * union)
    ):
        return None
    return (
        start + sizes[matches[-1], 0] + tail_words,
        intersection[matches[-1]] / union[matches[-1]],
    )


def cut_passages(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove word ranges and their trailing whitespace from each text."""
    rows = []
    for row_slice, batch in iter_text_batches(texts):
        words = Words(batch)
        for text, origin, (first, stop), ranges in zip(
            batch, words.origins, words.ranges(), spans[row_slice].to_pylist()
        ):
            offsets = np.append(words.starts[first:stop] - origin, len(text))
            starts, ends = merge_spans(*np.array(ranges).T)
            retained_ranges = zip([0, *offsets[ends]], [*offsets[starts], len(text)])
            rows.append(
                (
                    b"".join(text[low:high] for low, high in retained_ranges),
                    len(starts),
                    (ends - starts).sum(),
                )
            )
    return pa.array(rows, CUT)
