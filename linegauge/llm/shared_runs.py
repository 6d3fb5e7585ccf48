"""Prefilter partner texts by their shared shingle runs to find those that may remove more words from an excerpt.

Near-duplicate texts share a few long runs, so run-level bounds are much cheaper than per-shingle bounds.
They produce no false negatives, and are nearly exact for texts without internal repetition.
"""

from typing import NamedTuple

import numpy as np

from linegauge.llm.compact_windows import PassageMatchConfig
from linegauge.llm.words import merge_spans

_CHAIN_BITS = 36


class SharedRuns(NamedTuple):
    """Runs of consecutive shingles shared with partner texts, sorted by partner and start.

    Excerpt shingles `starts..ends` (exclusive) occur in the partner starting at `places`.
    A shingle that is repeated in the partner forms its own run and points to its first occurrence.
    """

    partners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    places: np.ndarray
    is_repeated: np.ndarray


def find_shared_runs(
    excerpt_positions: np.ndarray, partner_positions: np.ndarray
) -> SharedRuns:
    """Extract runs from a matrix with one row per partner and one column per shingle in `excerpt_positions`.

    Each cell is the shingle's first 1-based position in the partner, negated if it repeats, or 0 if it is absent.
    """
    cells = partner_positions.ravel()
    continues_run = np.zeros(len(cells) + 1, bool)
    continues_run[1:-1] = (cells[1:] - cells[:-1] == 1) & (cells[:-1] > 0)
    continues_by_partner = continues_run[:-1].reshape(partner_positions.shape)
    continues_by_partner[:, 0] = False
    continues_by_partner[:, 1:] &= excerpt_positions[1:] - excerpt_positions[:-1] == 1
    is_shared = cells != 0
    first_cells = (is_shared > continues_run[:-1]).nonzero()[0]
    last_cells = (is_shared > continues_run[1:]).nonzero()[0]
    partners = first_cells // len(excerpt_positions)
    signed_positions = cells[first_cells]
    starts = excerpt_positions[first_cells - partners * len(excerpt_positions)]
    return SharedRuns(
        partners,
        starts,
        starts + (last_cells - first_cells + 1),
        abs(signed_positions) - 1,
        signed_positions < 0,
    )


def find_whole_passage_candidates(
    settings: PassageMatchConfig,
    runs: SharedRuns,
    ranks: np.ndarray,
    cum_distinct: np.ndarray,
    cum_remaining: np.ndarray,
) -> np.ndarray:
    """Return the partners in which `longer_passages` may find a match. The result may contain duplicates.

    `ranks` counts the partner's distinct shingles up to the first and last occurrence of each run's start.
    `cum_distinct` and `cum_remaining` are exclusive prefix counts of the excerpt's distinct shingles
    and of its words that have not been removed yet.
    """
    (partners, starts, ends, partner_starts, is_repeated), span, percent = (
        runs,
        settings.span,
        settings.percent,
    )
    lengths = ends - starts
    run_indices = np.arange(len(starts))
    n_runs = len(starts)
    base_offsets = partners * (len(cum_remaining) + span)
    flat_starts = base_offsets + starts
    flat_ends = base_offsets + ends

    remaining_before = cum_remaining[starts]
    shifts = partner_starts - starts
    covers_remaining = (
        cum_remaining[settings.shingle_words - 1 :][ends] > remaining_before
    )
    is_aligned = (shifts[1:] == shifts[:-1]) | is_repeated[1:] | is_repeated[:-1]
    covers_with_next = covers_remaining.copy()
    covers_with_next[:-1] |= is_aligned & (remaining_before[1:] > remaining_before[:-1])
    first_covering_run = np.minimum.accumulate(
        (run_indices + ~covers_remaining + n_runs * ~covers_with_next)[::-1]
    )[::-1]
    min_end_run = np.maximum(
        first_covering_run, flat_ends.searchsorted(flat_starts + span)
    )

    # The union is the partner's distinct shingles plus the excerpt's unshared ones.
    # The margin over the Jaccard threshold is 100 * intersection - percent * union.
    distinct_at_end = cum_distinct[ends]
    margin = 100 * lengths.cumsum() - percent * (
        distinct_at_end - (distinct_at_end - cum_distinct[starts]).cumsum()
    )
    # Apply a prohibitive penalty at boundaries no passage can cross: a window with no shared shingle, or a new partner.
    margin[1:] -= (flat_starts[1:] - flat_ends[:-1] >= span).cumsum() << _CHAIN_BITS
    best_margin = np.maximum.accumulate(
        (margin - percent * (ranks[0] + lengths))[::-1]
    )[::-1]
    required_margin = margin - 100 * lengths - percent * ranks[1].astype(np.int64)
    return partners[
        (min_end_run < n_runs)
        & (best_margin.take(min_end_run, mode="clip") >= required_margin)
    ]


def find_aligned_passage_candidates(
    settings: PassageMatchConfig,
    runs: SharedRuns,
    search_range: range,
    offsets: np.ndarray,
    min_shared: np.ndarray,
    cum_remaining: np.ndarray,
) -> np.ndarray:
    """Return the partners in which `aligned_passages` may match a remaining word in the excerpt shingles `search_range`.

    Each partner's windows are shifted from the excerpt's by `offsets` and must share at least `min_shared` shingles.
    `cum_remaining` is the exclusive prefix count of the excerpt's words that have not been removed yet.
    """
    span = settings.span
    trailing_words = settings.shingle_words - 1
    if (
        cum_remaining[search_range.stop + trailing_words]
        == cum_remaining[search_range.start]
    ):
        return runs.partners[:0]
    shifts = (runs.places - runs.starts - offsets[runs.partners]) * ~runs.is_repeated
    nearby_runs = (
        (runs.starts < search_range.stop)
        & (runs.ends > search_range.start)
        & (abs(shifts) < span)
    ).nonzero()[0]
    width = len(search_range) + span + 1
    shifts = shifts[nearby_runs]
    base_offsets = runs.partners[nearby_runs] * width - search_range.start
    flat_starts = base_offsets + np.maximum(
        runs.starts[nearby_runs], search_range.start
    )
    flat_ends = base_offsets + np.minimum(runs.ends[nearby_runs], search_range.stop)

    # A run enters and leaves a pair of sliding windows one shingle at a time, so two prefix sums give the overlap.
    entry_offsets = np.maximum(shifts, 0)
    exit_offsets = np.minimum(shifts, 0) + span
    n_cells = len(offsets) * width
    overlap = np.bincount(
        np.concatenate([flat_starts + entry_offsets, flat_ends + exit_offsets]),
        minlength=n_cells,
    )
    np.subtract.at(
        overlap,
        np.concatenate([flat_ends + entry_offsets, flat_starts + exit_offsets]),
        1,
    )
    overlap = overlap.cumsum(out=overlap).cumsum(out=overlap).reshape(-1, width)
    is_similar = np.zeros(n_cells + 1, bool)
    is_similar[1:].reshape(-1, width)[:, : len(search_range) - span + 1] = (
        overlap[:, span - 1 : len(search_range)] >= min_shared[:, None]
    )
    if not len(edges := (is_similar[1:] != is_similar[:-1]).nonzero()[0]):
        return edges
    starts, ends = merge_spans(edges[::2], edges[1::2] + (span - 1))
    starts = np.maximum(starts, flat_starts[flat_ends.searchsorted(starts, "right")])
    ends = np.minimum(ends, flat_ends[flat_starts.searchsorted(ends) - 1])
    partners = starts // width
    base_offsets = partners * width - search_range.start
    return partners[
        (ends - starts >= span)
        & (
            cum_remaining[ends - base_offsets + trailing_words]
            > cum_remaining[starts - base_offsets]
        )
    ]
