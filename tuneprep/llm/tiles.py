"""Per-tile processing for the similarity join.

A tile covers the pairs between two size-bounded blocks of an LSH bucket or a dense cluster (see ``crowds``).
Pairs exist only as index arrays within a task. Each tile emits at most one row per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tuneprep.functions.batches import Ragged, weighted_slices
from tuneprep.llm.components import local_component_roots
from tuneprep.llm.crowds import decode_shingle_sets
from tuneprep.llm.minhash import VALUE_TYPE, MinHashConfig, mix
from tuneprep.llm.texts import SLICE_BYTES, build_bitsets, concat_ranges

TILE_KEYS = ("bucket", "low_block", "high_block")

PAIR_BATCH_SIZE = 1 << 17
BITSET_WORDS_PER_BATCH = 1 << 20


def find_suspects(
    batches: Iterator[pa.RecordBatch], resemblance: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the rows that belong to a candidate pair in their tile. Only these rows need their text fetched."""
    for tiles in _rebatch_by_tile(batches):
        is_candidate = np.zeros(len(tiles), bool)
        for left, right in _iter_candidate_pairs(tiles, resemblance):
            is_candidate[left] = is_candidate[right] = True
        yield from tiles.filter(is_candidate).to_batches()


def verify_links(
    batches: Iterator[pa.RecordBatch], resemblance: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    """For each matched text in a tile, yield its count of matching documents and the smallest node in its component."""
    for table in _rebatch_by_tile(batches):
        bounds = _run_bounds(table, TILE_KEYS)
        for chunk in weighted_slices(
            np.add.reduceat(table["weight"].to_numpy(), bounds[:-1]), SLICE_BYTES
        ):
            tiles = table[bounds[chunk.start] : bounds[chunk.stop]]
            left, right = _find_similar_pairs(tiles, resemblance)
            nodes = tiles["node"].to_numpy()
            copies = tiles["copies"].to_numpy()
            link_counts = np.zeros(len(tiles), np.int64)
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            columns = {
                "node": nodes,
                "root": local_component_roots(nodes, left, right),
                "links": link_counts,
            }
            yield pa.record_batch(columns).filter(link_counts > 0)


def _run_bounds(table: pa.Table, keys: tuple[str, ...]) -> np.ndarray:
    """Return the start offset of each run of rows with equal keys, followed by the end offset of the last run."""
    key_changed = reduce(
        np.logical_or, (np.diff(table[key].to_numpy()) != 0 for key in keys)
    )
    return np.r_[0, np.flatnonzero(key_changed) + 1, len(table)]


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows so that no tile is split across batches. The input must be sorted by tile."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        last_tile_start = _run_bounds(table, TILE_KEYS)[-2]
        if last_tile_start:
            yield table[:last_tile_start]
        pending = table[last_tile_start:].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _iter_candidate_pairs(
    tiles: pa.Table, resemblance: MinHashConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of pairs that pass the Bayesian test, skipping pairs with the same ``side``.

    Each pair is assigned to its dense cluster, or else to its first matching band, so it is tested in at most one tile.
    """
    signatures = np.frombuffer(
        b"".join(tiles["signature"].to_numpy()), VALUE_TYPE
    ).reshape(len(tiles), -1)
    by_band = signatures.reshape(len(tiles), resemblance.bands, -1).T
    band_keys = np.ascontiguousarray(
        reduce(mix, by_band, np.zeros(by_band.shape[1:], np.uint64))
    )
    band = tiles["band"].to_numpy()
    side = tiles["side"].to_numpy()

    def get_run_ends(keys: tuple[str, ...]) -> np.ndarray:
        bounds = _run_bounds(tiles, keys)
        return np.repeat(bounds[1:], np.diff(bounds))

    rows = np.arange(len(tiles))
    is_diagonal = tiles["low_block"].to_numpy() == tiles["high_block"].to_numpy()
    right_starts = np.where(is_diagonal, rows + 1, get_run_ends((*TILE_KEYS, "block")))
    n_pairs = get_run_ends(TILE_KEYS) - right_starts

    for chunk in weighted_slices(n_pairs, PAIR_BATCH_SIZE):
        left = np.repeat(rows[chunk], n_pairs[chunk])
        right = concat_ranges(right_starts[chunk], n_pairs[chunk])
        for earlier_band, keys in enumerate(band_keys[: band[chunk].max()]):
            unseen = (keys[left] != keys[right]) | (band[left] <= earlier_band)
            left, right = left[unseen], right[unseen]
        sides_differ = side[left] != side[right]
        yield resemblance.promising(signatures, left[sides_differ], right[sides_differ])


def _find_similar_pairs(
    tiles: pa.Table, resemblance: MinHashConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate pairs whose exact Jaccard similarity meets the threshold."""
    left, right = map(np.concatenate, zip(*_iter_candidate_pairs(tiles, resemblance)))
    sets = decode_shingle_sets(tiles, resemblance)
    set_bounds = sets.bounds
    tile_bounds = _run_bounds(tiles, TILE_KEYS)

    overlap = np.zeros(len(left), np.int64)
    for (start, stop), (pair_start, pair_stop) in zip(
        pairwise(tile_bounds), pairwise(np.searchsorted(left, tile_bounds))
    ):
        bits = build_bitsets(
            Ragged(
                sets.values[set_bounds[start] : set_bounds[stop]],
                sets.lengths[start:stop],
            )
        )
        step = max(1, BITSET_WORDS_PER_BATCH // bits.shape[1])
        for pairs in (
            slice(offset, min(offset + step, pair_stop))
            for offset in range(pair_start, pair_stop, step)
        ):
            overlap[pairs] = np.bitwise_count(
                bits[left[pairs] - start] & bits[right[pairs] - start]
            ).sum(axis=1)

    is_similar = (
        overlap / (sets.lengths[left] + sets.lengths[right] - overlap)
        >= resemblance.threshold
    )
    return left[is_similar], right[is_similar]
