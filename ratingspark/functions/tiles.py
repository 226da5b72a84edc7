"""Aggregate one tile of co-occurrence counts inside a task. See ``operators.cooccurrence``.

Seeds are processed in small chunks, so the cost scales with the number of non-zero products rather
than with the number of seeds times the number of partners.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratingspark.functions.arrow import list_lengths, flatten_lists
from ratingspark.functions.selection import top_n_per_row

PRODUCTS_PER_STEP = 1 << 15
# Accumulate in a dense matrix up to this many cells per product. Above it, aggregate by sorting.
MAX_CELLS_PER_PRODUCT = 16

PairMode = Literal["all", "different", "ascending"]
# Names of the seed weight column and the partner weight column to multiply.
Term = tuple[str, str]

COUNTS_SCHEMA = pa.schema(
    {
        "seed": pa.int64(),
        "partners": pa.list_(pa.int64()),
        "counts": pa.list_(pa.int64()),
    }
)


class _SparseCounts(NamedTuple):
    """Positive counts in coordinate (COO) format, sorted by seed."""

    seeds: np.ndarray
    partners: np.ndarray
    counts: np.ndarray


class _Uses(NamedTuple):
    """Seed occurrences in user baskets, each paired with ``fans`` partners at offset ``firsts``."""

    seeds: np.ndarray
    weights: np.ndarray
    firsts: np.ndarray
    fans: np.ndarray

    def part(self, indexer: slice | np.ndarray) -> "_Uses":
        return _Uses(*(column[indexer] for column in self))


class _Partners(NamedTuple):
    """All users' partners, concatenated. ``places`` indexes into the tile's distinct ``codes``."""

    codes: np.ndarray
    places: np.ndarray
    weights: np.ndarray

    def products(
        self, occurrences: _Uses, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each product's flat index in a matrix with one column per code, and its value."""
        fanout = occurrences.fans
        idx = np.arange(fanout.sum()) + np.repeat(
            occurrences.firsts - (fanout.cumsum() - fanout), fanout
        )
        flat_idx = np.repeat(rows * len(self.codes), fanout) + self.places[idx]
        return flat_idx, np.repeat(occurrences.weights, fanout) * self.weights[idx]


@dataclass(frozen=True)
class Tiling:
    """Co-occurrence counting configuration. Seeds are partitioned by ``code % n_tiles``."""

    terms: Sequence[Term]
    pairs: PairMode
    top: int | None
    n_tiles: int

    def count(self, tile: int, baskets: pa.Table) -> Iterator[pa.RecordBatch]:
        """Count co-occurrences in one tile's baskets, yielding batches with one row per seed."""
        occurrences, partners = self._unpack(tile, baskets.sort_by("user_id"))
        starts = _find_run_starts(occurrences.seeds)
        costs = np.add.reduceat(occurrences.fans, starts)
        # Split into chunks at seed boundaries. A seed over the product budget gets its own chunk.
        is_boundary = (
            np.diff((costs.cumsum() - costs) // PRODUCTS_PER_STEP, prepend=-1) > 0
        )
        buffer, n_cells = [], 0
        for start, end in pairwise(
            [*starts[is_boundary | (costs > PRODUCTS_PER_STEP)], len(occurrences.seeds)]
        ):
            buffer.append(
                self._count_seeds(occurrences.part(slice(start, end)), partners)
            )
            n_cells += len(buffer[-1].seeds)
            if n_cells > PRODUCTS_PER_STEP or end == len(occurrences.seeds):
                yield _to_record_batch(
                    _SparseCounts(*map(np.concatenate, zip(*buffer)))
                )
                buffer, n_cells = [], 0

    def merge(self, seed: int, batches: Iterator[pa.RecordBatch]) -> pa.RecordBatch:
        """Merge one seed's partial counts from the salted copies of a tile."""
        partners = counts = np.empty(0, np.int64)
        for batch in batches:
            partners, counts = _sum_by_key(
                np.append(partners, flatten_lists(batch["partners"])),
                np.append(counts, flatten_lists(batch["counts"])),
            )
        return _to_record_batch(
            self._wanted(_SparseCounts(np.full(len(partners), seed), partners, counts))
        )

    def _unpack(self, tile: int, baskets: pa.Table) -> tuple[_Uses, _Partners]:
        """Unpack baskets into seed occurrences and partners.

        Only this tile's seeds are widened to 64-bit columns. Other items keep their narrow types.
        """
        users = baskets["user_id"].to_numpy()
        lengths = list_lengths(baskets["code"])
        # The start offset of each user's items, followed by the final end offset.
        user_offsets = np.append(
            0, lengths.cumsum()[np.append(users[1:] != users[:-1], True)]
        )
        encoded = pc.list_flatten(baskets["code"]).combine_chunks().dictionary_encode()
        unique_codes, inverse = np.unique(
            encoded.dictionary.cast(pa.int64()), return_inverse=True
        )
        code_idx = inverse.astype(np.int32)[encoded.indices.to_numpy()]
        in_tile = (unique_codes % self.n_tiles == tile)[code_idx]
        prefix_counts = np.zeros(len(code_idx) + 1, np.int32)
        occurrences, partners, n_partners = [], [], 0
        for term in self.terms:
            seed_weights, partner_weights = (
                flatten_lists(baskets[name]) for name in term
            )
            seed_idx = np.flatnonzero(in_tile & (seed_weights > 0))
            is_partner = partner_weights > 0
            np.cumsum(is_partner, dtype=np.int32, out=prefix_counts[1:])
            user_idx = np.searchsorted(user_offsets, seed_idx, "right") - 1
            offsets = n_partners + prefix_counts[user_offsets].astype(np.int64)
            seeds = unique_codes[code_idx[seed_idx]]
            weights = seed_weights[seed_idx].astype(np.int64)
            occurrences.append(
                (seeds, weights, offsets[user_idx], np.diff(offsets)[user_idx])
            )
            partners.append((code_idx[is_partner], partner_weights[is_partner]))
            n_partners += np.count_nonzero(is_partner)
        occurrences = _Uses(*map(np.concatenate, zip(*occurrences)))
        sorted_occurrences = occurrences.part(
            np.argsort(occurrences.seeds, kind="stable")
        )
        return sorted_occurrences, _Partners(
            unique_codes, *map(np.concatenate, zip(*partners))
        )

    def _count_seeds(self, occurrences: _Uses, partners: _Partners) -> _SparseCounts:
        """Compute the filtered counts for a chunk that holds all occurrences of its seeds."""
        seeds, rows = np.unique(occurrences.seeds, return_inverse=True)
        n_cols = len(partners.codes)
        if len(seeds) * n_cols > MAX_CELLS_PER_PRODUCT * occurrences.fans.sum():
            flat_idx, counts = _sum_by_key(*partners.products(occurrences, rows))
            rows, columns = np.divmod(flat_idx, n_cols)
            return self._wanted(
                _SparseCounts(seeds[rows], partners.codes[columns], counts)
            )
        matrix = np.zeros((len(seeds), n_cols), np.int64)
        starts = _find_run_starts(
            (occurrences.fans.cumsum() - occurrences.fans) // (2 * PRODUCTS_PER_STEP)
        )
        for chunk in map(slice, starts, [*starts[1:], None]):
            np.add.at(
                matrix.ravel(), *partners.products(occurrences.part(chunk), rows[chunk])
            )
        if self.pairs != "all":
            matrix[self._is_unwanted(seeds[:, None], partners.codes)] = 0
        if self.top:
            rows, columns, _ = top_n_per_row(matrix, self.top, at_least=1)
        else:
            rows, columns = np.divmod(np.flatnonzero(matrix > 0), n_cols)
        return _SparseCounts(
            seeds[rows], partners.codes[columns], matrix[rows, columns]
        )

    def _is_unwanted(self, seeds: np.ndarray, partners: np.ndarray) -> np.ndarray:
        return seeds == partners if self.pairs == "different" else seeds > partners

    def _wanted(self, cells: _SparseCounts) -> _SparseCounts:
        """Apply the pair filter and top-N limit to cells sorted by seed and partner.

        If ``top`` is set, each seed's cells are returned in descending order of count.
        """
        indices = np.arange(len(cells.seeds))
        if self.pairs != "all":
            indices = indices[~self._is_unwanted(cells.seeds, cells.partners)]
        if self.top:
            seeds = cells.seeds[indices]
            in_top_n = np.ones(len(indices), bool)
            in_top_n[self.top :] = seeds[self.top :] != seeds[: -self.top]
            indices = indices[np.lexsort((-cells.counts[indices], seeds))[in_top_n]]
        return _SparseCounts(*(column[indices] for column in cells))


def _find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values. Values must be non-negative."""
    return np.flatnonzero(np.diff(sorted_values, prepend=-1))


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of the values for each key."""
    order = np.argsort(keys)
    starts = _find_run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(values[order], starts)


def _to_record_batch(cells: _SparseCounts) -> pa.RecordBatch:
    starts = _find_run_starts(cells.seeds)
    offsets = pa.array(np.append(starts, len(cells.seeds)), pa.int32())
    lists = (
        pa.ListArray.from_arrays(offsets, values)
        for values in (cells.partners, cells.counts)
    )
    return pa.record_batch([cells.seeds[starts], *lists], COUNTS_SCHEMA)
