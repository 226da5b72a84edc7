"""Shingle sets, their pigeonhole signatures and their exact comparison, for use inside tasks."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

# One-deletion neighbourhoods are indexed for this many segments, and one more per so many. They
# cost a signature per shingle, and a few suffice to spare a probe its most expensive segments.
MIN_DEEP_SEGMENTS = 6
SEGMENTS_PER_DEEP_SEGMENT = 32

SMALLEST_BAND = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Signatures(NamedTuple):
    """Hashes of a set's subset in each segment, whole or with one shingle ``deleted``."""

    hashes: np.ndarray
    segments: np.ndarray
    deleted: np.ndarray


def split_words(text: bytes | None) -> list[bytes]:
    """The runs of UTF-8 between ASCII white space, with A to Z in lower case."""
    return text.lower().split() if text else []


@dataclass(frozen=True)
class Similarity:
    """Sets of ``width``-word shingles are similar if they share ``percent`` of their union."""

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the similarity must be from 1 to 100"
            )

    def shingles(self, words: Sequence[bytes]) -> Iterator[tuple[bytes, ...]]:
        """All shingles, repeats included. Too few words are one shingle together."""
        return zip(*(words[i:] for i in range(min(self.width, len(words)))))

    def hashed_set(self, words: Sequence[bytes]) -> np.ndarray:
        """The distinct 64-bit hashes of ``shingles(words)``."""
        codes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        hashes = codes
        for i in range(1, min(self.width, len(words))):
            hashes = _mix_hash(hashes[:-1]) + codes[i:]
        hashes = np.sort(hashes)
        return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])

    def bands(self, size: int) -> list[int]:
        """The size band of a set, then the band below if a similar set can lie there.

        A band is named by its largest size. Each is so wide that no similar set lies two below.
        """
        below, own = 0, SMALLEST_BAND
        while own < size:
            below = own
            own = max(own * 3 // 2, own * 100 // self.percent + 1)
        return [own, below] if size * self.percent <= below * 100 else [own]

    def n_segments(self, band: int) -> int:
        """One more than the number of shingles in which a band's set and a similar one differ."""
        return band * (100 - self.percent) // self.percent + 1

    def n_deep(self, band: int) -> int:
        """How many leading segments are indexed with their one-deletion neighbourhoods."""
        n_segments = self.n_segments(band)
        return min(
            n_segments, MIN_DEEP_SEGMENTS + n_segments // SEGMENTS_PER_DEEP_SEGMENT
        )

    def spare_probes(self, size: int, band: int) -> int:
        """How many probes a set may skip and still find a band's similar sets up to its own size.

        A partner that a probe misses differs by one more shingle, so it takes one probe more than
        there can be differing shingles.
        """
        differing = (
            (size + min(size, band)) * (100 - self.percent) // (100 + self.percent)
        )
        return self.n_segments(band) + self.n_deep(band) - (differing + 1)

    def signatures(self, hashed_set: np.ndarray, band: int) -> Signatures:
        """Hash a set into a band's segments. A subset's signature is the sum of its hashes."""
        n_segments = self.n_segments(band)
        segment_of = ((hashed_set >> 24) % n_segments).astype(np.int32)
        whole = _mix_hash(
            _mix_hash(np.arange(n_segments, dtype=np.uint64) + (band << 32))
        )
        np.add.at(whole, segment_of, hashed_set)
        deep = segment_of < self.n_deep(band)
        hashes = np.append(whole, whole[segment_of[deep]] - hashed_set[deep])
        segments = np.append(np.arange(n_segments, dtype=np.int32), segment_of[deep])
        return Signatures(hashes, segments, np.arange(len(hashes)) >= n_segments)


class ShingleBitmaps:
    """Texts as bitmaps of the shingles that occur in two of them, to be compared exactly.

    Shingles are told apart by their words here, not by hashes.
    """

    def __init__(self, texts: Sequence[bytes], similarity: Similarity):
        numbers = defaultdict(count().__next__)
        shingled = (set(similarity.shingles(split_words(text))) for text in texts)
        sets = [
            np.fromiter(map(numbers.__getitem__, shingles), np.int64)
            for shingles in shingled
        ]
        repeated = np.bincount(np.concatenate(sets)) > 1
        place = repeated.cumsum() - 1
        n_cells = repeated.sum() // 64 + 1
        self.percent = similarity.percent
        self.sizes = np.array([len(members) for members in sets])
        self.bitmaps = np.empty((len(sets), n_cells), np.uint64)
        for bitmap, members in zip(self.bitmaps, sets):
            present = np.zeros(64 * n_cells, bool)
            present[place[members[repeated[members]]]] = True
            bitmap[:] = np.packbits(present).view(np.uint64)

    def similar(self, one: int, among: np.ndarray) -> np.ndarray:
        """The texts, of those that the mask allows, that are similar to one."""
        others = np.flatnonzero(among)
        common = self.bitmaps[others] & self.bitmaps[one]
        shared = np.bitwise_count(common).sum(axis=1, dtype=np.int64)
        union = self.sizes[one] + self.sizes[others] - shared
        return others[100 * shared >= self.percent * union]

    def labels(self, seekers: np.ndarray, sought: np.ndarray) -> np.ndarray:
        """Label texts alike if a chain of similar pairs, a seeker and a sought text, joins them.

        Texts that already have the same label are not compared.
        """
        labels = np.arange(len(self.sizes))
        for seeker in np.flatnonzero(seekers):
            if len(found := self.similar(seeker, sought & (labels != labels[seeker]))):
                labels[np.isin(labels, labels[found])] = labels[seeker]
        return labels

    def degrees(
        self, seekers: np.ndarray, sought: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """For each seeker, the total weight of the other sought texts that are similar to it."""
        everyone = np.arange(len(self.sizes))
        found = (
            self.similar(one, sought & (everyone != one)) for one in everyone[seekers]
        )
        return np.array([weights[others].sum() for others in found], np.int64)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> 29)) * _HASH_MULTIPLIER
