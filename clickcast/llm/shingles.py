"""Word shingling, MinHash signatures and task-local similarity checks."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from clickcast.llm.batches import values
from clickcast.llm.hashing import splitmix64_mix

# Takes a row index and candidate indices, and returns a boolean mask of the similar candidates.
SimilarityPredicate = Callable[[int, np.ndarray], np.ndarray]

_SHINGLE_BATCH_SIZE = 512

# Signature agreement may fall this many standard deviations below the threshold and still pass.
_SCREEN_DEVIATIONS = 5


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for texts whose shingle sets have a Jaccard similarity of at least ``percent``.

    With the defaults, the combined false negative rate of banding and screening is about 5e-6
    for a pair exactly at the threshold, and below 1e-8 at 85% similarity.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 5
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

        A text shorter than ``shingle_words`` yields one shingle, or none if it has no words.
        """
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_word = pc.not_equal(tokens.flatten(), "")
        words = tokens.flatten().filter(is_word).dictionary_encode()
        vocabulary = values(words.dictionary.cast(pa.binary()))
        hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
            words.indices.to_numpy()
        ]
        ngram_hashes = [hashes]
        for offset in range(1, self.shingle_words):
            ngram_hashes.append(splitmix64_mix(ngram_hashes[-1][:-1]) + hashes[offset:])

        text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        sets, start = [], 0
        for count in np.bincount(text_indices, minlength=len(texts)).tolist():
            width = min(max(count, 1), self.shingle_words)
            shingles = np.sort(
                ngram_hashes[width - 1][start : start + count - width + 1]
            )
            sets.append(
                np.concatenate(
                    [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                )
            )
            start += count
        return sets

    def minima(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one row per set, holding its minimum under each multiply-add hash function."""
        n_hashes = self.bands * self.band_rows
        rng = np.random.default_rng(self.seed)
        multipliers, increments = rng.integers(
            2**32, size=(2, n_hashes), dtype=np.uint32
        )
        multipliers |= 1
        min_hashes = np.full((len(sets), n_hashes), 2**32 - 1, np.uint32)
        for row, shingles in zip(min_hashes, sets):
            keys = shingles.astype(np.uint32)[:, None]
            for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
                hashed = keys[start : start + _SHINGLE_BATCH_SIZE] * multipliers
                hashed += increments
                np.minimum(row, hashed.min(axis=0), out=row)
        return min_hashes

    def band_keys(self, min_hashes: np.ndarray) -> np.ndarray:
        """Hash each band of each row. Texts with an equal band hash share an LSH bucket."""
        banded = min_hashes.reshape(len(min_hashes), self.bands, self.band_rows)
        keys = np.tile(
            np.arange(1, self.bands + 1, dtype=np.uint64), (len(min_hashes), 1)
        )
        for row in range(self.band_rows):
            keys = splitmix64_mix(keys) + banded[:, :, row]
        return keys.view(np.int64)

    def screen(self, signatures: Sequence[bytes]) -> SimilarityPredicate:
        """Build a high-recall prefilter over signatures that keep one byte per MinHash value."""
        matrix = np.frombuffer(b"".join(signatures), np.uint8).reshape(
            len(signatures), -1
        )
        threshold = self.percent / 100
        n_hashes = matrix.shape[1]
        min_matches = n_hashes * threshold - _SCREEN_DEVIATIONS * math.sqrt(
            n_hashes * threshold * (1 - threshold)
        )

        def is_similar(row: int, candidates: np.ndarray) -> np.ndarray:
            return (matrix[candidates] == matrix[row]).sum(
                axis=1, dtype=np.int32
            ) >= min_matches

        return is_similar

    def confirm(self, sets: Sequence[np.ndarray]) -> SimilarityPredicate:
        """Build an exact Jaccard similarity predicate. All sets must be non-empty."""
        sizes = np.array([len(shingles) for shingles in sets])
        encoded = pa.array(np.concatenate(sets)).dictionary_encode()
        codes = np.split(encoded.indices.to_numpy(), np.cumsum(sizes)[:-1])
        membership = np.zeros(len(encoded.dictionary), np.uint8)

        def is_similar(row: int, candidates: np.ndarray) -> np.ndarray:
            row_size = sizes[row]
            candidate_sizes = sizes[candidates]
            mask = 100 * np.minimum(
                row_size, candidate_sizes
            ) >= self.percent * np.maximum(row_size, candidate_sizes)
            if mask.any():
                candidate_sizes = candidate_sizes[mask]
                membership[codes[row]] = 1
                hits = membership.take(
                    np.concatenate(
                        [codes[candidate] for candidate in candidates[mask].tolist()]
                    )
                )
                membership[codes[row]] = 0
                overlap = np.add.reduceat(
                    hits, np.cumsum(candidate_sizes) - candidate_sizes, dtype=np.int64
                )
                mask[mask] = 100 * overlap >= self.percent * (
                    row_size + candidate_sizes - overlap
                )
            return mask

        return is_similar
