"""Content-defined chunking: a passage gets the same chunk boundaries regardless of its offset."""

from collections.abc import Iterator, Sequence

import numpy as np

_GEAR_TABLE = np.random.default_rng(0).integers(2**16, size=256, dtype=np.uint16)

# The hash window is 16 characters. A shorter chunk's end would depend on the preceding text.
MIN_CHUNK_CHARS = 128
_BOUNDARY_THRESHOLD = 2**16 // 512


def find_chunk_bounds(texts: Sequence[str]) -> Iterator[list[tuple[int, int]]]:
    """Yield the start and end offsets of each text's chunks, which average 640 characters.

    A chunk ends where a rolling gear hash falls below a threshold. Each hash step shifts left by
    one and adds the next character's gear table entry. Doubling the window four times vectorizes
    this over all positions.
    """
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    rolling_hashes = _GEAR_TABLE[code_points.astype(np.uint8)]
    for window in (1, 2, 4, 8):
        rolling_hashes[window:] += rolling_hashes[:-window] << window
    candidates = np.flatnonzero(rolling_hashes < _BOUNDARY_THRESHOLD) + 1

    offset = 0
    for text in texts:
        start, end = np.searchsorted(candidates, [offset, offset + len(text)])
        boundaries = [0]
        for candidate in (candidates[start:end] - offset).tolist():
            if candidate - boundaries[-1] >= MIN_CHUNK_CHARS:
                boundaries.append(candidate)
        yield list(zip(boundaries, [*boundaries[1:], len(text)])) if text else []
        offset += len(text)
