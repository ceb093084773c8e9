"""Helpers for tasks that treat a batch of texts as one flat array with row offsets."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def to_byte_strings(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def to_strings(texts: pa.Array) -> list[str]:
    """Decode each text, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in to_byte_strings(texts)]


def to_code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a string."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_segment_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and its position within that segment."""
    segment_ids = np.repeat(np.arange(len(counts)), counts)
    return segment_ids, np.arange(len(segment_ids)) - offsets(counts)[segment_ids]


def chunks(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices with a total size of at most ``max_size``; an oversized item gets its own."""
    bounds, start = offsets(sizes), 0
    while start < len(sizes):
        stop_at_limit = (
            int(np.searchsorted(bounds, bounds[start] + max_size, side="right")) - 1
        )
        stop = max(stop_at_limit, start + 1)
        yield slice(start, stop)
        start = stop


def build_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


class CharacterMap:
    """Maps code points through a lookup table, lazily extended to the highest code point seen."""

    def __init__(self, rule: Callable[[str], int], dtype: type = np.uint32):
        self._rule = rule
        self._table = np.empty(0, dtype)

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        missing_codes = range(len(self._table), int(codes.max(initial=0)) + 1)
        if missing_codes:
            new_entries = np.fromiter(
                map(self._rule, map(chr, missing_codes)), self._table.dtype
            )
            self._table = np.concatenate([self._table, new_entries])
        return self._table.take(codes)
