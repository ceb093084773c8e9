"""Build an index of winnowed benchmark fingerprints and match document batches against it.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum of each window of w consecutive
k-gram hashes. A run of w + k - 1 words contains a full window, so two texts that share such a run
select the same k-gram from it. Extending each fingerprint match by up to w - 1 words in both
directions therefore finds every shared run of that length. Words are compared exactly, so hash
collisions cannot cause false positives.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np

from candlemill.llm.arrays import chunks, expand_segment_indices, offsets

_UNKNOWN, _BETWEEN_ITEMS = 0, -1
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MATCHES_PER_BATCH = 1 << 17

# Words consist of ASCII letters, ASCII digits and any non-ASCII characters.
WORD_PATTERN = r"[0-9A-Za-z\P{ASCII}]+"
_WORD_BYTES = bytes(
    code if code > 0x7F or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()

# Postings for one run length: sorted fingerprints, with the item id and context window of each.
Postings = tuple[np.ndarray, np.ndarray, np.ndarray]
# The benchmark vocabulary (word to id) and the postings for each run length.
Index = tuple[dict[bytes, int], dict[int, Postings]]


def split_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into words, lowercasing A-Z."""
    return text.translate(_WORD_BYTES).split()


def winnow(word_ids: np.ndarray, run: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the minimum-hash k-grams in windows of ``run`` words.

    Ties are broken by selecting the rightmost k-gram.
    """
    hashes = np.zeros(len(word_ids) - gram + 1, np.uint64)
    word_ids_u64 = word_ids.astype(np.uint64)
    for offset in range(gram):
        hashes += word_ids_u64[offset : offset + len(hashes)]
        hashes *= _HASH_FACTOR
    window_count = len(word_ids) - run + 1
    min_hashes = hashes[:window_count].copy()
    min_offsets = np.zeros(window_count, np.int32)
    for offset in range(1, run - gram + 1):
        candidates = hashes[offset : offset + window_count]
        np.maximum(
            min_offsets, (candidates <= min_hashes) * np.int32(offset), out=min_offsets
        )
        np.minimum(min_hashes, candidates, out=min_hashes)
    is_selected = np.zeros(len(hashes), bool)
    is_selected[np.arange(window_count) + min_offsets] = True
    positions = np.flatnonzero(is_selected)
    return positions, hashes[positions]


def build_index(items: list[bytes], min_words: int, gram_words: int) -> Index:
    """Index items for matching runs of ``min_words`` words. Shorter items must match in full."""
    vocabulary, items_by_run = {}, defaultdict(dict)
    for item_id, text in enumerate(items):
        word_ids = [
            vocabulary.setdefault(word, len(vocabulary) + 1)
            for word in split_words(text)
        ]
        if word_ids:
            items_by_run[min(len(word_ids), min_words)][item_id] = word_ids
    postings = {
        run: _build_postings(group, run, min(gram_words, run))
        for run, group in items_by_run.items()
    }
    return vocabulary, postings


def find_runs(
    index: Index, gram_words: int, texts: list[bytes]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the runs of words that a batch of texts shares with the indexed items.

    Returns the word count of each text, ``(text, start word, end word)`` rows for the spans covered
    by matching runs, and distinct ``(text, item)`` rows. Rows are sorted.
    """
    vocabulary, postings_by_run = index
    tokenized = [split_words(text) for text in texts]
    lengths = np.array([len(words) for words in tokenized], np.int64)
    padding = [b""] * max(postings_by_run, default=1)
    stream = chain(
        padding,
        chain.from_iterable(chain(words, [b""]) for words in tokenized),
        padding,
    )
    word_ids = np.fromiter(map(vocabulary.get, stream, repeat(_UNKNOWN)), np.int32)
    text_offsets = offsets(lengths + 1) + len(padding)

    coverage_deltas = np.zeros(len(word_ids), np.int64)
    text_item_keys = [np.empty(0, np.int64)]
    for run, postings in postings_by_run.items():
        for starts, ends, item_ids in _find_extended_matches(
            word_ids, postings, run, min(gram_words, run)
        ):
            np.add.at(coverage_deltas, starts, 1)
            np.add.at(coverage_deltas, ends, -1)
            text_item_keys.append(
                np.unique(
                    (np.searchsorted(text_offsets, starts, "right") - 1) << 32
                    | item_ids
                )
            )
    batch_spans = (
        np.flatnonzero(np.diff(np.cumsum(coverage_deltas) > 0)).reshape(-1, 2) + 1
    )
    text_idx = np.searchsorted(text_offsets, batch_spans[:, 0], "right") - 1
    spans = np.column_stack([text_idx, batch_spans - text_offsets[text_idx, None]])
    return (
        lengths,
        spans,
        np.column_stack(np.divmod(np.unique(np.concatenate(text_item_keys)), 1 << 32)),
    )


def _build_postings(items: dict[int, list[int]], run: int, gram: int) -> Postings:
    padding = [_BETWEEN_ITEMS] * run
    stream = chain(
        padding, chain.from_iterable(ids + padding for ids in items.values())
    )
    word_ids = np.fromiter(stream, np.int32)
    item_offsets = offsets([len(ids) + run for ids in items.values()]) + run
    positions, hashes = winnow(word_ids, run, gram)
    is_within_item = (word_ids[positions] != _BETWEEN_ITEMS) & (
        word_ids[positions + gram - 1] != _BETWEEN_ITEMS
    )
    positions = positions[is_within_item]
    hashes = hashes[is_within_item]
    item_ids = np.array(list(items), np.int32)[
        np.searchsorted(item_offsets, positions, "right") - 1
    ]
    contexts = _get_context_windows(word_ids, positions, run, gram)
    # Deduplicate postings to avoid join fan-out when both an item and a text are repetitive.
    unique_idx = np.unique(
        np.column_stack([item_ids, contexts]), axis=0, return_index=True
    )[1]
    order = unique_idx[np.argsort(hashes[unique_idx])]
    return hashes[order], item_ids[order], contexts[order]


def _get_context_windows(
    word_ids: np.ndarray, positions: np.ndarray, run: int, gram: int
) -> np.ndarray:
    """Return each k-gram with ``run - gram`` words of context on either side."""
    return word_ids[positions[:, None] + np.arange(gram - run, run)]


def _find_extended_matches(
    word_ids: np.ndarray, postings: Postings, run: int, gram: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Join on fingerprints and extend each match in both directions.

    Yields ``(starts, ends, item ids)`` for the matches of at least ``run`` words.
    """
    index_hashes, item_ids, contexts = postings
    positions, hashes = winnow(word_ids, run, gram)
    is_candidate = (word_ids[positions] != _UNKNOWN) & (
        word_ids[positions + gram - 1] != _UNKNOWN
    )
    positions = positions[is_candidate]
    hashes = hashes[is_candidate]
    posting_starts = np.searchsorted(index_hashes, hashes)
    is_indexed = index_hashes.take(posting_starts, mode="clip") == hashes
    positions = positions[is_indexed]
    posting_starts = posting_starts[is_indexed]
    posting_counts = (
        np.searchsorted(index_hashes, hashes[is_indexed], "right") - posting_starts
    )
    context_size = run - gram
    for chunk in chunks(posting_counts, _MATCHES_PER_BATCH):
        match_idx, posting_offsets = expand_segment_indices(posting_counts[chunk])
        match_positions = positions[chunk][match_idx]
        posting_idx = posting_starts[chunk][match_idx] + posting_offsets
        is_equal = (
            _get_context_windows(word_ids, match_positions, run, gram)
            == contexts[posting_idx]
        )
        left_lengths = np.logical_and.accumulate(
            is_equal[:, :context_size][:, ::-1], axis=1
        ).sum(axis=1)
        right_lengths = np.logical_and.accumulate(
            is_equal[:, context_size:], axis=1
        ).sum(axis=1)
        is_full_run = left_lengths + right_lengths >= run
        yield (match_positions - left_lengths)[is_full_run], (
            match_positions + right_lengths
        )[is_full_run], item_ids[posting_idx[is_full_run]]
