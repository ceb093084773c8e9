"""Shuffle join on winnowed fingerprints, for benchmarks too large to broadcast.

Both sides are winnowed within their partitions. A fixed-size bitmap of the benchmark fingerprints
filters out most corpus fingerprints before the shuffle, with no false negatives. Matching
fingerprints are expanded to the surrounding word runs, which are compared with an equi-join. This
avoids spurious candidate pairs when a k-gram is common to many items and many texts.
"""

import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    col,
    collect_set,
    explode,
    expr,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    split,
    struct,
)

from candlemill.llm.arrays import to_byte_strings, offsets
from candlemill.llm.columns import iter_slices
from candlemill.llm.winnowing import split_words, winnow
from candlemill.operators.hot_keys import SaltedJoin
from candlemill.sources.scratch import materialize_parquet, workspace

# Number of high-order fingerprint bits used to index the bitmap, which takes 16 MB.
SLOT_BITS = 27

# Maps (run length, fingerprints, source text lengths) to a mask of the fingerprints to keep.
FingerprintFilter = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


def find_shared_runs(
    texts: DataFrame, items: DataFrame, min_words: int, gram_words: int
) -> DataFrame:
    """Find the texts that share word runs with benchmark items.

    Both inputs have the columns ``owner`` and ``text``. Returns a materialized table with the
    ``spans`` and ``item_ids`` of each matching ``owner``. Spans are unordered and may overlap.
    """

    def matches_run_length(
        run_length: int, _: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        return np.minimum(lengths, min_words) == run_length

    spark = texts.sparkSession
    with workspace(spark, "decontamination") as scratch:
        item_fingerprints = _extract_fingerprints(
            items, range(1, min_words + 1), gram_words, matches_run_length
        )
        item_fingerprints = scratch.table(item_fingerprints)
        run_lengths = [
            run_length
            for (run_length,) in item_fingerprints.select("run").distinct().collect()
        ]
        bitmap = spark.sparkContext.broadcast(_build_bitmap(item_fingerprints))

        def in_bitmap(_: int, hashes: np.ndarray, __: np.ndarray) -> np.ndarray:
            slots = (hashes >> (64 - SLOT_BITS)).astype(np.int64)
            return (bitmap.value[slots >> 6] >> (slots & 63)) & 1 == 1

        text_fingerprints = scratch.table(
            _extract_fingerprints(texts, run_lengths, gram_words, in_bitmap).distinct()
        )
        bitmap.destroy()
        text_keys, item_keys = (
            df.select("fingerprint").distinct()
            for df in (text_fingerprints, item_fingerprints)
        )
        shared_keys = scratch.table(text_keys.join(item_keys, "fingerprint"))
        text_runs = scratch.table(
            _extend_shared_fingerprints(text_fingerprints, shared_keys).distinct()
        )
        item_runs = (
            _extend_shared_fingerprints(item_fingerprints, shared_keys)
            .select("words", col("owner").alias("item"))
            .distinct()
        )
        matches = SaltedJoin(text_runs, ["words"]).join(
            text_runs, item_runs.hint("merge"), "owner", "inner"
        )
        aggregations = collect_set("span").alias("spans"), collect_set("item").alias(
            "item_ids"
        )
        return materialize_parquet(matches.groupBy("owner").agg(*aggregations), "hits")


def _extract_fingerprints(
    texts: DataFrame, runs: Sequence[int], gram_words: int, keep: FingerprintFilter
) -> DataFrame:
    """Return one row per fingerprint, with the words ``around`` it and their ``start`` offset."""
    owner_type = texts.schema["owner"].dataType.simpleString()
    schema = (
        f"owner {owner_type}, run long, fingerprint long, start long, around string"
    )
    return texts.mapInArrow(partial(_winnow_batches, runs, gram_words, keep), schema)


def _winnow_batches(
    runs: Sequence[int],
    gram_words: int,
    keep: FingerprintFilter,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    ):
        tokenized = [split_words(text) for text in to_byte_strings(batch["text"])]
        words, bounds = list(chain.from_iterable(tokenized)), offsets(
            list(map(len, tokenized))
        )
        word_hashes = np.fromiter(map(zlib.crc32, words), np.uint32)
        for run_length in (length for length in runs if length <= len(words)):
            gram_length = min(gram_words, run_length)
            positions, hashes = winnow(word_hashes, run_length, gram_length)
            row_indices = np.searchsorted(bounds, positions, "right") - 1
            starts = np.maximum(
                positions + gram_length - run_length, bounds[row_indices]
            )
            ends = np.minimum(positions + run_length, bounds[row_indices + 1])
            mask = (ends - starts >= run_length) & keep(
                run_length, hashes, np.diff(bounds)[row_indices]
            )
            windows = map(slice, starts[mask], ends[mask])
            # Latin-1 maps every byte to a character, so even invalid UTF-8 compares exactly.
            contexts = [
                b" ".join(words[window]).decode("latin-1") for window in windows
            ]
            yield pa.record_batch(
                {
                    "owner": batch["owner"].take(row_indices[mask]),
                    "run": np.full(len(contexts), run_length),
                    "fingerprint": hashes[mask].view(np.int64),
                    "start": (starts - bounds[row_indices])[mask],
                    "around": pa.array(contexts, pa.string()),
                }
            )


def _build_bitmap(fingerprints: DataFrame) -> np.ndarray:
    """Build a bitmap of the slots occupied by the fingerprints, packed into an int64 array."""
    slots = fingerprints.select(
        shiftrightunsigned("fingerprint", 64 - SLOT_BITS).alias("slot")
    )
    bitmask = bit_or(expr("shiftleft(1L, CAST(slot % 64 AS int))"))
    indices, values = (
        slots.groupBy(shiftright("slot", 6)).agg(bitmask).toArrow().columns
    )
    bitmap = np.zeros(1 << (SLOT_BITS - 6), np.int64)
    bitmap[indices.to_numpy()] = values.to_numpy()
    return bitmap


def _extend_shared_fingerprints(
    fingerprints: DataFrame, shared_keys: DataFrame
) -> DataFrame:
    """Return the ``words`` and ``span`` of each run containing a fingerprint in ``shared_keys``."""
    matched = SaltedJoin(fingerprints, ["fingerprint"]).join(
        fingerprints, shared_keys, "owner", "inner"
    )
    run_length, offset = col("run"), col("skip")
    start = col("start") + offset
    return (
        matched.withColumn("around", split("around", " "))
        .withColumn("skip", explode(sequence(lit(0), size("around") - run_length)))
        .select(
            "owner",
            array_join(F.slice("around", offset + 1, run_length), " ").alias("words"),
            struct(start.alias("start"), (start + run_length).alias("end")).alias(
                "span"
            ),
        )
    )
