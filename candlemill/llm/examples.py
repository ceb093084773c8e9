"""Bounded sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    isnotnull,
    lit,
    pmod,
    posexplode_outer,
    split,
    transform,
    xxhash64,
)

from candlemill.llm.columns import as_text
from candlemill.llm.lookups import broadcast_if_small
from candlemill.llm.spans import bind_once

_SAMPLING_HASH_RANGE = 1 << 48
_NUM_MINHASHES = 3


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_documents: int,
    id: str,
    text: str,
) -> DataFrame:
    """Return ``doc_id``, full ``text`` and ``label`` for at most ``max_documents`` labelled ids.

    Selects the ids with the smallest hashes, so the sample is independent of partitioning.
    Null ids, labels other than 0 and 1, and ids with conflicting labels are excluded.
    """
    valid_labels = labels.select(
        col(id).alias("doc_id"), col(label).cast("int").alias("label")
    )
    valid_labels = valid_labels.where(isnotnull("doc_id") & col("label").isin(0, 1))
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .where(col("label") == col("highest"))
        .drop("highest")
    )
    # Pre-filter with a wide margin, or every task would send its own top N ids to the merge task.
    fraction = min(1.0, (2 * max_documents + 100) / max(consistent_labels.count(), 1))
    id_hash = pmod(xxhash64("doc_id"), lit(_SAMPLING_HASH_RANGE))
    sampled_labels = (
        consistent_labels.where(id_hash < fraction * _SAMPLING_HASH_RANGE)
        .orderBy(id_hash, "doc_id")
        .limit(max_documents)
    )
    texts = docs.select(col(id).alias("doc_id"), as_text(text).alias("text"))
    return texts.join(broadcast_if_small(sampled_labels, max_documents), "doc_id")


def downsample_near_duplicates(sample: DataFrame, max_documents: int) -> DataFrame:
    """Keep roughly one document from each group of near-duplicates.

    ``sample`` is the materialized output of ``sample_labelled_documents``. Each text gets a few
    MinHash values over its three-word shingles, which near-duplicates are likely to share. A text
    is dropped if another with the same label and a smaller id shares any of these values.
    """

    def minhash_signature(words: Column) -> Column:
        shingle_hashes = transform(
            words, lambda _, index: xxhash64(F.slice(words, index + 1, 3))
        )
        return bind_once(
            shingle_hashes,
            lambda hashes: array(
                *[_minhash(hashes, seed) for seed in range(_NUM_MINHASHES)]
            ),
        )

    minhashes = posexplode_outer(
        bind_once(split("text", r"\s+"), minhash_signature)
    ).alias("draw", "phrase")
    buckets = sample.select("doc_id", "label", minhashes).groupBy(
        "label", "draw", "phrase"
    )
    min_id_counts = (
        buckets.agg(F.min("doc_id").alias("doc_id")).groupBy("doc_id").count()
    )
    canonical_ids = min_id_counts.where(col("count") >= _NUM_MINHASHES)
    return sample.join(
        broadcast_if_small(canonical_ids, max_documents), "doc_id", "left_semi"
    )


def _minhash(hashes: Column, seed: int) -> Column:
    return array_min(transform(hashes, lambda value: xxhash64(value, lit(seed))))
