"""Benchmark decontamination: find the passages that training documents share with test items.

The benchmark's winnowed fingerprints are broadcast, and each task joins its documents' fingerprints
to them and extends the matches. The corpus is not shuffled, so frequently quoted passages cause no
data skew. A benchmark too large to broadcast stays on the executors and uses a shuffle join, with
the same result (see ``fingerprint_join``).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    isnotnull,
    lit,
    octet_length,
    regexp_count,
    sha2,
    sort_array,
    struct,
)

from candlemill.llm.arrays import to_byte_strings, build_list_array
from candlemill.llm.columns import as_text, private_name, with_computed_columns
from candlemill.llm.fingerprint_join import find_shared_runs
from candlemill.llm.spans import merge_spans
from candlemill.llm.winnowing import WORD_PATTERN, build_index, find_runs

MIN_WORDS = 10
GRAM_WORDS = 5
BROADCAST_THRESHOLD_BYTES = 16 << 20

_BYTES_PER_ITEM = 64
_SPANS_TYPE = "array<struct<start:long,end:long>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    min_words: int = MIN_WORDS,
    gram_words: int = GRAM_WORDS,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Add columns describing each full text's overlap with the benchmark.

    A word is a hit if it is part of a match of ``min_words`` consecutive words of an item, or of an
    entire shorter item. Matching ignores ASCII case, ASCII punctuation and whitespace. The added
    columns are ``n_words``, ``n_hit``, ``hit_spans`` (ordered, zero-based word offsets, end
    exclusive) and the sorted, distinct ``item_ids``.

    Null and empty texts have no words, and such items match nothing. An item with a null id is
    matched but not listed. The benchmark is broadcast only if its estimated size is at most
    ``broadcast_bytes``; its index is about four times as large.
    """
    if not 1 <= gram_words <= min_words:
        raise ValueError("gram_words must be between 1 and min_words")
    items = benchmark.select(col(item_id).alias("id"), as_text(item_text).alias("text"))
    items = items.where(isnotnull("text")).distinct()
    item_bytes = (
        octet_length("text")
        + octet_length(concat_ws("", as_text("id")))
        + _BYTES_PER_ITEM
    )
    can_broadcast = (items.agg(F.sum(item_bytes)).first()[0] or 0) <= broadcast_bytes
    find_hits = _find_hits_by_broadcast if can_broadcast else _find_hits_by_shuffle
    result_df = find_hits(docs, text, items, min_words, gram_words)
    n_hit = aggregate(
        "hit_spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return result_df.withColumns(
        {"item_ids": _sorted_distinct(col("item_ids")), "n_hit": n_hit}
    )


def _sorted_distinct(values: Column) -> Column:
    return sort_array(array_distinct(array_compact(values)))


def _find_hits_by_broadcast(
    docs: DataFrame, text: str, items: DataFrame, min_words: int, gram_words: int
) -> DataFrame:
    table = items.toArrow()
    item_index = build_index(to_byte_strings(table["text"]), min_words, gram_words)
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (item_index, table["id"].combine_chunks())
    )

    def match_batch(texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        index, ids = broadcast.value
        word_counts, spans, item_hits = find_runs(
            index, gram_words, to_byte_strings(texts)
        )
        row_ids = np.arange(len(texts) + 1)
        span_structs = pa.StructArray.from_arrays(
            [spans[:, 1], spans[:, 2]], ["start", "end"]
        )
        return (
            word_counts,
            build_list_array(np.searchsorted(spans[:, 0], row_ids), span_structs),
            build_list_array(
                np.searchsorted(item_hits[:, 0], row_ids), ids.take(item_hits[:, 1])
            ),
        )

    id_type = items.schema["id"].dataType.simpleString()
    schema_ddl = f"n_words long, hit_spans {_SPANS_TYPE}, item_ids array<{id_type}>"
    return with_computed_columns(docs, [as_text(text)], schema_ddl, lambda: match_batch)


def _find_hits_by_shuffle(
    docs: DataFrame, text: str, items: DataFrame, min_words: int, gram_words: int
) -> DataFrame:
    """Find the hits of each distinct text, and join them back to the documents on the text hash.

    The hits are materialized and reshuffled, so Spark can split partitions skewed by a hot key.
    """
    hash_col, spans_col, ids_col, result_col = map(
        private_name, ("digest", "spans", "ids", "result")
    )
    body = coalesce(as_text(text), lit(""))
    hashed_df = docs.withColumn(hash_col, sha2(body, 256))
    texts = hashed_df.select(hash_col, body).toDF("owner", "text")
    hits = find_shared_runs(texts, items.toDF("owner", "text"), min_words, gram_words)
    result_struct = struct(
        regexp_count(body, lit(WORD_PATTERN)).cast("long").alias("n_words"),
        merge_spans(coalesce(spans_col, array())).alias("hit_spans"),
        coalesce(ids_col, array()).alias("item_ids"),
    )
    joined_df = hashed_df.join(
        hits.toDF(hash_col, spans_col, ids_col), hash_col, "left"
    ).withColumn(result_col, result_struct)
    result_df = joined_df.drop(
        "n_words", "hit_spans", "item_ids", hash_col, spans_col, ids_col
    )
    return result_df.select("*", f"{result_col}.*").drop(result_col)
