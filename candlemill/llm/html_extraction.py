"""Main text extraction from web pages using per-host wrapper induction.

The first pass reduces each page to its shape (tag structure) and pre-aggregates identical shapes
within each task. A host's shapes are then merged in ``FAN_IN`` buckets, and the resulting partial
wrappers are merged again, so no task holds all the pages of a hot host. Shapes are always aligned
in hash order, which makes wrappers independent of partitioning. The second pass matches each page
against its host's wrapper.

To keep matching cheap, a host whose shapes exceed the wrapper size limit gets several wrappers,
each covering a hash range. A single task aligns them all so that they share slot statistics.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import batched, count, groupby

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    isnotnull,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    when,
)

from candlemill.llm.arrays import to_strings
from candlemill.llm.columns import (
    as_text,
    private_name,
    iter_slices,
    with_computed_columns,
)
from candlemill.llm.main_text import main_text
from candlemill.llm.page_tokens import parse_page
from candlemill.llm.urls import url_host
from candlemill.llm.wrappers import Pattern
from candlemill.operators.hot_keys import SaltedJoin
from candlemill.sources.scratch import materialize_parquet

FAN_IN = 256
MAX_WRAPPER_SIZE = 4_000
BROADCAST_THRESHOLD_BYTES = 32 << 20

_PARTIAL_WRAPPER_SCHEMA = "host string, bucket long, shape long, wrapper string"
_ROWS_PER_BATCH = 256
_BUCKET_WIDTH = (1 << 63) // FAN_IN


def infer_wrappers(
    pages: DataFrame,
    url: str = "url",
    html: str = "html",
    max_size: int = MAX_WRAPPER_SIZE,
) -> DataFrame:
    """Infer a ``wrapper`` (JSON) and its ``expression`` for each ``host`` and ``template``.

    Uses every page that has a host. A shape that would grow a wrapper past ``max_size`` elements
    and slots starts a new wrapper, regardless of its own size. Templates are numbered from 0, and
    each covers the hash range starting at its ``first_shape``. Slot statistics are aggregated
    across all of a host's wrappers.
    """
    host_pages = pages.select(
        url_host(as_text(url)).alias("host"), as_text(html).alias("html")
    )
    shapes = host_pages.where((col("host") != "") & isnotnull("html")).mapInArrow(
        _aggregate_shapes, _PARTIAL_WRAPPER_SCHEMA
    )

    def repartition_and_sort(df: DataFrame) -> DataFrame:
        return df.repartition("host", "bucket").sortWithinPartitions(*df.columns[:3])

    partial_wrappers = repartition_and_sort(shapes).mapInArrow(
        partial(_merge_buckets, max_size), _PARTIAL_WRAPPER_SCHEMA
    )
    wrappers = repartition_and_sort(partial_wrappers).mapInArrow(
        partial(_merge_hosts, max_size), _PARTIAL_WRAPPER_SCHEMA
    )
    wrappers = wrappers.toDF("host", "template", "first_shape", "wrapper")
    return with_computed_columns(
        wrappers,
        [col("wrapper")],
        "expression string",
        lambda: _format_wrapper_expressions,
    )


def extract_main_text(
    pages: DataFrame,
    url: str = "url",
    html: str = "html",
    wrappers: DataFrame | None = None,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Add the article extracted from each full page as ``text``, and its length as ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Null, empty and textless pages produce an empty string. A page or subtree that
    matches no wrapper falls back to heuristics based on its own markup and text.

    ``wrappers`` are inferred from the pages if not provided. They are broadcast if their size is
    at most ``broadcast_bytes``; otherwise a shuffle join is used, with salting for hot hosts.
    """
    if wrappers is None:
        wrappers = materialize_parquet(
            infer_wrappers(pages, url, html).drop("expression"), "wrappers"
        )
    keyed_pages = pages.select(
        url_host(as_text(url)).alias("host"),
        as_text(url).alias("url"),
        struct("*").alias("page"),
    )
    keyed_pages = _with_template(
        keyed_pages, col("page")[html].cast("string"), wrappers, broadcast_bytes
    )
    wrapper_col = private_name("wrapper")
    lookup = wrappers.select("host", "template", col("wrapper").alias(wrapper_col))
    joined = _join_lookup(
        keyed_pages, lookup, octet_length(wrapper_col), broadcast_bytes
    )
    joined = joined.select("page.*", wrapper_col)
    inputs = [as_text(html), col(wrapper_col)]
    texts = with_computed_columns(
        joined, inputs, "text string, n_chars long", lambda: _extract_texts
    )
    return texts.drop(wrapper_col)


def _with_template(
    keyed_pages: DataFrame, html: Column, wrappers: DataFrame, broadcast_bytes: int
) -> DataFrame:
    """Add each page's ``template``, parsing only pages whose host has multiple templates."""
    extra_wrappers = wrappers.where(col("template") > 0)
    if extra_wrappers.isEmpty():
        return keyed_pages.withColumn("template", lit(0).cast("long"))
    bounds = sort_array(collect_list("first_shape")).alias("bounds")
    pages_with_bounds = _join_lookup(
        keyed_pages,
        extra_wrappers.groupBy("host").agg(bounds),
        8 * size("bounds"),
        broadcast_bytes,
    )
    inputs = [when(isnotnull("bounds"), html), col("bounds")]
    pages_with_template = with_computed_columns(
        pages_with_bounds, inputs, "template long", lambda: _match_templates
    ).drop("bounds")
    # Sort so that adjacent pages can reuse the same deserialized wrapper.
    return pages_with_template.sortWithinPartitions("host", "template")


def _join_lookup(
    keyed_pages: DataFrame, lookup: DataFrame, value_bytes: Column, broadcast_bytes: int
) -> DataFrame:
    """Left-join ``lookup`` to add its last column, using its other columns as the join key."""
    join_keys = lookup.columns[:-1]
    lookup_bytes = lookup.agg(F.sum(octet_length("host") + value_bytes)).first()[0] or 0
    if lookup_bytes <= broadcast_bytes:
        return keyed_pages.join(broadcast(lookup), join_keys, "left")
    return SaltedJoin(keyed_pages, join_keys).join(keyed_pages, lookup, "url", "left")


def _match_templates(pages: pa.Array, bounds: pa.Array) -> tuple[list[int]]:
    def find_template(markup: str, lower_bounds: pa.ListScalar) -> int:
        if not lower_bounds.is_valid:
            return 0
        return bisect_right(
            lower_bounds.values.to_numpy(), _hash_page_shape(parse_page(markup)[0])
        )

    return (list(map(find_template, to_strings(pages), bounds)),)


def _extract_texts(pages: pa.Array, wrappers: pa.Array) -> tuple[list[str], list[int]]:
    encoded = wrappers.dictionary_encode()
    wrappers_by_index = dict(
        enumerate(map(Pattern.from_json, encoded.dictionary.to_pylist()))
    )
    texts = list(
        map(
            main_text,
            to_strings(pages),
            map(wrappers_by_index.get, encoded.indices.to_pylist()),
        )
    )
    return texts, [len(text) for text in texts]


def _format_wrapper_expressions(wrappers: pa.Array) -> tuple[list[str]]:
    return ([str(Pattern.from_json(wrapper)) for wrapper in wrappers.to_pylist()],)


def _to_record_batches(
    rows: Iterable[tuple[str, int, int, str]],
) -> Iterator[pa.RecordBatch]:
    for batch_rows in batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch(
            list(zip(*batch_rows, strict=True)), ["host", "bucket", "shape", "wrapper"]
        )


def _hash_page_shape(page: Pattern) -> int:
    """Hash a page's structure, rotating the bits so each bucket is a contiguous hash range."""
    offset, bucket = divmod(xxhash.xxh64_intdigest(str(page).encode()) >> 1, FAN_IN)
    return bucket * _BUCKET_WIDTH + offset


def _aggregate_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate page statistics by host and shape within each batch."""
    for batch in batches:
        shapes: dict[tuple[str, int], Pattern] = {}
        for row_slice in iter_slices(batch["html"]):
            for host, markup in zip(
                *(to_strings(column[row_slice]) for column in batch.columns)
            ):
                page, _ = parse_page(markup)
                key = host, _hash_page_shape(page)
                shapes[key] = shapes[key].absorb(page) if key in shapes else page
        yield from _to_record_batches(
            (host, shape_hash // _BUCKET_WIDTH, shape_hash, page.to_json())
            for (host, shape_hash), page in shapes.items()
        )


def _merge_buckets(
    max_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each bucket's shapes into partial wrappers, the input to the host-level merge."""
    return _to_record_batches(
        (host, 0, first_hash, wrapper)
        for host, first_hash, wrapper in _merge_shapes(max_size, batches)
    )


def _merge_hosts(
    max_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each host's partial wrappers, storing the template number in the ``bucket`` column."""

    def enumerate_wrappers() -> Iterator[tuple[str, int, int, str]]:
        for host, host_rows in groupby(
            _merge_shapes(max_size, batches), key=lambda row: row[0]
        ):
            _, first_hashes, wrappers = zip(*host_rows, strict=True)
            for template, wrapper in enumerate(_pool_slot_statistics(wrappers)):
                yield host, template, first_hashes[template], wrapper

    return _to_record_batches(enumerate_wrappers())


def _merge_shapes(
    max_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[str, int, str]]:
    """Merge each bucket's sorted shapes, yielding (host, first shape hash, wrapper JSON)."""
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for (host, _), bucket_rows in groupby(rows, key=lambda row: row[:2]):
        first_hash = wrapper = None
        for shape_hash, shape_rows in groupby(bucket_rows, key=lambda row: row[2]):
            shape = reduce(
                Pattern.absorb, (Pattern.from_json(row[3]) for row in shape_rows)
            )
            if wrapper and _can_merge_within_limit(wrapper, shape, max_size):
                wrapper.absorb(shape)
                continue
            if wrapper:
                yield host, first_hash, wrapper.to_json()
            first_hash, wrapper = shape_hash, shape
        yield host, first_hash, wrapper.to_json()


def _can_merge_within_limit(wrapper: Pattern, shape: Pattern, max_size: int) -> bool:
    """Check whether the merged size is at most ``max_size`` or the size of the larger input."""
    merged_size = wrapper.size_with(shape)
    return merged_size <= max_size or merged_size <= max(wrapper.size(), shape.size())


def _pool_slot_statistics(wrappers: Sequence[str]) -> Iterator[str]:
    """Yield a host's wrappers with statistics pooled across their aligned slots."""
    if len(wrappers) == 1:
        yield from wrappers
        return
    slot_ids = count()

    def parse_with_slot_ids(wrapper_json: str) -> Pattern:
        wrapper = Pattern.from_json(wrapper_json)
        for leaf in wrapper.leaves():
            leaf.slot.blocks.append(next(slot_ids))
        return wrapper

    merged = reduce(Pattern.absorb, map(parse_with_slot_ids, wrappers))
    slots_by_id = {
        slot_id: leaf.slot for leaf in merged.leaves() for slot_id in leaf.slot.blocks
    }
    pooled_slots = map(slots_by_id.pop, count())
    for wrapper in map(Pattern.from_json, wrappers):
        for leaf in wrapper.leaves():
            leaf.slot = next(pooled_slots)
        yield wrapper.to_json()
