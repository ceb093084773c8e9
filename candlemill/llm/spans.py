"""Column expressions for span arrays: structs with a 0-based ``start`` and an exclusive ``end``.

When starts and ends are sorted separately, a gap follows the n-th end if and only if it is less
than the next start. This allows overlapping spans to be merged without an accumulator.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    floor,
    get,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

_CHUNK_SIZE = 256


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), lambda x: func(x))[0]


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""

    def merge(bounds: Column) -> Column:
        def has_gap_after(i: Column) -> Column:
            return coalesce(get(bounds.end, i) < get(bounds.start, i + 1), lit(True))

        starts = F.filter(bounds.start, lambda _, i: has_gap_after(i - 1))
        ends = F.filter(bounds.end, lambda _, i: has_gap_after(i))
        return zip_with(starts, ends, _span)

    return bind_once(_span(sort_array(spans.start), sort_array(spans.end)), merge)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each merged span of ``text`` with ``replacement``. Offsets are in code points.

    Locating a code point requires scanning a UTF-8 string from the start, so the text is first
    split into chunks. This keeps the cost linear for long texts with many spans.
    """

    def extract_substring(chunks: Column, start: Column, end: Column) -> Column:
        first_chunk_idx = floor(start / _CHUNK_SIZE).cast("int")
        selected_chunks = F.slice(
            chunks,
            first_chunk_idx + 1,
            floor(end / _CHUNK_SIZE).cast("int") - first_chunk_idx + 1,
        )
        offset = (start % _CHUNK_SIZE).cast("int")
        length = (end - start).cast("int")
        return substring(array_join(selected_chunks, ""), offset + 1, length)

    def replace(inputs: Column) -> Column:
        starts = concat(array(lit(0)), inputs.covered.end)
        ends = concat(inputs.covered.start, array(F.length(text)))
        unmatched_parts = zip_with(
            starts, ends, lambda start, end: extract_substring(inputs.pages, start, end)
        )
        return array_join(unmatched_parts, replacement)

    chunks = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_SIZE}}}"), 0).alias(
        "pages"
    )
    replaced = bind_once(struct(chunks, merge_spans(spans).alias("covered")), replace)
    return when(size(spans) > 0, replaced).otherwise(text)
