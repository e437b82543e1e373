"""What the text operators share: ASCII-whitespace words and byte-bounded Arrow slices."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: One or more of space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The runs of non-whitespace in ``text``; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITESPACE), "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def slices(batches: Iterator[pa.RecordBatch], column: int, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of a slice have ``max_bytes`` at
    most, or one text: what a task allocates then doesn't depend on the batch."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        start = total = 0
        for i, size in enumerate(sizes.tolist()):
            if i > start and total + size > max_bytes:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        if start < batch.num_rows:
            yield batch.slice(start)
