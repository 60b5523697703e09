"""Map-side deduplication before a shuffle."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc


def first_of_each(
    column: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch on ``column``, keeping the first row for each value."""
    for batch in batches:
        yield batch.take(pc.index_in(batch[column].unique(), value_set=batch[column]))
