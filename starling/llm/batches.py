"""Running a function over every text of a table in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

# Texts are taken in slices of at most this many bytes (or one text, if it is longer), so a
# worker's working arrays stay small however many rows Spark puts in a batch.
SLICE_BYTES = 2_000_000

Score = Callable[[pa.Array], list]


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in consecutive parts holding at most `most` bytes of `column` each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for row, size in enumerate(sizes):
        if held and held + size > most:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += int(size)
    if start < batch.num_rows:
        yield batch.slice(start)
    # Arrow keeps freed memory for itself. Workers live on after a task, so what one batch took would
    # add to what later stages need.
    pa.default_memory_pool().release_unused()


def texts_of(batch: pa.RecordBatch, column: str) -> pa.Array:
    """The texts as an Arrow array with 64-bit offsets; a null text is the empty text."""
    return pc.fill_null(batch.column(column).cast(pa.large_string()), "")


def with_text_columns(docs: DataFrame, make: Callable[[], Score], fields: list[StructField],
                      text: str = "text", keep: Callable[[list], pa.Array] | None = None) -> DataFrame:
    """Append columns computed from each text.

    `make` runs once per task and returns a function from an array of texts to one list or
    array per field. Every input column is kept, except that a column named like a new one is
    replaced. With `keep`, only rows for which keep(new columns) is true stay.
    """
    new = {f.name.lower() for f in fields}
    kept = [f for f in docs.schema.fields if f.name.lower() not in new]
    schema = StructType(kept + fields)
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = make()
        for batch in batches:
            for part in slices(batch, text):
                made = score(texts_of(part, text))
                columns = [part.column(n) for n in names] + [
                    c if isinstance(c, pa.Array) else pa.array(c) for c in made]
                out = pa.RecordBatch.from_arrays(columns, names=[f.name for f in schema])
                yield out if keep is None else out.filter(keep(made))

    return docs.mapInArrow(run, schema)
