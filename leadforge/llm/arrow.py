"""Adding columns that Python computes from texts, in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BLOCK_BYTES = 16 << 20


def blocks(batch: pa.RecordBatch, text: str, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts hold about ``block_bytes`` together; a longer text is alone."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch[text]), 0), dtype=np.int64)
    block = (np.cumsum(sizes) - sizes) // block_bytes
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(sizes)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def raw_texts(batch: pa.RecordBatch, text: str) -> list[bytes | None]:
    """The texts as UTF-8."""
    return batch[text].cast(pa.binary()).to_pylist()


def without_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` without columns of these names, in any case of letters."""
    taken = {n.lower() for n in names}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in taken])


def append_columns(
    df: DataFrame,
    fields: T.StructType,
    start: Callable[[], Callable[[pa.RecordBatch], list]],
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``df`` with ``fields`` computed in Python; columns of ``df`` with these names are replaced.

    ``start()`` runs once per task and returns a function from a block of rows to one
    sequence of values per field. No row is dropped and the order within a task is kept.
    """
    kept = without_columns(df, fields.names)
    schema = T.StructType([*kept.schema.fields, *fields.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(f.dataType) for f in fields.fields]
        compute = start()
        for batch in batches:
            for part in blocks(batch, text, block_bytes):
                made = [pa.array(v, type=t) for v, t in zip(compute(part), types)]
                yield pa.RecordBatch.from_arrays([*part.columns, *made], names=schema.names)

    return kept.mapInArrow(run, schema)
