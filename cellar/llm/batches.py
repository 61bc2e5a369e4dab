"""Run a Python function over the texts of a DataFrame, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


def map_texts(
    docs: DataFrame, convert: Callable[[list], list], columns: str, text_type: str = "string"
) -> DataFrame:
    """The doc_id of every row with the columns that ``convert(texts)`` makes of a batch of texts.

    ``convert`` gets a list of texts, null ones as None, and returns one list or array for each of
    ``columns``. A task holds one Arrow batch at a time. Other columns of ``docs`` are not read.
    ``text_type="binary"`` hands over UTF-8 bytes instead of strings.
    """
    names = ["doc_id", *(part.split()[0] for part in columns.split(", "))]
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                made = map(pa.array, convert(batch.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays([batch.column(0), *made], names)

    rows = docs.select("doc_id", F.col("text").cast(text_type).alias("text"))
    return rows.mapInArrow(run, f"doc_id {kind}, {columns}")
