"""Passages of texts: finding them in Arrow batches and writing them as one string."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Span = tuple[str, int, int, float]


def find_spans(docs: DataFrame, finder: Callable[[str], Iterable[tuple]], fields: str, key: str, text: str) -> DataFrame:
    """``(key, spans)``: what ``finder`` yields for each row's whole text, as an array of structs
    with the given SQL fields.  NULL texts are empty; every row gives a row."""
    kind = f"array<struct<{fields}>>"
    names = [f.split(":")[0].strip() for f in fields.split(",")]
    arrow = {"string": pa.string(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(), "binary": pa.binary()}
    item = pa.list_(pa.struct([(n, arrow[f.split(":")[1].strip()]) for n, f in zip(names, fields.split(","))]))
    of = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(names, span)) for span in finder(body.as_py() or "")] for body in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, item)], ["key", "spans"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"key {of}, spans {kind}").withColumnRenamed("key", key)


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
