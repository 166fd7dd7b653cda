"""Ordered folds: decisions that depend on every earlier decision for the same key.

Admission ("accept if it still fits"), balance checks and rate limits are not
running sums: a refused request uses nothing, so each outcome depends on the
outcomes before it. These are computed as a keyed fold. Rows are hash
partitioned by key and sorted by (key, order) within each partition; a
`mapInPandas` task then walks its Arrow batches in order, keeping state only
for the current key and resetting it when the key changes. Memory per task is
one batch plus one key's state, never a whole group, so a very hot key costs
time in one task but cannot exhaust its memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A step receives (state, row) and returns (state, output dict or None).
Step = Callable[[Any, dict], tuple[Any, dict | None]]


def ordered_fold(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    init: Callable[[dict], Any],
    step: Step,
    schema: StructType | str,
    partitions: int | None = None,
) -> DataFrame:
    """Fold `step` over each key's rows in `order`, emitting one output row per returned dict.

    `init(first_row)` builds the state for a new key. Outputs must match `schema`.
    """
    out_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = out_schema.fieldNames()
    parts = df.repartition(partitions, *keys) if partitions else df.repartition(*keys)
    ordered = parts.sortWithinPartitions(*keys, *order)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = object()
        state = None
        for pdf in batches:
            out: list[dict] = []
            for row in pdf.to_dict("records"):
                k = tuple(row[c] for c in keys)
                if k != current:
                    current, state = k, init(row)
                state, emitted = step(state, row)
                if emitted is not None:
                    out.append(emitted)
            if out:
                yield pd.DataFrame(out, columns=names)

    return ordered.mapInPandas(run, out_schema)


def is_null(x) -> bool:
    return x is None or (isinstance(x, float) and x != x) or x is pd.NA or x is pd.NaT


def order_key(ts_col: str, id_col: str) -> list:
    return [F.col(ts_col), F.col(id_col)]


def sorted_groups(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    handle: Callable[[tuple, dict[str, list]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """The rows that `handle(key, columns)` yields for each key, its columns being lists sorted by `order`.

    For keys of bounded size, as one at a time is held in memory. Many small keys cost little: they share
    Arrow batches on the way in and out.
    """
    out_schema = StructType.fromDDL(schema)
    arrow = to_arrow_schema(out_schema)
    names = df.columns
    places = [names.index(k) for k in keys]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, out = None, [], []
        for batch in batches:
            rows = zip(*[batch.column(i).to_pylist() for i in range(len(names))])
            for key, same in groupby(rows, lambda row: tuple(row[p] for p in places)):
                if held and key != current:
                    out.extend(handle(current, dict(zip(names, map(list, zip(*held))))))
                    held = []
                current = key
                held.extend(same)
            if len(out) >= 10_000:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*out), arrow)], schema=arrow)
                out = []
        if held:
            out.extend(handle(current, dict(zip(names, map(list, zip(*held))))))
        if out:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*out), arrow)], schema=arrow)

    return df.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(run, out_schema)
