"""Positions and running hashes in ordered groups of any size.

A window function puts a whole group into one task. Here the rows are dealt to
tasks by ranges of their order, so a group may span many tasks; each task counts
and hashes its own part, and what stands before a part is added afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlens.llm.words import mix
from termlens.session import saved

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_ADDED = "position long, before struct<a: long, b: long>, prefix struct<a: long, b: long>"


def numbered(rows: DataFrame, order: Sequence[str], digest: str | None = None) -> DataFrame:
    """All columns of ``rows`` with each row's place among those with the same first ``order`` column.

    ``order`` names sortable columns, nulls first; a first column that is null is a
    group of its own. ``position`` counts from 1. With ``digest``, a column of 16
    bytes, ``prefix`` is a 128-bit hash of the group's digests up to the row, and
    ``before`` that of the digests before it: equal sequences have equal hashes.
    Columns of ``rows`` with the added names are not allowed. The driver holds one
    row per task.
    """
    group = order[0]
    rows = saved(rows, "rows")  # the ranges are drawn from a first reading

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        last, count, state = None, 0, (0, 0)
        for batch in batches:
            if not batch.num_rows:
                continue
            key = batch.column(group)
            goes_on = last is not None and key[0].as_py() == last[0]
            last, count, state, columns = _run(key, batch.column(digest) if digest else None, count if goes_on else 0, state if goes_on else (0, 0))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(batch.num_rows, task)), *columns], schema)

    schema = [*rows.columns, "part", "position", "before", "prefix"]
    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    parts = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(local, f"{names}, part long, {_ADDED}")
    parts = saved(parts, "parts")
    tail = F.max_by(F.struct(F.col(group).alias("key"), "position", "prefix"), F.struct(F.col(group), "position"))
    ends = parts.groupBy("part").agg(F.min_by(F.struct(F.col(group).alias("key")), F.struct(F.col(group))).alias("head"), tail.alias("tail")).orderBy("part").collect()
    carried, known = {}, None
    for row in ends:
        mine = (row.tail.key, row.tail.position, (row.tail.prefix.a & _MASK, row.tail.prefix.b & _MASK))
        if known and known[0] == row.head.key:
            carried[row.part] = known
            if row.tail.key == row.head.key:
                mine = (mine[0], known[1] + mine[1], _joined(known, mine[2]))
        known = mine

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns))
            part = columns.pop("part").to_numpy()
            for task in set(np.unique(part).tolist()) & carried.keys():
                key, count, state = carried[task]
                same = pc.is_null(columns[group]) if key is None else pc.fill_null(pc.equal(columns[group], pa.scalar(key, columns[group].type)), False)
                same = same.to_numpy(zero_copy_only=False) & (part == task)
                columns["position"] = pa.array(columns["position"].to_numpy() + count * same)
                for name in ("before", "prefix"):
                    lanes = [columns[name].field(i).to_numpy().view(np.uint64) for i in range(2)]
                    far = np.uint64(pow(_BASE, count, 1 << 64))
                    columns[name] = _pair([np.where(same, np.uint64(s) + far * lane, lane) for s, lane in zip(state, lanes)])
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return parts.mapInArrow(whole, f"{names}, {_ADDED}")


def _joined(before: tuple, after: tuple[int, int]) -> tuple[int, int]:
    far = pow(_BASE, before[1], 1 << 64)
    return tuple((a + far * b) & _MASK for a, b in zip(before[2], after))


def _pair(lanes: list[np.ndarray]) -> pa.StructArray:
    return pa.StructArray.from_arrays([pa.array(lane.view(np.int64)) for lane in lanes], ["a", "b"])


def _run(key: pa.Array, digest: pa.Array | None, count: int, state: tuple[int, int]) -> tuple:
    """Positions and hashes of one batch that goes on from ``count`` rows with the hash ``state``."""
    n = len(key)
    new = np.zeros(n, bool)
    if n > 1:
        a, b = key.slice(1), key.slice(0, n - 1)
        both_null = pc.and_(pc.is_null(a), pc.is_null(b))
        new[1:] = ~pc.or_(pc.fill_null(pc.equal(a, b), False), both_null).to_numpy(zero_copy_only=False)
    starts = np.append(0, np.flatnonzero(new))
    start = np.repeat(starts, np.diff(np.append(starts, n)))
    place = np.arange(n) - start
    position = place + 1 + np.where(start == 0, count, 0)
    lanes = np.zeros((n, 2), np.uint64) if digest is None else np.frombuffer(b"".join(digest.to_pylist()), np.uint64).reshape(n, 2)
    up = np.multiply.accumulate(np.append(np.uint64(1), np.full(n, _BASE, np.uint64)))
    before, prefix = [], []
    far = np.uint64(pow(_BASE, count, 1 << 64))
    for lane, known in zip(lanes.T, state):
        # Sums from each group's start: its digests times rising powers of the base.
        total = np.append(np.uint64(0), np.cumsum(mix(lane) * up[place]))
        for out, end in ((before, np.arange(n)), (prefix, np.arange(1, n + 1))):
            own = total[end] - total[start]
            out.append(np.where(start == 0, np.uint64(known) + far * own, own))
    state = tuple(int(p[-1]) for p in prefix)
    return (key[-1].as_py(),), int(position[-1]), state, [pa.array(position), _pair(before), _pair(prefix)]
