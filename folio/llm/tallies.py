"""Corpus-wide totals of the numeric keys that blocks of documents hold.

A key is a range number and a 32-bit number within the range.  A block sends
its distinct keys and their counts, one packed row for each range.  Each range
is summed in one task, which answers every block with the keys it sent and
their totals.  A key costs one entry a block however often it occurs, and no
list of all keys ever exists in one place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from folio.session import ship_code

#: Columns of the rows that blocks send.
SENT = "block long, range long, keys binary, counts binary"


def ranged(spread: np.ndarray, within: np.ndarray, ranges: int) -> np.ndarray:
    """Keys from two arrays of 32-bit numbers: evenly ``spread`` ones choose the range, others tell keys apart ``within`` it."""
    return (spread * np.uint64(ranges) >> np.uint64(32)) << np.uint64(32) | within


def sent_rows(block: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One row for each range; ``keys`` ascend.  Keys counted once come last and need no count."""
    found, starts = np.unique(keys >> np.uint64(32), return_index=True)
    packed, more = [], []
    for start, end in zip(starts, [*starts[1:], len(keys)]):
        own, n = keys[start:end].astype("<u4"), counts[start:end]
        packed.append(np.concatenate([own[n > 1], own[n == 1]]).tobytes())
        more.append(n[n > 1].astype("<i8").tobytes())
    columns = [pa.array(np.full(len(found), block, np.int64)), pa.array(found.astype(np.int64)), pa.array(packed, pa.binary()), pa.array(more, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["block", "range", "keys", "counts"])


def block_totals(sent: DataFrame, least: int = 1) -> DataFrame:
    """``block``, ``range``, ``keys`` and ``totals``: the keys that each block sent and that total at least ``least``."""

    def sum_range(group: pa.Table) -> pa.Table:
        lists = [np.frombuffer(raw.as_py(), "<u4") for raw in group["keys"]]
        keys, counts = np.concatenate(lists), np.ones(sum(map(len, lists)), np.int64)
        ends = np.cumsum([len(own) for own in lists])
        starts = [0, *ends[:-1]]
        for start, raw in zip(starts, group["counts"]):
            many = np.frombuffer(raw.as_py(), "<i8")
            counts[start : start + len(many)] = many
        order = np.argsort(keys, kind="stable")  # the lists are sorted runs, which a stable sort merges
        ordered = keys[order]
        firsts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        totals = np.empty(len(keys), np.int64)
        totals[order] = np.repeat(np.add.reduceat(counts[order], firsts), np.diff(np.append(firsts, len(keys))))
        parts = [start + np.flatnonzero(totals[start:end] >= least) for start, end in zip(starts, ends)]
        columns = [group["block"], group["range"], pa.array([keys[part].tobytes() for part in parts], pa.binary()), pa.array([totals[part].tobytes() for part in parts], pa.binary())]
        return pa.table(columns, ["block", "range", "keys", "totals"]).filter(pa.array([len(part) > 0 for part in parts]))

    ship_code()
    return sent.groupBy("range").applyInArrow(sum_range, "block long, range long, keys binary, totals binary")


def received_keys(rows: pa.Table) -> np.ndarray:
    """The keys of a block's answers, row by row."""
    parts = [np.frombuffer(raw.as_py(), "<u4").astype(np.uint64) | np.uint64(number << 32) for number, raw in zip(rows["range"].to_pylist(), rows["keys"])]
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def received_totals(rows: pa.Table) -> np.ndarray:
    """The totals that belong to ``received_keys``."""
    return np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(raw.as_py(), np.int64) for raw in rows["totals"])])
