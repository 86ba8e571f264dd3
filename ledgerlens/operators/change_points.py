"""When an account's payment activity changed: its hours cut into periods of steady activity.

The cut is the best of all possible ones, found by dynamic programming.  Two facts keep it
short: between two payments the best place for a cut is right after the first or right before
the second, and a start that is already worse than a cut here can never become better later.
Each sender is one row with its busy hours, at most as many as the series has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.ledger import monitored


def best_cuts(steps: np.ndarray, counts: np.ndarray, hours: int, penalty: float) -> np.ndarray:
    """Ends of the periods, the last one ``hours``, that cost least for ``counts`` payments in the ascending ``steps`` (from 1).

    A period of n hours with c payments costs 2 * c * ln(n / c), and each cut ``penalty``.
    """
    def cost(length, held):
        held = np.maximum(held, 0)
        return np.where(held > 0, 2 * held * np.log(length / np.maximum(held, 1)), 0.0)

    total = counts.sum()
    # Even periods of single busy hours would not save what the first cut costs.
    if cost(hours, total) <= penalty + cost(1, counts).sum():
        return np.array([hours])
    ends = np.unique(np.concatenate([[0], steps - 1, steps, [hours]]))
    held = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(steps, ends, "right")]
    best, before = np.zeros(len(ends)), np.zeros(len(ends), np.int64)
    best[0] = -penalty
    starts = np.array([0])
    for j in range(1, len(ends)):
        found = best[starts] + cost(ends[j] - ends[starts], held[j] - held[starts])
        k = int(np.argmin(found))
        best[j], before[j] = found[k] + penalty, starts[k]
        starts = np.append(starts[found <= best[j]], j)
    cuts = [len(ends) - 1]
    while before[cuts[-1]] > 0:
        cuts.append(before[cuts[-1]])
    return ends[cuts[::-1]]


def activity_change_points(payments: DataFrame, hours: int = 744, penalty: float = 15.0) -> DataFrame:
    """Per sender its periods of steady activity: ``account_id, from_step, to_step, payments, rate`` (payments per hour).

    Monitored payments in hours 1 to ``hours`` count, copies of a ``txn_id`` once.
    """
    rows = monitored(payments).where(F.col("nameOrig").isNotNull() & F.col("step").between(1, hours)).select("txn_id", "nameOrig", "step").distinct()
    busy = rows.groupBy("nameOrig", "step").agg(F.count(F.lit(1)).alias("n"))
    senders = busy.groupBy("nameOrig").agg(F.array_sort(F.collect_list(F.struct("step", "n"))).alias("busy"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("busy")
            steps, counts = (lists.flatten().field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])
            found = []
            for i, (start, stop) in enumerate(zip(bounds[:-1], bounds[1:])):
                ends = best_cuts(steps[start:stop], counts[start:stop], hours, penalty)
                held = np.concatenate([[0], np.cumsum(counts[start:stop])])[np.searchsorted(steps[start:stop], ends, "right")]
                found.append(np.stack([np.full(len(ends), i), np.append(0, ends[:-1]) + 1, ends, np.diff(held, prepend=0)]))
            owner, first, last, n = np.concatenate(found, axis=1) if found else np.zeros((4, 0), np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("nameOrig").take(pa.array(owner)), pa.array(first), pa.array(last), pa.array(n), pa.array(n / (last - first + 1))],
                                             ["account_id", "from_step", "to_step", "payments", "rate"])

    return senders.mapInArrow(run, "account_id string, from_step bigint, to_step bigint, payments bigint, rate double")
