"""Best-fit bin packing in bulk-synchronous steps.

Items are ranked by descending size, and sizes are bucketed into ranges. A gap is the free space in a sequence (bin).
In each step:

1. every gap is routed to the highest range with a waiting item that fits it;
2. all ranges are swept in parallel, one task each: an item takes the smallest gap that fits it. If items compete for a
   gap, the lower rank takes priority and the next item moves on to the next smallest gap;
3. gaps shrink by the size of the items placed in them, and gaps too small for every waiting item are closed.

Only the highest range with waiting items has seen all of its candidate gaps, so only that range may open new sequences.
The exception is items larger than half the capacity, which cannot fit in the gap left by a larger item. Each step
therefore completes at least one range.

Items of equal size, and equal gaps in consecutive sequences, are run-length encoded. The cost of a step therefore
depends on the capacity rather than the number of items, and a size shared by even a third of the items causes no skew.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from trimeter.plans.scratch import Materializer
from trimeter.plans.shipping import ship_package

WAITING, GAP, PLACED = range(3)


class Run(NamedTuple):
    """A run of ``n`` waiting items starting at ``rank``, or ``n`` gaps starting at ``sequence``, all of one ``size``.

    A placed run uses both fields: ``n`` sequences each receive ``share`` consecutive items, starting at ``offset``.
    """

    kind: int
    size: int
    sequence: int
    rank: int
    n: int
    share: int = 0
    offset: int = 0


_SCHEMA = ", ".join(f"{name} long" for name in Run._fields)


def place_runs(
    ranked_df: DataFrame, capacity: int, n_ranges: int, materializer: Materializer
) -> DataFrame:
    """Pack items and return the placed runs. Items need a ``size`` and a consecutive ``rank`` by descending size."""
    ship_package(ranked_df.sparkSession)
    sizes_df = ranked_df.groupBy("size").agg(
        F.min("rank").alias("rank"), count("*").alias("n")
    )
    defaults = {
        name: lit(0).cast("long")
        for name in Run._fields
        if name not in sizes_df.columns
    }
    step_dfs = [
        materializer(
            sizes_df.withColumns(defaults | {"kind": lit(WAITING).cast("long")}).select(
                *Run._fields
            )
        )
    ]
    size_range = expr(f"(size - 1) * {n_ranges} div {capacity}")
    # Collects at most one row per range to the driver.
    while min_sizes := dict(
        step_dfs[-1]
        .filter(col("kind") == WAITING)
        .groupBy(size_range)
        .min("size")
        .collect()
    ):
        gap_range = coalesce(
            *(
                when(col("size") >= min_sizes[key], key)
                for key in sorted(min_sizes, reverse=True)
            )
        )
        target_range = when(col("kind") == WAITING, size_range).when(
            col("kind") == GAP, gap_range
        )
        routed_df = (
            step_dfs[-1]
            .withColumn("range", target_range.cast("int"))
            .filter("range IS NOT NULL")
        )
        step_dfs.append(
            materializer(
                _sweep_ranges(
                    routed_df.repartitionById(n_ranges, "range"),
                    capacity,
                    max(min_sizes),
                )
            )
        )
    return reduce(DataFrame.union, step_dfs).filter(col("kind") == PLACED).drop("kind")


def sweep_runs(runs: list[Run], capacity: int, is_highest: bool) -> Iterator[Run]:
    """Run one packing step for a range, yielding its placed runs, the items still waiting, and the updated gaps."""
    gaps = sorted(run for run in runs if run.kind == GAP)
    for _, size, _, rank, n_waiting, *_ in sorted(
        (run for run in runs if run.kind == WAITING), reverse=True
    ):
        while n_waiting:
            gap_index = bisect_left(gaps, (GAP, size))
            needs_new_sequence = gap_index == len(gaps)
            if needs_new_sequence and not (is_highest or 2 * size > capacity):
                yield Run(WAITING, size, 0, rank, n_waiting)
                break
            # New sequences are numbered from the rank of their first item, which is unique to this run.
            gap = (
                Run(GAP, capacity, rank, 0, n_waiting)
                if needs_new_sequence
                else gaps.pop(gap_index)
            )
            items_per_gap = min(gap.size // size, n_waiting)
            n_used = min(gap.n, n_waiting // items_per_gap)
            yield Run(
                PLACED,
                size,
                gap.sequence,
                rank,
                n_used,
                items_per_gap,
                capacity - gap.size,
            )
            if n_used < gap.n and not needs_new_sequence:
                insort(
                    gaps, gap._replace(sequence=gap.sequence + n_used, n=gap.n - n_used)
                )
            if gap.size > items_per_gap * size:
                insort(
                    gaps, gap._replace(size=gap.size - items_per_gap * size, n=n_used)
                )
            rank = rank + n_used * items_per_gap
            n_waiting = n_waiting - n_used * items_per_gap
    yield from gaps


def _sweep_ranges(routed_df: DataFrame, capacity: int, highest_range: int) -> DataFrame:
    def sweep_range(table: pa.Table) -> pa.Table:
        runs = [Run(**row) for row in table.drop_columns("range").to_pylist()]
        updated_runs = sweep_runs(
            runs, capacity, is_highest=table["range"][0].as_py() == highest_range
        )
        return pa.table(list(map(list, zip(*updated_runs))), list(Run._fields))

    return routed_df.groupBy("range").applyInArrow(sweep_range, _SCHEMA)
