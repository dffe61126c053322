"""Join and spreading helpers that check the size of their input first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.session import parallelism

# Largest side, in rows, that is ever forced into a broadcast.
MAX_BROADCAST_ROWS = 1_000_000

# Rows of a task that does heavy work on short texts: a few seconds.
TEXT_ROWS_PER_TASK = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when the side has at most ``max_rows`` rows.

    Larger sides are returned unhinted, so the planner falls back to a
    shuffled join (and adaptive execution may still pick a broadcast from
    runtime sizes).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over every core before CPU-heavy row work, when needed.

    A scan of a few large files (or one row group) can yield fewer
    partitions than cores; regex and array work on it would then run in a
    handful of tasks. Inputs that already have enough partitions are left
    alone, so on a large input this adds no shuffle.
    """
    cores = parallelism(df.sparkSession)
    try:
        partitions = df.rdd.getNumPartitions()
    except Exception:
        return df
    if partitions >= cores:
        return df
    return df.repartition(cores)


def even_tasks(df: DataFrame, key: str, rows_per_task: int = TEXT_ROWS_PER_TASK) -> DataFrame:
    """Deal a large written table into many tasks of a few seconds before CPU-heavy row work.

    Scans make tasks by bytes, and short texts take much time for their bytes: a
    little more tasks than cores then leave most cores idle for half of the work.
    Tables of less than four such tasks a core are left alone. ``key`` should
    differ from row to row; ``df`` is counted, so it should be cheap to read.
    """
    tasks = -(-df.count() // rows_per_task)
    return df.repartition(tasks, key) if tasks >= 4 * parallelism(df.sparkSession) else df
