"""Compare all rows of a group with each other in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ["task_group", "low", "high"]
# Rows that one side of a task holds at most, on average.
MAX_PART = 4000


def compare_groups(rows: DataFrame, sizes: DataFrame, group: str, row: str,
                   compare: Callable[[pd.DataFrame, int | None], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``compare`` to all rows of each ``group``, in parts if there are many.

    ``sizes`` has ``group`` and ``members``. A group of more than MAX_PART rows is dealt into
    parts by a hash of the column ``row``, and every pair of parts is one task. ``compare``
    gets the rows of a task and the position where its second part begins (None: one part).
    """
    parts = sizes.select(F.col(group).alias("task_group"),
                         F.ceil(F.col("members") / MAX_PART).cast("int").alias("parts"))
    pairs = F.expr("transform(sequence(0, parts - 1), p -> struct(least(p, part) AS low, greatest(p, part) AS high))")
    tasks = (rows.withColumnRenamed(group, "task_group").join(parts, "task_group")
             .withColumn("part", F.pmod(F.xxhash64(row), F.col("parts")).cast("int"))
             .withColumn("pair", F.explode(pairs))
             .select("*", "pair.low", "pair.high").drop("pair", "parts"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for task in _whole_tasks(batches):
            split = int((task["part"] == task["low"]).sum()) if task["low"].iloc[0] != task["high"].iloc[0] else None
            yield compare(task, split)

    return tasks.repartition(*KEYS).sortWithinPartitions(*KEYS, "part", row).mapInPandas(run, schema)


def _whole_tasks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join the pieces of tasks that cross batches; the rows come sorted by task."""
    held: list[pd.DataFrame] = []
    last = None
    for batch in batches:
        task = batch[KEYS].to_numpy()
        cuts = np.flatnonzero((task[1:] != task[:-1]).any(axis=1)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(batch)], strict=True):
            if held and tuple(task[start]) != last:
                yield pd.concat(held) if len(held) > 1 else held[0]
                held = []
            last = tuple(task[start])
            held.append(batch.iloc[start:end])
    if held:
        yield pd.concat(held) if len(held) > 1 else held[0]
