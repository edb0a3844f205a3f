"""Running totals and cuts over long arrays and texts, in Spark's own functions.

Work stays near-linear in the length of the array or text, so one very long text cannot
hold up a task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements, or code points, that are handled together.
BLOCK, TEXT_BLOCK = 64, 512


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column], levels: int = 2) -> Column:
    """For each element of an array of longs, it and all before it combined, starting at 0.

    An array that grows element by element is copied each time, so only blocks grow that way;
    the totals of the blocks are combined in the same manner.
    """
    zero = F.lit(0).cast("long")
    last = lambda done: F.coalesce(F.get(done, F.size(done) - 1), zero)
    grow = lambda block: F.aggregate(block, F.array().cast("array<bigint>"),
                                     lambda done, x: F.concat(done, F.array(combine(last(done), x))))
    if not levels:
        return grow(values)

    def by_blocks(all_values: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor(F.greatest(F.size(all_values) - 1, F.lit(0)) / BLOCK).cast("int"))
        return F.transform(numbers, lambda i: grow(F.slice(all_values, i * BLOCK + 1, F.lit(BLOCK))))

    def carry(blocks: Column) -> Column:
        return bind(running(F.transform(blocks, last), combine, levels - 1), lambda totals: F.flatten(
            F.transform(blocks, lambda block, i: bind(F.coalesce(F.get(totals, i - 1), zero), lambda before: F.transform(
                block, lambda x: combine(before, x))))))

    return bind(bind(values, by_blocks), carry)


def text_blocks(text: Column) -> Column:
    """The text in blocks of TEXT_BLOCK code points, for ``cut``."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{TEXT_BLOCK}}}"), F.lit(0))


def cut(blocks: Column, start: Column, end: Column) -> Column:
    """Code points ``start`` to ``end`` (exclusive), without a walk from the start of the text."""
    first = F.floor(start / TEXT_BLOCK).cast("int")
    count = F.floor(end / TEXT_BLOCK).cast("int") - first + 1
    return F.substring(F.array_join(F.slice(blocks, first + 1, count), ""),
                       (start % TEXT_BLOCK + 1).cast("int"), (end - start).cast("int"))
