"""Column expressions for long arrays and texts whose cost grows with their length, not with its square."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK = 256  # items gathered at a time; adding to an array copies it, so only short ones are added to
BLOCK = 512  # code points that a cut may have to skip


def evaluated_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed a single time however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def running(items: Column, first: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """What ``step`` gives out for each item, in order, as an array of SQL type ``kind``.

    ``step`` takes the state so far, at the beginning ``first``, and an item, and returns the next state and the
    item's output. An empty array gives an empty one.
    """
    def add(done: Column, item: Column) -> Column:
        state, output = step(done["state"], item)
        return F.struct(state.alias("state"), F.concat(done["out"], F.array(output.cast(kind))).alias("out"))

    def add_chunk(items: Column, done: Column, k: Column) -> Column:
        start = F.struct(done["state"].alias("state"), F.array().cast(f"array<{kind}>").alias("out"))
        return F.aggregate(F.slice(items, k * CHUNK + 1, F.lit(CHUNK)), start, add, lambda chunk: F.struct(
            chunk["state"].alias("state"), F.concat(done["out"], F.array(chunk["out"])).alias("out")))

    def run(items: Column) -> Column:
        chunks = F.sequence(F.lit(0), F.floor(F.greatest(F.size(items) - 1, F.lit(0)) / CHUNK).cast("int"))
        return F.aggregate(chunks, empty, lambda done, k: add_chunk(items, done, k), lambda done: F.flatten(done["out"]))

    empty = F.struct(first.alias("state"), F.array().cast(f"array<array<{kind}>>").alias("out"))
    return evaluated_once(items, run)


def with_cuts(text: Column, use: Callable[[Callable[[Column, Column], Column]], Column]) -> Column:
    """``use(cut)``, where ``cut(start, end)`` is that part of ``text`` in code points, counted from 0.

    The text is divided once, so a cut does not read it from its beginning.
    """
    def apply(blocks: Column) -> Column:
        def cut(start: Column, end: Column) -> Column:
            block = F.floor(start / BLOCK).cast("int")
            around = F.slice(blocks, block + 1, F.floor(end / BLOCK).cast("int") - block + 1)
            return F.substring(F.array_join(around, ""), (start % BLOCK + 1).cast("int"), (end - start).cast("int"))

        return use(cut)

    return evaluated_once(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)), apply)
