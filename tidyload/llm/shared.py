"""Small helpers shared by the corpus operators: written intermediate tables and batch slicing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark.sql import DataFrame

from tidyload.session import new_run_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps read the files instead of computing ``df`` again, a lost executor costs only the
    tasks it was running, and Spark knows the table's real size when it plans the next join.
    """
    path = f"{new_run_dir(df.sparkSession, label)}/data"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with its columns renamed to c0, c1, ..., and the new name of each.

    Operators add working columns to a numbered frame without meeting a column of the same name.
    """
    names = [f"c{i}" for i in range(len(df.columns))]
    return df.toDF(*names), dict(zip(df.columns, names))


def slices(values: Sequence[bytes | str | None], most: int = 2 << 20) -> Iterator[slice]:
    """Consecutive slices of ``values`` holding about ``most`` characters, at least one value each."""
    start = size = 0
    for i, value in enumerate(values):
        length = len(value) if value is not None else 0
        if i > start and size + length > most:
            yield slice(start, i)
            start, size = i, 0
        size += length
    if start < len(values):
        yield slice(start, len(values))


class Remembered:
    """Results of a costly function of many short strings, worked out in batches and kept by task process.

    Words repeat, so a text costs little more than looking its words up. Beyond ``most`` strings only
    those in use are kept, which bounds the table's memory and changes no result.
    """

    def __init__(self, work_out: Callable[[list], list], most: int = 600_000) -> None:
        self.work_out, self.most, self.table = work_out, most, {}

    def learn(self, lists: Iterable[list]) -> dict:
        """A table with the results for all strings of the lists; what is missing is worked out first."""
        wanted = set().union(*lists)
        missing = list(wanted.difference(self.table))
        if missing:
            new = dict(zip(missing, self.work_out(missing)))
            if len(self.table) + len(new) > self.most:
                self.table = {s: self.table[s] for s in wanted if s in self.table}
            self.table.update(new)
        return self.table
