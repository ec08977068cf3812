"""Column expressions and sizes shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word: a run of characters other than the space and the ASCII controls 9 to 13.
WORD = "[^\\x20\\x09-\\x0D]+"

PARTITION_BYTES = 48 << 20


def whole_text(name: str = "text") -> Column:
    """The text column with NULL read as an empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def partitions_for(total_bytes: int | None, df: DataFrame, target: int = PARTITION_BYTES) -> int:
    """Enough partitions for ``target`` bytes each, and at least the session's shuffle partitions."""
    floor = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(floor, -(-int(total_bytes or 0) // target))


class Memory(dict):
    """Results by word that a Python worker keeps between texts, up to a number of words.

    ``extended`` lends further results to one batch; beyond the limit they are dropped after it.
    """

    def __init__(self, most: int):
        super().__init__()
        self.most = most

    @contextmanager
    def extended(self, found: dict) -> Iterator[Callable]:
        keep = len(self) + len(found) <= self.most
        self.update(found)
        yield self.__getitem__
        if not keep:
            for word in found:
                del self[word]


#: Stands for a NULL identifier while rows are in Python, where NULL would turn integers into floats.
NO_ID = -(1 << 63)


def whole_id(name: str) -> Column:
    """An integer identifier without NULL."""
    return F.coalesce(F.col(name).cast("bigint"), F.lit(NO_ID))


def restored_id(name: str) -> Column:
    """The inverse of ``whole_id``."""
    return F.when(F.col(name) != NO_ID, F.col(name)).alias(name)
