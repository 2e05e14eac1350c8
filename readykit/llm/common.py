"""Helpers shared by the text operators: reading tables, batching texts inside
a task, and objects that a Python worker keeps from one task to the next."""

from __future__ import annotations

import sys
import types
import uuid
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readykit.session import checkpoint_dir

#: A word is a run of characters other than the six ASCII white-space ones.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Characters of text that a task turns into arrays at a time.
BATCH_CHARS = 4_000_000

#: A key that holds more than this share of a table's rows is joined without a shuffle; there are at most as many such keys as the share's inverse.
FREQUENT_SHARE = 1 / 2000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8; bytes.split() cuts at exactly the six ASCII white-space bytes."""
    return text.encode().split() if text else []


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a row falls into one of `folds` repeatable folds of its key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold


def worker_object(name: str, make: Callable[[], object], version: object = None) -> object:
    """One object per Python worker process, made anew when its version changes.

    Functions reach workers by value, so their module-level state starts afresh
    in every task; what is kept here lives until the worker needs another object, or
    starts on work without one.  It only saves time: results never depend on it.
    """
    holder = sys.modules.setdefault("readykit_worker_objects", types.ModuleType("readykit_worker_objects"))
    if getattr(holder, "label", None) != (name, version):
        release_worker_object()
        holder.label, holder.kept = (name, version), make()
    return holder.kept


def release_worker_object() -> None:
    """Free the memory of the object kept by this worker, if any, before work that needs none."""
    holder = sys.modules.get("readykit_worker_objects")
    if holder is not None:
        holder.label = holder.kept = None


def trim(known: dict, limit: int) -> None:
    """Forget the later half of a full memory of words; frequent words came early."""
    if len(known) > limit:
        for word in list(islice(known, limit // 2, None)):
            del known[word]


def text_batches(frames: Iterator[pd.DataFrame], column: str = "text", size: int = BATCH_CHARS) -> Iterator[pd.DataFrame]:
    """Cut incoming frames so that each holds about `size` characters (or bytes), or a single longer text."""
    for frame in frames:
        lengths = frame[column].map(lambda t: len(t) if isinstance(t, (str, bytes)) else 0).to_numpy(dtype=np.int64)
        group = (np.cumsum(lengths) - lengths) // size
        for at in np.split(np.arange(len(frame)), np.flatnonzero(np.diff(group)) + 1):
            if len(at):
                yield frame.iloc[at]


class Workspace:
    """Tables that a job writes next to the checkpoints for its own later steps.

    Unlike a checkpoint, a table is compressed, and can be dropped as soon as nothing
    needs it any more.  Only what this object has written is ever removed.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder, self.paths = spark, f"{checkpoint_dir(spark)}/{job}-{uuid.uuid4().hex}", {}

    def keep(self, name: str, rows: DataFrame) -> DataFrame:
        """Write the rows and return them as a stored table; a table of the same name is replaced, and may be read meanwhile."""
        path = f"{self.folder}/{name}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(path)
        self.drop(name)
        self.paths[name] = path
        return self.spark.read.schema(rows.schema).parquet(path)

    def drop(self, name: str) -> None:
        if name in self.paths:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.paths.pop(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def join_counted(table: DataFrame, counts: DataFrame, on: list[str]) -> DataFrame:
    """Inner join with `counts`, which has one row per key and, in column n, how many rows of the table have that key.

    Both must be stored, as they are read more than once.  Rows of frequent keys stay
    where they are and meet a small broadcast table, so that no task receives all rows of
    such a key.  Keys are told apart by a hash first, the same way on both sides.
    """
    total = counts.agg(F.sum("n")).first()[0] or 0
    key = F.xxhash64(*on)
    most = [r[0] for r in counts.where(F.col("n") > max(total * FREQUENT_SHARE, 1)).select(key).collect()]  # at most 1 / FREQUENT_SHARE
    return table.where(key.isin(most)).join(F.broadcast(counts.where(key.isin(most))), on).unionByName(
        table.where(~key.isin(most)).join(counts.where(~key.isin(most)), on))
