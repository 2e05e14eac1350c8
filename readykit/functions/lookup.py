"""Joining a large table with a much smaller one that has one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows up to which the smaller table is sent to every executor.
BROADCAST_ROWS = 200_000
SALTS = 16


def join_lookup(table: DataFrame, lookup: DataFrame, on: list[str], how: str = "left", broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join `table` with `lookup` (few rows a key, and stored, as it is counted first) without gathering a frequent key's rows in one task.

    A lookup of at most `broadcast_rows` rows is broadcast.  A larger one is
    repeated SALTS times, and each row of the table meets one of the repeats.
    Keys compare as in any join: null matches nothing.
    """
    if lookup.limit(broadcast_rows + 1).count() <= broadcast_rows:
        return table.join(F.broadcast(lookup), on, how)
    salted = table.withColumn("_salt", F.pmod(F.monotonically_increasing_id(), F.lit(SALTS)).cast("int"))
    repeated = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(repeated, [*on, "_salt"], how).drop("_salt")
