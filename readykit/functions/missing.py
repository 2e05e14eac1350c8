"""One kind of gap: NaN in float and double columns becomes NULL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readykit.functions.columns import FLOATING, col, column_infos


def normalize_missing(df: DataFrame) -> DataFrame:
    """Return ``df`` with every NaN in a float or double column turned into NULL.

    Names, types and column order are kept; infinities stay as they are.
    A narrow projection, so it adds no stage and keeps filters pushed down.
    """
    exprs = []
    for info in column_infos(df):
        c = col(info.name)
        if info.kind == FLOATING:
            exprs.append(F.when(~F.isnan(c), c).alias(info.name))
        else:
            exprs.append(c)
    return df.select(*exprs)
