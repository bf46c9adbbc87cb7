"""Embeddings as whole-number vectors, on which sums and distances are exact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 256
#: Components at or beyond this size would make squared distances overflow 64 bits.
LARGEST = 1 << 27


def whole_vectors(df: DataFrame, id_col: str, vector_col: str, length: int | None = None) -> DataFrame:
    """The columns ``id`` and ``x``, ``x`` holding floor(256 * c) of each component c as long.

    Vectors that are null or empty, hold null or non-finite components, or components of 2**27 / 256
    or more, are dropped, and so are those of another length if ``length`` is given.
    """
    vector = F.col(vector_col)

    def usable(c: Column) -> Column:
        return c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < LARGEST / SCALE)

    fits = F.size(vector) == length if length else F.size(vector) > 0
    return df.where(vector.isNotNull() & fits & F.forall(vector, usable)).select(
        F.col(id_col).alias("id"), F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE)).alias("x"))
