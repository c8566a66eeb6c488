"""Entry points for callers' own code, Arrow-batched so Python runs per batch, never per row.

Prefer column expressions; these are for logic that has none: a vectorised
scalar function, a one-to-many row function, a grouped aggregate and a
per-partition batch function.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def vectorized(fn: Callable[[pd.Series], pd.Series], return_type: str) -> Callable[..., Column]:
    """A scalar function applied to Arrow batches of a column (``pandas_udf``)."""

    def batch(values: pd.Series) -> pd.Series:
        return fn(values)

    return pandas_udf(batch, return_type)


def grouped_aggregate(fn: Callable[[pd.Series], float], return_type: str = "double") -> Callable[..., Column]:
    """A user aggregate over the values of each group (grouped-aggregate ``pandas_udf``)."""

    def group(values: pd.Series) -> float:
        return fn(values)

    return pandas_udf(group, return_type)


def map_batches(df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """Vectorised work per partition: ``fn`` receives and yields pandas batches (``mapInPandas``)."""
    return df.mapInPandas(fn, schema)


def flat_map(df: DataFrame, col: str, fn: Callable[[Column], Column], alias: str) -> DataFrame:
    """One row to many: ``fn`` builds an array column that is exploded."""
    return df.select("*", F.explode(fn(F.col(col))).alias(alias))


def gather(df: DataFrame, key: str, value: str, alias: str = "values") -> DataFrame:
    """Values gathered per key, sorted (a group's list is as large as the group)."""
    return df.groupBy(key).agg(F.sort_array(F.collect_list(value)).alias(alias))
