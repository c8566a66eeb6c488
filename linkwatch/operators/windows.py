"""Epoch-aligned tumbling and sliding windows over a timestamp column.

Windows include their start and exclude their end; a row belongs to every
window covering its time.  For additive aggregates over sliding windows the
batch form counts per *pane* (one slide wide) first and then fans each pane
out to the ``size / slide`` windows that contain it, so a 10-minute window
sliding by 2 seconds copies small pane rows 300 times instead of raw rows.
The streaming form uses Spark's ``window`` with a state store.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwatch.functions.timecols import MICROS, floor_time


def _seconds(spec: str | int) -> int:
    if isinstance(spec, int):
        return spec
    n, unit = spec.split()
    mult = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}[unit]
    return int(n) * mult


def pane_counts(df: DataFrame, ts_col: str, keys: list[str], pane_s: int, aggs: list[Column]) -> DataFrame:
    """Aggregates per (pane, keys); panes are ``gcd(size, slide)`` wide so each lies in whole windows."""
    return df.withColumn("_pane", floor_time(F.col(ts_col), pane_s)).groupBy("_pane", *keys).agg(*aggs)


def fan_out(panes: DataFrame, size_s: int, slide_s: int, pane_s: int | None = None) -> DataFrame:
    """Each pane row repeated for every window containing the whole pane.

    Windows start on multiples of ``slide_s``; a pane ``[p, p + pane)`` lies in
    the windows starting from ``ceil((p + pane - size) / slide) * slide`` up to
    ``floor(p / slide) * slide``.  Adds ``window_start`` and ``window_end``.
    """
    pane_s = pane_s or math.gcd(size_s, slide_s)
    p = F.unix_micros("_pane")
    slide_us, size_us, pane_us = slide_s * MICROS, size_s * MICROS, pane_s * MICROS
    first = F.ceil((p + F.lit(pane_us - size_us)) / F.lit(slide_us)).cast("long") * F.lit(slide_us)
    last = F.floor(p / F.lit(slide_us)).cast("long") * F.lit(slide_us)
    out = panes.withColumn("_s", F.explode(F.sequence(first, last, F.lit(slide_us))))
    return out.withColumn("window_start", F.timestamp_micros("_s")).withColumn(
        "window_end", F.timestamp_micros(F.col("_s") + F.lit(size_us))
    ).drop("_s", "_pane")


def sliding_sums(
    df: DataFrame, ts_col: str, keys: list[str], size: str | int, slide: str | int, sums: dict[str, Column]
) -> DataFrame:
    """Additive aggregates (``name -> per-row value``) per (window, keys), batch form."""
    size_s, slide_s = _seconds(size), _seconds(slide)
    pane_s = math.gcd(size_s, slide_s)
    panes = pane_counts(df, ts_col, keys, pane_s, [F.sum(v).alias(k) for k, v in sums.items()])
    windows = fan_out(panes, size_s, slide_s, pane_s)
    return windows.groupBy("window_start", "window_end", *keys).agg(
        *[F.sum(k).cast("long").alias(k) for k in sums]
    )


def stream_windows(df: DataFrame, ts_col: str, size: str | int, slide: str | int | None = None) -> DataFrame:
    """Add ``window_start``/``window_end`` via Spark's window (works on streams); rows fan out."""
    size_s = _seconds(size)
    slide_s = _seconds(slide) if slide is not None else size_s
    w = F.window(F.col(ts_col), f"{size_s} seconds", f"{slide_s} seconds")
    return df.withColumn("_w", w).withColumn("window_start", F.col("_w.start")).withColumn(
        "window_end", F.col("_w.end")
    ).drop("_w")
