"""Time-partitioned tables for measurements and rankings, switched from version to version.

A table is a folder with ``files``, where every write has a folder of its own with one part per
day (days since the epoch, UTC), and ``versions``, a numbered list of manifests. A
manifest says which write holds each day, and the last one is the table. A rewrite of a
time range writes the days it touches and then adds a manifest that points to them; all
other days stay where they are. Until that last step readers see the old table, and if a
write fails or is interrupted, it stays the table. One job at a time may write a table.

Earlier versions stay readable for jobs that still use them. Write folders that no
recent manifest names can be removed by the storage's own retention rules.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkwatch.functions.zones import as_utc

PART = "day_id"
PART_SECONDS = 86400
# Rows without a time; they belong to no range.
_NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def part_id_col(ts: F.Column) -> F.Column:
    return F.floor(F.unix_seconds(ts) / PART_SECONDS).cast("long")


def _part_id(value: dt.datetime) -> int:
    return int(as_utc(value).timestamp() // PART_SECONDS)


def ts_lit(value: dt.datetime) -> F.Column:
    return F.timestamp_micros(F.lit(round(as_utc(value).timestamp() * 1_000_000)))


def _hadoop(spark: SparkSession, path: str):
    """The path and its file system, as Spark sees them."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _names(spark: SparkSession, folder: str) -> list[str]:
    target, fs = _hadoop(spark, folder)
    return [f.getPath().getName() for f in fs.listStatus(target)] if fs.exists(target) else []


def _last_version(spark: SparkSession, path: str) -> int:
    """Number of the newest manifest, 0 for a table that does not exist."""
    folder = os.path.join(path, "versions")
    return max((int(n.removesuffix(".json")) for n in _names(spark, folder) if n.removesuffix(".json").isdigit()), default=0)


def _manifest(spark: SparkSession, path: str) -> dict:
    """The table's schema and the folder of the write that holds each day."""
    version = _last_version(spark, path)
    if not version:
        raise FileNotFoundError(f"no stored table at {path}")
    text = spark.read.text(os.path.join(path, "versions", f"{version}.json"), wholetext=True).first()[0]
    return json.loads(text)


def _switch(spark: SparkSession, path: str, manifest: dict) -> None:
    """Make ``manifest`` the table's newest version; readers see all of it or nothing."""
    number = _last_version(spark, path) + 1
    target, fs = _hadoop(spark, os.path.join(path, "versions", f"{number}.json"))
    draft, _ = _hadoop(spark, os.path.join(path, "versions", f"draft-{uuid.uuid4().hex}"))
    out = fs.create(draft, False)
    try:
        out.write(bytearray(json.dumps(manifest).encode()))
    finally:
        out.close()
    if fs.exists(target) or not fs.rename(draft, target):
        raise RuntimeError(f"another job wrote {path} at the same time")


def exists(spark: SparkSession, path: str) -> bool:
    return _last_version(spark, path) > 0


def _overlaps(day: str, start: dt.datetime | None, end: dt.datetime | None) -> bool:
    if day == _NO_DAY:
        return start is None and end is None
    return (start is None or int(day) >= _part_id(start)) and (end is None or int(day) <= _part_id(end))


def _read_days(spark: SparkSession, path: str, manifest: dict, days: list[str]) -> DataFrame:
    schema = StructType.fromJson(manifest["schema"])
    folders = [os.path.join(path, "files", manifest["days"][d], f"{PART}={d}") for d in days]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_range(
    spark: SparkSession,
    path: str,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    time_col: str = "time",
) -> DataFrame:
    """Rows with ``start <= time < end`` (either bound optional), reading only the days that overlap."""
    manifest = _manifest(spark, path)
    df = _read_days(spark, path, manifest, [d for d in manifest["days"] if _overlaps(d, start, end)])
    if start is not None:
        df = df.where(F.col(time_col) >= ts_lit(start))
    if end is not None:
        df = df.where(F.col(time_col) < ts_lit(end))
    return df


def write_by_day(df: DataFrame, path: str, time_col: str) -> None:
    """Write ``df`` to the new folder ``path``, one part per day; busy days take several files, quiet ones one."""
    parted = df.withColumn(PART, part_id_col(F.col(time_col)))
    parted.hint("rebalance", PART).write.mode("errorifexists").partitionBy(PART).parquet(path)


def replace_range(
    spark: SparkSession,
    fresh: DataFrame,
    path: str,
    start: dt.datetime | None,
    end: dt.datetime | None,
    time_col: str = "time",
) -> None:
    """Replace the rows of ``[start, end)`` in the table at ``path`` by ``fresh``, all at once.

    Rows of the first and last day that lie outside the range are kept, so ranges need not
    be day-aligned. Without bounds, the whole table is replaced. ``fresh`` may read the table.
    """
    days = {}
    if exists(spark, path):
        old = _manifest(spark, path)
        days = {d: write for d, write in old["days"].items() if not _overlaps(d, start, end)}
        edges = {str(_part_id(b)) for b in (start, end) if b is not None}
        outside = F.lit(False)
        if start is not None:
            outside = outside | (F.col(time_col) < ts_lit(start))
        if end is not None:
            outside = outside | (F.col(time_col) >= ts_lit(end))
        kept = _read_days(spark, path, old, sorted(edges & old["days"].keys()))
        # The table keeps the order of its columns; new ones come last and are null on other days.
        columns = [c for c in kept.columns if c in fresh.columns] + [c for c in fresh.columns if c not in kept.columns]
        fresh = fresh.select(*columns).unionByName(kept.where(outside), allowMissingColumns=True)
    write = uuid.uuid4().hex
    folder = os.path.join(path, "files", write)
    write_by_day(fresh, folder, time_col)
    written = [n.removeprefix(f"{PART}=") for n in _names(spark, folder) if n.startswith(f"{PART}=")]
    _switch(spark, path, {"schema": json.loads(fresh.schema.json()), "days": days | dict.fromkeys(written, write)})


def table_path(store_dir: str, name: str) -> str:
    return os.path.join(store_dir, name)
