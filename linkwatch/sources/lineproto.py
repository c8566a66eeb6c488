"""Time-series line-protocol export (``measurement,tag=v,... field=Ni timestamp_ns``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def escape_tag(col: F.Column) -> F.Column:
    """Backslash before every comma, equals sign and space of a tag value."""
    return F.regexp_replace(col, "([,= ])", "\\\\$1")


def to_lines(
    df: DataFrame, measurement: str, tags: list[str], field: str, time_col: str, integer: bool = True
) -> DataFrame:
    """One ``line`` per row; tags in the given order, empty or null tag values omitted."""
    parts = [
        F.when(F.coalesce(F.col(t), F.lit("")) != "", F.concat(F.lit(f",{t}="), escape_tag(F.col(t))))
        for t in tags
    ]
    value = F.concat(F.col(field).cast("string"), F.lit("i")) if integer else F.col(field).cast("string")
    line = F.concat(
        F.lit(measurement),
        F.array_join(F.array(*parts), ""),
        F.lit(f" {field}="),
        value,
        F.lit(" "),
        (F.unix_micros(F.col(time_col)) * 1000).cast("string"),
    )
    return df.select(line.alias("line"))


def location_points_to_lines(points: DataFrame) -> DataFrame:
    """Stored location points as ``location_info`` lines, tags in key order."""
    tags = sorted(["action_code", "ext_svrip_status", "country", "province", "city", "isp"])
    return to_lines(points, "location_info", tags, "count", "point_time")
