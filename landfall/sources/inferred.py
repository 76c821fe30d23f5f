"""Reading an extract the way the reviewed daily schedule does: columns bound by position to one
header and types inferred from the data.

This reproduces that schedule's behaviour for comparison; the loader never uses it, because
positional binding silently misplaces values when column order drifts between files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.csv_fields import blank_to_null, csv_fields, header_names

_INTEGER = r"^\s*-?\d+\s*$"
_DECIMAL = r"^\s*-?\d+(\.\d+)?\s*$"


def _kind_checks(value: Column) -> list[Column]:
    present = value.isNotNull()
    return [
        F.count_if(present & ~value.rlike(_INTEGER)),
        F.count_if(present & ~value.rlike(_DECIMAL)),
        F.count_if(present & value.try_cast("timestamp_ntz").isNull()),
    ]


def csv_scan_inferred(deliveries: DataFrame, extract_lines: DataFrame) -> DataFrame:
    """Lines of ``deliveries`` bound by position to the first delivery's header, with inferred types.

    A column is bigint when every non-null value is an integer, double when every one is a number,
    timestamp when every one casts to a timestamp, and string otherwise. Inference is one
    aggregate pass over the lines.
    """
    first = deliveries.orderBy("source_file", "delivery_id").select("header").limit(1).collect()
    if not first:
        return deliveries.sparkSession.createDataFrame([], "source_file string, line_no bigint")
    names = deliveries.sparkSession.range(1).select(
        header_names(F.lit(first[0].header)).alias("n")
    ).collect()[0].n
    columns = [n if n else f"_c{i}" for i, n in enumerate(names)]
    lines = (
        extract_lines.join(
            deliveries.select("delivery_id", "source_file"), "delivery_id"
        )
        .where(F.col("line") != "")
        .withColumn("_fields", csv_fields(F.col("line")))
    )
    raw = lines.select(
        "source_file",
        "line_no",
        *[
            blank_to_null(F.try_element_at("_fields", F.lit(i + 1))).alias(c)
            for i, c in enumerate(columns)
        ],
    )
    checks = raw.agg(*[check for c in columns for check in _kind_checks(F.col(c))]).collect()[0]
    typed = []
    for i, c in enumerate(columns):
        not_int, not_num, not_ts = checks[3 * i], checks[3 * i + 1], checks[3 * i + 2]
        value = F.col(c)
        if not_int == 0:
            typed.append(value.try_cast("bigint").alias(c))
        elif not_num == 0:
            typed.append(value.try_cast("double").alias(c))
        elif not_ts == 0:
            typed.append(value.try_cast("timestamp_ntz").alias(c))
        else:
            typed.append(value.alias(c))
    return raw.select("source_file", "line_no", *typed)
