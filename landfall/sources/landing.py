"""Deliveries, header checks and binding of raw CSV lines to the event columns by name.

Spark's own CSV reader binds columns by position, so one read over files whose headers differ would
silently swap values. Here each line is split into fields with a column expression and every field
is looked up by its position in *its own delivery's* header. The per-delivery header work happens
on the file listing. Spark broadcasts it to the line scan while it is below the session's broadcast
threshold, so binding costs no shuffle of the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.csv_fields import blank_to_null, csv_fields, header_names
from landfall.schema import EVENT_COLUMNS

CONFORMED_COLUMNS = ["source_file", "delivery_id", "line_no", *EVENT_COLUMNS, "malformed"]


def current_deliveries(landing_files: DataFrame) -> DataFrame:
    """Per source_file the delivery with the latest delivered_at, ties to the larger delivery_id."""
    latest = Window.partitionBy("source_file").orderBy(
        F.col("delivered_at").desc(), F.col("delivery_id").desc()
    )
    return (
        landing_files.withColumn("_rank", F.row_number().over(latest))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def header_problem(names: Column) -> Column:
    """Why a header cannot be bound by name: ``missing_event_id``, ``repeated_column`` or null."""
    return F.when(~F.array_contains(names, "event_id"), F.lit("missing_event_id")).when(
        F.size(F.array_distinct(names)) < F.size(names), F.lit("repeated_column")
    )


def validate_headers(landing_files: DataFrame) -> DataFrame:
    """One row per delivery: accepted, problem, missing event columns and extra columns.

    A header is refused when no name is ``event_id`` (``missing_event_id``) or when a name occurs
    twice (``repeated_column``); a refused delivery contributes no copy, fact or reject.
    """
    names = header_names(F.col("header"))
    known = F.array(*[F.lit(c) for c in EVENT_COLUMNS])
    problem = header_problem(names)
    return landing_files.select(
        "delivery_id",
        "source_file",
        problem.isNull().alias("accepted"),
        problem.alias("problem"),
        F.filter(known, lambda c: ~F.array_contains(names, c)).alias("missing_columns"),
        F.filter(names, lambda n: ~F.array_contains(known, n)).alias("extra_columns"),
    )


def accepted_deliveries(deliveries: DataFrame) -> DataFrame:
    """The deliveries whose header passes `validate_headers`, with their parsed header names.

    A row-wise filter with no join, so it also runs on a stream of deliveries.
    """
    named = deliveries.withColumn("header_names", header_names(F.col("header")))
    return named.where(header_problem(F.col("header_names")).isNull())


def _positions(deliveries: DataFrame, columns: list[str]) -> DataFrame:
    """Adds ``_pos_<name>``: 1-based position of each column in the header, 0 when absent."""
    return deliveries.select(
        "*",
        F.size("header_names").alias("_width"),
        *[F.array_position("header_names", c).alias(f"_pos_{c}") for c in columns],
    )


def _field(name: str) -> Column:
    position = F.col(f"_pos_{name}").cast("int")
    value = F.when(position > 0, F.try_element_at(F.col("_fields"), position))
    return blank_to_null(value).alias(name)


def bind_lines(
    deliveries: DataFrame,
    extract_lines: DataFrame,
    columns: list[str] = EVENT_COLUMNS,
    distinct_lines: bool = False,
) -> DataFrame:
    """Lines of the given accepted deliveries, split into fields, with ``_fields`` and positions.

    Empty lines give no row. Lines that repeat a (delivery_id, line_no) are copies of one line and
    count once. That takes a shuffle of every line, so a caller whose result cannot change when a
    line repeats (the winner of each event id) passes ``distinct_lines=False`` and skips it.
    """
    header = _positions(deliveries, columns).select(
        "delivery_id",
        "source_file",
        "header_names",
        "_width",
        *[f"_pos_{c}" for c in columns],
    )
    lines = extract_lines.select("delivery_id", "line_no", "line").where(F.col("line") != "")
    if distinct_lines:
        lines = lines.dropDuplicates(["delivery_id", "line_no"])
    return lines.join(header, "delivery_id").withColumn("_fields", csv_fields(F.col("line")))


def conform_columns(
    deliveries: DataFrame, extract_lines: DataFrame, distinct_lines: bool = False
) -> DataFrame:
    """Every non-empty line of the given deliveries bound to the ten event columns by header name.

    ``deliveries`` are landing_files rows (normally `current_deliveries`); refused headers give no
    rows. Values are verbatim except that blank text becomes null; extra columns are dropped;
    ``malformed`` is true when the line's field count differs from the header's. With
    ``distinct_lines=False`` a repeated line gives repeated rows (see `bind_lines`).
    """
    bound = bind_lines(accepted_deliveries(deliveries), extract_lines, distinct_lines=distinct_lines)
    return bound.select(
        "source_file",
        "delivery_id",
        "line_no",
        *[_field(c) for c in EVENT_COLUMNS],
        (F.size("_fields") != F.col("_width")).alias("malformed"),
    )


def csv_scan_by_name(deliveries: DataFrame, extract_lines: DataFrame) -> DataFrame:
    """One row per line and header position the line reaches: (delivery_id, line_no, name, value).

    Covers every accepted delivery given, current or not. Extra columns are reported; fields beyond
    the header's length are not.
    """
    bound = bind_lines(accepted_deliveries(deliveries), extract_lines, columns=[])
    exploded = bound.select(
        "delivery_id",
        "line_no",
        "_fields",
        F.posexplode("header_names").alias("_pos", "column_name"),
    )
    return exploded.where(F.col("_pos") < F.size("_fields")).select(
        "delivery_id",
        "line_no",
        "column_name",
        blank_to_null(F.element_at("_fields", F.col("_pos") + 1)).alias("field_value"),
    )


def extra_column_names(deliveries: DataFrame) -> list[str]:
    """Non-event column names of accepted headers, in order of first appearance.

    Runs on the file listing only; its result is bounded by the number of distinct header names.
    """
    checked = validate_headers(deliveries).where("accepted")
    named = checked.select(
        "delivery_id", F.posexplode("extra_columns").alias("pos", "name")
    )
    first = named.groupBy("name").agg(F.min(F.struct("delivery_id", "pos")).alias("first"))
    return [row.name for row in first.orderBy("first").collect()]


def landing_scan(deliveries: DataFrame, extract_lines: DataFrame) -> DataFrame:
    """Lines of all given deliveries with columns aligned by name across differing headers.

    Columns: source_file, line_no, the ten event columns, then every other header name seen in an
    accepted header; a column a file lacks is null.
    """
    extras = extra_column_names(deliveries)
    columns = EVENT_COLUMNS + extras
    bound = bind_lines(accepted_deliveries(deliveries), extract_lines, columns=columns)
    return bound.select("source_file", "line_no", *[_field(c) for c in columns])


def lines_of(deliveries: DataFrame, extract_lines: DataFrame) -> DataFrame:
    """The lines of a few deliveries.

    Their ids are read first and reach the scan of the lines as a pushed filter, so row groups without them are
    skipped. Use a join for more deliveries than a filter should list.
    """
    ids = [row.delivery_id for row in deliveries.select("delivery_id").distinct().collect()]
    return extract_lines.where(F.col("delivery_id").isin(sorted(i for i in ids if i is not None)))


def dated_deliveries(deliveries: DataFrame, file_date) -> DataFrame:
    """The given deliveries whose extract date is ``file_date`` (a date or ``yyyy-MM-dd`` text)."""
    return deliveries.where(F.col("file_date") == F.lit(file_date).cast("date"))


def dated_extract_scan(landing_files: DataFrame, extract_lines: DataFrame, file_date) -> DataFrame:
    """conform_columns rows of the current deliveries dated ``file_date``, from every shard.

    The date is a parameter, never the wall clock; the file listing is filtered first, so no other
    date's lines are read.
    """
    chosen = dated_deliveries(current_deliveries(landing_files), file_date)
    return conform_columns(chosen, lines_of(chosen, extract_lines))
