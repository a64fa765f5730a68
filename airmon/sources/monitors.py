"""Monitor-description records in mixed-record text files.

Each file starts with ``# ME|...`` and ``# MS|...`` header lines naming the
pipe-delimited fields; ``ME`` lines describe a monitor (site, parameter, POC,
objective, ...), other record types and blank lines are mixed in.  File order
is ``(file_name, line_no)``.  Field positions are taken from each file's
``# ME|`` header, so files with different field orders parse alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airmon.functions.codes import int_code, site_id, site_key, wide_site_id
from airmon.operators.ordering import row_numbers

ME_PREFIX = "ME|"
ME_HEADER_PREFIX = "# ME|"

# Field names of an ME header and their usual order, used for a file without a header.
ME_FIELDS = ("Action Code", "State Code", "County Code", "Site ID", "Parameter", "POC",
             "Monitor Objective", "Begin Date")
USUAL_ORDER = ("# ME", "Action Code", "State Code", "County Code", "Site ID", "Parameter",
               "POC", "Monitor Objective", "Monitor Type", "Begin Date")


def is_record(line: Column) -> Column:
    return line.startswith(ME_PREFIX)


def is_header(line: Column) -> Column:
    return line.startswith(ME_HEADER_PREFIX)


def monitor_lines(records: DataFrame) -> DataFrame:
    """ME records and ME headers with their rank in file order over all files.

    Lines are range partitioned by file and line number, so one large file
    spreads over many tasks.
    """
    kept = records.where(is_record(F.col("line")) | is_header(F.col("line"))).select(
        "record_id", "file_name", "line_no", "line", is_header(F.col("line")).alias("is_header"))
    return row_numbers(kept, ["file_name", "line_no", "record_id"], "position")


def header_positions(records: DataFrame) -> DataFrame:
    """Per file, the 1-based field position of each ME field named by its first header."""
    headers = records.where(is_header(F.col("line"))).groupBy("file_name").agg(
        F.min(F.struct("line_no", "line")).alias("_h"))
    names = F.transform(F.split(F.col("_h.line"), r"\|"), lambda x: F.trim(x))
    return headers.select("file_name", *[
        F.array_position(names, f).cast("int").alias(_pos_name(f)) for f in ME_FIELDS])


def _pos_name(field: str) -> str:
    return "_pos_" + field.lower().replace(" ", "_")


def _field(parts: Column, field: str) -> Column:
    """The field at its header's position; a file without header has the usual order."""
    named = F.col(_pos_name(field))
    pos = F.when(named.isNull(), USUAL_ORDER.index(field) + 1).when(named > 0, named)
    return F.try_element_at(parts, pos)


def compact_date(text: Column) -> Column:
    """A date written as ``yyyyMMdd``; null for any other text."""
    text = F.trim(text)
    parts = F.concat_ws("-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2))
    return F.when(text.rlike(r"^[0-9]{8}$"), parts.try_cast("date"))


def parse_records(records: DataFrame, begin_date: bool = False) -> DataFrame:
    """Typed ME records: record_id, file order, site_id (and its key), parameter, POC,
    objective, action and, if asked for, the date on which the objective begins."""
    positions = header_positions(records)
    me = records.where(is_record(F.col("line"))).select(
        "record_id", "file_name", "line_no", F.split(F.col("line"), r"\|").alias("_parts"))
    joined = me.join(F.broadcast(positions), "file_name", "left")  # one row per file
    p = F.col("_parts")
    s, c, n = (int_code(_field(p, "State Code")), int_code(_field(p, "County Code")),
               int_code(_field(p, "Site ID")))
    objective = _field(p, "Monitor Objective")
    return joined.select(
        "record_id", "file_name", "line_no",
        site_id(s, c, n).alias("site_id"),
        site_key(s, c, n).alias("site_key"), wide_site_id(s, c, n).alias("site_wide"),
        int_code(_field(p, "Parameter")).alias("parameter_code"),
        int_code(_field(p, "POC")).alias("poc"),
        F.when(objective != "", objective).alias("monitor_objective"),
        _field(p, "Action Code").alias("action_code"),
        *[compact_date(_field(p, "Begin Date")).alias("begin_date")] * begin_date,
    )


def first_records(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """The first record in file order per key, and the number of records per key.

    A ``min`` over ``(file_name, line_no, ...)`` structs aggregates partially on
    every task, so a monitor with many records never lands whole in one task.
    """
    first = F.min(F.struct("file_name", "line_no", "monitor_objective", "record_id"))
    return parsed.groupBy(*keys).agg(first.alias("_first"), F.count(F.lit(1)).alias("n_records")) \
        .select(*keys, F.col("_first.monitor_objective").alias("monitor_objective"),
                F.col("_first.record_id").alias("record_id"), "n_records")


# ------------------------------------------------------------- reference SQL
# DuckDB SQL stating what parse_records returns, for the queries that build on it.

# Field position of a named ME field: from the file's first '# ME|' header,
# else the usual order '# ME|Action Code|State Code|County Code|Site ID|
# Parameter|POC|Monitor Objective|...'.
FIELD_SQL = "p[coalesce(nullif(list_position(names, '{name}'), 0), {usual})]"

PARSED_RECORDS_SQL = f"""
WITH h AS (SELECT file_name, arg_min(line, line_no) AS hl FROM monitor_records
           WHERE starts_with(line, '# ME|') GROUP BY file_name),
hp AS (SELECT file_name, list_transform(string_split(hl, '|'), lambda x: trim(x)) AS names FROM h),
r AS (SELECT m.record_id, m.file_name, m.line_no, string_split(m.line, '|') AS p, hp.names
      FROM monitor_records m LEFT JOIN hp ON m.file_name = hp.file_name
      WHERE starts_with(m.line, 'ME|')),
f AS (SELECT record_id, file_name, line_no,
             TRY_CAST(trim({FIELD_SQL.format(name="State Code", usual=3)}) AS INTEGER) AS s,
             TRY_CAST(trim({FIELD_SQL.format(name="County Code", usual=4)}) AS INTEGER) AS c,
             TRY_CAST(trim({FIELD_SQL.format(name="Site ID", usual=5)}) AS INTEGER) AS n,
             TRY_CAST(trim({FIELD_SQL.format(name="Parameter", usual=6)}) AS INTEGER)
                 AS parameter_code,
             TRY_CAST(trim({FIELD_SQL.format(name="POC", usual=7)}) AS INTEGER) AS poc,
             nullif({FIELD_SQL.format(name="Monitor Objective", usual=8)}, '') AS monitor_objective,
             {FIELD_SQL.format(name="Action Code", usual=2)} AS action_code
      FROM r)
SELECT record_id, file_name, line_no,
       CASE WHEN s IS NOT NULL AND c IS NOT NULL AND n IS NOT NULL
            THEN printf('%02d%03d%04d', s, c, n) END AS site_id,
       parameter_code, poc, monitor_objective, action_code
FROM f
"""
