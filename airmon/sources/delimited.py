"""Header-bound CSV files and zipped CSV archives.

Spark's CSV reader binds columns by position, so files with different column
orders would be mixed silently.  CSV files are therefore grouped by their header
first, and each group is read under its own column names.

Spark cannot open ZIP archives.  One archive is read by one task, member by member,
with pandas in chunks that bind every column by its header name; members whose name
lacks ``csv`` are skipped.  Only the needed columns leave the task, as text; typing,
site ids and NaN handling happen in Spark expressions afterwards.
"""

from __future__ import annotations

import csv
import gzip
import io
import sys
import zipfile
from collections.abc import Iterator
from functools import reduce
from urllib.parse import urlparse

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airmon.functions.codes import int_code, site_id
from airmon.functions.intervals import local_date
from airmon.functions.units import nan_to_null

# Source header names of the columns read, by our column name.
SOURCE_COLUMNS: dict[str, str] = {
    "state_code": "State Code",
    "county_code": "County Code",
    "site_num": "Site Num",
    "parameter_code": "Parameter Code",
    "poc": "POC",
    "latitude": "Latitude",
    "longitude": "Longitude",
    "parameter_name": "Parameter Name",
    "date_local": "Date Local",
    "time_local": "Time Local",
    "sample_measurement": "Sample Measurement",
    "arithmetic_mean": "Arithmetic Mean",
    "units_of_measure": "Units of Measure",
}
COMMON = ["state_code", "county_code", "site_num", "parameter_code", "poc", "latitude",
          "longitude", "parameter_name", "date_local", "units_of_measure"]
REQUIRED = {
    "hourly": COMMON + ["time_local", "sample_measurement"],
    "daily": COMMON + ["arithmetic_mean"],
}

RAW_SCHEMA = T.StructType(
    [T.StructField("source", T.StringType()), T.StructField("member", T.StringType()),
     T.StructField("averaging", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in SOURCE_COLUMNS])

SOURCE_NAMES = frozenset(SOURCE_COLUMNS.values())

# Rows parsed at once.  Each cell is a Python text, so this bounds the memory of a task, however large its archive.
CHUNK_ROWS = 20_000

# The file readers run on executors; pickling this module's functions by value
# lets them run where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _open(path: str):
    """A seekable binary stream for a local or distributed-filesystem path."""
    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return open(parsed.path if parsed.scheme else path, "rb")
    from pyarrow import fs
    # Spark's names for S3 are not Arrow's.
    uri = path if parsed.scheme not in ("s3a", "s3n") else "s3" + path[3:]
    filesystem, inner = fs.FileSystem.from_uri(uri)
    return filesystem.open_input_file(inner)


def _averaging_of(header: list[str], wanted: str | None) -> str:
    names = set(header)
    if wanted is None:
        if SOURCE_COLUMNS["sample_measurement"] in names:
            wanted = "hourly"
        elif SOURCE_COLUMNS["arithmetic_mean"] in names:
            wanted = "daily"
        else:
            raise ValueError("file has neither 'Sample Measurement' nor 'Arithmetic Mean'")
    return wanted


def _chunks(stream, source: str, member: str | None, averaging: str | None,
            chunk_rows: int) -> Iterator[pd.DataFrame]:
    text = io.TextIOWrapper(stream, encoding="utf-8", newline="")
    reader = pd.read_csv(text, dtype=str, keep_default_na=False, na_values=[""],
                         chunksize=chunk_rows, usecols=lambda name: name in SOURCE_NAMES)
    line = 0
    kind = None
    for chunk in reader:
        if kind is None:
            header = list(chunk.columns)
            kind = _averaging_of(header, averaging)
            missing = [SOURCE_COLUMNS[c] for c in REQUIRED[kind] if SOURCE_COLUMNS[c] not in header]
            if missing:
                where = f"{source}!{member}" if member else source
                raise ValueError(f"{where} lacks required columns {missing}")
        chunk = chunk.reset_index(drop=True)
        out = pd.DataFrame(index=chunk.index)
        out["source"] = source
        out["member"] = member
        out["averaging"] = kind
        out["line_no"] = range(line + 2, line + 2 + len(chunk))
        line += len(chunk)
        for ours, theirs in SOURCE_COLUMNS.items():
            out[ours] = chunk[theirs] if theirs in chunk.columns else None
        yield out.astype(object).where(out.notna(), None)


def _headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The column names in the first line of each file."""
    for batch in batches:
        names = []
        for path in batch["path"]:
            with _open(path) as stream, gzip.open(stream) if path.endswith(".gz") else stream as plain, \
                    io.TextIOWrapper(plain, encoding="utf-8-sig", newline="") as text:
                names.append(next(csv.reader(text), []))
        yield pd.DataFrame({"path": batch["path"], "header": names})


def _read_zips(batches: Iterator[pd.DataFrame], chunk_rows: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        contents = batch["content"] if "content" in batch else [None] * len(batch)
        for path, content in zip(batch["path"], contents):
            with (_open(path) if content is None else io.BytesIO(content)) as stream, \
                    zipfile.ZipFile(stream) as archive:
                for info in archive.infolist():
                    if info.is_dir() or "csv" not in info.filename:
                        continue
                    with archive.open(info) as member:
                        yield from _chunks(member, path, info.filename, None, chunk_rows)


def _listing(spark: SparkSession, paths: str | list[str], pattern: str) -> DataFrame:
    reader = spark.read.format("binaryFile").option("pathGlobFilter", pattern)
    if isinstance(paths, str) and not any(ch in paths for ch in "*?["):
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(paths).select("path")


def typed_rows(raw: DataFrame) -> DataFrame:
    """Raw text columns to typed observation rows with a site id."""
    s, c, n = int_code("state_code"), int_code("county_code"), int_code("site_num")
    measurement = F.when(F.col("averaging") == "hourly", F.col("sample_measurement")) \
        .otherwise(F.col("arithmetic_mean"))
    return raw.select(
        site_id(s, c, n).alias("site_id"), s.alias("state_code"), c.alias("county_code"),
        n.alias("site_num"), int_code("parameter_code").alias("parameter_code"),
        F.col("parameter_name"), int_code("poc").alias("poc"),
        F.trim("latitude").try_cast("double").alias("latitude"),
        F.trim("longitude").try_cast("double").alias("longitude"),
        local_date(F.col("date_local")).alias("date_local"),
        F.when(F.col("averaging") == "hourly", F.col("time_local")).alias("time_local"),
        nan_to_null(F.trim(measurement).try_cast("double")).alias("value"),
        F.col("units_of_measure").alias("unit"),
        "source", "member", "averaging", "line_no")


def raw_csv(spark: SparkSession, paths: str | list[str], averaging: str) -> DataFrame:
    """Raw text rows of CSV files, plain (``.csv``) or compressed (``.csv.gz``).

    Files are grouped by header, of which a source has few, and each group is read by Spark's
    own reader under its header's names, so large plain files are split over tasks.  A line break
    inside a quoted field is not supported.
    """
    groups = _listing(spark, paths, "*.{csv,csv.gz}").mapInPandas(_headers, "path string, header array<string>").groupBy(
        "header").agg(F.sort_array(F.collect_list("path")).alias("paths")).collect()
    parts = [spark.createDataFrame([], RAW_SCHEMA)]
    for header, files in groups:
        missing = [SOURCE_COLUMNS[c] for c in REQUIRED[averaging] if SOURCE_COLUMNS[c] not in header]
        if missing:
            raise ValueError(f"{files[0]} lacks required columns {missing}")
        schema = T.StructType([T.StructField(name, T.StringType()) for name in header])
        rows = spark.read.schema(schema).options(header=True, escape='"').csv(files)
        parts.append(rows.select(
            F.col("_metadata.file_path").alias("source"), F.lit(None).cast("string").alias("member"),
            F.lit(averaging).alias("averaging"), F.lit(None).cast("long").alias("line_no"),
            *[(F.nullif(F.col(f"`{name}`"), F.lit("")) if name in header else F.lit(None).cast("string")).alias(c)
              for c, name in SOURCE_COLUMNS.items()]))
    return reduce(DataFrame.unionAll, parts)


def read_csv(spark: SparkSession, paths: str | list[str], averaging: str) -> DataFrame:
    """Typed rows of header-bound CSV files of one averaging period.

    A file that lacks a required column fails the job with its name.
    """
    if averaging not in REQUIRED:
        raise ValueError(f"averaging must be 'hourly' or 'daily', not {averaging!r}")
    return typed_rows(raw_csv(spark, paths, averaging))


def raw_zip(spark: SparkSession, paths: str | list[str], chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    return zip_contents(_listing(spark, paths, "*.zip"), chunk_rows)


def zip_contents(listing: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Raw text rows of the archives in ``listing``.

    Their bytes are in its column ``content``, or in the files that ``path`` names.
    """
    columns = [c for c in ("path", "content") if c in listing.columns]
    return listing.select(*columns).mapInPandas(lambda it: _read_zips(it, chunk_rows), RAW_SCHEMA)


def read_zip(spark: SparkSession, paths: str | list[str], chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Typed rows of every CSV member of every archive, tagged with archive and member.

    Each member's kind (hourly or daily) follows from its measurement column.
    """
    rows = typed_rows(raw_zip(spark, paths, chunk_rows))
    return rows.withColumn("archive", F.element_at(F.split(F.col("source"), "/"), -1))
