"""CSV writers for the export layouts.

A sink writes a folder of part files.  With ``order_by`` the rows are range
partitioned and sorted, so the part files, read in name order, form one sorted
file; with a header, every part starts with its own header line, as Spark's
CSV reader expects.  ``single_file=True`` writes one sorted part for consumers
that need a single file; that write runs in one task by nature, so it is meant
for extracts of modest size, not for whole-network exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NTZ_FORMAT = "yyyy-MM-dd HH:mm:ss"
#: Text keeps its outer blanks, and a quote inside it is doubled, as CSV readers expect.
EXACT_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


def write_csv(df: DataFrame, path: str, header: bool, order_by: list[str] | None = None,
              single_file: bool = False, mode: str = "errorifexists") -> None:
    if order_by:
        df = (df.repartition(1).sortWithinPartitions(*order_by) if single_file
              else df.orderBy(*order_by))
    elif single_file:
        df = df.coalesce(1)
    (df.write.mode(mode).options(header=header, **EXACT_TEXT).option("timestampNTZFormat", NTZ_FORMAT)
     .csv(path))


def _ordered(df: DataFrame, order: list[str], by: tuple[str, ...], single_file: bool) -> DataFrame:
    return (df.repartition(1).sortWithinPartitions(*by, *order) if single_file else df.orderBy(*by, *order))


def write_amet(values: DataFrame, locations: DataFrame | None, values_path: str,
               locations_path: str | None = None, single_file: bool = False, by: tuple[str, ...] = ()) -> None:
    """AMET value file (no header, ascending by time then position) and location file.

    Rows that differ in the columns ``by`` get files of their own, in folders named by them.
    """
    ordered = _ordered(values, ["dateon", "longitude", "latitude"], by, single_file)
    ordered.select(*by, "longitude", "latitude", "dateon_text", "dateoff_text", "poll", "units",
                   "value_ugm3", "qa").write.partitionBy(*by).options(header=False, **EXACT_TEXT).csv(values_path)
    if locations is not None and locations_path is not None:
        columns = ["site_id", "longitude", "latitude"]
        _ordered(locations.select(*by, *columns), columns, by, single_file).write.partitionBy(*by).options(
            header=False, **EXACT_TEXT).csv(locations_path)


def write_ext(df: DataFrame, path: str, label: str, columns: list[tuple[str, str]],
              single_file: bool = False, by: tuple[str, ...] = ()) -> None:
    """EXT file with a header; ``columns`` pairs each source column with its header name.

    The value column is named by the caller's label only here, in the last
    projection, so labels such as ``PM2.5`` never take part in column lookup.
    Rows that differ in the columns ``by`` get files of their own, in folders named by them.
    """
    out = df.select(*by, *[F.col(src).alias(name) for src, name in columns])
    _ordered(out, [name for src, name in columns if src != "value"], by, single_file).write.partitionBy(*by) \
        .options(header=True, **EXACT_TEXT).option("timestampNTZFormat", NTZ_FORMAT).csv(path)


def write_ext_by_label(df: DataFrame, path: str, columns: list[tuple[str, str]], by: tuple[str, ...]) -> None:
    """An EXT file for each ``label`` and ``by``, in folders named by them, as sorted lines of text.

    The header names the value column by the file's label, so it differs from file to file.
    """
    folders = ["label", *by]
    text = {"timestampNTZFormat": NTZ_FORMAT, **{k: str(v).lower() if isinstance(v, bool) else v for k, v in EXACT_TEXT.items()}}
    keys = [name for name, _ in columns]
    lines = df.select(*folders, *keys, F.lit(1).alias("_row"),
                      F.to_csv(F.struct(*keys, "value"), text).alias("line"))
    headers = df.select(*folders).distinct().select(
        *folders, F.lit(0).alias("_row"), F.to_csv(F.struct(*(F.lit(name).alias(f"c{i}") for i, (_, name) in enumerate(columns)),
                                                            F.col("label").alias("value")), text).alias("line"))
    lines = lines.unionByName(headers, allowMissingColumns=True).orderBy(*folders, "_row", *keys)
    lines.select(*folders, "line").write.partitionBy(*folders).text(path)


def write_stok(df: DataFrame, path: str, single_file: bool = False) -> None:
    """STOK file without header in its column order."""
    from airmon.operators.layouts import STOK_KEYS
    write_csv(df.select(*STOK_KEYS, "value"), path, header=False, order_by=STOK_KEYS,
              single_file=single_file)
