"""Selection by place, parameter and region.

State and county filters compare integer codes, so '6' and '06' match alike.
The county filter ignores the state, so county 19 of two states both match;
chaining the two filters combines them with AND.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airmon.functions.codes import int_code, parameter_code, place_codes
from airmon.functions.units import require_registered


def in_states(df: DataFrame, codes: Iterable[object] | None, column: str = "state_code") -> DataFrame:
    """Rows whose text state code, read as an integer, is in ``codes`` (None: all rows)."""
    wanted = place_codes(codes, "state")
    if wanted is None:
        return df
    return df.where(int_code(column).isin(wanted))


def in_counties(df: DataFrame, codes: Iterable[object] | None, column: str = "county_code") -> DataFrame:
    """Rows whose county code, read as an integer, is in ``codes``, in every state."""
    wanted = place_codes(codes, "county")
    if wanted is None:
        return df
    return df.where(int_code(column).isin(wanted))


def for_parameter(df: DataFrame, code: object, label: str | None = None,
                  check_registry: bool = True) -> DataFrame:
    """One parameter's rows, tagged with the caller's ``label`` when one is given.

    The code is checked against the registry before any row is read; the filter
    is on the raw integer column, so it reaches the Parquet scan.
    """
    code = parameter_code(code)
    if check_registry:
        require_registered(code)
    out = df.where(F.col("parameter_code") == code)
    return out if label is None else out.withColumn("label", F.lit(label))


def in_region(df: DataFrame, region: DataFrame, column: str = "state_code") -> DataFrame:
    """Rows in a region given as a table of integer ``state_int`` codes.

    The region is at most the states of the state lookup, a fixed small table,
    so it is broadcast and the observations are not shuffled.
    """
    return df.join(F.broadcast(region), int_code(column) == region.state_int, "left_semi")
