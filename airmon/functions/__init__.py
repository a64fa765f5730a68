"""Column functions: place codes, units and conversion, intervals."""

from airmon.functions import codes, intervals, units

__all__ = ["codes", "intervals", "units"]
