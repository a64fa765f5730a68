"""Parameter registry, unit labels and concentration conversion.

Conversions are one ``CASE`` expression over the row's own (short) unit, with
the parameter's factor ``k`` (ug/m3 per ppb, air at 25 C) and carbon count
``n`` looked up from a literal map, so they stay inside whole-stage codegen and
need no join.  A conversion that cannot be made (unknown unit, no factor for a
particulate, no carbon count) is null, or raises in strict mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Registered parameters: code -> (name, k in ug/m3 per ppb, carbon count n).
# k is None for particulates, which have no gas-phase factor; n is None where
# the carbon count does not apply.  The SO2 factor 2.860 is kept as published.
REGISTRY: dict[int, tuple[str, float | None, float | None]] = {
    42101: ("CO", 1.14626, None),
    42602: ("NO2", 1.88269, None),
    42603: ("NOX", 1.88288, None),
    42600: ("NOy", 1.88288, None),
    42401: ("SO2", 2.860, None),
    44201: ("O3", 1.9643158, None),
    45201: ("BENZENE", 3.1965, 6.0),
    43502: ("FORMALDEHYDE", 1.22892, 1.0),
    43218: ("1,3-BUTADIENE", 2.213604, 4.0),
    43505: ("ACROLEIN", 2.294157, 3.0),
    43509: ("ACROLEIN", 2.294157, 3.0),
    43503: ("ACETALDEHYDE", 1.80277, 2.0),
    88101: ("PM25", None, None),
    88501: ("PM25", None, None),
    88502: ("PM25", None, None),
    81102: ("PM10", None, None),
    88305: ("OC25", None, None),
    88320: ("OC25", None, None),
    88307: ("EC25", None, None),
    88321: ("EC25", None, None),
    88403: ("SO4", None, None),
}

# Long unit labels as delivered -> short labels, matched exactly.
UNIT_LABELS: dict[str, str] = {
    "Parts per million": "ppm",
    "Parts per billion": "ppb",
    "Parts per billion Carbon": "ppbC",
    "Micrograms/cubic meter (LC)": "ug/m3",
    "Micrograms/cubic meter (25 C)": "ug/m3",
    "Nanograms/cubic meter (25 C)": "ng/m3",
}

# Short labels conversion understands.
SHORT_UNITS: tuple[str, ...] = ("ppm", "ppb", "ppbC", "ug/m3", "ng/m3", "mg/m3", "pptm", "pphm")

KNOWN_UNITS: tuple[str, ...] = tuple(UNIT_LABELS) + SHORT_UNITS

TARGET_UNITS: tuple[str, ...] = ("ug/m3", "ppm", "ppb")


def is_registered(code: int) -> bool:
    return code in REGISTRY


def require_registered(code: int) -> None:
    if code not in REGISTRY:
        raise ValueError(f"parameter {code} is not in the parameter registry")


def _literal_map(pairs: dict) -> Column:
    items = []
    for key, value in pairs.items():
        items += [F.lit(key), F.lit(value)]
    return F.create_map(*items)


def registry_k(code: Column) -> Column:
    return F.try_element_at(
        _literal_map({c: v[1] for c, v in REGISTRY.items() if v[1] is not None}), code
    ).cast("double")


def registry_n(code: Column) -> Column:
    return F.try_element_at(
        _literal_map({c: v[2] for c, v in REGISTRY.items() if v[2] is not None}), code
    ).cast("double")


def registry_name(code: Column) -> Column:
    return F.try_element_at(_literal_map({c: v[0] for c, v in REGISTRY.items()}), code)


def registered(code: Column) -> Column:
    return code.isin(list(REGISTRY))


#: ug/m3 of air in one ppb, and its mean molecular weight; a gas scales by its own weight.
AIR_FACTOR, AIR_WEIGHT = 1.18535, 28.9652


def factor_of_weight(molecular_weight: Column) -> Column:
    """The factor k of a gas from its molecular weight."""
    return AIR_FACTOR * molecular_weight / AIR_WEIGHT


def normalize_unit(units: Column) -> Column:
    """Short label for a long one, by exact match; other text passes through."""
    return F.coalesce(F.try_element_at(_literal_map(UNIT_LABELS), units), units)


def known_unit(units: Column) -> Column:
    """True only for labels conversion understands; null counts as unknown."""
    return F.coalesce(units.isin(list(KNOWN_UNITS)), F.lit(False))


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def _formulas(to: str, v: Column, k: Column, n: Column) -> dict[str, Column]:
    """Conversion from each short unit to ``to``, in the order the factors apply."""
    if to == "ug/m3":
        return {
            "ppm": v * 1000 * k,
            "ppb": v * k,
            "ppbC": (v / n) * k,
            "ug/m3": v,
            "ng/m3": v / 1000,
            "mg/m3": v * 1000,
            "pptm": v * 100 * k,
            "pphm": v * 10 * k,
        }
    if to == "ppm":
        return {
            "ppm": v,
            "ppb": v / 1000,
            "ppbC": (v / n) / 1000,
            "ug/m3": v / k / 1000,
            "ng/m3": v / 1000 / k / 1000,
            "mg/m3": v / k,
            "pptm": v / 10,
            "pphm": v / 100,
        }
    if to == "ppb":
        return {
            "ppm": v * 1000,
            "ppb": v,
            "ppbC": v / n,
            "ug/m3": v / k,
            "ng/m3": v / 1000 / k,
            "mg/m3": 1000 * v / k,
            "pptm": v * 100,
            "pphm": v * 10,
        }
    raise ValueError(f"target unit {to!r} is not one of {TARGET_UNITS}")


# Source units whose conversion to each target needs the factor k.
_NEEDS_K = {
    "ug/m3": {"ppm", "ppb", "ppbC", "pptm", "pphm"},
    "ppm": {"ug/m3", "ng/m3", "mg/m3"},
    "ppb": {"ug/m3", "ng/m3", "mg/m3"},
}


def _conversion(value: Column, units: Column, k: Column, n: Column, known: Column, to: str) -> tuple[Column, Column]:
    """Whether ``value`` can be converted with the factor ``k`` and carbon count ``n``, and the result."""
    unit = normalize_unit(units)
    expr = None
    for short, formula in _formulas(to, nan_to_null(value.cast("double")), k, n).items():
        expr = (F.when(unit == short, formula) if expr is None
                else expr.when(unit == short, formula))
    needs_k = sorted(_NEEDS_K[to])
    defined = F.coalesce(
        known
        & unit.isin(list(SHORT_UNITS))
        & (~unit.isin(needs_k) | k.isNotNull())
        & ((unit != "ppbC") | n.isNotNull()),
        F.lit(False),
    )
    return defined, expr


def convert_with(value: Column, units: Column, k: Column, n: Column, to: str) -> Column:
    """As :func:`convert`, with the factor and carbon count from the caller's own columns."""
    defined, expr = _conversion(value, units, k, n, F.lit(True), to)
    return F.when(defined, expr)


def convert(value: Column, units: Column, code: Column, to: str | None,
            strict: bool = False) -> Column:
    """``value`` in long-label ``units`` of parameter ``code`` converted to ``to``.

    ``to=None`` keeps the value in its own unit.  The result is null where the
    conversion is undefined: unknown or null unit, unregistered parameter, or a
    factor the conversion needs is missing.  With ``strict=True`` those rows
    raise an error instead; a null measurement is never an error.
    """
    if to is None:
        return nan_to_null(value.cast("double"))
    defined, expr = _conversion(value, units, registry_k(code), registry_n(code), registered(code), to)
    if strict:
        return F.when(defined, expr).otherwise(
            F.raise_error(F.format_string(
                "cannot convert parameter %s from unit '%s' to " + to, code,
                F.coalesce(units, F.lit("<null>")))).cast("double"))
    return F.when(defined, expr)
