"""Place codes and site ids.

State, county and site codes arrive as text that may carry blanks or lose
leading zeros ('6' for '06'), and a few are not numeric at all.  They are read
as integers after trimming; a site id joins the three integers zero-padded to
2, 3 and 4 digits.  Wider numbers are kept whole, never cut.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_CODE_TEXT = re.compile(r"^\s*[0-9]{1,3}\s*$")


def int_code(c: Column | str) -> Column:
    """Text code read as an integer after trimming blanks; null when it is not one."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trim(c).try_cast("int")


def padded(code: Column, width: int) -> Column:
    """``code`` zero-padded to ``width`` digits, as ``%0<width>d`` prints it.

    ``lpad`` is much cheaper per row than ``format_string`` but cuts long text,
    so it is used only where the number fits; wider numbers print whole and
    negative ones go through ``format_string``.
    """
    text = code.cast("string")
    return (F.when((code >= 0) & (code < 10 ** width), F.lpad(text, width, "0"))
            .when(code >= 0, text)
            .otherwise(F.format_string(f"%0{width}d", code)))


def site_id(state: Column, county: Column, site: Column) -> Column:
    """Nine-digit site id from integer codes; null if any code is null."""
    return F.when(
        state.isNotNull() & county.isNotNull() & site.isNotNull(),
        F.concat(padded(state, 2), padded(county, 3), padded(site, 4)),
    )


# Columns that together identify a site as exactly as its id does; see site_key.
SITE_KEY_COLUMNS = ["site_key", "site_wide"]


def _fits(state: Column, county: Column, site: Column) -> Column:
    return ((state >= 0) & (state < 100) & (county >= 0) & (county < 1000)
            & (site >= 0) & (site < 10000))


def site_key(state: Column, county: Column, site: Column) -> Column:
    """The site id read as a number, for codes that fit 2, 3 and 4 digits; else null.

    For such codes the nine-digit id is ``state * 10**7 + county * 10**4 + site``
    written with leading zeros, so two sites share a key exactly when they share
    an id.  Grouping and joining on this long is much cheaper than on the text,
    so plans carry it through their shuffles and print the id at the end
    (:func:`site_id_of_key`).
    """
    return F.when(_fits(state, county, site),
                  state.cast("long") * 10_000_000 + county.cast("long") * 10_000 + site)


def wide_site_id(state: Column, county: Column, site: Column) -> Column:
    """The id text of sites whose codes do not fit their widths, else null.

    Those ids are longer than nine characters or signed, so they never equal
    the id of a site with a :func:`site_key`.
    """
    return F.when(~_fits(state, county, site), site_id(state, county, site))


def site_id_of_key(key: Column | str = "site_key", wide: Column | str = "site_wide") -> Column:
    """The site id from :data:`SITE_KEY_COLUMNS`."""
    key = F.col(key) if isinstance(key, str) else key
    wide = F.col(wide) if isinstance(wide, str) else wide
    return F.coalesce(F.lpad(key.cast("string"), 9, "0"), wide)


def site_id_from_text(state: str = "state_code", county: str = "county_code",
                      site: str = "site_num") -> Column:
    """Site id straight from the three text code columns."""
    return site_id(int_code(state), int_code(county), int_code(site))


def place_codes(codes: Iterable[object] | None, what: str = "state") -> list[int] | None:
    """Validate a caller's list of state or county codes.

    Codes are 1 to 3 digits, given as text or integers.  Anything else raises
    ``ValueError`` before any data is read.  ``None`` means no filter; an empty
    list is legal and selects nothing.
    """
    if codes is None:
        return None
    if isinstance(codes, (str, int)):
        codes = [codes]
    out: list[int] = []
    for code in codes:
        if isinstance(code, bool):
            raise ValueError(f"{what} code {code!r} is not 1-3 digits")
        if isinstance(code, int):
            if not 0 <= code <= 999:
                raise ValueError(f"{what} code {code!r} is not 1-3 digits")
            out.append(code)
        elif isinstance(code, str) and _CODE_TEXT.match(code):
            out.append(int(code.strip()))
        else:
            raise ValueError(f"{what} code {code!r} is not 1-3 digits")
    return out


def parameter_code(code: object) -> int:
    """A parameter code given as an integer or as text with blanks around it."""
    if isinstance(code, bool):
        raise ValueError(f"parameter code {code!r} is not an integer")
    if isinstance(code, int):
        return code
    if isinstance(code, str) and re.match(r"^\s*[0-9]+\s*$", code):
        return int(code.strip())
    raise ValueError(f"parameter code {code!r} is not an integer")
