"""Column expressions shared by the jobs.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation and needs no Python at run time.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.rules import (
    CONFIDENCE_BANDS,
    CONFIDENCE_TOP,
    STAGE_EDGES,
    STAGE_LABELS,
)

ColumnOrName = Column | str

# A plain decimal number, optionally signed, with an optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: ColumnOrName) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def carrier_code(c: ColumnOrName) -> Column:
    """Normalised carrier code: surrounding white space removed, upper-cased."""
    return F.upper(strip_ws(c))


def month_key(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Year and month number as a ``YYYY-MM`` text key; null if either is null."""
    y, m = _col(year), _col(month)
    return F.when(y.isNotNull() & m.isNotNull(), F.format_string("%04d-%02d", y, m))


def month_year(month: ColumnOrName) -> Column:
    return F.substring(_col(month), 1, 4).cast("int")


def month_number(month: ColumnOrName) -> Column:
    return F.substring(_col(month), 6, 2).cast("int")


def month_quarter(month: ColumnOrName) -> Column:
    return ((month_number(month) - 1) / 3).cast("int") + 1


def month_index(month: ColumnOrName) -> Column:
    """Months since year 0, so that consecutive calendar months differ by one."""
    return month_year(month) * 12 + month_number(month) - 1


def index_to_month(idx: ColumnOrName) -> Column:
    i = _col(idx)
    return F.format_string("%04d-%02d", F.floor(i / 12).cast("int"), (i % 12 + 1).cast("int"))


def quarter_months(year: ColumnOrName, quarter: ColumnOrName) -> Column:
    """Array of the three ``YYYY-MM`` keys of a quarter; fails on a quarter outside 1-4."""
    y, q = _col(year), _col(quarter)
    first = F.when(q.between(1, 4), q * 3 - 2).otherwise(
        F.raise_error(F.format_string("quarter outside 1-4: %s", q.cast("string")))
    )
    return F.transform(F.sequence(first, first + 2), lambda m: F.format_string("%04d-%02d", y, m))


def airport_code(c: ColumnOrName) -> Column:
    """First three characters of a raw airport code, case and spaces kept."""
    return F.substring(_col(c), 1, 3)


def number_or_null(c: ColumnOrName) -> Column:
    """A measure as a double; NaN and text that is no number are null."""
    d = _col(c).try_cast("double")
    return F.when(~F.isnan(d), d)


def number_or_zero(c: ColumnOrName, text: bool = False) -> Column:
    """A measure as a double; null, NaN or unparseable text counts 0.

    For text input only a plain decimal (optionally padded with spaces) is a
    number: thousands separators, ``n/a``, ``NaN`` and empty text count 0.
    """
    x = _col(c)
    if text:
        t = F.trim(x)
        parsed = F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))
        return F.coalesce(parsed, F.lit(0.0))
    d = x.cast("double")
    return F.when(d.isNull() | F.isnan(d), F.lit(0.0)).otherwise(d)


def guarded_ratio(n: ColumnOrName, d: ColumnOrName, fallback=None) -> Column:
    """``n / d`` when ``d > 0``, else ``fallback`` (null by default)."""
    num, den = _col(n), _col(d)
    fb = fallback if isinstance(fallback, Column) else F.lit(fallback)
    return F.when(den > 0, num / den).otherwise(fb.cast("double"))


def confidence_band(coverage: ColumnOrName) -> Column:
    """Coverage band: low up to 0.25, medium up to 0.6, high above."""
    c = _col(coverage)
    expr = None
    for bound, label in CONFIDENCE_BANDS:
        expr = F.when(c <= bound, F.lit(label)) if expr is None else expr.when(c <= bound, F.lit(label))
    return expr.otherwise(F.lit(CONFIDENCE_TOP))


def stage_bin(length: ColumnOrName, edges: Sequence[float] = STAGE_EDGES, labels: Sequence[str] = STAGE_LABELS) -> Column:
    """Right-closed stage-length band; null outside the edges or for null input."""
    x = _col(length)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (x > lo) & (x <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def rate_lookup(key: ColumnOrName, rates: dict[str, float], default: float) -> Column:
    """Look a text key up in a small literal table; unknown keys get ``default``."""
    k = _col(key).cast("string")
    if not rates:
        return F.lit(float(default))
    table = F.create_map(*[x for kv in rates.items() for x in (F.lit(kv[0]), F.lit(float(kv[1])))])
    return F.coalesce(F.try_element_at(table, k), F.lit(float(default)))


def add_all(cols: Iterable[Column]) -> Column:
    out = None
    for c in cols:
        out = c if out is None else out + c
    return out if out is not None else F.lit(0.0)
