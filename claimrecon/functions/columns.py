"""Column expressions shared by both monthly jobs.

Every helper returns a ``Column`` built from Spark built-ins, so the work
stays inside whole-stage code generation and no row ever crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blank series keys: joins compare payer and plan with NULL read as ''.
BLANK = ""


def normalize_year_month(label: Column | str) -> Column:
    """Turn an enrollment month label into a ``YYYYMM`` integer.

    ``'202401'`` and ``'2024-01'`` both give 202401; a full date such as
    ``'2024-01-01'`` gives 20240101, which later matches no calendar month.
    A label with anything but digits and dashes fails the job, whatever the
    session's ANSI mode, instead of silently dropping enrollment.
    """
    c = F.col(label) if isinstance(label, str) else label
    digits = F.replace(c.cast("string"), F.lit("-"), F.lit(""))
    return (F.when(digits.rlike(r"\A[0-9]+\z"), digits.cast("int"))
            .when(digits.isNotNull(), F.raise_error(F.concat(F.lit("not a month label: "), c)).cast("int")))


def service_date(primary: Column | str, fallback: Column | str) -> Column:
    """First available date: the line date, else the header date."""
    p = F.col(primary) if isinstance(primary, str) else primary
    f = F.col(fallback) if isinstance(fallback, str) else fallback
    return F.coalesce(p, f).cast("date")


def month_index(year_month_int: Column | str) -> Column:
    """A ``YYYYMM`` month as a running number, so that months can be subtracted."""
    m = F.col(year_month_int) if isinstance(year_month_int, str) else year_month_int
    return F.floor(m / 100).cast("int") * 12 + m % 100


def index_month(index: Column | str) -> Column:
    """The ``YYYYMM`` integer of a running month number, the inverse of ``month_index``."""
    i = (F.col(index) if isinstance(index, str) else index) - 1
    return (F.floor(i / 12) * 100 + i % 12 + 1).cast("int")


def zero_fill(value: Column | str, data_type: str = "decimal(18,2)") -> Column:
    """Replace a missing measure by zero of the same type; negatives stay."""
    c = F.col(value) if isinstance(value, str) else value
    return F.coalesce(c, F.lit(0).cast(data_type))


def missing_code(code: Column | str) -> Column:
    """True when a code is NULL or exactly ''. A code of spaces is not missing."""
    c = F.col(code) if isinstance(code, str) else code
    return F.nullif(c, F.lit(BLANK)).isNull()


def field_applicability(claim_type: Column | str, required: str | None) -> Column:
    """Whether a field applies to a line of the given claim type.

    Ungated fields (``required`` is None) always apply. A gated field applies
    when the claim type equals ``required`` exactly, or when the claim type
    is NULL: the test is ``claim_type <> required``, which is unknown, not
    true, for NULL.
    """
    if required is None:
        return F.lit(True)
    c = F.col(claim_type) if isinstance(claim_type, str) else claim_type
    return F.coalesce(c == F.lit(required), F.lit(True))


def mapping_status(applicable: Column, code: Column, matched: Column) -> Column:
    """One of 'not_applicable', 'null', 'valid', 'invalid'; the first rule wins."""
    return (
        F.when(~applicable, F.lit("not_applicable"))
        .when(missing_code(code), F.lit("null"))
        .when(matched, F.lit("valid"))
        .otherwise(F.lit("invalid"))
    )


def blank_key(c: Column | str) -> Column:
    """A series key as joins compare it: NULL and '' become the same value."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit(BLANK))


def ratio(numerator: Column | str, denominator: Column | str, scale: float = 1.0) -> Column:
    """``numerator * scale / denominator`` in double precision, NULL on a zero divisor.

    Both operands are cast to double before dividing, so decimal sums never
    widen to ``decimal(38, x)`` and results are not rounded.
    """
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    num = n.cast("double")
    if scale != 1.0:
        num = num * F.lit(float(scale))
    return F.when(d != 0, num / d.cast("double"))
