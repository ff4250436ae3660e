"""Scalar Column expressions.

All are built from Spark's own functions, so they stay inside whole-stage
code generation. Parsing uses the ``try_`` family: bad input becomes null
instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditlens.functions.rules import GRADE_SCORES, SGD_RATES, LabelRules


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sgd_rate(currency: str | Column, rates: dict[str, str] | None = None, *,
             as_decimal: bool = True) -> Column:
    """Rate converting an amount in ``currency`` to SGD.

    Matching is exact (``'usd'`` is not ``'USD'``); a currency that is missing
    from ``rates`` or null has rate 1. Decimal rates keep money sums exact.
    """
    rates = SGD_RATES if rates is None else rates
    cur = _col(currency)
    one = F.lit(Decimal("1")) if as_decimal else F.lit(1.0)
    expr = one
    for code, rate in reversed(list(rates.items())):
        value = F.lit(Decimal(rate)) if as_decimal else F.lit(float(rate))
        expr = F.when(cur == F.lit(code), value).otherwise(expr)
    return expr


def convert_currency(amount: str | Column, currency: str | Column, rates: dict[str, str] | None = None, *,
                     as_decimal: bool = True) -> Column:
    """``amount`` converted to SGD with :func:`sgd_rate`."""
    return _col(amount) * sgd_rate(currency, rates, as_decimal=as_decimal)


def scaled_sgd(amount: str | Column, currency: str | Column, rates: dict[str, str] | None = None, *,
               amount_scale: int = 2, rate_scale: int = 4) -> Column:
    """Exact SGD amount as a whole decimal: ``amount * rate * 10**(amount_scale + rate_scale)``.

    Sums of whole decimals do not depend on the order of rows and hold the
    largest amounts. A rate with more than ``rate_scale`` decimals is refused
    instead of rounded. Divide by :func:`money_scale` to read.
    """
    rates = SGD_RATES if rates is None else rates
    scaled = {code: Decimal(rate).scaleb(rate_scale) for code, rate in rates.items()}
    if any(value != int(value) for value in scaled.values()):
        raise ValueError(f"a rate has more than {rate_scale} decimals: {rates}")
    cur = _col(currency)
    basis = F.lit(10 ** rate_scale)
    for code, value in reversed(list(scaled.items())):
        basis = F.when(cur == F.lit(code), F.lit(int(value))).otherwise(basis)
    units = (_col(amount) * F.lit(10 ** amount_scale)).cast("decimal(20,0)")
    return units * basis.cast("decimal(10,0)")


def money_scale(amount_scale: int = 2, rate_scale: int = 4) -> int:
    """Divisor turning a :func:`scaled_sgd` amount back into SGD."""
    return 10 ** (amount_scale + rate_scale)


def month_lag(anchor: str | Column, date: str | Column) -> Column:
    """Whole calendar months from ``date`` to ``anchor``, ignoring the day.

    28 February to 1 March is one month. ``months_between`` would give a
    fraction and ``timestampdiff`` zero, so neither is used.
    """
    a, d = _col(anchor), _col(date)
    return ((F.year(a) - F.year(d)) * 12 + (F.month(a) - F.month(d))).cast("int")


def safe_divide(num: str | Column, den: str | Column, on_zero: str = "null") -> Column:
    """``num / den`` that survives a zero denominator.

    ``on_zero="null"`` gives null; ``on_zero="inf"`` gives +/-infinity by the
    sign of the numerator and null for 0/0. Null operands give null.
    """
    n, d = _col(num).cast("double"), _col(den).cast("double")
    if on_zero == "null":
        return F.try_divide(n, d)
    if on_zero == "inf":
        signed_inf = (F.when(n > 0, F.lit(float("inf")))
                      .when(n < 0, F.lit(float("-inf"))))
        return F.when(d == 0, signed_inf).otherwise(F.try_divide(n, d))
    raise ValueError(f"on_zero must be 'null' or 'inf', not {on_zero!r}")


def nan_to_null(c: str | Column) -> Column:
    """Missing in the SQL sense: NaN becomes null, so it never poisons an aggregate."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


#: A decimal number with an optional exponent. Casts alone also read Java's ``12d``, ``3f`` and hexadecimal forms.
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def to_number(text: str | Column, *, trim: bool = True) -> Column:
    """Text read as a double if it is a decimal number; ``'-'``, empty, junk and non-finite values become null."""
    t = _col(text)
    if trim:
        t = F.trim(t)
    value = F.when(t.rlike(_DECIMAL), t.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def to_integer(text: str | Column) -> Column:
    """Text read as an integer, else null."""
    return F.trim(_col(text)).try_cast("int")


def parse_date(text: str | Column, formats: tuple[str, ...] | list[str]) -> Column:
    """Text read as a date with the first of ``formats`` that parses the whole value."""
    t = _col(text)
    return F.coalesce(*[F.try_to_date(t, f) for f in formats])


def is_blank(text: str | Column) -> Column:
    """True for null, empty or all-space text."""
    t = _col(text)
    return t.isNull() | (F.trim(t) == F.lit(""))


def label_kept(label: str | Column, rules: LabelRules) -> Column:
    """True when ``label`` contains an include phrase and is not an exact exclusion."""
    lab = _col(label)
    contains = reduce(lambda a, b: a | b, [lab.contains(p) for p in rules.include])
    kept = contains
    if rules.exclude:
        kept = kept & ~lab.isin(list(rules.exclude))
    return F.coalesce(kept, F.lit(False))


def canonical_label(label: str | Column, rules: LabelRules) -> Column:
    """Metric named by the first matching rule, else null (ordered ``when`` chain)."""
    lab = _col(label)
    expr = None
    for rule in rules.rules:
        tests = [lab.startswith(p) if rule.match == "prefix" else lab.contains(p) for p in rule.phrases]
        cond = reduce(lambda a, b: a | b, tests)
        expr = F.when(cond, F.lit(rule.metric)) if expr is None else expr.when(cond, F.lit(rule.metric))
    return expr


def line_item_metric(label: str | Column, rules: LabelRules) -> Column:
    """Metric of a kept label, null when the label is dropped or matches no rule."""
    return F.when(label_kept(label, rules), canonical_label(label, rules))


def grade_score(grade: str | Column, scale: dict[str, int] | None = None) -> Column:
    """Ordinal score of a grade by exact match; anything else is null."""
    scale = GRADE_SCORES if scale is None else scale
    g = _col(grade)
    expr = None
    for name, score in scale.items():
        cond = g == F.lit(name)
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return expr.cast("int")


def worst_grade(first: str | Column, second: str | Column, *, skip_nulls: bool = False) -> Column:
    """The worse (higher) of two scores.

    By default the second wins only when it is known and greater, so a missing
    first score gives null. ``skip_nulls=True`` ignores a missing score.
    """
    a, b = _col(first), _col(second)
    if skip_nulls:
        return F.greatest(a, b)
    return F.when(b > a, b).otherwise(a)


def history_prefix(history: str | Column, months: int = 6) -> Column:
    """First ``months`` characters of a one-character-per-month history; null reads as empty."""
    return F.substring(F.coalesce(_col(history), F.lit("")), 1, months)


def contains_flag(text: str | Column, phrase: str) -> Column:
    """1 when ``text`` contains ``phrase`` (case-sensitive), else 0, also for null."""
    return F.coalesce(_col(text).contains(phrase), F.lit(False)).cast("int")


def char_at_is(text: str | Column, position: int, char: str) -> Column:
    """1 when the 1-based ``position`` of ``text`` holds ``char``; short or null text gives 0."""
    return F.coalesce(F.substring(_col(text), position, 1) == F.lit(char), F.lit(False)).cast("int")
