"""Display text for lookup views."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_millis_text(ts: Column | str) -> Column:
    """A timestamp as epoch milliseconds in decimal text."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_millis(ts).cast("string")


def _without_exponent(number: Column) -> Column:
    """Text such as ``-1.25E-20`` or ``3.0E38`` written out in full; other text stays."""
    sign = F.when(number.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    mantissa = F.ltrim(F.split_part(number, F.lit("E"), F.lit(1)), F.lit("-"))
    power = F.split_part(number, F.lit("E"), F.lit(2)).try_cast("int")
    whole, part = (F.split_part(mantissa, F.lit("."), F.lit(i)) for i in (1, 2))
    digits = F.rtrim(F.concat(whole, part), F.lit("0"))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    large = F.concat(sign, F.rpad(digits, power + 1, F.lit("0")), F.lit(".0"))
    return F.when(power < 0, small).when(power >= F.length(digits) - 1, large).otherwise(number)


def shortest_decimal_text(value: Column | str, single: bool = True, max_digits: int = 17) -> Column:
    """The shortest plain decimal that reads back as the value, with at least one fractional digit.

    With ``single`` the value is first narrowed to a 32-bit float. The search tries 1, 2, ...
    fractional digits and keeps the first that parses back to the same number, so ``41.0`` stays
    ``41.0`` and a float near 41.20882 prints as ``41.20882``. A value exactly halfway between two
    texts takes the one with the even last digit. Values that need more than ``max_digits``
    fractional digits, or more than 38 in all, are Spark's own text with its exponent written out.

    The search runs in a lambda over a one-element array: spelled out for several columns, its
    generated code would pass the JVM's limit for a method.
    """
    value = F.col(value) if isinstance(value, str) else value
    kind = "float" if single else "double"

    def search(number: Column) -> Column:
        text = F.when(number.isNull(), F.lit(None).cast("string"))
        for digits in range(1, max_digits + 1):
            candidate = F.bround(number.cast("double"), digits).try_cast(f"decimal(38,{digits})")
            text = text.when(candidate.cast(kind) == number, candidate.cast("string"))
        return text.otherwise(_without_exponent(number.cast("string")))

    return F.element_at(F.transform(F.array(value.cast(kind)), search), 1)
