"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters U+0000 to U+0020 that a value trim removes from both ends.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x00, 0x21))

_TWO_POW_31 = 2147483648
_TWO_POW_32 = 4294967296


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_literal(value: Column | str, needle: str) -> Column:
    """True when ``value`` contains ``needle`` as a literal, case-sensitive
    substring.  Null when ``value`` is null; an empty needle matches any value."""
    return _col(value).contains(F.lit(needle))


def upper_full(value: Column | str) -> Column:
    """Upper case by full Unicode case mapping, with no locale tailoring:
    one character may become several (``ß`` to ``SS``, ``ﬁ`` to ``FI``).

    ``upper`` on a plain string follows the JVM's default locale for
    non-ASCII text, so a Turkish-locale executor would turn ``i`` into
    ``İ``.  Upper-casing under the root-locale ``UNICODE`` collation gives the
    same result on every machine; the value is collated back to the default
    binary collation so comparisons and joins stay byte-wise."""
    root = F.collate(_col(value), "UNICODE")
    return F.collate(F.upper(root), "UTF8_BINARY")


def trimmed_utf16_length(value: Column | str) -> Column:
    """Length in UTF-16 code units after stripping U+0000..U+0020 from both
    ends; a null value counts 0.

    Spark's ``length`` counts code points, so an astral character would count
    1 instead of 2; encoding to UTF-16 and halving the byte count gives code
    units.  ``btrim`` with an explicit set leaves U+00A0, U+0085 and the other
    Unicode spaces alone, which a regex ending in ``$`` or Java's ``strip``
    would not.
    """
    trimmed = F.btrim(_col(value), F.lit(CONTROL_AND_SPACE))
    units = F.octet_length(F.encode(trimmed, "UTF-16BE")) / F.lit(2)
    return F.coalesce(units.cast("int"), F.lit(0))


def wrap_int32(total: Column | str) -> Column:
    """Wrap a 64-bit sum to a signed 32-bit integer, as 32-bit addition
    overflows (2147483648 becomes -2147483648)."""
    shifted = F.pmod(_col(total).cast("long") + F.lit(_TWO_POW_31), F.lit(_TWO_POW_32))
    return (shifted - F.lit(_TWO_POW_31)).cast("int")


def epoch_millis(ts: Column | str) -> Column:
    """Timestamp to epoch milliseconds (truncating any sub-millisecond part)."""
    return F.unix_millis(_col(ts))


def base_key(key: Column | str) -> Column:
    """A key without Unicode white space at its ends and without leading zeros:
    a ``0`` at the start goes when a digit follows it."""
    inner = F.regexp_replace(_col(key), r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")
    return F.regexp_replace(inner, r"\A0+(?=[0-9])", "")


def audit_line(label: Column | str, key: Column | str, value: Column | str) -> Column:
    """``<label> - key: <key> - value: <value>``, writing null as ``null``."""
    return F.concat(
        _col(label),
        F.lit(" - key: "),
        F.coalesce(_col(key), F.lit("null")),
        F.lit(" - value: "),
        F.coalesce(_col(value), F.lit("null")),
    )
