"""JSON column helpers.

Spark's JSON readers are lenient: they accept single quotes and stop after
the first complete value, ignoring trailing text.  The feed's bodies must be
exactly one JSON value, so ``is_complete_json`` checks that strictly while
staying inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A marker appended after the body.  A body that is one complete JSON value
# parses, together with the marker, into a two-element array whose second
# element is the marker; truncated text or trailing garbage cannot.
_END_MARKER = "\\u0000matchmart:end-of-document"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}


def is_complete_json(body: Column) -> Column:
    """True when ``body`` is exactly one JSON value, white space around it allowed."""
    wrapped = F.concat(F.lit("["), body, F.lit(f',"{_END_MARKER}"]'))
    parsed = F.from_json(wrapped, "array<string>", _STRICT_JSON)
    marker = F.lit(_END_MARKER.replace("\\u0000", "\u0000"))
    return F.coalesce((F.size(parsed) == 2) & (F.element_at(parsed, 2) == marker), F.lit(False))


def canonical_json(text: Column) -> Column:
    """A canonical spelling of a JSON value, so values compare by content.

    Object keys are sorted and white space removed; text that is not JSON is
    returned unchanged.
    """
    return F.coalesce(F.to_json(F.try_parse_json(text)), text)


def json_whole_number(variant: Column, path: str) -> Column:
    """The member at ``path`` as a whole number.

    Accepts an integral JSON number or a string of digits; anything else
    (fractions, other strings, booleans, objects, a missing member) is null.
    """
    kind = F.schema_of_variant(F.try_variant_get(variant, path, "variant"))
    as_decimal = F.try_variant_get(variant, path, "decimal(38,6)")
    as_text = F.try_variant_get(variant, path, "string")
    number = F.when(
        kind.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL.*)$") & (as_decimal == F.floor(as_decimal)),
        as_decimal.cast("bigint"),
    )
    digits = F.when((kind == "STRING") & F.trim(as_text).rlike("^[+-]?[0-9]+$"), F.trim(as_text).try_cast("bigint"))
    return F.coalesce(number, digits)


def parse_fraction(text: Column) -> Column:
    """Decimal text such as ``0.45``, ``1.50`` or ``2`` as a double; other text is null."""
    return F.trim(text).try_cast("decimal(38,18)").cast("double")


def variant_fraction(variant_member: Column) -> Column:
    """A fraction sent either quoted or as a bare number, as a double."""
    kind = F.schema_of_variant(variant_member)
    as_text = F.try_variant_get(variant_member, "$", "string")
    return F.when(kind.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL.*|DOUBLE|FLOAT|STRING)$"), parse_fraction(as_text))

