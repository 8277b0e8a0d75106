"""Column helpers for decoding delivered event payloads with Spark built-ins.

A record's ``data`` is base64 text of UTF-8 JSON.  Each step that can fail is
a ``try_`` function or a guarded expression, so one bad record marks itself
and never stops its batch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

B64_NOT_ALPHABET = r"[^A-Za-z0-9+/=]"
# Whole quads followed by a finished padding group: decoding stops there.
B64_PADDED_PREFIX = r"^((?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=))"
B64_UNPADDED = r"^(?:[A-Za-z0-9+/]{4})*$"
# Alphabet characters with at most two trailing pads: canonical when the length is a multiple of 4.
B64_PLAIN = r"^[A-Za-z0-9+/]*={0,2}$"

# Text that Python's float() accepts: decimals with optional exponent and
# digit-separating underscores, nan, inf and infinity, in any case.
_DIGITS = r"\d(?:_?\d)*"
FLOAT_TEXT = (r"(?i)^\s*[+-]?(?:(?:" + _DIGITS + r"(?:\.(?:" + _DIGITS + r")?)?|\." + _DIGITS + r")"
              r"(?:e[+-]?" + _DIGITS + r")?|nan|inf|infinity)\s*$")
INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"
# Closing element appended after a payload so that trailing text is detected.
END_MARK = "<end-of-payload>"


def base64_bytes(data: Column) -> Column:
    """Decode base64 text; NULL when it is not base64.

    Characters outside the alphabet are ignored, decoding stops after a
    finished padding group, and unpadded text must be whole quads.
    """
    cleaned = F.regexp_replace(data, B64_NOT_ALPHABET, "")
    prefix = F.regexp_extract(cleaned, B64_PADDED_PREFIX, 1)
    repaired = (F.when(prefix != F.lit(""), prefix)
                .when(cleaned.rlike(B64_UNPADDED), cleaned))
    # Well-formed text (nearly all records) takes one cheap check instead of three regexes.
    plain = (F.length(data) % 4 == 0) & data.rlike(B64_PLAIN)
    return F.unbase64(F.when(plain, data).otherwise(repaired))


def utf8_text(raw: Column) -> Column:
    """Bytes as text, NULL when they are not valid UTF-8."""
    return F.try_validate_utf8(raw.cast("string"))


def wrap_for_parse(text: Column) -> Column:
    """Parse ``[<text>,"<end mark>"]``; :func:`single_value` then checks its shape.

    Spark's JSON parser ignores text after the first value, so a payload is
    parsed as the first element of a two-element array: trailing junk, a
    second value or a stray bracket all break that shape.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]')))


def single_value(wrapped: Column) -> Column:
    """The payload's JSON value when the wrapped parse has the expected shape, else NULL."""
    # Exactly two elements: the marker second and nothing at index 2 (a JSON null
    # there would be a variant null, not a missing element).
    ok = ((F.try_variant_get(wrapped, "$[1]", "string") == F.lit(END_MARK))
          & F.try_variant_get(wrapped, "$[2]", "variant").isNull())
    return F.when(ok, F.variant_get(wrapped, "$[0]", "variant"))


def json_kind(v: Column) -> Column:
    """OBJECT, ARRAY, STRING, BOOLEAN, VOID (JSON null) or a number type such as BIGINT."""
    return F.substring_index(F.schema_of_variant(v), "<", 1)


def field_variant(v: Column, name: str) -> Column:
    """A top-level field as a VARIANT: SQL NULL when absent, a variant null for JSON null."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def is_present(fv: Column) -> Column:
    """Present, not JSON null and not the empty string (0, false and " " count as present)."""
    return F.coalesce(F.try_variant_get(fv, "$", "string") != F.lit(""), F.lit(False))


def variant_text(fv: Column) -> Column:
    """Text of a value: a string as is, anything else in its JSON spelling, NULL for null."""
    kind = json_kind(fv)
    return (F.when(kind == F.lit("STRING"), F.try_variant_get(fv, "$", "string"))
            .when(kind != F.lit("VOID"), F.to_json(fv)))


def variant_number(fv: Column) -> Column:
    """A value converted to DOUBLE as Python's float() would; NULL when it cannot be.

    Numbers and booleans convert directly; text must read as a float
    (surrounding spaces, NaN and infinities allowed).
    """
    kind = json_kind(fv)
    text = F.try_variant_get(fv, "$", "string")
    from_text = F.when(text.rlike(FLOAT_TEXT), F.regexp_replace(text, "_", "").try_cast("double"))
    return (F.when(kind == F.lit("STRING"), from_text)
            .when(kind.isin("OBJECT", "ARRAY", "VOID"), F.lit(None).cast("double"))
            .otherwise(F.try_variant_get(fv, "$", "double")))


def variant_integral(fv: Column) -> Column:
    """An integral JSON number, or integer text, as INT; NULL otherwise."""
    kind = json_kind(fv)
    text = F.try_variant_get(fv, "$", "string")
    d = F.try_variant_get(fv, "$", "double")
    is_number = ~kind.isin("OBJECT", "ARRAY", "VOID", "STRING", "BOOLEAN")
    return (F.when(kind == F.lit("STRING"), F.when(text.rlike(INTEGER_TEXT), text.try_cast("int")))
            .when(is_number & (d == F.floor(d)) & d.between(-2147483648.0, 2147483647.0), d.cast("int")))
