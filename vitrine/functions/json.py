"""Strict JSON typing on top of Spark's VARIANT type.

The collection API sends loosely typed JSON: an integer field may arrive as a
string, a decimal or an object.  The stored tables want a value only when the
JSON token has the expected kind, so every accessor here checks the variant's
own type before converting -- a plain cast would turn ``"2"`` into ``2``.

All helpers are built-in expressions (no Python UDF), so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Variant type names that mean "a JSON number".
_INTEGER_KIND = "BIGINT"

# ISO-8601 date-time patterns with an explicit UTC offset, as sent in
# ``lastupdate`` (for example 2025-11-02T10:00:00-0400): seconds and a fraction of
# up to nine digits may be left out; the offset is +hh:mm, +hhmm, +hh or Z.
ISO_INSTANT_PATTERNS = tuple(
    f"yyyy-MM-dd'T'HH:mm[:ss][.SSSSSSSSS]{offset}" for offset in ("XXX", "XX", "X"))


def last_repeated_key_counts(df: DataFrame) -> DataFrame:
    """``df``, in whose session objects that repeat a key are parsed, the last value counting.

    Without this setting Spark takes such text for malformed.  It is fixed when an
    expression is built, so callers pass a frame through here before they parse.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def parse_json_text(text: Column) -> Column:
    """Parse JSON text into a VARIANT; malformed or null text gives null."""
    return F.try_parse_json(text)


def _kind(value: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(value, path, "variant"))


def is_json_object(value: Column) -> Column:
    """True when the variant holds a JSON object (``{...}``).

    Only objects convert to a struct; the probe field is VARIANT-typed so no
    member value can make the conversion fail, and only one key is looked up
    instead of describing the whole object.
    """
    probe = F.try_variant_get(value, "$", "struct<is_object_probe: variant>")
    return F.coalesce(probe.isNotNull(), F.lit(False))


def json_bigint(value: Column, path: str = "$") -> Column:
    """The field as BIGINT when it is a JSON integer that fits, else null."""
    return F.when(_kind(value, path) == _INTEGER_KIND,
                  F.try_variant_get(value, path, "bigint"))


def json_int(value: Column, path: str = "$") -> Column:
    """The field as INT when it is a JSON integer that fits, else null."""
    return F.when(_kind(value, path) == _INTEGER_KIND,
                  F.try_variant_get(value, path, "int"))


def json_string(value: Column, path: str = "$") -> Column:
    """The field as text when it is a JSON string, else null."""
    return F.when(_kind(value, path) == "STRING",
                  F.try_variant_get(value, path, "string"))


def json_double(value: Column, path: str = "$") -> Column:
    """The field as DOUBLE when it is any JSON number (integers widen)."""
    kind = _kind(value, path)
    is_number = (kind == _INTEGER_KIND) | kind.startswith("DECIMAL") | \
        kind.isin("DOUBLE", "FLOAT")
    return F.when(is_number, F.try_variant_get(value, path, "double"))


def iso_instant(text: Column) -> Column:
    """The instant an ISO-8601 text with a UTC offset denotes; else null."""
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(p)) for p in ISO_INSTANT_PATTERNS])
