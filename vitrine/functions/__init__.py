"""Column expressions shared by the jobs."""

from vitrine.functions.json import (
    is_json_object,
    json_bigint,
    json_double,
    json_int,
    json_string,
    parse_json_text,
    iso_instant,
)

__all__ = [
    "is_json_object",
    "json_bigint",
    "json_double",
    "json_int",
    "json_string",
    "parse_json_text",
    "iso_instant",
]
