"""Expressions for HTTP headers, stored in wire order as ``array<struct<name, value>>``.

Header names are case-insensitive. If a name is duplicated, the first occurrence is used.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowwarden.functions.jsontext import keep_first_per_key, find_member


def _header_entries(headers: Column) -> Column:
    named = F.filter(headers, lambda header: header["name"].isNotNull())
    return F.transform(
        named,
        lambda header: F.struct(
            F.lower(header["name"]).alias("key"), header["value"].alias("value")
        ),
    )


def header_value(headers: Column, name: str, default: str) -> Column:
    """Look up a header value by lowercase name, returning ``default`` if it is missing or null."""
    return F.coalesce(
        find_member(_header_entries(headers), name)["value"], F.lit(default)
    )


def headers_json(headers: Column) -> Column:
    """Serialize the headers as a JSON object mapping each lowercase name to its first value."""
    return F.coalesce(
        F.to_json(F.map_from_entries(keep_first_per_key(_header_entries(headers)))),
        F.lit("{}"),
    )
