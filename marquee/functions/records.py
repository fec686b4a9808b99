"""Decoding lookup-service JSON bodies into maps and detail columns.

Bodies are decoded with Spark's JSON reader into ``map<string,string>``:
string values stay as they are, JSON null becomes null, and numbers,
booleans, arrays and objects become minified JSON text that keeps key order
and non-ASCII characters. Upper-casing, column selection and collision checks
are array expressions over that map, so a record never leaves the JVM.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# The columns of the details table, in table order: one per upper-cased key
# of a movie record.
DETAIL_COLUMNS = [
    "TITLE", "YEAR", "RATED", "RELEASED", "RUNTIME", "GENRE", "DIRECTOR", "WRITER",
    "ACTORS", "PLOT", "LANGUAGE", "COUNTRY", "AWARDS", "POSTER", "RATINGS", "METASCORE",
    "IMDBRATING", "IMDBVOTES", "IMDBID", "TYPE", "DVD", "BOXOFFICE", "PRODUCTION",
    "WEBSITE", "RESPONSE",
]

MAP_TYPE = "map<string,string>"

# A key that no body holds; it marks the end of the text that the JSON reader is given.
_END = f"end-{uuid.uuid4().hex}"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_object(body: Column | str) -> Column:
    """The body's top-level keys mapped to text, or null when it is not one JSON object.

    Spark's reader stops after the first complete value. The body is therefore
    read as the first of exactly two array elements, the second being a mark of our
    own, so text after its closing brace makes it invalid. A repeated key keeps its
    last value.
    """
    parsed = F.from_json(F.concat(F.lit("["), _col(body), F.lit(f',{{"{_END}":""}}]')), f"array<{MAP_TYPE}>", _STRICT)
    whole = F.transform(F.array(parsed), lambda p: F.when(
        (F.size(p) == 2) & F.map_contains_key(F.get(p, F.lit(1)), F.lit(_END)), F.get(p, F.lit(0))))
    one = F.transform(whole, _last_values)
    return F.get(one, F.lit(0))


def _last_values(fields: Column) -> Column:
    """The map with one entry for each key, in order of first appearance."""
    keys = F.array_distinct(F.map_keys(fields))
    last = F.transform(keys, lambda k: F.struct(k.alias("key"), F.element_at(
        F.filter(F.map_entries(fields), lambda e: e["key"] == k), -1)["value"].alias("value")))
    return F.when(F.size(keys) == F.size(F.map_keys(fields)), fields).otherwise(F.map_from_entries(last))


def upper_keys(fields: Column) -> Column:
    """The map's keys upper-cased, in body order."""
    return F.transform(F.map_keys(fields), lambda k: F.upper(k))


def field_for(fields: Column, uppers: Column, column: str) -> Column:
    """The value of the first key whose upper-case form is ``column``."""
    pos = F.array_position(uppers, F.lit(column))
    return F.when(pos > 0, F.element_at(F.map_values(fields), pos.cast("int")))


def detail_values(fields: Column, uppers: Column) -> list[Column]:
    """The 25 detail columns of a decoded record, null where the key is absent."""
    return [field_for(fields, uppers, c).alias(c) for c in DETAIL_COLUMNS]


def extra_keys(uppers: Column) -> Column:
    """Sorted distinct upper-cased keys that are not detail columns."""
    known = F.array(*[F.lit(c) for c in DETAIL_COLUMNS])
    return F.array_sort(F.array_distinct(F.filter(uppers, lambda u: ~F.array_contains(known, u))))


def has_collision(uppers: Column) -> Column:
    """True when two keys of one record upper-case alike."""
    return F.size(F.array_distinct(uppers)) < F.size(uppers)


def colliding_keys(uppers: Column) -> Column:
    """Sorted upper-cased keys that two or more keys of one record share."""
    return F.array_sort(F.array_distinct(F.filter(uppers, lambda u: F.size(F.filter(uppers, lambda v: v == u)) > 1)))


def fits_details(uppers: Column) -> Column:
    """A record fits the details table: no collisions and only known columns."""
    return (~has_collision(uppers)) & (F.size(extra_keys(uppers)) == 0)


def is_movie(fields: Column) -> Column:
    """The record's "Type" key (exact case) holds exactly the string movie."""
    return F.coalesce(F.try_element_at(fields, F.lit("Type")) == F.lit("movie"), F.lit(False))


def is_settled(status: Column | str, fields: Column) -> Column:
    """A response settles its key: status 200 with a JSON object body."""
    return F.coalesce((_col(status) == 200) & fields.isNotNull(), F.lit(False))
