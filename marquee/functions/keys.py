"""Title keys, original-title flags, request URLs and hashed sampling keys.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A title key: two ASCII letters, then 7 or 8 decimal digits (any script's
# decimal digits, as Python's \d allows). One trailing LF is tolerated and
# removed; \z anchors at the true end so CR or a second LF fail.
KEY_PATTERN = r"^([A-Za-z]{2}\p{Nd}{7,8})\n?\z"

# The original-title flag: optional spaces, an optional plus sign, any leading
# zeros, then 1. This is exactly "an integer literal equal to 1".
ORIGINAL_FLAG_PATTERN = r"^ *\+?0*1 *\z"

# Base address of the lookup service; the credential is added by the transport.
LOOKUP_URL_PREFIX = "http://api.filmfacts.test/?i="


def validated_key(key: Column | str) -> Column:
    """The key without one trailing LF when it is well formed, else null."""
    key = F.col(key) if isinstance(key, str) else key
    match = F.regexp_extract(key, KEY_PATTERN, 1)
    return F.when(match != F.lit(""), match)


def is_original(flag: Column | str) -> Column:
    """True when the flag text is an integer literal equal to 1; never raises."""
    flag = F.col(flag) if isinstance(flag, str) else flag
    return F.coalesce(flag.rlike(ORIGINAL_FLAG_PATTERN), F.lit(False))


def percent_encode(value: Column | str) -> Column:
    """Percent-encode text as a URL query value (RFC 3986 unreserved kept)."""
    value = F.col(value) if isinstance(value, str) else value
    encoded = F.url_encode(value)
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))


def request_url(key: Column | str, prefix: str = LOOKUP_URL_PREFIX) -> Column:
    """The lookup URL of a key, without any credential."""
    return F.concat(F.lit(prefix), percent_encode(key))


def seeded_digest(key: Column | str, seed: str = "0") -> Column:
    """Lower-case md5 hex of ``seed:key``; a stable, partition-free sort key."""
    key = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), key))


def digest_prefix_value(digest: Column) -> Column:
    """The first 8 hex digits of a digest as an unsigned 32-bit integer."""
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
