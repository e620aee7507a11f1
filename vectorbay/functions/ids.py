"""Point ids: checking, canonical spelling and ordering, as Spark Columns.

A raw id is the JSON token the client sent. Two kinds are valid:

* an integer token from 0 to 2^53 - 1, canonically its decimal text;
* a JSON string holding a UUID of 32 hex digits, with or without the four
  hyphens, either bare, wrapped in braces or prefixed ``urn:uuid:`` (any
  case); canonically lower-case and hyphenated.

Everything else (negative or fractional numbers, booleans, numeric
strings, lists, ``NaN``, null) is invalid and canonicalises to null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_INT_ID = 9007199254740991  # 2^53 - 1, the largest integer id

_HEX = "[0-9a-fA-F]"
_HYPHENATED = f"{_HEX}{{8}}-{_HEX}{{4}}-{_HEX}{{4}}-{_HEX}{{4}}-{_HEX}{{12}}"
_SIMPLE = f"{_HEX}{{32}}"
_CORE = f"(?:{_HYPHENATED}|{_SIMPLE})"
# A quoted UUID: bare, braced, or after a case-insensitive urn:uuid: prefix.
UUID_TOKEN = f'^"(?:{_CORE}|\\{{{_CORE}\\}}|[uU][rR][nN]:[uU][uU][iI][dD]:{_CORE})"$'
CANONICAL_TOKEN = '^"[0-9a-f]{8}-(?:[0-9a-f]{4}-){3}[0-9a-f]{12}"$'  # most UUIDs are sent as they are kept
INT_TOKEN = "^(?:0|[1-9][0-9]*)$"


def _is_int_token(raw: Column) -> Column:
    digits = F.length(raw)
    return raw.rlike(INT_TOKEN) & (
        (digits < 16) | ((digits == 16) & (raw <= F.lit(str(MAX_INT_ID)))))


def id_kind(raw: Column) -> Column:
    """``integer``, ``uuid`` or ``invalid`` for a raw id token (null counts as invalid)."""
    return (F.when(raw.isNull(), F.lit("invalid"))
            .when(_is_int_token(raw), F.lit("integer"))
            .when(raw.rlike(UUID_TOKEN), F.lit("uuid"))
            .otherwise(F.lit("invalid")))


def _uuid_canonical(raw: Column) -> Column:
    hexits = F.lower(F.regexp_replace(
        F.regexp_replace(raw, '^"(?:[uU][rR][nN]:[uU][uU][iI][dD]:)?\\{?|\\}?"$', ""), "-", ""))
    return F.concat_ws(
        "-",
        F.substring(hexits, 1, 8), F.substring(hexits, 9, 4), F.substring(hexits, 13, 4),
        F.substring(hexits, 17, 4), F.substring(hexits, 21, 12))


def canonical_id(raw: Column) -> Column:
    """Canonical spelling of a raw id token, or null when it is invalid."""
    return (F.when(_is_int_token(raw), raw)
            .when(raw.rlike(CANONICAL_TOKEN), F.substring(raw, 2, 36))
            .when(raw.rlike(UUID_TOKEN), _uuid_canonical(raw)))


def id_is_uuid(canonical: Column) -> Column:
    """True for a canonical UUID, false for a canonical integer id."""
    return F.length(canonical) == 36


def id_sort_cols(canonical: Column) -> list[Column]:
    """Sort keys that put integer ids first, numerically, then UUIDs in byte order."""
    is_uuid = id_is_uuid(canonical)
    return [
        is_uuid.asc(),
        F.when(~is_uuid, canonical.cast("long")).asc(),
        F.when(is_uuid, canonical).asc(),
    ]


def id_sort_key(canonical: Column) -> Column:
    """One orderable struct with the ordering of :func:`id_sort_cols`."""
    is_uuid = id_is_uuid(canonical)
    return F.struct(
        is_uuid.alias("u"),
        F.when(~is_uuid, canonical.cast("long")).alias("n"),
        F.when(is_uuid, canonical).alias("s"),
    )


def derived_uuid(*parts: Column) -> Column:
    """A stable, lower-case hyphenated UUID derived from the given key columns.

    Used for rows sent without an id: the id depends only on the row's own
    key, so recomputing a task, restarting a stream or rerunning the job
    gives the same id every time.
    """
    h = F.md5(F.concat_ws("\u0001", *[p.cast("string") for p in parts]))
    # Mark as a version-4, RFC 4122 variant UUID.
    variant = F.element_at(
        F.array(*[F.lit(c) for c in "89ab"]),
        (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8), F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12))
