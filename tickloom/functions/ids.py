"""Deterministic row IDs that are stable across task retries, batch replays and job reruns."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_uuid(namespace: str, *key_cols: Column | str) -> Column:
    """Return a name-based (version 3) UUID string.

    The key columns must be non-null and uniquely identify the row. Only the last may be free text.
    """
    digest = F.md5(F.concat_ws("|", F.lit(namespace), *key_cols))
    # Apply right to left so positions stay valid. Each is (position, text, hex digits replaced).
    for position, text, replace_len in (
        (21, "-", 0),
        (17, "-8", 1),
        (13, "-3", 1),
        (9, "-", 0),
    ):
        digest = F.overlay(digest, F.lit(text), position, replace_len)
    return digest


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, matching how UUIDs are compared."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
