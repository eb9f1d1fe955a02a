"""Surrogate keys of the staging views.

A key is the lower-case hex MD5 of its parts' text forms joined by '-'.  The
text forms follow the warehouse the keys were first computed in, so that keys
stay comparable with tables that system produced: a timestamp is written as
``yyyy-MM-dd HH:mm:ss`` (plus ``.ffffff`` when it has fractional seconds)
followed by ``+00``, and a score as its decimal(38,9) value with exactly nine
decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands in for a NULL part of a surrogate key.
NULL_PART = "_dbt_utils_surrogate_key_null_"


def timestamp_key_text(ts: Column) -> Column:
    """UTC text of a timestamp as the key hashes it, e.g. 2024-01-10 12:00:00+00."""
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.concat(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"), fraction, F.lit("+00"))


def decimal_key_text(dec: Column) -> Column:
    """Plain text of a decimal(38,9) with exactly nine decimals, e.g. 0.630000000."""
    exact = F.abs(dec.cast("decimal(38,9)"))
    whole = F.floor(exact)
    billionths = ((exact % 1).cast("decimal(10,9)") * 1_000_000_000).cast("long").cast("string")
    sign = F.when(dec.cast("decimal(38,9)") < 0, F.lit("-")).otherwise(F.lit(""))
    # Casting a small decimal to a string gives an exponent in some sessions.
    return F.concat(sign, whole.cast("string"), F.lit("."), F.lpad(billionths, 9, "0"))


def surrogate_key(*parts: Column) -> Column:
    """MD5 hex of the parts joined by '-', each NULL part replaced by a sentinel."""
    return F.md5(F.concat_ws("-", *[F.coalesce(p, F.lit(NULL_PART)) for p in parts]))


def row_digest(*cols: Column) -> Column:
    """SHA-256 of the columns' canonical JSON: equal rows (NULL equal to NULL,
    structs compared whole) get equal digests.  Grouping or de-duplicating on
    the 64-character digest instead of the full row keeps long text out of
    shuffles and state."""
    exact = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}  # JSON keeps milliseconds by default
    return F.sha2(F.to_json(F.struct(*cols), exact), 256)
