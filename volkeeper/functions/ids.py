"""Short IDs: 60 bits encoded as 12 lowercase base32 characters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

SHORT_ID_LENGTH = 12

# The RFC 4648 base32 alphabet, and the digits that `conv` emits for the same values.
_BASE32_ALPHABET = "abcdefghijklmnopqrstuvwxyz234567"
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"

UUID_PATTERN = (
    "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
)
_UUID_V4_PATTERN = "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-4[0-9a-fA-F]{3}-[89abAB][0-9a-fA-F]{3}-[0-9a-fA-F]{12}"


def uuid_to_short_id(uuid: str) -> Column:
    """Encode the time field of a version 4 UUID as a short ID; null for any other string."""
    time_field = (
        f"substr({uuid}, 16, 3) || substr({uuid}, 10, 4) || substr({uuid}, 1, 8)"
    )
    return expr(
        rf"IF({uuid} RLIKE r'\A{_UUID_V4_PATTERN}\z', {_hex_to_base32_sql(time_field)}, NULL)"
    )


def generate_short_id(seed: str, salt: str = "0") -> Column:
    """Generate a pseudorandom short ID that is deterministic across task retries."""
    return expr(
        _hex_to_base32_sql(f"hex(shiftrightunsigned(xxhash64({seed}, {salt}), 4))")
    )


def is_uuid_like(text: str) -> Column:
    """Check whether a string is 32 hex digits, ignoring hyphens."""
    return expr(rf"replace({text}, '-', '') RLIKE r'\A[0-9a-fA-F]{{32}}\z'")


def _hex_to_base32_sql(hex_digits: str) -> str:
    digits = f"lpad(conv({hex_digits}, 16, 32), {SHORT_ID_LENGTH}, '0')"
    return f"translate({digits}, '{_CONV_DIGITS}', '{_BASE32_ALPHABET}')"
