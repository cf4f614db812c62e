"""Twelve-character IDs, generated deterministically so that they are stable across retries and replays."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    conv,
    lit,
    lpad,
    pmod,
    shiftleft,
    translate,
    when,
    xxhash64,
)

ID_LENGTH = 12

# Twelve base-36 digits hold 62 bits: a flag for hashed IDs, then the submission ID and the entry number.
_SUBMISSION_BITS = 41
_ENTRY_BITS = 20
_HASHED = 1 << (_SUBMISSION_BITS + _ENTRY_BITS)


def format_discourse_id(number: Column) -> Column:
    """Encode a number below 36**12 as a zero-padded, lowercase base-36 string."""
    # Avoid ``lower``, which takes seconds to load the Unicode case tables in each new JVM.
    return translate(
        _to_padded_base(number, 36), string.ascii_uppercase, string.ascii_lowercase
    )


def format_essay_id(number: Column) -> Column:
    """Encode a number below 16**12 as a zero-padded, uppercase hexadecimal string."""
    return _to_padded_base(number, 16)


def fits_packed_id(submission_id: Column, entry_no: Column) -> Column:
    """Check whether ``make_entry_id`` can bit-pack both values into a collision-free ID."""
    return submission_id.between(0, (1 << _SUBMISSION_BITS) - 1) & (
        entry_no < (1 << _ENTRY_BITS)
    )


def make_entry_id(submission_id: Column, entry_no: Column) -> Column:
    """Build the discourse ID for a submission entry. Uses only the current row, so it is safe for streaming.

    Submission IDs up to two trillion with up to a million entries each are bit-packed without collisions.
    Out-of-range values are hashed into the other half of the ID space, and the jobs check those for collisions.
    """
    packed = shiftleft(submission_id, _ENTRY_BITS) + entry_no
    hashed = pmod(xxhash64(submission_id, entry_no), lit(_HASHED)) + _HASHED
    return format_discourse_id(
        when(fits_packed_id(submission_id, entry_no), packed).otherwise(hashed)
    )


def _to_padded_base(number: Column, base: int) -> Column:
    return lpad(conv(number.cast("string"), 10, base), ID_LENGTH, "0")
