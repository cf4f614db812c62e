"""Text expressions. Only space, tab, CR and LF count as whitespace."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_append,
    array_join,
    col,
    concat,
    endswith,
    left,
    length,
    lit,
    regexp_like,
    regexp_replace,
    replace,
    sha2,
    trim,
    when,
)

from argumark.schemas import DISCOURSE_TYPES, SEPARATOR

# A token is the separator, a run of ASCII letters and digits, or any other non-whitespace character.
TOKEN_PATTERN = r"[A-Za-z0-9]+|\[SEP\]|[^ \t\r\n]"


def has_token(text: Column | str) -> Column:
    return regexp_like(text, lit(r"[^ \t\r\n]"))


def normalize_line_endings(text: Column | str) -> Column:
    """Convert CRLF and CR line endings to LF."""
    return replace(replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse consecutive whitespace into a single space and trim both ends."""
    for character in "\t\r\n":
        text = replace(text, lit(character), lit(" "))
    return trim(regexp_replace(text, "  +", " "))


def text_digest(text: Column | str) -> Column:
    """Return the SHA-256 digest of ``text``, used to compare texts without shuffling their full contents."""
    return sha2(text, 256)


def strip_suffix(name: Column | str, suffix: str) -> Column:
    """Remove ``suffix`` from the end of ``name``, or return null if it does not end with ``suffix``."""
    return when(endswith(name, lit(suffix)), left(name, length(name) - len(suffix)))


def model_text(
    discourse: Column | str, essay: Column | str, separator: str = SEPARATOR
) -> Column:
    """Join the discourse and essay with ``separator`` to form the model input. Return null if either is null."""
    return concat(discourse, lit(f" {separator} "), essay)


def join_lines(texts: Column | str) -> Column:
    """Join an array's non-null strings with LF."""
    return array_join(texts, "\n")


def join_terminated_lines(texts: Column | str) -> Column:
    """Concatenate an array's non-null strings with LF after each. Return an empty string if there are none."""
    return array_join(array_append(texts, lit("")), "\n")


def known_type_or_other(discourse_type: Column) -> Column:
    return when(discourse_type.isin(*DISCOURSE_TYPES), discourse_type).otherwise(
        "Other"
    )


def type_group() -> Column:
    """Return the report grouping key ``type_group``: the discourse type if recognized, otherwise 'Other'."""
    return known_type_or_other(col("discourse_type")).alias("type_group")
