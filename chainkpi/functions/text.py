"""Column expressions for parsing numbers from strings and cleaning social media posts."""

from string import ascii_letters

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_LEADING_INTEGER_PATTERN = r"\A\s*+([+-]?\d+)"

# List the letters explicitly: Java matches an enumerated character class twice as fast as one with ranges.
_SYMBOL_PATTERN = f"[^{ascii_letters} ]"
_EMAIL_PATTERN = r"\S+@\S+"

# Patterns removed from a post during cleaning, in priority order.
#
# Email addresses are matched only where the scan enters a word: at the start of the word or after
# a run of symbols that includes whitespace. If the match fails there, it cannot succeed later in the
# word, and retrying at every letter would take quadratic time on a very long word.
_NOISE_PATTERNS = (
    rf"(?<!\S)#*+{_EMAIL_PATTERN}",
    r"#",
    r"\n",
    r"@\S+",
    r"https?://\S*",
    rf"[^{ascii_letters}\s]*+[^\S ]{_SYMBOL_PATTERN}*+{_EMAIL_PATTERN}",
    rf"{_SYMBOL_PATTERN}+",
)
# Fast path for spans in which no noise pattern can start. Consuming them in one match is seven times faster.
_PLAIN_WORDS_PATTERN = f"(?<![{ascii_letters}])[{ascii_letters} ]* "
_PLAIN_LETTERS_PATTERN = f"[{ascii_letters.replace('h', '')}]+"


def decimal_string_or_empty(text: Column | str) -> Column:
    """Return `text` if the whole string is a decimal number, otherwise an empty string, which casts to null.

    A plain cast would also accept padding, type suffixes and literals such as ``NaN``.
    """
    return F.regexp_extract(text, _DECIMAL_PATTERN, 0)


def to_double(text: Column | str) -> Column:
    return decimal_string_or_empty(text).try_cast("double")


def to_integer(text: Column | str) -> Column:
    """Parse `text` as a 64-bit integer, returning null if it is invalid."""
    return F.regexp_extract(text, _INTEGER_PATTERN, 0).try_cast("bigint")


def leading_integer(text: Column | str) -> Column:
    """Return the leading integer of `text`, or null if there is none. Both ``12.7`` and `` 12 nodes`` give 12."""
    return F.regexp_extract(text, _LEADING_INTEGER_PATTERN, 1).try_cast("bigint")


def clean_text(text: Column | str) -> Column:
    """Reduce a post to ASCII letters and spaces, replacing each run of digits with ``number``.

    URLs, mentions and email addresses are removed entirely. Case is preserved because capitals signal emphasis.
    """
    digits_replaced = F.regexp_replace(text, "[0-9]+", "number")
    return F.regexp_replace(
        digits_replaced,
        f"(?U)({_PLAIN_WORDS_PATTERN})|{'|'.join(_NOISE_PATTERNS)}|({_PLAIN_LETTERS_PATTERN})",
        "$1$2",
    )


def words(text: Column | str) -> Column:
    """Tokenise `text` into runs of ASCII letters, preserving their order."""
    return F.regexp_extract_all(text, F.lit(f"[{ascii_letters}]+"), 0)
