"""Column expressions for parsing numbers and deriving file names from paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, ASCII digits with at most one decimal point, and an optional exponent.
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Names that every file system stores unchanged, and that Spark does not treat as hidden or as globs.
_PORTABLE_NAME = r"\A[A-Za-z0-9][A-Za-z0-9._ ,-]{0,199}\z"
_EXTENSION = r"\.[A-Za-z0-9_]{1,24}\z"
_READABLE_LENGTH = 120
_DIGEST_LENGTH = 20


def is_decimal(text: Column) -> Column:
    return text.rlike(_DECIMAL)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, or null if invalid. A plain cast accepts '1d' and 'inf'."""
    return F.when(is_decimal(text), text.try_cast("double"))


def base_name(path: Column | str) -> Column:
    """Return the text after the last slash, or the whole path if it has none."""
    return F.substring_index(path, "/", -1)


def decode_uri(uri: Column) -> Column:
    """Percent-decode a path, preserving plus signs instead of converting them to spaces."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def parent_name(uri: Column) -> Column:
    """The name of the folder that holds a file."""
    return decode_uri(F.element_at(F.split(uri, "/"), -2))


def unique_file_name(label: Column, unique_key: Column) -> Column:
    """Build a unique, portable file name from the sanitized label and a hash of `unique_key`."""
    sanitized = F.regexp_replace(label, r"\A[^A-Za-z0-9]|[^A-Za-z0-9._-]", "-")
    digest = F.substring(F.sha2(unique_key, 256), 1, _DIGEST_LENGTH)
    return F.concat_ws("~", F.substring(sanitized, 1, _READABLE_LENGTH), digest)


def portable_file_name(name: Column) -> Column:
    """Return `name` if it is a portable file name, otherwise a unique sanitized fallback."""
    fallback = F.concat(
        unique_file_name(name, name), F.regexp_extract(name, _EXTENSION, 0)
    )
    return F.when(name.rlike(_PORTABLE_NAME), name).otherwise(fallback)
