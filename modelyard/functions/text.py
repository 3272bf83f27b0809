"""String helpers for whitespace normalisation and path handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelyard.functions.columns import ColumnLike, as_column

# Matches absolute paths, empty segments, directory traversal and hidden files that Spark's file listing skips.
HIDDEN_PATH_PATTERN = r"(?:\A|/)(?:[._/]|\z)"
# Matches paths that would be interpreted as a URI, a glob, a compressed file or an already escaped path.
_UNSAFE_PATH_PATTERN = (
    r"[:*?\[\]{}\\\p{Cntrl}]|(?i:\.(?:gz|gzip|bz2|deflate|lz4|snappy|zst|zstd))\z|\A~"
)


def empty_as_null(text: ColumnLike) -> Column:
    """Replace empty strings with null."""
    return F.nullif(as_column(text), F.lit(""))


def normalise_whitespace(text: ColumnLike) -> Column:
    """Collapse runs of spaces, tabs and line breaks into one space, then trim. Empty results become null."""
    return empty_as_null(F.trim(F.regexp_replace(text, r"[ \t\r\n]+", " ")))


def base_name(path: ColumnLike) -> Column:
    """Return the substring after the last slash, or the whole path if there is no slash."""
    return F.substring_index(path, "/", -1)


def parent_folder(path: ColumnLike) -> Column:
    """Return the substring before the last slash, or an empty string if there is no slash."""
    return F.regexp_extract(path, r"(?s)\A(.*)/", 1)


def escape_path(path: ColumnLike) -> Column:
    """Escape a path as ``~<URL encoding>~`` if it is unsafe for file storage. Safe relative paths are unchanged."""
    path = as_column(path)
    escaped = F.concat(
        F.lit("~"), F.replace(F.url_encode(path), F.lit("*"), F.lit("%2A")), F.lit("~")
    )
    return F.when(
        path.rlike(f"{HIDDEN_PATH_PATTERN}|{_UNSAFE_PATH_PATTERN}"), escaped
    ).otherwise(path)


def unescape_path(path: ColumnLike) -> Column:
    """Decode a path produced by ``escape_path``."""
    path = as_column(path)
    return F.when(
        path.startswith("~"), F.url_decode(F.btrim(path, F.lit("~")))
    ).otherwise(path)
