"""Expressions for slash-separated paths: object keys, file paths and URIs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    concat,
    forall,
    left,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    right,
    split,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from petrilab.functions.expressions import ColumnOrName, bind_once, column

# Maximum length of a file or directory name on common file systems, in bytes.
MAX_SEGMENT_BYTES = 255


def base_name(path: ColumnOrName) -> Column:
    """Return the part of ``path`` after the last ``/``, or the whole path if it has none."""
    return substring_index(path, "/", -1)


def folder_name(path: ColumnOrName) -> Column:
    """Return ``path`` up to and including its last ``/``, or an empty string if it has none."""
    return left(path, length(path) - length(base_name(path)))


def enclosing_folders(path: ColumnOrName) -> Column:
    """Return the root (an empty string), then every prefix of ``path`` that ends in ``/``."""

    def build_prefixes(segments: Column) -> Column:
        return transform(
            segments,
            lambda _, depth: array_join(
                array_append(F.slice(segments, 1, depth), ""), "/"
            ),
        )

    return bind_once(split(path, "/"), build_prefixes)


def is_file_path(path: ColumnOrName) -> Column:
    """Check that every segment of ``path`` is a valid file or directory name without escaping."""
    return forall(
        split(path, "/"),
        lambda segment: ~segment.isin("", ".", "..")
        & ~segment.contains("\0")
        & (octet_length(segment) <= MAX_SEGMENT_BYTES),
    )


def escape_path(name: ColumnOrName) -> Column:
    """Encode any text as a valid ASCII file path that Spark's readers do not treat as hidden.

    The text is URL-encoded, which leaves four characters available as markers:

    * ``!/`` splits an overlong segment, measured from its end so that the suffix is preserved.
    * ``@`` terminates a copy of a split segment's prefix, so that filename patterns still match.
    * ``~`` is appended to every directory name, so that files and directories never collide.
    * ``^`` escapes a name that would otherwise be empty or hidden.
    """

    def split_long_segment(segment: Column) -> Column:
        dirs = regexp_replace(
            left(segment, length(segment) - 100), "(.{1,200})", "$1!/"
        )
        prefix = left(segment, lit(100))
        suffix = right(segment, lit(100))
        split_path = concat(dirs, prefix, lit("@"), suffix)
        return when(length(segment) > 200, split_path).otherwise(segment)

    encoded = transform(split(name, "/"), lambda segment: url_encode(segment))
    path = array_join(transform(encoded, split_long_segment), "~/")
    return regexp_replace(path, r"(?<![^/])(?=[_.]|\z)|(?<=\._COPYING_)\z", "^")


def unescape_path(path: ColumnOrName) -> Column:
    """Decode a path produced by :func:`escape_path` back to the original text."""
    return url_decode(regexp_replace(path, "[~^]|!/(?:[^/@]*@)?", ""))


def percent_decode(text: ColumnOrName) -> Column:
    """Decode percent-escapes in a URI component, leaving ``+`` unchanged."""
    decoded = url_decode(replace(text, lit("+"), lit("%2B")))
    return when(column(text).contains("%"), decoded).otherwise(column(text))
