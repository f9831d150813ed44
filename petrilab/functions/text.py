"""UTF-8 decoding and word tokenization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    get,
    is_valid_utf8,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    try_validate_utf8,
    validate_utf8,
    when,
)

from petrilab.functions.expressions import ColumnOrName, bind_once, column

WORD_PATTERN = r"[\p{L}\p{N}]+"
BYTE_ORDER_MARK = "\ufeff"

_DECODERS = {
    "strict": validate_utf8,
    "null": try_validate_utf8,
    "replace": make_valid_utf8,
}


def is_utf8(content: ColumnOrName) -> Column:
    """Check whether the bytes are valid UTF-8."""
    return is_valid_utf8(column(content).cast("string"))


def decode_utf8(content: ColumnOrName, errors: str = "strict") -> Column:
    """Decode bytes as UTF-8.

    On invalid input, ``strict`` fails the job, ``null`` returns null, and ``replace`` substitutes
    one U+FFFD for each maximal ill-formed subpart.
    """
    if errors not in _DECODERS:
        raise ValueError(f"errors must be one of {sorted(_DECODERS)}, not {errors!r}")
    return _DECODERS[errors](column(content).cast("string"))


def strip_byte_order_mark(text: ColumnOrName) -> Column:
    """Remove the leading byte-order mark (BOM) that some editors add."""
    return regexp_replace(text, rf"\A{BYTE_ORDER_MARK}", "")


def words(text: ColumnOrName) -> Column:
    """Tokenize lowercased text into runs of Unicode letters and numbers; empty for null input."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD_PATTERN), 0)


def word_counts(tokens: ColumnOrName) -> Column:
    """Return term frequencies as an array of ``(word, tf)``, one entry per distinct token.

    Run-length encoding the sorted tokens within each row avoids shuffling every word occurrence.
    """

    def run_length_encode(sorted_tokens: Column) -> Column:
        boundaries = transform(
            sorted_tokens,
            lambda word, i: when(~word.eqNullSafe(get(sorted_tokens, i - 1)), i),
        )
        return bind_once(
            array_compact(boundaries), lambda starts: count(sorted_tokens, starts)
        )

    def count(sorted_tokens: Column, starts: Column) -> Column:
        return transform(
            starts,
            lambda start, run_index: struct(
                sorted_tokens[start].alias("word"),
                (coalesce(get(starts, run_index + 1), size(sorted_tokens)) - start)
                .cast("long")
                .alias("tf"),
            ),
        )

    return bind_once(sort_array(tokens), run_length_encode)
