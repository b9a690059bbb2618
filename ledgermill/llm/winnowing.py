"""Document fingerprinting by winnowing, using only built-in Spark functions.

Text is tokenized into lowercase runs of letters and digits, or single Chinese and Japanese
characters. Each n-gram of ``gram`` tokens is hashed, and each sliding window of ``window`` hashes
contributes its minimum hash and that hash's position, taking the rightmost on ties. Two texts that
share ``gram + window - 1`` consecutive tokens therefore share a fingerprint within that passage, and
matches shorter than ``gram`` are ignored. See Schleimer, Wilkerson and Aiken, "Winnowing: local
algorithms for document fingerprinting" (2003).

Each row is processed independently, in time linear in its length, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    array_position,
    array_union,
    coalesce,
    col,
    concat_ws,
    element_at,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    reverse,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

GRAM_TOKENS = 5
WINDOW_GRAMS = 8
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}&&[^぀-鿿]]+|[぀-鿿]"


def fingerprint_documents(
    documents: DataFrame, gram: int = GRAM_TOKENS, window: int = WINDOW_GRAMS
) -> DataFrame:
    """Return ``doc_id`` and the ``fingerprint`` computed by :func:`winnow` for each row.

    Duplicate rows and null ids are preserved. Other columns are ignored.
    """
    return documents.select(
        "doc_id", winnow(col("text"), gram, window).alias("fingerprint")
    )


def winnow(text: Column, gram: int = GRAM_TOKENS, window: int = WINDOW_GRAMS) -> Column:
    """Return the selected n-grams in text order, each with its zero-based token ``position`` and its ``hash``.

    Text shorter than an n-gram is treated as one n-gram, and text shorter than a window as one window.
    Null text or text without tokens yields an empty array.
    """
    if gram < 1 or window < 1:
        raise ValueError("gram and window must be at least 1")
    tokens = regexp_extract_all(lower(coalesce(text, lit(""))), lit(TOKEN_PATTERN), 0)
    gram_hashes = _let(
        transform(tokens, lambda token: xxhash64(token)),
        lambda hashes: _gram_hashes(hashes, gram),
    )
    return _let(
        reverse(gram_hashes),
        lambda reversed_hashes: _window_minima(reversed_hashes, window),
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    hashes = [array_distinct(fingerprint["hash"]) for fingerprint in (left, right)]
    union_size = size(array_union(left["hash"], right["hash"]))
    return _let(
        union_size,
        lambda n: when(n == 0, 1.0).otherwise(
            (size(hashes[0]) + size(hashes[1]) - n) / n
        ),
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated ``position:hash`` items, with the hashes in hexadecimal."""
    items = transform(
        fingerprint,
        lambda entry: concat_ws(":", entry["position"], F.hex(entry["hash"])),
    )
    return array_join(items, " ")


def _gram_hashes(token_hashes: Column, gram: int) -> Column:
    """Compute each n-gram's cyclic polynomial rolling hash: rotate by one bit, then XOR in the next token.

    Spark has no prefix scan over arrays, so all n-grams advance by one token at each step. The
    result is the same as rolling a single window over the text.
    """

    def update_hash(state: Column, token: Column) -> Column:
        rotated = shiftleft(state, 1).bitwiseOR(shiftrightunsigned(state, 63))
        return rotated.bitwiseXOR(coalesce(token, lit(0)))

    n_tokens = size(token_hashes)
    n_grams = greatest(n_tokens - (gram - 1), least(n_tokens, lit(1)))
    states = F.slice(token_hashes, 1, n_grams)
    for start in range(2, gram + 1):
        states = zip_with(states, F.slice(token_hashes, start, n_grams), update_hash)
    return states


def _window_minima(reversed_hashes: Column, window: int) -> Column:
    """Select each window's minimum hash. The input is reversed, so the first minimum is the rightmost in the text."""
    n_grams = size(reversed_hashes)

    def find_min_index(_: Column, offset: Column) -> Column:
        hashes = F.slice(reversed_hashes, offset + 1, window)
        return offset + array_position(hashes, array_min(hashes)).cast("int")

    def build_entry(index: Column) -> Column:
        return struct(
            (n_grams - index).alias("position"),
            element_at(reversed_hashes, index).alias("hash"),
        )

    window_starts = F.slice(
        reversed_hashes, 1, greatest(n_grams - (window - 1), lit(1))
    )
    return transform(
        reverse(array_distinct(transform(window_starts, find_min_index))), build_entry
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` references it."""
    return transform(array(value), body)[0]
