"""Homomorphic multiset fingerprints (Bellare and Micciancio, 1997), as column expressions without Python UDFs.

Each paragraph is hashed to a wide vector, and a text's fingerprint is the sum of those vectors modulo powers of
two. The fingerprint is therefore independent of paragraph order and can be updated incrementally from the
inserted or deleted paragraphs alone.

The leading lanes (vector components) are uniform modulo 2^32 and are used for equality checks. They resist
accidental collisions but not adversarial ones. The remaining lanes are plus or minus one modulo 2^16, so the
angle between two sums estimates the angle between the texts' paragraph count vectors, with a standard error of
at most 0.09.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    bit_get,
    coalesce,
    col,
    conv,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    shiftright,
    split,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

EQUALITY_LANES, EQUALITY_BITS = 12, 32
SIGN_LANES, SIGN_BITS = 128, 16
LANES = EQUALITY_LANES + SIGN_LANES
_EQUALITY_DIGITS = EQUALITY_BITS // 4
_SIGN_DIGITS = SIGN_BITS // 4
_SIGNS_PER_WORD = 32


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once regardless of how many lanes reference it."""
    return transform(array(value), lambda bound: func(bound))[0]


def split_paragraphs(text: Column) -> Column:
    """Split text into non-empty lines without normalising them. Null yields an empty array."""
    return array_remove(split(coalesce(text, lit("")), "\n"), "")


def _hex_to_long(hex_str: Column, start: Column, length: int) -> Column:
    return conv(hex_str.substr(start + 1, lit(length)), 16, 10).cast("long")


def _digest_words(paragraph: Column) -> Column:
    """Return the paragraph's SHA-512 digest as sixteen 32-bit words."""
    hex_words = regexp_extract_all(
        sha2(paragraph, 512), lit(f".{{{_EQUALITY_DIGITS}}}"), 0
    )
    return transform(hex_words, lambda hex_word: conv(hex_word, 16, 10).cast("long"))


def _add_paragraph(total: Column, words: Column) -> Column:
    """Add a digest to ``total``: one leading word per equality lane, then one bit (as +1 or -1) per sign lane."""

    def add_lane(value: Column, lane: Column) -> Column:
        bit_index = lane - EQUALITY_LANES
        word = words[shiftright(bit_index, 5) + EQUALITY_LANES]
        sign = 2 * bit_get(word, bit_index.bitwiseAND(_SIGNS_PER_WORD - 1)) - 1
        return value + when(lane < EQUALITY_LANES, words[lane]).otherwise(sign)

    return transform(total, add_lane)


def _mod_lanes(vector: Column) -> Column:
    def modulus(lane: Column) -> Column:
        return when(lane < EQUALITY_LANES, 1 << EQUALITY_BITS).otherwise(1 << SIGN_BITS)

    return transform(vector, lambda value, lane: pmod(value, modulus(lane)))


def fingerprint(text: Column) -> Column:
    """Hash text to an array of ``LANES`` sums. Null or empty text yields zeros; repeated paragraphs count each time."""
    zeros = array_repeat(lit(0).cast("long"), LANES)
    return aggregate(
        transform(split_paragraphs(text), _digest_words),
        zeros,
        _add_paragraph,
        _mod_lanes,
    )


def insert(vector: Column, text: Column) -> Column:
    """Return the fingerprint after inserting the paragraphs of ``text`` at any position."""
    return _mod_lanes(
        zip_with(vector, fingerprint(text), lambda current, added: current + added)
    )


def delete(vector: Column, text: Column) -> Column:
    """Return the fingerprint after removing the paragraphs of ``text``."""
    return _mod_lanes(
        zip_with(vector, fingerprint(text), lambda current, removed: current - removed)
    )


def to_hex(vector: Column) -> Column:
    """Encode the fingerprint as a lowercase hex string, in lane order."""

    def encode_lane(value: Column, lane: Column) -> Column:
        return lpad(
            F.hex(value),
            when(lane < EQUALITY_LANES, _EQUALITY_DIGITS).otherwise(_SIGN_DIGITS),
            "0",
        )

    return lower(array_join(transform(vector, encode_lane), ""))


def from_hex(encoded: Column) -> Column:
    """Decode a fingerprint produced by :func:`to_hex`."""

    def decode_lane(hex_str: Column, lane: Column) -> Column:
        sign_start = (
            EQUALITY_LANES * _EQUALITY_DIGITS + (lane - EQUALITY_LANES) * _SIGN_DIGITS
        )
        equality_value = _hex_to_long(
            hex_str, lane * _EQUALITY_DIGITS, _EQUALITY_DIGITS
        )
        return when(lane < EQUALITY_LANES, equality_value).otherwise(
            _hex_to_long(hex_str, sign_start, _SIGN_DIGITS)
        )

    lanes = sequence(lit(0), lit(LANES - 1))
    return _bind_once(
        encoded,
        lambda hex_str: transform(lanes, lambda lane: decode_lane(hex_str, lane)),
    )


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Return 1 for equal fingerprints, else the estimated cosine similarity of paragraph counts, clamped to [0, 1].

    An empty text has similarity 0 to any non-empty text. The estimate is invalid once a paragraph occurs 32,768
    times in one text, because the sign lanes overflow.
    """
    half_modulus = 1 << SIGN_BITS - 1

    def to_signed_lanes(vector: Column) -> Column:
        lanes = F.slice(vector, EQUALITY_LANES + 1, SIGN_LANES)
        return transform(
            lanes,
            lambda value: (value + half_modulus) % (2 * half_modulus) - half_modulus,
        )

    def dot(left: Column, right: Column) -> Column:
        return aggregate(
            zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
        )

    def cosine(pair: Column) -> Column:
        similarity = try_divide(
            dot(pair[0], pair[1]), sqrt(dot(pair[0], pair[0]) * dot(pair[1], pair[1]))
        )
        return least(greatest(similarity, lit(0.0)), lit(1.0))

    def compare(pair: Column) -> Column:
        return when(pair[0] == pair[1], 1.0).otherwise(
            _bind_once(transform(pair, to_signed_lanes), cosine)
        )

    return _bind_once(array(first, second), compare)


def with_fingerprint(
    docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add or replace ``output_col`` with the :func:`fingerprint` of each row's full text.

    Rows are hashed independently without a shuffle, so duplicate rows and null ids need no special handling.
    Other columns pass through, and empty input yields empty output.
    """
    return docs.withColumn(output_col, fingerprint(col(text_col)))
