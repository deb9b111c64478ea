"""Vectorised character classification, word splitting and 64-bit hashing over batches of UTF-8 text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgersift.llm.ragged import Ragged, Spans, sizes_to_offsets, ranges

LETTER, NUMBER, SPACE, OTHER = range(4)
NEWLINE = ord("\n")

# Characters with the Unicode White_Space property.
_ASCII_SPACES = "\t\n\x0b\x0c\r "
_UNICODE_SPACES = [
    *"\u0085\u00a0\u1680",
    *map(chr, range(0x2000, 0x200B)),
    *"\u2028\u2029\u202f\u205f\u3000",
]

_ASCII_KINDS = bytes(
    (
        LETTER
        if char.isalpha()
        else NUMBER if char.isdigit() else SPACE if char in _ASCII_SPACES else OTHER
    )
    for char in map(chr, range(256))
)

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15).astype(np.int64)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], np.uint64
).view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> np.uint64(30))) * _MULTIPLIERS[0]
    bits = (bits ^ (bits >> np.uint64(27))) * _MULTIPLIERS[1]
    return (bits ^ (bits >> np.uint64(31))).view(np.int64)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))


def is_any_of(data: np.ndarray, chars: bytes) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in chars for byte in range(256))), bool
    )


def is_char_start(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def char_kinds(data: np.ndarray) -> np.ndarray:
    """Label each byte with the class of its Unicode character: `LETTER`, `NUMBER`, `SPACE` or `OTHER`."""
    kinds = np.frombuffer(bytearray(data).translate(_ASCII_KINDS), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    chars = Ragged(
        data[non_ascii],
        np.append(np.flatnonzero(is_char_start(data[non_ascii])), len(non_ascii)),
    )
    strings = chars.as_bytes().view(pa.large_string())
    masks = [
        pc.utf8_is_alpha(strings),
        pc.utf8_is_numeric(strings),
        pc.is_in(strings, pa.array(_UNICODE_SPACES)),
    ]
    non_ascii_kinds = np.select(
        [mask.to_numpy(zero_copy_only=False) for mask in masks],
        [LETTER, NUMBER, SPACE],
        OTHER,
    )
    kinds[non_ascii] = np.repeat(non_ascii_kinds, chars.sizes())
    return kinds


def to_lowercase(column: pa.Array) -> Ragged:
    return Ragged.of(pc.utf8_lower(column))


def pad_han_chars(column: pa.Array) -> pa.Array:
    """Pad each Han character with spaces, since Chinese and Japanese have no spaces between words."""
    may_contain_han = (Ragged.of(column).values >= 0xE0).any()
    return (
        pc.replace_substring_regex(column, r"\p{Han}", r" \0 ")
        if may_contain_han
        else column
    )


def bytes_at(
    data: np.ndarray, starts: np.ndarray, counts: np.ndarray | int
) -> np.ndarray:
    """Read `counts` bytes (at most eight) from each start offset as a little-endian integer."""
    windows = np.ndarray(
        len(data) + 1, "<i8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    return windows[starts] & _LOW_BYTE_MASKS[np.minimum(counts, 8)]


def hash_spans(data: np.ndarray, spans: Spans) -> Ragged:
    """Hash each span in eight-byte blocks."""
    sizes = spans.ends - spans.starts
    sums = mix64(bytes_at(data, spans.starts, sizes))
    long_spans = np.flatnonzero(sizes > 8)
    n_extra_blocks = (sizes[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, n_extra_blocks)
    block_offsets = 8 * ranges(1, n_extra_blocks)
    blocks = bytes_at(
        data,
        spans.starts[span_indices] + block_offsets,
        sizes[span_indices] - block_offsets,
    )
    np.add.at(sums, span_indices, mix64(blocks + block_offsets * GOLDEN_GAMMA))
    return Ragged(mix64(sums + sizes), spans.offsets)


def split_words(texts: Ragged) -> Spans:
    """Split texts into word spans on ASCII whitespace."""
    return texts.runs(~is_space(texts.values))


def hash_windows(hashes: Ragged, width: int) -> Ragged:
    """Hash each sliding window of `width` values in a row. Shorter rows produce no hashes."""
    counts = np.maximum(hashes.sizes() - width + 1, 0)
    rolling = hashes.values
    for step in range(1, width):
        rolling = rolling[:-1] * GOLDEN_GAMMA + hashes.values[step:]
    return Ragged(
        mix64(rolling[ranges(hashes.offsets[:-1], counts)]), sizes_to_offsets(counts)
    )


def hash_rows(hashes: Ragged) -> np.ndarray:
    """Return an order-sensitive hash of each row's values."""
    return mix64(hashes.sums(mix64(hashes.values + hashes.places() * GOLDEN_GAMMA)))
