"""Vectorized tokenization and word hashing that avoids creating a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallycast.llm.arrays import Ragged, splitmix64, lengths_to_offsets, concat_ranges

_GAP, _LETTER, _UNSURE = 0, 1, 2
# Non-ASCII whitespace and punctuation, as ranges of two-byte UTF-8 prefixes plus the encoded length:
# U+0080 to U+00BF, U+2000 to U+207F and U+3000 to U+303F.
_MULTIBYTE_SEPARATOR_RANGES = (
    (0xC280, 0xC2BF, 2),
    (0xE280, 0xE281, 3),
    (0xE380, 0xE380, 3),
)
_LEAD_BYTES = {first >> 8 for first, _, _ in _MULTIBYTE_SEPARATOR_RANGES}
_BYTE_CLASS_TABLE = bytes(
    (
        _UNSURE
        if byte in _LEAD_BYTES
        else _LETTER if byte > 127 or chr(byte).isalnum() else _GAP
    )
    for byte in range(256)
)
# Scripts written without spaces. All of their characters take at least three bytes in UTF-8.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_THREE_BYTE_LEAD = 0xE0
_CHUNK_BYTES = 8
_MASKS = np.array(
    [(1 << 8 * length) - 1 for length in range(_CHUNK_BYTES + 1)], np.uint64
)


def word_ids(texts: pa.Array) -> Ragged:
    """Return a 32-bit hash for each lowercased word of each text. Texts must not be null.

    Texts are split on whitespace and punctuation, so formatting and case do not affect the hashes.
    In scripts written without spaces, each character is treated as a word.
    """
    texts = texts.cast(pa.string())
    if Ragged.unpack(texts, np.uint8).values.max(initial=0) >= _THREE_BYTE_LEAD:
        texts = pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
    # Padding separates adjacent texts and lets every word be read in whole chunks.
    padded = pc.binary_join_element_wise(pc.utf8_lower(texts), "", " " * _CHUNK_BYTES)
    data, text_offsets = Ragged.unpack(padded, np.uint8)
    boundaries = np.flatnonzero(np.diff(_word_byte_mask(data), prepend=False))
    starts = boundaries[0::2]
    lengths = boundaries[1::2] - boundaries[0::2]

    chunks = np.ndarray(max(len(data) - _CHUNK_BYTES + 1, 0), "<u8", data, strides=1)
    hashes = chunks[starts] & _MASKS[np.minimum(lengths, _CHUNK_BYTES)]
    long_words = np.flatnonzero(lengths > _CHUNK_BYTES)
    n_tail_chunks = (lengths[long_words] - 1) // _CHUNK_BYTES
    word_idx = np.repeat(long_words, n_tail_chunks)
    offsets = concat_ranges(1, n_tail_chunks) * _CHUNK_BYTES
    tail_chunks = (
        chunks[starts[word_idx] + offsets]
        & _MASKS[np.minimum(lengths[word_idx] - offsets, _CHUNK_BYTES)]
    )
    tail_hashes = splitmix64(splitmix64(tail_chunks) + offsets.astype(np.uint64))
    hashes[long_words] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(n_tail_chunks)[:-1]
    )
    return Ragged(
        (splitmix64(hashes) >> 32).astype(np.uint32),
        np.searchsorted(starts, text_offsets),
    )


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8)
    is_word_byte = byte_classes != _GAP
    ambiguous_idx = np.flatnonzero(byte_classes == _UNSURE)
    prefixes = data[ambiguous_idx].astype(np.int32) << 8 | data[ambiguous_idx + 1]
    for first, last, length in _MULTIBYTE_SEPARATOR_RANGES:
        separator_starts = ambiguous_idx[(prefixes >= first) & (prefixes <= last)]
        is_word_byte[separator_starts[:, None] + np.arange(length)] = False
    return is_word_byte
