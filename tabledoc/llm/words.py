"""Split batches of texts into words and hash them, without allocating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabledoc.llm.ragged import offsets_of, concat_ranges, row_sums

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# 2**64 divided by the golden ratio: an odd multiplier that spreads small numbers over all bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_IS_WORD_BYTE = np.array([byte not in b" \t\n\v\f\r" for byte in range(256)])
_IS_TERM_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A tokenized batch. Word ``i`` is ``data[starts[i]:ends[i]]``, and ``offsets`` groups the words by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_slices(self.data, self.starts, self.ends)

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        buffers = [
            None,
            pa.py_buffer(boundaries.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        words_and_separators = pa.Array.from_buffers(
            pa.binary(), len(boundaries) - 1, buffers
        )
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of ``texts`` as a ragged array. Texts must be non-null."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points of ``texts`` as a ragged array. Texts must be non-null."""
    concatenated = to_utf8_bytes(texts)[0].tobytes().decode()
    return np.frombuffer(concatenated.encode("utf-32-le"), "<u4"), offsets_of(
        pc.utf8_length(texts).to_numpy()
    )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. Equivalent to matching ``WORD_PATTERN``."""
    return _find_byte_runs(_IS_WORD_BYTE, texts)


def split_terms(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric terms, so that case and punctuation are ignored."""
    return _find_byte_runs(
        _IS_TERM_BYTE,
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each slice's full contents, read in 8-byte blocks."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def hash_block(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix64(
            uint64_view[start] & _LOW_BYTE_MASKS.take(end - start, mode="clip")
        )

    lengths = ends - starts
    hashes = hash_block(starts, ends) + lengths.astype(np.uint64) * HASH_MULTIPLIER
    multiblock_idx = np.flatnonzero(lengths > 8)
    num_extra_blocks = (lengths[multiblock_idx] - 1) // 8
    block_idx = concat_ranges(1, num_extra_blocks)
    block_hashes = hash_block(
        np.repeat(starts[multiblock_idx], num_extra_blocks) + 8 * block_idx,
        np.repeat(ends[multiblock_idx], num_extra_blocks),
    )
    hashes[multiblock_idx] += row_sums(
        mix64(block_hashes + block_idx.astype(np.uint64)), offsets_of(num_extra_blocks)
    )
    return mix64(hashes)


def shingles(
    hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's word n-grams of length ``size``, as a ragged array."""
    num_windows = max(len(hashes) - size + 1, 0)
    rolling_hashes = hashes[:num_windows].copy()
    for shift in range(1, size):
        rolling_hashes *= HASH_MULTIPLIER
        rolling_hashes += hashes[shift : shift + num_windows]
    shingle_counts = np.maximum(np.diff(offsets) - size + 1, 0)
    return mix64(
        rolling_hashes[concat_ranges(offsets[:-1], shingle_counts)]
    ), offsets_of(shingle_counts)


def _find_byte_runs(is_word_byte: np.ndarray, texts: pa.Array) -> Words:
    data, offsets = to_utf8_bytes(texts)
    in_word = is_word_byte.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))
