"""Vectorized tokenization and word hashing for batches of texts within a task."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = " \t\n\v\f\r"
SPACE_BYTE = ord(" ")

# Pad each text with whitespace so neither its words nor an eight-byte read from one can run into the next text.
_BEFORE, _AFTER = " ", "\n" + " " * 7
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_BASE = 0x9E3779B97F4A7C15


def _make_space_table(characters: str) -> bytes:
    return bytes.maketrans(characters.encode(), b" " * len(characters))


_WHITESPACE_TO_SPACE = _make_space_table(WHITE_SPACE)
_PUNCTUATION_TO_SPACE = _make_space_table(WHITE_SPACE + string.punctuation)


@dataclass(frozen=True)
class Words:
    """Texts concatenated into one UTF-8 buffer, with their word boundaries. A null text is treated as empty."""

    raw: np.ndarray
    """The bytes of the texts."""
    folded: np.ndarray
    """The same bytes, with every non-word byte replaced by a space."""
    offsets: np.ndarray
    """The byte offset of the padding before each text, followed by the total byte count."""
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    """The index of each text's first word, followed by the total word count."""

    @classmethod
    def spaced(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace, preserving case and punctuation."""
        raw, offsets = _flatten_texts(texts)
        return cls._found(
            raw, np.frombuffer(raw.translate(_WHITESPACE_TO_SPACE), np.uint8), offsets
        )

    @classmethod
    def plain(cls, texts: pa.Array) -> "Words":
        """Lowercase texts and split them on whitespace and punctuation."""
        raw, offsets = _flatten_texts(pc.utf8_lower(texts))
        folded = np.frombuffer(raw.translate(_PUNCTUATION_TO_SPACE), np.uint8).copy()
        # In UTF-8, Latin-1 symbols begin with C2, general punctuation with E2 80 and CJK punctuation with E3 80.
        symbol_idx = np.flatnonzero(folded == 0xC2)
        punct_idx = np.flatnonzero(folded | 1 == 0xE3)
        punct_idx = punct_idx[folded[punct_idx + 1] == 0x80]
        folded[
            np.concatenate(
                [symbol_idx, symbol_idx + 1, punct_idx, punct_idx + 1, punct_idx + 2]
            )
        ] = SPACE_BYTE
        return cls._found(raw, folded, offsets)

    @classmethod
    def _found(cls, raw: bytes, folded: np.ndarray, offsets: np.ndarray) -> "Words":
        in_word = folded != SPACE_BYTE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            np.frombuffer(raw, np.uint8),
            folded,
            offsets,
            starts,
            ends,
            np.searchsorted(starts, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def leading_bytes(self, count: int) -> np.ndarray:
        """Return the first ``count`` bytes (at most eight) of each word as an integer."""
        return self._read(self.starts, np.minimum(self.ends - self.starts, count))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        lengths = self.ends - self.starts
        hashes = splitmix64(self.leading_bytes(8))
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra_chunks)
        chunk_offsets = 8 * (positions_in_group(n_extra_chunks) + 1)
        chunks = self._read(
            self.starts[word_idx] + chunk_offsets,
            np.minimum(lengths[word_idx] - chunk_offsets, 8),
        )
        hashes[long_words] += sum_by_group(
            splitmix64(splitmix64(chunks) + chunk_offsets.view(np.uint64)),
            group_offsets(n_extra_chunks),
        )
        return splitmix64(hashes + lengths.view(np.uint64))

    def windows(
        self, width: int, hashes: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the Rabin-Karp hash of every window of ``width`` words within a text, and each text's window count.

        The hash is a polynomial in the word hashes, or in the given ``hashes``, modulo 2**64. It is computed from
        differences of a single prefix sum, so the cost per window is independent of its width.
        """
        hashes = self.hashes() if hashes is None else hashes
        prefix_sums = np.insert(
            np.cumsum(hashes * _powers(_HASH_BASE, len(hashes))), 0, 0
        )
        counts = np.maximum(self.counts - width + 1, 0)
        starts = concat_ranges(self.bounds[:-1], counts)
        inverse_powers = _powers(pow(_HASH_BASE, -1, 1 << 64), len(hashes))
        return (prefix_sums[starts + width] - prefix_sums[starts]) * inverse_powers[
            starts
        ], counts

    def code_points(self, byte_offsets: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
        """Convert buffer byte offsets to code point offsets within the corresponding texts in ``text_idx``."""
        text_starts = self.offsets[text_idx] + len(_BEFORE)
        continuations = np.flatnonzero(self.raw >> 6 == 0b10)
        return (
            byte_offsets
            - text_starts
            - (
                np.searchsorted(continuations, byte_offsets)
                - np.searchsorted(continuations, text_starts)
            )
        )

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (
            sliding_number_view(self.folded, "<u8")[starts] & _LOW_BYTE_MASKS[lengths]
        )


def sliding_number_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view of ``data`` as overlapping ``dtype`` values, one starting at each byte."""
    return np.ndarray(
        max(len(data) - np.dtype(dtype).itemsize + 1, 0), dtype, data, strides=(1,)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit integers."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def group_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous groups of the given sizes, followed by the total size."""
    return np.insert(np.cumsum(counts, dtype=np.int64), 0, 0)


def group_indices(counts: np.ndarray) -> np.ndarray:
    """Return each element's group index, for contiguous groups of the given sizes."""
    return np.repeat(np.arange(len(counts)), counts)


def positions_in_group(counts: np.ndarray) -> np.ndarray:
    """Return each element's position within its group, for contiguous groups of the given sizes."""
    return concat_ranges(0, counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    bounds = group_offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def sum_by_group(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each group of values, returning 0 for empty groups."""
    is_nonempty = bounds[:-1] < bounds[1:]
    totals = np.add.reduceat(values, bounds[:-1][is_nonempty])
    result = np.zeros(len(is_nonempty), totals.dtype)
    result[is_nonempty] = totals
    return result


def to_list_array(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array with one list per group of values."""
    return pa.ListArray.from_arrays(pa.array(group_offsets(counts), pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from named columns."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _flatten_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    padded = pc.binary_join_element_wise(
        _BEFORE, texts.cast(pa.string()).fill_null(""), _AFTER, ""
    )
    offsets = group_offsets(pc.binary_length(padded).to_numpy())
    return padded.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
