"""Text batches stored as a contiguous UTF-8 buffer, with words represented as offsets into it."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from arrears.llm.arrays import mix64, lengths_to_offsets, concat_ranges

WHITE_SPACE = b" \t\n\x0b\x0c\r"

_LEADING_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Texts(NamedTuple):
    """A batch of texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build a batch from an Arrow string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
            offsets - offsets[0],
        )

    def lower(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return self._replace(data=self.data.lower())

    def among(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``byte_values``."""
        return np.frombuffer(
            self.data.translate(bytes(value in byte_values for value in range(256))),
            bool,
        )

    def each(self) -> list[bytes]:
        """Return the texts as a list of byte strings."""
        offsets = self.offsets.tolist()
        return [self.data[start:end] for start, end in zip(offsets, offsets[1:])]


class Words(NamedTuple):
    """Word ``j`` is ``data[starts[j]:ends[j]]``, and text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, separators: bytes = WHITE_SPACE) -> "Words":
        """Split each text into non-empty words on any byte in ``separators``."""
        in_word = np.concatenate([[False], ~texts.among(separators), [False]])
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[texts.offsets] = True
        starts = np.flatnonzero(is_boundary & next_in_word)
        return cls(
            texts.data,
            starts,
            np.flatnonzero(is_boundary & prev_in_word),
            np.searchsorted(starts, texts.offsets),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte chunks."""
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LEADING_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)

        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra_chunks)
        byte_offsets = 8 * concat_ranges(1, n_extra_chunks)
        chunks = (
            uint64_view[self.starts[word_idx] + byte_offsets]
            & _LEADING_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(chunks ^ mix64(byte_offsets)), lengths_to_offsets(n_extra_chunks)[:-1]
        )
        return mix64(hashes)

    def strings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the words at ``indices`` (all words by default) as an Arrow binary array."""
        bounds = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(bounds) - 1, buffers
        )
        return words_and_gaps.take(
            2 * (np.arange(len(self.starts)) if indices is None else indices)
        )
