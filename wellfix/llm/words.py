"""Vectorized word tokenization for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wellfix.llm.arrays import from_binary, lengths_to_offsets, splitmix64, to_binary

# Lookup tables that flag which bytes are part of a word. Non-ASCII bytes always are.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_LONG_WORD_THRESHOLD = 64


class TokenizedTexts:
    """A batch of texts split into words, with ASCII letters lowercased. Null texts have no words.

    Text `i` has the word indices from `offsets[i]` up to `offsets[i + 1]`. `starts` and `ends` are the
    words' byte offsets in `data`, which holds the UTF-8 texts, each terminated by a newline.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, word_byte_table: bytes):
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        data, self._text_starts = from_binary(terminated_texts)
        self.data = data.tobytes().lower()
        self._in_word = np.frombuffer(self.data.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self._text_starts)

    def __len__(self) -> int:
        return len(self.starts)

    def spellings(self) -> pa.Array:
        """Return the words as a binary array."""
        return to_binary(
            np.frombuffer(self.data, np.uint8)[self._in_word],
            lengths_to_offsets(self.ends - self.starts),
        )

    def numbers(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in `vocabulary`, or -1 if it is out of vocabulary."""
        return (
            pc.index_in(self.spellings(), vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte chunks."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(7), strides=(1,)
        )
        masks = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        active = slice(None)
        for offset in range(0, _LONG_WORD_THRESHOLD, 8):
            chunks = (
                uint64_view[self.starts[active] + offset]
                & masks[np.minimum(lengths[active] - offset, 8)]
            )
            hashes[active] = splitmix64(hashes[active] ^ chunks)
            remaining = np.flatnonzero(lengths[active] > offset + 8)
            active = active[remaining] if offset else remaining
        for word_index in active:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def character_ranges(
        self, start_indices: np.ndarray, end_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert half-open word index ranges to zero-based code point offsets in the original texts."""
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80
        )
        byte_offsets = np.stack(
            [
                self._text_starts[self.text_of(start_indices)],
                self.starts[start_indices],
                self.ends[end_indices - 1],
            ]
        )
        text_start, start, stop = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return start - text_start, stop - text_start
