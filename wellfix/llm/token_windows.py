"""Token context windows, and a compact, lossless encoding for shuffling them between tasks."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wellfix.llm.arrays import from_binary, lookup_indices, splitmix64, to_binary
from wellfix.llm.words import NON_SPACE, TokenizedTexts

# Sentinel tokens that encode to themselves. `ABSENT` pads windows whose context is shorter than the full depth.
ABSENT, END = 0, 1
RARE_CODE = 0xFFFF
CODE_COLUMNS = "low_bytes binary, high_bytes binary, rare_tokens binary"


@dataclass(frozen=True)
class Tokens:
    """Token hashes for a batch of texts. Each text's `END` token also marks the start of the next text."""

    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Tokens":
        words = TokenizedTexts(texts, NON_SPACE)
        return cls(np.insert(words.hashes(), words.offsets[1:], END))

    def longer(
        self, positions: np.ndarray, context_hashes: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend the contexts of the tokens at `positions` from length `depth - 1` to `depth`.

        Returns a mask of the tokens that have a context of that length, and the hashes of those contexts.
        """
        has_context = (
            self.hashes[positions - depth + 1] != END
            if depth > 1
            else np.ones(len(positions), bool)
        )
        return has_context, splitmix64(
            context_hashes[has_context] + self.hashes[positions[has_context] - depth]
        )


class Windows:
    """Self-contained context windows. Each row holds a token and then its `depth` preceding tokens, nearest first."""

    def __init__(self, token_ids: np.ndarray, vocabulary: np.ndarray, depth: int):
        self.numbers = token_ids.reshape(-1, depth + 1)
        self.vocabulary = vocabulary
        self.hashes, self.is_rare = (
            vocabulary.take(self.numbers[:, 0]),
            self.numbers[:, 0] >= RARE_CODE,
        )

    def longer(
        self, positions: np.ndarray, context_hashes: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend contexts by one token. See `Tokens.longer`."""
        preceding_hashes = self.vocabulary.take(self.numbers[:, depth][positions])
        has_context = preceding_hashes != ABSENT
        return has_context, splitmix64((context_hashes + preceding_hashes)[has_context])


@dataclass(frozen=True)
class Codebook:
    """Two-byte dictionary encoding of the `common` tokens, with their `counts`.

    Any other token is encoded as `RARE_CODE`, and its hash is stored alongside the codes.
    """

    common: np.ndarray
    counts: np.ndarray

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        indices = lookup_indices(self.common, hashes)
        return np.where(indices < 0, RARE_CODE, indices).astype(np.uint16)

    def decode(self, batch: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs of all rows and an ID-to-hash lookup array. Rare token IDs start at `RARE_CODE`."""
        token_ids = from_binary(batch["high_bytes"])[0].astype(np.int32)
        token_ids <<= 8
        token_ids |= from_binary(batch["low_bytes"])[0]
        rare_hashes = from_binary(batch["rare_tokens"], np.uint64)[0]
        token_ids[token_ids == RARE_CODE] = np.arange(
            RARE_CODE, RARE_CODE + len(rare_hashes), dtype=np.int32
        )
        return token_ids, np.concatenate(
            [np.pad(self.common, (0, RARE_CODE - len(self.common))), rare_hashes]
        )


def pack_codes(
    codes: np.ndarray, rare_hashes: np.ndarray, offsets: np.ndarray
) -> dict[str, pa.Array]:
    """Pack rows of codes and their rare token hashes into `CODE_COLUMNS`, splitting the rows at `offsets`."""
    codes, offsets = codes.ravel(), offsets * codes.shape[1]
    return {
        "low_bytes": to_binary(codes.astype(np.uint8), offsets),
        "high_bytes": to_binary((codes >> 8).astype(np.uint8), offsets),
        "rare_tokens": to_binary(
            rare_hashes, np.searchsorted(np.flatnonzero(codes == RARE_CODE), offsets)
        ),
    }


def pack_token_ids(
    token_ids: np.ndarray, vocabulary: np.ndarray, offsets: np.ndarray
) -> dict[str, pa.Array]:
    """Pack rows of decoded token IDs into `CODE_COLUMNS`. See `pack_codes`."""
    return pack_codes(
        np.minimum(token_ids, RARE_CODE).astype(np.uint16),
        vocabulary[token_ids[token_ids >= RARE_CODE]],
        offsets,
    )


def extract_windows(
    token_ids: np.ndarray, positions: np.ndarray, depth: int
) -> np.ndarray:
    """Return the context windows of the tokens at `positions`. `token_ids` must cover complete texts."""
    columns = [token_ids.take(positions - lag, mode="wrap") for lag in range(depth + 1)]
    for lag in range(2, depth + 1):
        columns[lag] *= columns[lag - 1] > END
    return np.stack(columns, axis=1)
