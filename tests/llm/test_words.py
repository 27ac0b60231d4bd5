import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import ascii_words
from wellfix.llm import tally
from wellfix.llm.words import NON_SPACE, TokenizedTexts


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAé \n\x00 🛢", max_size=30), max_size=5))
def test_tokens_and_offsets_match_regex_tokenizer(texts):
    tokens = TokenizedTexts(pa.array(["skipped", *texts], pa.string())[1:], NON_SPACE)
    expected = [ascii_words(text) for text in texts]
    assert np.diff(tokens.offsets).tolist() == [
        len(text_tokens) for text_tokens in expected
    ]
    assert [token.decode() for token in tokens.spellings().to_pylist()] == sum(
        expected, []
    )
    token_indices = np.arange(len(tokens))
    spans = zip(
        tokens.text_of(token_indices),
        *tokens.character_ranges(token_indices, token_indices + 1)
    )
    assert [
        ascii_words(texts[text_index][start:end])[0] for text_index, start, end in spans
    ] == sum(expected, [])


def test_token_hash_depends_on_every_byte():
    words = [
        "a" * prefix_len + char + "a" * suffix_len
        for prefix_len in range(80)
        for suffix_len in range(12)
        for char in "b\x00"
    ]
    hashes = (
        TokenizedTexts(pa.array([" ".join(words), "\n".join(words).upper()]), NON_SPACE)
        .hashes()
        .reshape(2, -1)
    )
    assert len(set(hashes[0])) == len(words)
    assert (hashes[0] == hashes[1]).all()


def test_packets_round_trip_keys_and_counts_of_any_size():
    keys = np.array([0, 1, 2**48, 2**63, 2**64 - 1], np.uint64)
    counts = np.array([1, 254, 255, 256, 2**40])
    packets = tally.Packets(keys, shards=4).with_counts(counts).table()
    assert packets["shard"].to_pylist() == [0, 2, 3]
    assert (tally.unpack_keys(packets) == keys).all() and (
        tally.unpack_counts(packets) == counts
    ).all()
