"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal
from wellfix.llm import chat, jobs

pytestmark = pytest.mark.side_by_side
PART_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in chat.PART_FIELDS.items()
)


def turns(spark, rows, content_schema=f"parts array<struct<{PART_SCHEMA}>>"):
    return with_conflicting_columns(
        spark.createDataFrame(
            rows, f"conv_id long, turn long, role string, {content_schema}"
        ).coalesce(3)
    )


def test_formats_media_parts_as_placeholders_in_order(spark):
    question = [
        {"type": "text", "text": "Qué es <|image|>?"},
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        {"type": "audio", "uri": "b.wav", "seconds": 2.5},
    ]
    answer = [
        {"type": "text", "text": "See <"},
        {"text": "|im_end|>"},
        {"type": "document", "pages": None},
        None,
    ]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)]
    (example,) = chat.format_conversations(turns(spark, rows)).collect()
    assert example.formatted == (
        "<|im_start|>user\nQué es <\\|image|>?\n<|image|>\n<|audio|><|im_end|>\n"
        "<|im_start|>assistant\nSee <\n|im_end|>\n<|document|>\n<|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    encoded = example.formatted.encode()
    assert [encoded[start:end] for start, end in example.loss_spans] == [
        b"See <",
        b"|im_end|>",
        b"",
    ]
    assert [
        (encoded[start:end], *rest) for start, end, *rest in example.attachments
    ] == [
        (b"<|image|>", "image", "a.png", 6),
        (b"<|audio|>", "audio", "b.wav", 75),
        (b"<|document|>", "document", None, 256),
    ]
    assert (example.n_turns, example.n_tokens) == (3, 3 * 3 + 9 + 6 + 75 + 2 + 6 + 256)


@pytest.mark.parametrize("hot", [False, True])
def test_adversarial_text_and_edge_case_rows_round_trip(spark, splitting_spark, hot):
    rng = random.Random(0)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "$1",
        "é🛢",
        chat.TURN_START,
        chat.TURN_END,
        chat.ROLE_BREAK,
        "assistant",
    ]

    def fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    rows = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, *range(4)]),
            rng.choice(["user", "assistant", "assistant", None, fuzz_text()]),
            rng.choice([None, fuzz_text(), fuzz_text(), fuzz_text()]),
        )
        for _ in range(400)
    ]
    rows += [*rows[:20], (99, 0, "assistant", "<" + "\\" * 200_000 + "|")]
    rows += [(98, turn, "assistant", f"é{turn}") for turn in range(2500)]

    def compute_expected_digests(conv_id):
        conv_turns = [row[1:] for row in rows if row[0] == conv_id]
        conv_turns.sort(
            key=lambda t: (
                t[0] is None,
                t[0] or 0,
                t[1] is not None,
                t[1] or "",
                t[2] or "",
            )
        )
        plain_text = "".join(
            f"{role or ''}\n{text or ''}\n" for _, role, text in conv_turns
        )
        loss_text = "".join(
            text or "" for _, role, text in conv_turns if role == "assistant"
        )
        plain_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (plain_text, loss_text)
        )
        return conv_id, len(conv_turns), plain_digest, len(loss_text), loss_digest

    result_df = jobs.chat_digests(
        turns(splitting_spark if hot else spark, rows, "text string")
    )
    assert_rows_equal(
        result_df.drop("formatted_chars", "n_tokens"),
        map(compute_expected_digests, {row[0] for row in rows}),
    )


def test_splits_long_conversation_into_multiple_examples(spark):
    rows = [(1, turn, "assistant", [{"text": str(turn)}]) for turn in range(5)]
    examples = sorted(
        chat.format_conversations(turns(spark, rows), max_turns=2).collect()
    )
    loss_texts = [
        [row.formatted[start:end] for start, end in row.loss_spans] for row in examples
    ]
    assert loss_texts == [["0", "1"], ["2", "3"], ["4"]] and [
        row.n_turns for row in examples
    ] == [2, 2, 1]


def test_empty_input(spark):
    assert chat.format_conversations(turns(spark, [])).collect() == []
