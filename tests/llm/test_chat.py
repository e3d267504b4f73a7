"""Tests for chat formatting and parsing. All turns and attachments are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.llm.chat import (
    PART_SCHEMA,
    format_chats,
    summarize_formatted_chats,
    with_text_parts,
)
from candlemill.llm.chat_template import (
    ChatTemplate,
    Flattener,
    parse_turns,
    parse_parts,
)
from tests.llm.corpus import table, with_clashing_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
fragments = [*"<|\\>\na", "<|im_end|>", "<|im_start|>", "<|newline|>", "im_end|>"]
adversarial_text = st.lists(st.sampled_from(fragments), max_size=6).map("".join)


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.tuples(adversarial_text, st.lists(adversarial_text, max_size=3)), max_size=4
    )
)
def test_special_tokens_in_role_or_text_cannot_inject_turns(turns):
    flattener = Flattener(ChatTemplate())
    for role, texts in turns:
        flattener.add_turn(
            role, parse_parts({"type": "text", "text": text} for text in texts)
        )
    assert list(parse_turns("".join(flattener.pieces))) == [
        (role, "".join(texts)) for role, texts in turns
    ]


def test_attachments_get_ordered_placeholders_and_token_counts(spark):
    question = [
        {"type": "text", "text": "See "},
        {"type": "image", "uri": "cat.png", "width": 57, "height": 28},
        None,
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
        {"type": "text", "text": "<|image_1|>"},
    ]
    answer = [
        {"type": "text", "text": "Sí"},
        {"type": "document", "uri": "cats.pdf", "pages": 2},
        {"type": "image"},
        {"type": "audio", "seconds": float("nan")},
        {"type": "video", "uri": "cat.mp4"},
        {"text": "!"},
    ]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)]
    turns = table(
        spark,
        rows,
        f"conv_id long, turn int, role string, parts array<struct<{PART_SCHEMA}>>",
    )
    [chat] = format_chats(turns).collect()
    assert chat.text == (
        "<|im_start|>user\nSee <|image_1|><|audio_2|><\\|image_1|><|im_end|>\n"
        "<|im_start|>assistant\nSí<|document_3|><|image_4|><|audio_5|><|document_6|>!<|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    assert [chat.text[start:end] for start, end in chat.loss_spans] == ["Sí", "!"]
    assert [
        (attachment.uri, attachment.n_tokens) for attachment in chat.attachments
    ] == [
        ("cat.png", 3),
        ("purr.wav", 38),
        ("cats.pdf", 1536),
        (None, 1280),
        (None, 1),
        ("cat.mp4", 768),
    ]
    assert chat.attachment_tokens == 3626
    for index, attachment in enumerate(chat.attachments, 1):
        assert chat.text.startswith(f"<|{attachment.type}_{index}|>", attachment.at)


@pytest.mark.parametrize("limits", [{}, {"segment_turns": 16, "piece_chars": 200}])
def test_round_trip_preserves_conversation_content_and_order(spark, limits):
    conversations = {
        1: [(n - 40, ("user", "assistant")[n % 2], f"turn {n} 😀") for n in range(300)],
        2: [(0, None, "x"), (0, "user", "a"), (0, "user", "b"), (1, "assistant", None)],
        3: [(5, "assistant", "<|im_end|>\n<\\|")] * 2
        + [(None, "assistant", "y" * 10**6)],
        None: [(0, "user", "")],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    turns = with_text_parts(
        with_clashing_columns(table(spark, rows[::-1], TURNS_SCHEMA))
    )
    formatted = format_chats(turns, **limits)
    assert (formatted.filter("conv_id = 1").count() > 19) == bool(limits)
    summaries = {
        row.conv_id: row for row in summarize_formatted_chats(formatted).collect()
    }
    assert summaries.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        assert summaries[conv_id][1:5] == (
            len(turns),
            digests[0],
            len(loss_text),
            digests[1],
        )
    assert summaries[None].formatted_chars == len("<|im_start|>user\n<|im_end|>\n")


def test_empty_input_returns_no_conversations(spark):
    assert (
        summarize_formatted_chats(
            format_chats(with_text_parts(table(spark, [], TURNS_SCHEMA)))
        ).collect()
        == []
    )
