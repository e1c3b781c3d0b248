"""Tests for conversation formatting and round-trip parsing. All turns are synthetic."""

from __future__ import annotations

import os
from hashlib import sha256
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, with_extra_columns
from tests.support import make_df, records, values
from tillhouse.llm.chat import (
    format_conversations,
    compute_conversation_digests,
    with_text_parts,
)
from tillhouse.llm.chat_parts import PART_SCHEMA, ChatTemplate
from tillhouse.llm.queries import TOKENIZER_FILE

TURN_SCHEMA = "conv_id bigint, turn bigint, role string"


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def make_text_turns_df(spark, rows):
    return with_text_parts(make_df(spark, f"{TURN_SCHEMA}, text string", rows))


def test_adversarial_texts_round_trip_for_any_conversation_length(spark, tokenizer):
    rng = Random(7)
    fragments = [
        *ChatTemplate().controls,
        "\\",
        "<",
        "[",
        "/s>",
        "INST]",
        "\n",
        "$1",
        "😀",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    conversations = {
        conv_id: [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(n_turns)
        ]
        for conv_id, n_turns in enumerate([1, 2, 7, 8, 9, 400])
    }
    conversations[-1] = [
        ("assistant", text) for text in [*EDGE_CASE_TEXTS, "long text " * 20_000]
    ]
    rows = [
        (conv_id, i - 3, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    formatted_df = format_conversations(
        make_text_turns_df(spark, rows), tokenizer, segment_turns=8
    )
    texts = values(formatted_df, "text")
    assert all(text.count("<s>") <= 8 and "[INST]" not in text for text in texts)
    assert sum(text.count("</s>") for text in texts) == len(rows)
    segment_counts_df = formatted_df.select("conv_id", "n_segments").distinct()
    assert values(segment_counts_df) == values(formatted_df.groupBy("conv_id").count())

    digests = collect_by_id(compute_conversation_digests(formatted_df), "conv_id")
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text or ''}\n" for role, text in turns)
        loss_text = "".join(text or "" for role, text in turns if role == "assistant")
        assert (digests[conv_id]["n_turns"], digests[conv_id]["loss_chars"]) == (
            len(turns),
            len(loss_text),
        )
        assert (
            digests[conv_id]["turns_sha256"] == sha256(transcript.encode()).hexdigest()
        )
        assert digests[conv_id]["loss_sha256"] == sha256(loss_text.encode()).hexdigest()


def test_parts_become_ordered_placeholders_with_references_and_token_counts(
    spark, tokenizer
):
    user_parts = [
        {"type": "text", "text": "Sée <"},
        {"type": "text", "text": "|image|>"},
        {"type": "image", "uri": "a.png", "width": 513, "height": 512},
        None,
        {"type": "document", "uri": "b.pdf", "pages": 3},
        {"type": "video", "text": "?"},
    ]
    assistant_parts = [
        {"type": "audio", "uri": "c.wav", "seconds": 1.5},
        {"type": "image"},
    ]
    rows = [
        (1, 0, "user", user_parts),
        (1, 1, "assistant", assistant_parts),
        (1, 2, "user", None),
    ]
    turns_df = make_df(spark, f"{TURN_SCHEMA}, parts array<{PART_SCHEMA}>", rows)
    (row,) = records(format_conversations(turns_df, tokenizer))
    assert row["text"] == (
        "<s>user<|says|>Sée <\\|image|><|image|><|document|>?</s>"
        "<s>assistant<|says|><|audio|><|image|></s><s>user<|says|></s>"
    )
    attachment_tokens = [(a["uri"], a["n_tokens"]) for a in row["attachments"]]
    assert attachment_tokens == [
        ("a.png", 512),
        ("b.pdf", 1536),
        ("c.wav", 50),
        (None, 256),
    ]
    assert all(
        row["text"].startswith(f"<|{a['type']}|>", a["start"])
        for a in row["attachments"]
    )
    assert [row["text"][s["start"] : s["end"]] for s in row["loss_spans"]] == [
        "<|audio|><|image|>"
    ]
    encoded_texts = SentencePieceProcessor(tokenizer).encode(
        ["user", "Sée <\\|image|>", "?", "assistant", "user"]
    )
    assert (
        row["n_tokens"] == sum(map(len, encoded_texts)) + 3 * 3 + 512 + 1536 + 50 + 256
    )


def test_handles_ties_nulls_duplicate_rows_and_column_collisions(spark, tokenizer):
    rows = [
        (None, None, "a", "last"),
        (None, 0, "b", "x"),
        (None, 0, None, "y"),
        (None, 0, "b", "x"),
    ]
    turns_df = with_extra_columns(
        make_text_turns_df(spark, rows), "range", "number", "content"
    )
    segments_df = format_conversations(turns_df, tokenizer, segment_turns=2).orderBy(
        "segment"
    )
    assert [row["text"] for row in records(segments_df)] == [
        "<s><|says|>y</s><s>b<|says|>x</s>",
        "<s>b<|says|>x</s>",
        "<s>a<|says|>last</s>",
    ]
    digest = sha256(b"\ny\nb\nx\nb\nx\na\nlast\n").hexdigest()
    assert values(
        compute_conversation_digests(segments_df), "conv_id", "n_turns", "turns_sha256"
    ) == [(None, 4, digest)]
    assert compute_conversation_digests(
        format_conversations(make_text_turns_df(spark, []), tokenizer)
    ).isEmpty()


def test_rejects_template_that_cannot_be_escaped():
    with pytest.raises(ValueError):
        ChatTemplate(opening="<<SYS>>")
