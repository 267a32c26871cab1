"""Tests for prefix-target expansion and the chat round trip. All turns are synthetic."""

from random import Random

import pytest

from tallyward.llm import chat, queries
from tallyward.llm.frames import TABLE_SCHEMAS
from tests.llm import corpus
from tests.support import assert_same_rows, get_explain_output


def make_conversations_df(spark, rows):
    return corpus.table(spark, TABLE_SCHEMAS["conversations"], rows)


def test_builds_one_example_per_reply_with_context(spark):
    messages = zip(["user", "assistant"] * 3, ["Hi", "é🙂</s>", "?", "No", "!"])
    rows = [(7, turn, *message) for turn, message in enumerate(messages)]
    examples = (
        chat.build_chat_examples(make_conversations_df(spark, reversed(rows)))
        .orderBy("n_turns")
        .collect()
    )
    first_text = "<s>user<|text|>Hi</s><s>assistant<|text|>é🙂<\\/s></s>"
    second_text = first_text + "<s>user<|text|>?</s><s>assistant<|text|>No</s>"
    actual = [
        (e.n_turns, e.text, e.text[e.loss_start : e.loss_end], e.trainable)
        for e in examples
    ]
    assert actual == [
        (2, first_text, "é🙂<\\/s>", True),
        (4, second_text, "No", True),
        (5, second_text + "<s>user<|text|>!</s>", "", False),
    ]


def test_round_trip_preserves_adversarial_and_edge_case_turns(spark):
    rng = Random(0)
    fragments = [*chat.ChatTemplate().controls, *"\\\\<[\néa", "/s>", "</s", "$1"]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    conversations = {
        conv_id: [
            (
                rng.choice([None, *range(6)]),
                rng.choice(
                    [
                        "user",
                        "assistant",
                        "assistant",
                        "system",
                        None,
                        generate_adversarial_text(),
                    ]
                ),
                rng.choice(
                    [
                        generate_adversarial_text(),
                        generate_adversarial_text(),
                        *corpus.EDGE_CASE_TEXTS[:2],
                    ]
                ),
            )
            for _ in range(rng.randint(1, 7))
        ]
        for conv_id in [None, *range(200)]
    }
    conversations[1] *= 2
    conversations[2] = [(turn, "assistant", "long " * 50_000) for turn in range(3)]

    def build_expected_row(conv_id, turns):
        sorted_turns = sorted(
            (turn is None, turn, role or "", text or "") for turn, role, text in turns
        )
        replies = [text for *_, role, text in sorted_turns if role == "assistant"]
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted_turns)
        loss_text = "".join(replies)
        full_digest = corpus.sha256(full_text)
        loss_digest = corpus.sha256(loss_text)
        return (
            conv_id,
            len(turns),
            full_digest,
            len(loss_text),
            loss_digest,
            len(replies),
        )

    rows = [
        (conv_id, *row) for conv_id, turns in conversations.items() for row in turns
    ]
    result_df = queries.chat_round_trip(
        corpus.with_extra_columns(make_conversations_df(spark, rows), "body", "n_turns")
    )
    assert get_explain_output(result_df, "simple").count("Exchange") == 1
    expected = [build_expected_row(*item) for item in conversations.items()]
    assert_same_rows(result_df.drop("formatted_chars"), expected)

    for example in chat.build_chat_examples(
        make_conversations_df(spark, rows)
    ).collect():
        assert (
            example.text.count("</s>") == example.text.count("<s>") == example.n_turns
        )
        assert "[INST]" not in example.text


def test_rejects_ambiguous_templates():
    with pytest.raises(ValueError, match="Control string"):
        chat.ChatTemplate(turn_end="<<end>>")


def test_empty_table(spark):
    assert queries.chat_round_trip(make_conversations_df(spark, [])).isEmpty()
