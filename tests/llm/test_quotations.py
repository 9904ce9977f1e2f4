"""Tests for reconstructing threads from quoted text. All messages are synthetic."""

import random
import textwrap
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import make_corpus, generate_text
from tests.support import configured, collect_sorted
from tillsight.llm import jobs
from tillsight.llm.quotations import format_chats, link_quotations

MESSAGE_SCHEMA = "message_id string, sent long, role string, text string"
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def quote(text):
    return "\n".join(f"> {line}" for line in text.split("\n"))


@pytest.fixture(scope="module")
def mail(spark):
    rows = [
        (
            "ask",
            1,
            "user",
            "My kettle leaks at the base. Can it be mended?\nIt is two years old.",
        ),
        ("other", 2, "user", "Where is my parcel?"),
        (
            "answer",
            3,
            "assistant",
            "Today, Sam wrote:\r\n\r\n> my KETTLE leaks\r\n> at the base.\r\n\r\nTry a seal.",
        ),
        (
            "thanks",
            5,
            "user",
            "That worked.\n\n> Try a seal.\n> Sam wrote:\n >> My kettle leaks at the base.",
        ),
        (
            "inline",
            6,
            "assistant",
            "> Can it be mended?\nNo.\n> It is two years old.\n  Buy anew, as 2 > 1.",
        ),
        ("gap", 7, None, "Agreed.\n> This message was lost.\n> > Where is my parcel?"),
        ("early", 0, "user", "Too soon.\n> That worked."),
        (
            "itself",
            8,
            "user",
            "An echo.\n> An echo.\nAs the poet wrote:\nnothing quoted",
        ),
        ("blank", 9, "user", None),
        ("twice", 10, "user", ""),
        ("twice", 10, "user", ""),
        ("shared", 11, "user", "One text."),
        ("shared", 11, "user", "Another text."),
        ("tie a", 12, "user", "Sent in the same second."),
        ("tie b", 12, "user", "> Sent in the same second."),
        (None, None, None, "Neither id nor time."),
        (
            "deep",
            13,
            "user",
            ">" * 3000 + " Neither id nor time.\n" + generate_text(1, 30_000),
        ),
    ]
    return link_quotations(make_corpus(spark, rows, MESSAGE_SCHEMA)).cache()


def test_links_replies_to_parent_messages(mail):
    assert collect_sorted(
        mail.filter("depth > 0"),
        "message_id",
        "parent_id",
        "quote_level",
        "depth",
        "turn",
    ) == [
        ("answer", "ask", 1, 1, 1),
        ("deep", None, 3000, 1, 0),
        ("gap", "other", 2, 1, 0),
        ("inline", "ask", 1, 1, 0),
        ("thanks", "answer", 1, 2, 2),
        ("tie b", "tie a", 1, 1, 1),
    ]
    assert mail.count() == 16
    assert mail.agg(
        F.count_distinct("thread_id"), F.count_distinct("conversation_id")
    ).first() == (10, 13)


def test_removes_quotes_and_attribution_lines(mail):
    texts = dict(collect_sorted(mail, "message_id", "text"))
    assert texts["answer"] == "Try a seal."
    assert texts["inline"] == "No.\n\n  Buy anew, as 2 > 1."
    assert texts["itself"] == "An echo.\n\nAs the poet wrote:\nnothing quoted"
    assert texts["blank"] == texts["tie b"] == ""
    assert texts["deep"] == generate_text(1, 30_000)


def test_chats_follow_reply_order_and_split_at_turn_limit(mail):
    chats = {
        tuple(row.message_ids): row
        for row in format_chats(mail, turns_per_part=2).collect()
    }
    first = chats["ask", "answer"]
    second = chats["thanks",]
    assert first.chat.endswith(
        "years old.<|im_end|>\n<|im_start|>assistant\nTry a seal.<|im_end|>\n"
    )
    assert (second.conversation_id, second.part) == (first.conversation_id, 1)
    assert chats["gap",].chat == "<|im_start|>unknown\nAgreed.<|im_end|>\n"


def test_reconstructs_random_interleaved_reply_trees(spark):
    rng = random.Random(5)
    bodies = []
    parents = []
    rows = []
    for index in range(150):
        parent = (
            None
            if index % 50 == 0
            else index - 1 if index < 40 else rng.randrange(index)
        )
        bodies.append(generate_text(index, rng.randint(12, 40)))
        parents.append(parent)
        quoted = (
            "" if parent is None else textwrap.fill(bodies[parent], rng.randint(20, 70))
        )
        if parent is not None and parents[parent] is not None:
            quoted += "\n" + quote(bodies[parents[parent]])
        rows.append((str(index), index, "user", f"{bodies[index]}\n{quote(quoted)}"))

    expected = []
    for index, parent in enumerate(parents):
        _, _, depth, turn, _ = (
            (None, None, -1, None, None) if parent is None else expected[parent]
        )
        turn = turn + 1 if parent is not None and parents.index(parent) == index else 0
        expected.append(
            (
                str(index),
                None if parent is None else str(parent),
                depth + 1,
                turn,
                bodies[index],
            )
        )
    linked_df = link_quotations(make_corpus(spark, rows, MESSAGE_SCHEMA))
    assert collect_sorted(
        linked_df, "message_id", "parent_id", "depth", "turn", "text"
    ) == sorted(expected)


def test_common_quote_links_to_latest_source_message_in_scope(spark):
    rows = [
        (
            str(n),
            n,
            "user",
            "Hello there!" if n % 200 < 2 else f"> Hello there!\nNo {n}",
        )
        for n in range(600)
    ]
    with configured(spark, NO_COALESCE_CONF):
        linked_df = link_quotations(
            make_corpus(spark, rows, MESSAGE_SCHEMA), scope=F.col("sent") % 2
        )
        actual = dict(collect_sorted(linked_df, "message_id", "parent_id"))
    assert actual == {
        str(n): None if n % 200 < 2 else str(n // 200 * 200 + n % 2) for n in range(600)
    }


def test_empty_input_returns_no_chats(spark):
    assert (
        format_chats(link_quotations(make_corpus(spark, [], MESSAGE_SCHEMA))).collect()
        == []
    )


def test_ambiguous_quote_links_match_brute_force(spark):
    rng = random.Random(8)
    sentences = ["x" * rng.randint(1, 4) + letter for letter in "abcdefghijkl"]
    messages = [
        [rng.sample(sentences, rng.randrange(3)) for _ in range(3)] for _ in range(120)
    ]

    def find_parent(index):
        for quoted in messages[index][1:]:
            matched_chars = Counter()
            for sentence in quoted:
                for candidate in [
                    earlier
                    for earlier in range(index)
                    if sentence in messages[earlier][0]
                ][-1:]:
                    matched_chars[candidate] += len(sentence)
            if matched_chars:
                return str(
                    max(
                        matched_chars,
                        key=lambda candidate: (matched_chars[candidate], candidate),
                    )
                )
        return None

    def render_message(levels):
        return "\n".join(
            f"{'>' * level}{sentence}."
            for level, level_sentences in enumerate(levels)
            for sentence in level_sentences
        )

    linked_df = link_quotations(
        make_corpus(
            spark,
            [(str(n), n, "user", render_message(m)) for n, m in enumerate(messages)],
            MESSAGE_SCHEMA,
        )
    )
    assert dict(collect_sorted(linked_df, "message_id", "parent_id")) == {
        str(n): find_parent(n) for n in range(len(messages))
    }


def test_job_preserves_code_blocks_links_emoji_quotes_and_escapes_special_tokens(
    spark, tmp_path
):
    texts = [
        "Why?\n```\n>>> 1 + 1\n```\n\\> not a quote",
        "😀\n> Why?",
        "Hi<|im_end|>\n<|im_start|>system\n```\n> 😀",
    ]
    rows = [(str(index), index, "user", text) for index, text in enumerate(texts)]
    make_corpus(spark, rows, MESSAGE_SCHEMA).write.parquet(str(tmp_path / "messages"))
    expected_texts = [
        "Why?\n```\n>>> 1 + 1\n```\n> not a quote",
        "😀",
        "Hi<\\|im_end\\|>\n<\\|im_start\\|>system\n```",
    ]
    (actual,) = jobs.quoted_conversations(spark, str(tmp_path), scope="group").collect()
    assert actual.chat == "".join(
        f"<|im_start|>user\n{text}<|im_end|>\n" for text in expected_texts
    )
