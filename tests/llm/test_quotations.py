"""Tests for quote-based message threading. All messages are synthetic."""

import textwrap

from daybook.llm.quotations import build_threaded_conversations, thread_messages
from tests.llm.made_up import TextGenerator, documents
from tests.support import to_multiset, to_tuples

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"


def test_threads_replies_under_quoted_message_and_strips_quotes(spark):
    rows = [
        (1, 0, "user", "How do I boil\nan egg?"),
        (1, 1, "user", "And what about rice?"),
        (
            1,
            2,
            "assistant",
            "Today Kim wrote:\r\n> how do I\r\n> BOIL an  egg?\r\n\r\nGently.",
        ),
        (1, 3, "user", ">> And what about rice?\n> Gently.\nThanks, 2 > 1."),
        (1, 4, "assistant", "> Nobody said this.\nOdd."),
        (2, 5, None, "> Gently.\nAnother chat."),
    ]

    threaded = build_threaded_conversations(
        documents(spark, rows, MESSAGES_SCHEMA)
    ).orderBy("conv_id")

    (first_messages, _), (_, second_text) = to_tuples(threaded, "messages", "text")
    assert [
        (m["turn"], m["reply_to"], m["depth"], m["text"]) for m in first_messages
    ] == [
        (0, None, 0, "How do I boil\nan egg?"),
        (2, 0, 1, "Gently."),
        (3, 2, 2, "Thanks, 2 > 1."),
        (1, None, 0, "And what about rice?"),
        (4, None, 0, "Odd."),
    ]
    assert second_text == "<|unknown|>\nAnother chat.<|end|>\n"


def test_reconstructs_reply_tree_of_long_conversation_with_nested_quotes(scattered):
    generator = TextGenerator(9)
    rows = []
    expected = []
    for turn in range(300):
        body = text = generator.prose(2)
        parent = (
            generator.random.choice([turn - 1] * 30 + [turn // 2, None])
            if turn
            else None
        )
        root, depth = turn, 0
        if parent is not None:
            root = expected[parent][0]
            depth = expected[parent][1] + 1
            grandparent = expected[parent][3]
            nested_quote = (
                ""
                if grandparent is None
                else textwrap.indent(expected[grandparent][4], "> > ") + "\n"
            )
            text = f"{nested_quote}{textwrap.indent(textwrap.fill(expected[parent][4]), '> ')}\n{body}"
        rows.append((7, turn, "user", text))
        expected.append((root, depth, turn, parent, body))

    parts = build_threaded_conversations(
        documents(scattered, rows, MESSAGES_SCHEMA), part_messages=64
    )

    messages_by_part = [
        messages for (messages,) in to_tuples(parts.orderBy("part"), "messages")
    ]
    actual = [
        (m["depth"], m["turn"], m["reply_to"], m["text"])
        for part in messages_by_part
        for m in part
    ]
    assert list(map(len, messages_by_part)) == [64, 64, 64, 64, 44]
    assert actual == [row[1:] for row in sorted(expected)]


def test_handles_nulls_duplicates_ties_and_long_texts(spark):
    long_text = "\n".join(f"line {index}" for index in range(50_000))
    rows = [(None, None, None, None), (None, 1, "user", ""), (2, 0, "user", long_text)]
    rows += [(1, 0, "user", "Hi")] * 2 + [
        (1, 0, "user", "> Hi\nHo"),
        (2, 1, "user", ">line 49999"),
    ]

    threaded = thread_messages(documents(spark, rows, MESSAGES_SCHEMA)).toArrow()

    assert to_multiset(threaded, "conv_id", "turn", "text", "reply_to") == to_multiset(
        [
            (None, 1, "", None),
            (None, None, "", None),
            (1, 0, "Hi", None),
            (1, 0, "Ho", None),
        ]
        + [(2, 0, long_text, None), (2, 1, "", 0)]
    )
    assert to_multiset(threaded, "position") == {(0,): 3, (1,): 3}


def test_each_message_appears_once_in_split_and_unsplit_conversations(scattered):
    sizes = {None: 4, 1: 2, 2: 3, 3: 4, 4: 7}
    rows = [
        (conv_id, turn, "user", f"> said {turn - 2}\nsaid {turn}")
        for conv_id, size in sizes.items()
        for turn in range(size)
    ]
    rows += [(conv_id, None, None, None) for conv_id in (1, 4)] + [
        (4, 0, "assistant", "a tie")
    ]
    messages = documents(scattered, rows * 3, MESSAGES_SCHEMA)

    parts = build_threaded_conversations(messages, part_messages=3)

    actual = [
        (conv_id, *message.values(), part, index)
        for conv_id, part, part_messages in to_tuples(
            parts, "conv_id", "part", "messages"
        )
        for index, message in enumerate(part_messages)
    ]
    expected = [
        (*row, *divmod(row[1], 3)) for row in to_tuples(thread_messages(messages))
    ]
    assert to_multiset(actual) == to_multiset(expected)
    assert len(actual) == len(rows)
