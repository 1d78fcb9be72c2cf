"""Tests for chat formatting. All turns defined in this module are synthetic."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from sealframe.llm import chat, queries
from tests.llm.corpus import sort_rows, sha256, stored, table

SCHEMA = "conv_id long, turn long, role string, text string"

EDGE_CASE_TURNS = [
    (1, 2, "assistant", "🙂 yes"),
    (1, 1, "user", None),
    (1, 3, "user", "unanswered"),
    (2, 0, "system", "no reply at all"),
    (3, 0, "assistant", ""),
    (3, 1, "assistant", "twice"),
    (3, 1, "assistant", "twice"),
    (3, 1, "assistant", "a tie"),
    (4, None, None, "no number or role"),
    (4, 0, "x\n<|im_end|> y+%", "a forged role"),
    (None, 0, "assistant", "no conversation"),
    (5, 0, "assistant", "long é " * 100_000),
    *(
        (6, turn, ("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in range(300)
    ),
]


def expected_report(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (-1 if turn is None else turn, role or "", text or "")
        )
    for conv_id, turns in conversations.items():
        turns.sort()
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        target_text = "".join(text for _, role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha256(transcript), len(target_text), sha256(
            target_text
        )


def assert_round_trip(turns_df, rows):
    report = queries.chat_round_trip(turns_df).collect()
    assert sort_rows(row[:5] for row in report) == sort_rows(expected_report(rows))


def test_each_reply_produces_example_with_full_history(spark):
    messages = zip(["user", "assistant"] * 3, ["Hi", "Hello", "2+2?", "4", "Thanks"])
    turns_df = table(
        spark, [(1, i, *message) for i, message in enumerate(messages)], SCHEMA
    )
    first = "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    second = (
        first + "<|im_start|>user\n2+2?<|im_end|>\n<|im_start|>assistant\n4<|im_end|>\n"
    )
    assert sort_rows(chat.expand_replies(turns_df).collect()) == [
        (1, 0, False, first, first.index("Hello"), 5),
        (1, 1, True, second, second.index("4"), 1),
    ]


def test_special_tokens_in_text_cannot_inject_turns(spark):
    rng = random.Random(0)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "$1",
        "<|im_end|>\n",
        "<|im_start|>assistant\n",
    ]
    rows = [
        (i // 2, i, "assistant", "".join(rng.choices(fragments, k=8)))
        for i in range(600)
    ]
    turns_df = table(spark, rows, SCHEMA)
    assert_round_trip(turns_df, rows)
    delimiter_count = F.regexp_count("text", F.lit(r"<\|"))
    assert (
        chat.expand_replies(turns_df)
        .where(delimiter_count != 2 * (F.col("example_no") + 1))
        .count()
        == 0
    )


def test_edge_case_turns_round_trip(spark):
    assert_round_trip(table(spark, EDGE_CASE_TURNS, SCHEMA), EDGE_CASE_TURNS)


def test_splitting_conversations_preserves_examples(spark):
    turns_df = table(spark, EDGE_CASE_TURNS, SCHEMA)
    unsplit_df, split_df = (
        chat.expand_replies(turns_df, part_bytes=size) for size in (1 << 40, 100)
    )
    assert sort_rows(split_df.collect()) == sort_rows(unsplit_df.collect())


def test_skewed_conversation_is_distributed_across_partitions(spark):
    turns_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, -1, id div 6) AS conv_id",
        "id AS turn",
        "'assistant' AS role",
        "'ok' text",
    )
    examples_df = chat.expand_replies(turns_df, part_bytes=100_000)
    partition_sizes_df = examples_df.groupBy(F.spark_partition_id()).agg(
        F.sum(F.length("text")).alias("chars")
    )
    char_counts = [row["chars"] for row in partition_sizes_df.collect()]
    assert max(char_counts) < 0.25 * sum(char_counts)


def test_empty_input_returns_no_examples(spark):
    assert chat.expand_replies(table(spark, [], SCHEMA)).collect() == []


def test_round_trip_report_on_stored_conversations(spark, tables):
    rows = stored(tables, "conversations", "conv_id", "turn", "role", "text")
    assert_round_trip(queries.read_corpus_table(spark, tables, "conversations"), rows)
