"""Chat formatting by prefix-target expansion, using only built-in Spark functions.

Each assistant turn becomes a separate training example, with all earlier turns as context and the
loss computed only on the reply. A turn is rendered as

    <|im_start|>role
    text<|im_end|>

To prevent turn injection, each `<|` in the text is escaped with a backslash between the two
characters, in addition to any already there. Other text is unchanged. Roles are URL-encoded.

Output size is quadratic in conversation length, so the examples of a long conversation are
distributed across several tasks, each of which receives one copy of the transcript.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Target output size in bytes for each part of a split conversation.
PART_BYTES = 128 << 20


def escape(text: Column) -> Column:
    """Escape special-token markers in text. Reversible with `unescape`."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse `escape`, restoring the original text."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def expand_replies(
    turns: DataFrame,
    trained_role: str = "assistant",
    keep_unanswered: bool = False,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Expand rows of `conv_id`, `turn`, `role` and `text` into one training example per reply.

    Each example has `conv_id`, a zero-based `example_no`, an `is_last` flag, `text`, and a loss
    mask given by `loss_start` (zero-based) and `loss_length`, in code points. Turns after the last
    reply have no training target; `keep_unanswered` retains them in an example with an empty mask.

    Null texts and roles are treated as empty. Turns are ordered by `turn` (nulls first), then role
    and text, and duplicate rows are separate turns. Rows with a null `conv_id` form one
    conversation. Other columns are ignored, and empty input gives an empty result. Nothing is
    truncated, so a whole conversation must fit in one string. `part_bytes` only affects load
    balancing.
    """
    conversations = (
        _render_turns_with_offsets(turns, trained_role)
        .groupBy("conv_id")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("end", "written")))["written"], ""
            ).alias("transcript"),
            F.sort_array(F.collect_list(_example_bounds(keep_unanswered))).alias(
                "cuts"
            ),
        )
    )
    parts = conversations.withColumns({"parts": F.lit(1), "part": F.lit(0)})
    if _estimate_max_example_bytes(turns, trained_role) > part_bytes:
        parts = _split_large_conversations(conversations, part_bytes)
    examples = parts.withColumn("examples", F.size("cuts")).select(
        "*", F.posexplode("cuts").alias("example_no", "cut")
    )
    return examples.where("example_no % parts = part").selectExpr(
        "conv_id",
        "example_no",
        "example_no = examples - 1 AS is_last",
        "left(transcript, cut.end) AS text",
        f"cut.end - {len(TURN_END)} - cut.loss_length AS loss_start",
        "cut.loss_length",
    )


def parse_turns(text: Column) -> Column:
    """Parse an example's text into an array of (`role`, `text`) structs."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        body = F.substr(turn, F.length(role) + 2)
        return F.struct(F.url_decode(role).alias("role"), unescape(body).alias("text"))

    pattern = f"(?s){re.escape(TURN_START)}(.*?){re.escape(TURN_END)}"
    return F.transform(F.regexp_extract_all(text, F.lit(pattern)), parse_turn)


def extract_trained_text() -> Column:
    """Return the unescaped text selected by an example's loss mask."""
    return unescape(F.expr("substr(text, loss_start + 1, loss_length)"))


def _render_turns_with_offsets(turns: DataFrame, trained_role: str) -> DataFrame:
    """Render each turn into the `written` column and compute its `end` offset in the transcript."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    rendered = F.concat(
        F.lit(TURN_START), F.url_encode(role), F.lit("\n"), "escaped", F.lit(TURN_END)
    )
    window = Window.partitionBy("conv_id").orderBy("turn", role, text)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_conversation = turns.select("conv_id", "turn", "role", "text").repartition(
        "conv_id"
    )
    return by_conversation.withColumn("escaped", escape(text)).select(
        "conv_id",
        rendered.alias("written"),
        F.sum(F.length(rendered)).over(cumulative_window).cast("int").alias("end"),
        F.when(role == trained_role, F.length("escaped")).alias("reply_length"),
        F.lead(F.lit(False), default=True).over(window).alias("is_final"),
    )


def _estimate_max_example_bytes(turns: DataFrame, trained_role: str) -> float:
    """Estimate the largest total output of any conversation in bytes, without shuffling text."""
    turn_bytes = F.zeroifnull(F.octet_length("text")) + len(TURN_START + TURN_END)
    n_bytes = F.sum(turn_bytes) / 2 * F.count_if(F.col("role") == trained_role)
    return (
        turns.groupBy("conv_id")
        .agg(n_bytes.alias("bytes"))
        .agg(F.max("bytes"))
        .first()[0]
        or 0
    )


def _split_large_conversations(conversations: DataFrame, part_bytes: int) -> DataFrame:
    """Replicate each conversation once per `part`, shuffling only those with multiple `parts`."""
    parts_expr = f"ceil(octet_length(transcript) / 2 * size(cuts) / {part_bytes})"
    sized = conversations.withColumn(
        "parts", F.expr(f"int(least({parts_expr}, size(cuts)))")
    )
    small = sized.where("parts = 1").withColumn("part", F.lit(0))
    large = sized.where("parts > 1").withColumn(
        "part", F.expr("explode(sequence(0, parts - 1))")
    )
    # Without an explicit count, AQE would coalesce the partitions, as the rows aren't exploded yet.
    n_partitions = int(
        conversations.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return small.union(large.repartition(n_partitions, "conv_id", "part"))


def _example_bounds(keep_unanswered: bool) -> Column:
    """Return the `end` and `loss_length` of the example ending at a rendered turn, or null."""
    ends_example = F.isnotnull("reply_length") | (
        F.col("is_final") & F.lit(keep_unanswered)
    )
    return F.when(
        ends_example, F.struct("end", F.zeroifnull("reply_length").alias("loss_length"))
    )
