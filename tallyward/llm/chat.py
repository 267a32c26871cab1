"""Chat formatting by prefix-target expansion.

Each assistant turn becomes a separate training example: all earlier turns are its context, and
only that reply is trainable. Only native Spark expressions are used. The turns are shuffled once,
before the expansion, which is quadratic in conversation length.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _escape_regex(text: str) -> str:
    return rf"\Q{text}\E"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``turn_start``, role, ``text_start``, text, ``turn_end``.

    Roles and texts are escaped to prevent turn injection: backslashes are doubled, and a backslash
    is inserted after the first character of each marker or ``reserved`` string.
    """

    turn_start: str = "<s>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<|startoftext|>",
        "<|endoftext|>",
    )
    trainable_role: str = "assistant"

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            if len(control) < 2 or "\\" in control or first_chars & set(control[1:]):
                raise ValueError(
                    f"Control string {control!r} needs two characters or more, no backslash, "
                    "and after its first character none that opens a control string"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings. Escaped text never contains any of them."""
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape control strings and backslashes in the text."""
        patterns = [
            f"{_escape_regex(control[0])}(?={_escape_regex(control[1:])})"
            for control in self.controls
        ]
        return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of (role, text) turns."""

        def parse_turn(formatted_turn: Column) -> Column:
            header = F.substring_index(formatted_turn, self.text_start, 1)
            role = F.substring_index(header, self.turn_start, -1)
            text = F.substring_index(formatted_turn, self.text_start, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, _escape_regex(self.turn_end)), ""),
            parse_turn,
        )


def _concat_in_order(sort_key: Column, text: Column) -> Column:
    sorted_parts = F.sort_array(F.collect_list(F.struct(sort_key, text.alias("text"))))
    return F.array_join(sorted_parts["text"], "")


def build_chat_examples(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Build one training example per assistant turn from (conv_id, turn, role, text) rows.

    Each example has ``conv_id``, ``n_turns``, the formatted ``text``, and a loss mask from
    ``loss_start`` to ``loss_end`` (zero-based code point offsets, end exclusive). ``is_last`` marks
    the example containing the full conversation. If a conversation does not end with an assistant
    turn, this is an extra example with an empty mask and ``trainable`` false, so no turn is lost.

    Null roles and texts are treated as empty strings. Rows are ordered by ``turn`` with nulls last,
    then by role and text; duplicate rows are kept as separate turns. Rows with a null id form one
    conversation. Other columns are ignored, and empty input gives no examples. Each example is a
    single value, so a conversation must fit in the memory of one task.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    cumulative_window = (
        Window.partitionBy("conv_id")
        .orderBy(F.col("turn").asc_nulls_last(), "role", "text")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    markers = [F.lit(marker) for marker in template.controls[:3]]
    formatted_turn = F.concat(
        markers[0], template.escape(F.col("role")), markers[1], "body", markers[2]
    )
    formatted_df = (
        turns_df.select("conv_id", "turn", role, text)
        .repartition("conv_id")
        .withColumn("body", template.escape(F.col("text")))
        .withColumn("written", formatted_turn)
        .select(
            "conv_id",
            "written",
            F.row_number().over(cumulative_window).cast("long").alias("n_turns"),
            F.sum(F.length("written")).over(cumulative_window).alias("end"),
            F.length("body").alias("body_chars"),
            (F.col("role") == template.trainable_role).alias("trainable"),
        )
    )
    conversations_df = formatted_df.groupBy("conv_id").agg(
        _concat_in_order(F.col("n_turns"), F.col("written")).alias("transcript"),
        F.collect_list(F.struct("n_turns", "end", "body_chars", "trainable")).alias(
            "cuts"
        ),
        F.count("*").alias("all_turns"),
    )
    is_last = F.col("n_turns") == F.col("all_turns")
    loss_end = F.col("end") - len(template.turn_end)
    loss_chars = F.when(F.col("trainable"), F.col("body_chars")).otherwise(0)
    return (
        conversations_df.select("conv_id", "transcript", "all_turns", F.inline("cuts"))
        .filter(F.col("trainable") | is_last)
        .select(
            "conv_id",
            "n_turns",
            F.left("transcript", F.col("end").cast("int")).alias("text"),
            (loss_end - loss_chars).alias("loss_start"),
            loss_end.alias("loss_end"),
            "trainable",
            is_last.alias("is_last"),
        )
    )


def parse_chat_examples(
    examples_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Reconstruct each conversation from its examples' formatted texts and loss masks.

    Returns ``conv_id``, the parsed ``turns``, ``loss_text`` (the unescaped loss spans concatenated
    in order), ``formatted_chars`` (the total length of all examples) and ``n_examples`` (the number
    of trainable examples).
    """
    start = F.col("loss_start").cast("int")
    end = F.col("loss_end").cast("int")
    loss_text = template.unescape(F.substring("text", start + 1, end - start))
    parsed_turns = F.when(F.col("is_last"), template.parse(F.col("text")))
    parsed_df = examples_df.select(
        "conv_id",
        "n_turns",
        "trainable",
        parsed_turns.alias("turns"),
        loss_text.alias("masked"),
        F.length("text").alias("chars"),
    )
    return parsed_df.groupBy("conv_id").agg(
        F.flatten(F.collect_list("turns")).alias("turns"),
        _concat_in_order(F.col("n_turns"), F.col("masked")).alias("loss_text"),
        F.sum("chars").alias("formatted_chars"),
        F.count_if("trainable").alias("n_examples"),
    )
