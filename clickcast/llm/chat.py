"""Convert chat transcripts to training examples: one per reply, with earlier turns as context."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcast.llm.frames import let, text_or_empty, with_columns_evaluated_once

_ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``turn_start``, role, ``text_start``, text, ``turn_end``.

    Roles and texts are escaped to prevent injection of markers or ``reserved`` strings: a
    backslash is inserted after the first character of each match, and existing backslashes are
    doubled. ``unescape`` reverses both.
    """

    turn_start: str = "<|im_start|>"
    text_start: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        if any(
            len(token) < 2 or _ESCAPE in token
            for token in (*self.markers, *self.reserved)
        ):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )
        # Otherwise a text's suffix and a marker's prefix could combine into another marker.
        if any(
            marker[0] in other[1:] for marker in self.markers for other in self.markers
        ):
            raise ValueError(
                "A marker's first character must not occur inside any marker"
            )
        if (
            sum(
                marker.startswith(other)
                for marker in self.markers
                for other in self.markers
            )
            > 3
        ):
            raise ValueError("No marker may start with another marker")

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.turn_start, self.text_start, self.turn_end

    def escape(self, text: Column) -> Column:
        control_tokens = (*self.markers, *self.reserved)
        patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in control_tokens
        )
        return F.regexp_replace(
            text, "|".join([re.escape(_ESCAPE), *patterns]), r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, role: Column, text: Column) -> Column:
        """Format one turn from an already escaped role and text."""
        start, separator, end = map(F.lit, self.markers)
        return F.concat(start, role, separator, text, end)

    def parse(self, formatted: Column) -> Column:
        """Parse a transcript into an array of structs with the unescaped ``role`` and ``text``."""

        def parse_turn(parts: Column) -> Column:
            role = F.substr(parts[0], F.lit(len(self.turn_start) + 1))
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(parts[1]).alias("text")
            )

        turns = F.array_remove(F.split(formatted, re.escape(self.turn_end)), "")
        return F.transform(
            turns,
            lambda turn: let(F.split(turn, re.escape(self.text_start)), parse_turn),
        )


def expand_prefix_targets(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
    keep_unanswered: bool = False,
    task_chars: int = 2**23,
) -> DataFrame:
    """Build one example per reply, with all earlier turns as context and loss on that reply only.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. The
    result has ``conv_id``, a zero-based ``example_no``, ``is_last``, ``n_turns``, the formatted
    ``text``, and the loss mask as the code point range ``[loss_start, loss_end)``. Turns after
    the last reply are dropped, unless ``keep_unanswered`` adds a final example with an empty mask.

    A null role or text is treated as empty. Turns are ordered by ``turn`` (nulls last), then role,
    then text. Duplicate rows count as separate turns. Rows with a null ``conv_id`` form one
    conversation, and empty input produces no examples. Nothing is truncated, so a conversation
    must fit in a single row, as must its last example. Total example size is quadratic in
    conversation length; above ``task_chars``, the examples are distributed across tasks.
    """
    transcripts = _build_transcripts(turns, template, target_role, keep_unanswered)
    estimated_chars = F.length("transcript").cast("bigint") * F.size("cuts") / 2
    with_shard_counts = transcripts.withColumn(
        "shares", F.least(F.ceil(estimated_chars / task_chars), F.size("cuts"))
    )
    unsharded = with_shard_counts.where(F.col("shares") == 1).withColumn(
        "share", F.lit(0)
    )
    sharded = (
        with_shard_counts.where(F.col("shares") > 1)
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
        .repartition("conv_id", "share")
    )
    last_index = F.size("cuts") - 1
    example_indices = F.sequence(
        F.col("share").cast("int"), last_index, F.col("shares").cast("int")
    )
    examples = unsharded.unionByName(sharded).withColumn(
        "example_no", F.explode(example_indices)
    )
    boundary = F.col("cuts")[F.col("example_no")]
    loss_end = boundary["end"] - len(template.turn_end)
    return examples.select(
        "conv_id",
        "example_no",
        (F.col("example_no") == last_index).alias("is_last"),
        boundary["position"].alias("n_turns"),
        F.substr("transcript", F.lit(1), boundary["end"].cast("int")).alias("text"),
        (loss_end - boundary["trained"]).alias("loss_start"),
        loss_end.alias("loss_end"),
    )


def _build_transcripts(
    turns: DataFrame, template: ChatTemplate, target_role: str, keep_unanswered: bool
) -> DataFrame:
    """Format each conversation once and record its examples' end offsets in ``cuts``."""
    filled = turns.select(
        "conv_id",
        "turn",
        *(text_or_empty(name).alias(name) for name in ("role", "text")),
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    # Escape after the shuffle to avoid shuffling both the raw and the escaped text.
    escaped = with_columns_evaluated_once(
        filled.withColumn("position", F.row_number().over(turn_window)),
        body=template.escape(F.col("text")),
    ).select(
        "conv_id",
        "position",
        (F.col("role") == target_role).alias("is_reply"),
        F.length("body").alias("body_chars"),
        template.render(template.escape(F.col("role")), F.col("body")).alias(
            "rendered"
        ),
    )
    position_window = Window.partitionBy("conv_id").orderBy("position")
    with_offsets = escaped.select(
        "*",
        F.sum(F.length("rendered")).over(position_window).alias("end"),
        F.lead("position").over(position_window).isNull().alias("is_final"),
    )
    loss_chars = (
        F.when(F.col("is_reply"), F.col("body_chars")).otherwise(0).alias("trained")
    )
    is_boundary = F.col("is_reply") | (F.col("is_final") & F.lit(keep_unanswered))
    sorted_turns = F.sort_array(F.collect_list(F.struct("position", "rendered")))
    boundaries = F.sort_array(
        F.collect_list(F.when(is_boundary, F.struct("position", "end", loss_chars)))
    )
    return with_offsets.groupBy("conv_id").agg(
        F.array_join(sorted_turns["rendered"], "").alias("transcript"),
        boundaries.alias("cuts"),
    )


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse examples into per-conversation checksums to verify that formatting is lossless.

    ``turns_sha256`` hashes the role, newline, text and newline of each turn parsed from the last
    example. ``loss_chars`` and ``loss_sha256`` cover the unescaped text in all loss masks, in
    order. ``formatted_chars`` is the total length of the conversation's examples.
    """
    text = F.col("text")
    start = F.col("loss_start").cast("int")
    parsed = with_columns_evaluated_once(
        examples,
        turns=F.when(F.col("is_last"), template.parse(text)),
        reply=template.unescape(
            F.substr(text, start + 1, F.col("loss_end").cast("int") - start)
        ),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    replies = F.sort_array(F.collect_list(F.struct("example_no", "reply")))["reply"]
    return parsed.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("bigint").alias("n_turns"),
        F.max(F.sha2(F.array_join(lines, ""), 256)).alias("turns_sha256"),
        F.sum(F.length("reply")).alias("loss_chars"),
        F.sha2(F.array_join(replies, ""), 256).alias("loss_sha256"),
        F.sum(F.length(text)).alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
