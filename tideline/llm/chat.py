"""Convert multi-party conversations into one training example per participant."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.columns import evaluate_once
from tideline.operators.numbering import with_running_total
from tideline.operators.skew import LookupTable

UNKNOWN_SPEAKER = "unknown"
# A task buffers up to 128 parts during aggregation, and 100 more while writing Parquet.
MAX_PART_BYTES = 2 * 2**20

_PART_KEYS = ["conversation", "stretch"]


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters. A message is rendered as `start`, a header line, content and `end`."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def defuse(self, text: Column) -> Column:
        """Escape delimiters in `text` by inserting a space, so that it can't inject a turn."""
        for delimiter in (self.start, self.end):
            text = F.replace(
                text, F.lit(delimiter), F.lit(f"{delimiter[0]} {delimiter[1:]}")
            )
        return text

    def header(self, role: Column) -> Column:
        """Return the start delimiter and role line that precede a message's content."""
        return F.concat(F.lit(self.start), role, F.lit("\n"))


def rotate_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    system_speakers: Sequence[str] = ("system",),
    max_bytes: int = MAX_PART_BYTES,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Render conversations in `turns` (`conv_id`, `turn`, `speaker_col`, `text`) per participant.

    In each example, one participant takes the assistant role and the others become named users.
    System speakers keep the system role and get no example. An example is one row, unless the
    conversation exceeds `max_bytes`. It is then split into parts, each containing the turns that
    start in the same `max_bytes` chunk, measured as rendered without an assistant. Every
    participant gets every part, including those where they have no turn, and concatenating their
    parts in order reproduces the full example exactly.

    Returns `conv_id`, `part` (zero-based), `assistant` (the participant), and the part's `n_turns`,
    `text` and `loss_spans`. Spans are the zero-based `start` and `stop` character offsets of the
    assistant's content, including end delimiters. All other text should be masked from the loss.

    Turns are deduplicated and ordered by number (nulls last), then by speaker and text. Null text
    is treated as empty. A null speaker becomes the user "unknown" and gets no example. Rows with a
    null `conv_id` form one conversation. Other columns are ignored, and text is never truncated.
    """
    messages = _build_messages(turns, speaker_col)
    speaker = F.col("message.speaker")
    rendered = _render_message(F.col("message"), system_speakers, template)
    chunked_df = _assign_chunks(
        messages, F.octet_length(F.concat(*rendered)), max_bytes
    )
    participant_messages = messages.where(
        speaker.isNotNull() & ~speaker.isin(list(system_speakers))
    )
    participants = participant_messages.select(
        "conversation", speaker.alias("assistant")
    ).distinct()
    # A very long turn can span whole chunks and leave gaps in the numbering, so renumber them.
    part = (
        F.row_number().over(Window.partitionBy("conversation").orderBy("stretch")) - 1
    )
    parts = (
        chunked_df.select(_PART_KEYS).distinct().withColumn("part", part.cast("long"))
    )
    examples = _assemble_dialogues(chunked_df, *rendered).join(
        parts.join(participants, "conversation"), _PART_KEYS
    )
    assistant_header = template.header(F.lit("assistant"))

    def render_for_participant(message: Column) -> Column:
        header = F.when(_is_assistant_message(message), assistant_header).otherwise(
            message["header"]
        )
        return F.concat(header, message["body"])

    return examples.select(
        "conversation.conv_id",
        "part",
        "assistant",
        F.size("messages").alias("n_turns"),
        F.array_join(F.transform("messages", render_for_participant), "").alias("text"),
        _compute_loss_spans(F.col("messages"), assistant_header).alias("loss_spans"),
    )


def _build_messages(turns: DataFrame, speaker_col: str) -> DataFrame:
    """Convert each turn to a struct that sorts in turn order, with a non-null conversation key."""
    message = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.col(speaker_col).cast("string").alias("speaker"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return turns.select(
        F.struct("conv_id").alias("conversation"), message.alias("message")
    )


def _assign_chunks(
    messages: DataFrame, message_bytes: Column, max_bytes: int
) -> DataFrame:
    """Add `stretch`, the index of the `max_bytes` chunk in which each message starts.

    Running totals are computed only for large conversations, using a distributed sort.
    """
    sizes = messages.groupBy("conversation").agg(F.sum(message_bytes).alias("size"))
    large_conversations = LookupTable(
        sizes.where(F.col("size") > max_bytes).drop("size"), ["conversation"]
    )
    # A plain literal would be constant-folded out of only some keys, causing extra shuffles.
    zero = evaluate_once(F.lit(0).cast("long"))
    small_df = large_conversations.join_to(messages, "left_anti").withColumn(
        "stretch", zero
    )
    if large_conversations.rows.isEmpty():
        return small_df
    large_df = (
        large_conversations.join_to(messages, "left_semi")
        .distinct()
        .withColumn("size", message_bytes)
    )
    cumulative_df = with_running_total(
        large_df, "end", F.col("size"), F.col("conversation"), F.col("message")
    )
    offsets_df = cumulative_df.withColumn("start", F.col("end") - F.col("size"))
    base_offsets = offsets_df.groupBy("conversation").agg(F.min("start").alias("first"))
    chunk_index = F.expr(f"(start - first) DIV {max_bytes} AS stretch")
    joined_df = LookupTable(base_offsets, ["conversation"]).join_to(offsets_df)
    return small_df.unionByName(
        joined_df.select("conversation", "message", chunk_index)
    )


def _render_message(
    message: Column, system_speakers: Sequence[str], template: ChatTemplate
) -> tuple[Column, Column]:
    """Return a message's header and body, rendered with the system or named user role."""
    name = F.regexp_replace(
        F.coalesce(message["speaker"], F.lit(UNKNOWN_SPEAKER)), r"\R", " "
    )
    user_role = F.concat(F.lit("user name="), template.defuse(name))
    role = F.when(message["speaker"].isin(list(system_speakers)), "system").otherwise(
        user_role
    )
    body = F.concat(template.defuse(message["text"]), F.lit(f"{template.end}\n"))
    return template.header(role), body


def _assemble_dialogues(
    chunked_df: DataFrame, header: Column, body: Column
) -> DataFrame:
    """Collect each part's deduplicated `messages` in order, with their `end` character offsets."""
    deduplicated_df = (
        chunked_df.repartition(*_PART_KEYS)
        .distinct()
        .withColumns({"header": header, "body": body})
    )
    running_window = (
        Window.partitionBy(_PART_KEYS)
        .orderBy("message")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    message = F.struct("end", "message.speaker", "header", "body")
    return (
        deduplicated_df.withColumn(
            "end", F.sum(F.length("header") + F.length("body")).over(running_window)
        )
        .groupBy(_PART_KEYS)
        .agg(F.sort_array(F.collect_list(message)).alias("messages"))
    )


def _is_assistant_message(message: Column) -> Column:
    return message["speaker"].eqNullSafe(F.col("assistant"))


def _compute_loss_spans(messages: Column, assistant_header: Column) -> Column:
    def compute_span(message: Column, index: Column) -> Column:
        # Each assistant header substituted so far shifts the offsets by the same amount.
        shift = (index + 1) * (F.length(assistant_header) - F.length(message["header"]))
        end = (message["end"] + shift).cast("int")
        return F.struct(
            (end - F.length(message["body"])).alias("start"), (end - 1).alias("stop")
        )

    return F.transform(F.filter(messages, _is_assistant_message), compute_span)
