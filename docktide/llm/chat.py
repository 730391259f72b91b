"""Build training examples from multi-party conversations, without Python UDFs.

Each conversation is rendered in ChatML once per participant. That participant takes the assistant
role, the others become named users, and the loss mask covers only the assistant's messages. As a
result, every participant's message is trained on exactly once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.session import broadcast_if_small, checkpoint

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM_ROLE = "system"

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def render_chat_perspectives(
    messages: DataFrame, speaker: str = "role", max_messages: int = 1000
) -> DataFrame:
    """Render ``messages`` (``conv_id``, ``turn``, ``text`` and a ``speaker`` column) as ChatML.

    Returns ``conv_id``, ``first_turn``, ``shard``, ``assistant``, ``text``, the loss ``mask`` as
    zero-based character spans, and the ``messages`` and ``trained_chars`` counts. Each span covers
    a message and its end token, but not its header.

    A conversation with more than ``max_messages`` rows is split into chunks of that many turns,
    each rendered for its own participants. A chunk that is still oversized because of duplicate or
    null turn numbers is split by turn and then sharded. Sort by ``first_turn`` and ``shard`` to
    order the chunks.

    ``system`` and null speakers are not participants; a null speaker is rendered as an unnamed
    user. A conversation without participants produces no rows. Null turns sort last, ties are
    broken by speaker and text, and duplicate rows count once. Null text is treated as empty, and
    rows with a null ``conv_id`` form one conversation. Special tokens in a text or name are escaped
    with a space to prevent turn injection.
    """
    df = messages.select(
        "conv_id",
        "turn",
        F.col(speaker).cast("string").alias("speaker"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.floor(F.col("turn") / max_messages).alias("block"),
    )
    message = F.struct(F.isnull("turn").alias("is_last"), "turn", "speaker", "text")
    chunks = (
        _with_parts(df, max_messages)
        .groupBy("conv_id", "part", "shard")
        .agg(
            F.min("turn").alias("first_turn"),
            F.sort_array(F.collect_set(message)).alias("said"),
        )
    )
    participants = F.filter(
        F.array_distinct("said.speaker"), lambda name: name != SYSTEM_ROLE
    )
    message_texts = F.transform(
        "rendered", lambda msg: F.concat(msg.header, msg.body, F.lit("\n"))
    )
    trained_chars = F.aggregate(
        "mask", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return (
        chunks.withColumn("assistant", F.explode(participants))
        .withColumn("rendered", F.transform("said", _render_message))
        .select(
            "conv_id",
            "first_turn",
            "shard",
            "assistant",
            F.concat_ws("", message_texts).alias("text"),
            _mask(F.col("rendered")).alias("mask"),
            F.size("rendered").alias("messages"),
        )
        .withColumn("trained_chars", trained_chars)
    )


def _with_parts(df: DataFrame, max_messages: int) -> DataFrame:
    """Add ``part`` and ``shard`` columns that split long conversations into bounded-size chunks."""
    block_counts = df.groupBy("conv_id", "block").count()
    totals = block_counts.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.sum("count").alias("total")
    )
    long_conv_blocks = block_counts.join(
        totals.filter(F.col("total") > max_messages),
        F.col("conv_id").eqNullSafe(F.col("long_id")),
    )
    join_key = F.struct("conv_id", "block").alias("place")
    # Allow twice the nominal chunk size so that a few duplicate rows don't trigger sharding.
    num_shards = F.ceil(F.col("count") / (2 * max_messages))
    shard_counts = checkpoint(
        long_conv_blocks.select(join_key, num_shards.alias("shards"))
    )
    chunk_key = F.struct(
        F.when(F.isnotnull("shards"), F.col("block")).alias("block"),
        F.when(F.col("shards") > 1, F.col("turn")).alias("turn"),
    )
    shard = F.coalesce(F.pmod(F.xxhash64("speaker", "text"), "shards"), F.lit(0))
    joined_df = df.select("*", join_key).join(
        broadcast_if_small(shard_counts), "place", "left"
    )
    return joined_df.withColumns({"part": chunk_key, "shard": shard})


def _render_message(message: Column) -> Column:
    speaker = message["speaker"]
    is_assistant = speaker.eqNullSafe(F.col("assistant"))
    name = F.concat(
        F.lit("name="), F.regexp_replace(_escape_special_tokens(speaker), r"\s", "_")
    )
    role = (
        F.when(is_assistant, "assistant")
        .when(speaker == SYSTEM_ROLE, SYSTEM_ROLE)
        .otherwise(F.concat_ws(" ", F.lit("user"), name))
    )
    return F.struct(
        F.concat(F.lit(START), role, F.lit("\n")).alias("header"),
        F.concat(_escape_special_tokens(message["text"]), F.lit(END)).alias("body"),
        is_assistant.alias("is_trained"),
    )


def _mask(rendered: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["offset"] + F.length(message["header"])
        end = start + F.length(message["body"])
        appended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message["is_trained"], appended).otherwise(acc["spans"])
        return F.struct((end + 1).alias("offset"), spans.alias("spans"))

    initial = F.struct(
        F.lit(0).alias("offset"), F.array().cast(_SPANS_SCHEMA).alias("spans")
    )
    return F.aggregate(rendered, initial, accumulate_spans, lambda acc: acc["spans"])


def _escape_special_tokens(text: Column) -> Column:
    return F.replace(text, F.lit("<|im_"), F.lit("< |im_"))
