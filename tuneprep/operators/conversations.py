"""Transform conversations stored as one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``.

Rows with a null turn number are dropped and identical rows are deduplicated. A conversation with conflicting rows
for the same turn number has no defined order and is excluded.

Turns are range-partitioned by conversation and turn number into ranges of roughly equal size (the ``stretch``
column), so a long conversation is split across many tasks regardless of how its turns are numbered.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    lead,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from tuneprep.models.tokenizers import Tokenizer
from tuneprep.operators.chat import render_training_text
from tuneprep.operators.numbering import ascending
from tuneprep.operators.ordering import top_n_per_group
from tuneprep.operators.tokens import response_labels, truncate
from tuneprep.settings import (
    ASSISTANT,
    DEFAULT_TEMPLATE,
    MAX_LENGTH,
    USER,
    ChatTemplate,
)

TURN_KEY = ("conv_id", "turn")


def _drop_null_turn_keys(conversations: DataFrame) -> DataFrame:
    return conversations.where(col("conv_id").isNotNull() & col("turn").isNotNull())


def _deduplicate_turns(conversations: DataFrame) -> DataFrame:
    """Return one row per conversation and turn number, flagged ``ambiguous`` if that key has conflicting rows."""
    content = struct("role", "text")
    return (
        _drop_null_turn_keys(conversations)
        .groupBy(*TURN_KEY)
        .agg(F.min(content).alias("least"), F.max(content).alias("greatest"))
        .select(
            "conv_id",
            "turn",
            "least.*",
            (col("least") != col("greatest")).alias("ambiguous"),
        )
    )


def _find_conversation_ids(turns: DataFrame, condition: Column) -> DataFrame:
    return turns.where(condition).select("conv_id").distinct()


def _collect_sorted_messages() -> Column:
    return sort_array(
        collect_list(struct("turn", "role", col("text").alias("content")))
    )


def pairs_from_conversations(conversations: DataFrame) -> DataFrame:
    """Extract an ``instruction`` and ``output`` pair for each user turn followed by an assistant turn.

    The last turn of each range is replicated into the next, so any two adjacent turns share exactly one range.
    Ambiguous conversations are filtered out by adding a sentinel row with a null turn to each range they span.
    """
    ordering = ascending(_drop_null_turn_keys(conversations), TURN_KEY)
    turns = _deduplicate_turns(conversations)
    range_ids = sequence(
        ordering.range_no, ordering.range_no + ordering.ends_range.cast("int")
    )
    sentinel_rows = (
        turns.groupBy("conv_id")
        .agg(
            bool_or("ambiguous").alias("ambiguous"),
            F.min("turn").alias("turn"),
            F.max("turn").alias("last"),
        )
        .where("ambiguous")
        .withColumns({"first_stretch": ordering.range_no, "turn": col("last")})
        .select(
            "conv_id",
            explode(sequence("first_stretch", ordering.range_no)).alias("stretch"),
        )
    )
    window = Window.partitionBy("stretch", "conv_id").orderBy("turn")
    return (
        turns.withColumn("stretch", explode(range_ids))
        .unionByName(sentinel_rows, allowMissingColumns=True)
        .repartitionById(ordering.n_ranges, "stretch")
        .withColumns(
            {
                "next": lead(struct("role", "text")).over(window),
                "first": first("turn").over(window),
            }
        )
        .where(
            col("first").isNotNull()
            & (col("role") == USER)
            & (col("next.role") == ASSISTANT)
        )
        .select(
            "conv_id",
            "turn",
            col("text").alias("instruction"),
            col("next.text").alias("output"),
        )
    )


def render_conversations(
    conversations: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Return one row per conversation with ``n_turns`` and its full ``text``, which is null if any turn is incomplete.

    Each range is sorted and rendered separately; only the rendered text is aggregated per conversation.
    """
    ambiguous = bool_or("ambiguous")
    messages = when(~ambiguous, _collect_sorted_messages())
    joined = array_join(sort_array(collect_list(struct("stretch", "text")))["text"], "")
    chat_text = when(
        bool_and(col("text").isNotNull()), concat(lit(template.begin_text), joined)
    )
    return (
        _deduplicate_turns(conversations)
        .withColumn(
            "stretch", ascending(_drop_null_turn_keys(conversations), TURN_KEY).range_no
        )
        .groupBy("conv_id", "stretch")
        .agg(
            count("*").alias("n_turns"),
            messages.alias("messages"),
            ambiguous.alias("ambiguous"),
        )
        .transform(render_training_text, replace(template, begin_text=""))
        .groupBy("conv_id")
        .agg(
            F.sum("n_turns").cast("int").alias("n_turns"),
            chat_text.alias("text"),
            ambiguous.alias("ambiguous"),
        )
        .where(~col("ambiguous"))
        .drop("ambiguous")
    )


def conversation_labels(
    conversations: DataFrame,
    tokenizer: Tokenizer,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    max_length: int = MAX_LENGTH,
) -> DataFrame:
    """Build truncated ``input_ids`` and ``labels`` for each complete conversation, supervising every assistant turn."""
    turns = _deduplicate_turns(conversations)
    invalid_ids = _find_conversation_ids(
        turns, col("ambiguous") | col("role").isNull() | col("text").isNull()
    )

    # Each template marker is one token, so this many turns always exceed max_length and later turns cannot
    # appear in the result. Dropping them early bounds the group size when collecting a conversation.
    empty_turn = template.header("") + template.turn_end
    min_turn_tokens = max(
        1, sum(empty_turn.count(marker) for marker in tokenizer.special_tokens)
    )
    return (
        top_n_per_group(
            turns.drop("ambiguous"),
            "conv_id",
            ["turn"],
            max_length // min_turn_tokens + 1,
            "rank",
        )
        .groupBy("conv_id")
        .agg(_collect_sorted_messages().alias("messages"))
        .join(invalid_ids, "conv_id", "left_anti")
        .transform(response_labels, tokenizer, template)
        .transform(truncate, max_length)
        .select("conv_id", "input_ids", "labels", "n_supervised", "truncated")
    )
