"""Entry points for starting the streaming queries.

Each function takes a streaming DataFrame and returns the running query. ``every`` sets the trigger interval, such as
``"1 minute"``; if it is omitted, the query processes all available data and stops.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tuneprep.jobs.answer import answer_requests, reserve_answer_store
from tuneprep.jobs.ingest import reserve_example_store, prepare_lines
from tuneprep.jobs.monitor import update_loss_curve, update_progress
from tuneprep.jobs.scores import pin_gold, update_scorecards
from tuneprep.models.language import Assistant
from tuneprep.models.tokenizers import Tokenizer
from tuneprep.settings import DEFAULT_TEMPLATE, MAX_LENGTH, SYSTEM_PROMPT, ChatTemplate
from tuneprep.sources.store import Store


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    store: Store,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its ID, checkpointing in the store folder."""
    writer = stream_df.writeStream.foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{store.folder}/_progress").start()


def stream_prepare_examples(
    lines: DataFrame,
    tokenizer: Tokenizer,
    store: Store,
    every: str | None = None,
    system_prompt: str = SYSTEM_PROMPT,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    max_length: int = MAX_LENGTH,
) -> StreamingQuery:
    """Convert a stream of raw dataset lines into labelled examples and quarantine invalid lines."""
    settings = system_prompt, template, max_length
    reserve_example_store(store, tokenizer, *settings)
    return start_foreach_batch(
        lines,
        lambda batch, _: prepare_lines(batch, tokenizer, store, *settings),
        store,
        every,
    )


def stream_answer_prompts(
    requests: DataFrame, assistant: Assistant, store: Store, every: str | None = None
) -> StreamingQuery:
    """Answer each incoming request exactly once."""
    reserve_answer_store(store, assistant)
    return start_foreach_batch(
        requests,
        lambda batch, _: answer_requests(batch, assistant, store),
        store,
        every,
    )


def stream_scorecard(
    predictions: DataFrame,
    gold: DataFrame,
    store: Store,
    every: str | None = None,
    source: str | None = None,
) -> StreamingQuery:
    """Update each run's BLEU and ROUGE scores as predictions arrive. For ``source``, see ``pin_gold``."""
    pin_gold(gold, store, source)
    return start_foreach_batch(
        predictions, lambda batch, _: update_scorecards(batch, store), store, every
    )


def stream_loss_curve(
    records: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Incrementally update each run's loss curve, correcting for late records and rerun steps."""
    return start_foreach_batch(
        records, lambda batch, _: update_loss_curve(batch, store), store, every
    )


def stream_training_progress(
    records: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Incrementally update each run's hourly metrics: work completed, step reached and invalid losses."""
    return start_foreach_batch(
        records, lambda batch, _: update_progress(batch, store), store, every
    )
