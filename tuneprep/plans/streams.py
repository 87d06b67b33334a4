"""Plans that stream Parquet files from an ``inbox`` directory and incrementally update the tables in ``output``.

Each plan processes the files added since its last run and returns the updated table. If ``every`` is set to a
trigger interval, such as ``"1 minute"``, the plan keeps polling until it is stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tuneprep import streaming
from tuneprep.jobs.answer import ANSWERS, REJECTED_REQUESTS, read_answered_requests
from tuneprep.jobs.ingest import EXAMPLES, PAIRS, QUARANTINED_LINES
from tuneprep.jobs.monitor import COUNTED_RECORDS, LOSS_CURVE, CURVE_RECORDS, PROGRESS
from tuneprep.jobs.scores import PAIR_SCORES, PAIR_TERMS, SCORECARDS
from tuneprep.operators.metrics import ROUGE_METRICS
from tuneprep.operators.relational import content_digest
from tuneprep.operators.sessions import GAP_MINUTES, find_stalls
from tuneprep.plans.inputs import InputTables
from tuneprep.settings import SYSTEM_PROMPT
from tuneprep.sources.store import Store
from tuneprep.sources.tables import FILES_PER_BATCH, read_file_stream, list_table_files
from tuneprep.streaming import sessions

# Output tables of each incremental plan, with the main table first.
INCREMENTAL_TABLES = {
    "ingest_dataset_files": (PAIRS, QUARANTINED_LINES),
    "upsert_pair_scores": (PAIR_SCORES,),
    "stream_prepare_examples": (EXAMPLES, QUARANTINED_LINES),
    "stream_answer_prompts": (ANSWERS, REJECTED_REQUESTS),
    "stream_scorecard": (SCORECARDS, PAIR_TERMS),
    "stream_loss_curve": (LOSS_CURVE, CURVE_RECORDS),
    "stream_training_progress": (PROGRESS, COUNTED_RECORDS),
    "stream_training_sessions": (sessions.SESSIONS, sessions.RECORDS),
}


def stream_prepare_examples(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    system_prompt: str = SYSTEM_PROMPT,
    template: str | None = None,
) -> DataFrame:
    """Prepare labelled examples from incoming dataset lines, without reprocessing earlier files."""
    lines = read_file_stream(spark, inbox, "dataset_lines", files_per_batch)
    store = Store(spark, output)
    inputs = InputTables(spark, data_dir)
    chat_format = system_prompt, inputs.template(template)
    streaming.stream_prepare_examples(
        lines, inputs.tokenizer(), store, every, *chat_format
    ).awaitTermination()
    return store.read(EXAMPLES).select(
        "line_id", "split", "input_ids", "labels", "truncated"
    )


def stream_answer_prompts(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    model: str | None = None,
    adapter_dir: str | None = None,
) -> DataFrame:
    """Answer each incoming prompt request exactly once, using a stored model or a saved adapter."""
    requests = read_file_stream(spark, inbox, "prompt_requests", files_per_batch)
    store = Store(spark, output)
    assistant = InputTables(spark, data_dir).assistant(model, adapter_dir=adapter_dir)
    streaming.stream_answer_prompts(
        requests, assistant, store, every
    ).awaitTermination()
    return read_answered_requests(store)


def stream_scorecard(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Update each run's BLEU and ROUGE as predictions arrive, scoring only the pairs it has attempted."""
    predictions = read_file_stream(spark, inbox, "run_predictions", files_per_batch)
    store = Store(spark, output)
    gold = InputTables(spark, data_dir).gold()
    digest = content_digest(list_table_files(spark, data_dir, "qa_pairs"))
    streaming.stream_scorecard(
        predictions, gold, store, every, digest
    ).awaitTermination()
    return store.read(SCORECARDS).select("run_id", "n_pairs", "bleu", *ROUGE_METRICS)


def stream_loss_curve(
    spark: SparkSession,
    inbox: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain loss curves for all runs, updating them as late records and replayed steps arrive."""
    records = read_file_stream(spark, inbox, "loss_records", files_per_batch)
    store = Store(spark, output)
    streaming.stream_loss_curve(records, store, every).awaitTermination()
    return store.read(LOSS_CURVE)


def stream_training_progress(
    spark: SparkSession,
    inbox: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Track each run's hourly progress: examples and answer tokens processed, the step reached and invalid losses."""
    records = read_file_stream(spark, inbox, "loss_records", files_per_batch)
    store = Store(spark, output)
    streaming.stream_training_progress(records, store, every).awaitTermination()
    return store.read(PROGRESS)


def stream_training_sessions(
    spark: SparkSession,
    inbox: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    gap_minutes: float = GAP_MINUTES,
    lateness: str = sessions.WATERMARK_DELAY,
) -> DataFrame:
    """Sessionize the training log stream by run, tracking the stalls between sessions."""
    records = read_file_stream(spark, inbox, "loss_records", files_per_batch)
    store = Store(spark, output)
    streaming.stream_training_sessions(
        records, store, every, gap_minutes, lateness
    ).awaitTermination()
    return sessions.read_sessions(store)


def live_stalls(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """List past and ongoing stalls from the current ``stream_training_sessions`` output, without reading the log."""
    store = Store(spark, output)
    runs = InputTables(spark, data_dir).table("training_runs")
    return find_stalls(
        sessions.read_sessions(store), runs, float(store.claimed("gap") or GAP_MINUTES)
    )


def late_session_records(spark: SparkSession, output: str) -> DataFrame:
    """List the late-arriving records of ``stream_training_sessions``. All are still counted in its sessions."""
    return sessions.read_late_records(Store(spark, output))


def rewrite_output(spark: SparkSession, output: str, plan: str) -> DataFrame:
    """Compact a stopped plan's small output batches into one sorted batch, and list the new directories."""
    if plan not in INCREMENTAL_TABLES:
        raise ValueError(
            f"plan must be one of {list(INCREMENTAL_TABLES)}, got {plan!r}"
        )
    store = Store(spark, output)
    tables = INCREMENTAL_TABLES[plan]
    if not store.paths(tables[0]) or store.claimed("schema") not in (
        None,
        tables[0].schema,
    ):
        raise ValueError(f"{output} holds no rows of {plan}")
    store.rewrite(*tables)
    return spark.createDataFrame(
        [(path,) for table in tables for path in store.paths(table)], "folder string"
    )
