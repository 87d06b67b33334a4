"""Generation jobs. Generation is expensive, so each job commits answers in batches and never recomputes one.

A stored answer is reused only for the same question, weights, vocabulary and settings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from tuneprep.functions.sql import with_formulas
from tuneprep.models.language import Assistant
from tuneprep.operators.alignment import PAIR_KEY, align_predictions, expand_gold_by_run
from tuneprep.operators.generation import generate
from tuneprep.operators.relational import (
    INCREMENTAL_ROWS_PER_TASK,
    instalments,
    union_all,
)
from tuneprep.runtime import cached
from tuneprep.sources.store import Store, Table
from tuneprep.sources.tables import SCHEMAS

ANSWERS = Table(
    "answers",
    "request_id long, requested_at timestamp_ntz, prompt_tokens int, new_ids array<int>, response string, digest long",
)
ANSWERS_WITH_PROMPTS = Table(ANSWERS.name, ANSWERS.schema + ", prompt_ids array<int>")
REJECTED_REQUESTS = Table(
    "quarantine", SCHEMAS["prompt_requests"] + ", reason string, digest long"
)
TEST_ANSWERS = Table(
    "predictions",
    "example_id long, question_hash long, new_ids array<int>, prediction string, finish_reason string",
)
TEST_ANSWERS_WITH_PROMPTS = Table(
    "prompted", TEST_ANSWERS.schema + ", prompt_ids array<int>"
)
COMPLETED = Table(
    "predictions",
    "run_id long, example_id long, origin string, prediction_id long, new_ids array<int>, prediction string, "
    "digest long",
    key=PAIR_KEY,
)


def answer_requests(
    requests: DataFrame,
    assistant: Assistant,
    store: Store,
    table: Table = ANSWERS,
    rows_per_task: int = INCREMENTAL_ROWS_PER_TASK,
) -> None:
    """Append answers for new requests to ``table``, and invalid requests with a reason to ``REJECTED_REQUESTS``.

    Fails if the store contains another assistant's answers, or a different request with the same id.
    """
    reserve_answer_store(store, assistant, table)
    pending = store.unseen(requests, "request_id", table, REJECTED_REQUESTS).withColumn(
        "reason", rejection_reason()
    )
    options = {"limit": "max_new_tokens", "keep_prompt": "prompt_ids" in table.columns}
    for batch in instalments(pending, ["request_id"], rows_per_task):
        accepted = batch.where(col("reason").isNull())
        with store.commit() as commit:
            commit.write(
                table,
                generate(accepted, assistant, "prompt", ["request_id"], **options),
            )
            commit.write(REJECTED_REQUESTS, batch.where(col("reason").isNotNull()))


def rejection_reason() -> Column:
    """Return the reason a request is invalid, or null if it is valid."""
    return when(col("prompt").isNull(), "null_prompt").when(
        col("max_new_tokens") < 1, "limit_below_one"
    )


def reserve_answer_store(
    store: Store, assistant: Assistant, table: Table = ANSWERS
) -> None:
    """Reserve a store for one assistant's answers."""
    store.claim("assistant", assistant.fingerprint)
    store.claim("schema", table.schema)


def read_answered_requests(
    store: Store, table: Table = ANSWERS, among: DataFrame | None = None
) -> DataFrame:
    """Read stored requests with their ``status`` and any answer, optionally filtered to the ids in ``among``."""
    answered = store.read(table).withColumn("status", lit("answered"))
    rejected = store.read(REJECTED_REQUESTS).withColumn("status", lit("rejected"))
    request_id, requested_at, *answer_cols = table.columns
    stored = (
        union_all([answered, rejected])
        .select(request_id, requested_at, "status", *answer_cols)
        .drop("digest")
    )
    return (
        stored
        if among is None
        else stored.join(among.select(request_id).distinct(), request_id, "left_semi")
    )


def answer_gold_pairs(
    gold: DataFrame, assistant: Assistant, store: Store, table: Table = TEST_ANSWERS
) -> DataFrame:
    """Return the gold pairs with the assistant's ``prediction``, generating only those not already stored."""
    answer_store = store.child(f"answers/{assistant.fingerprint}")
    join_keys = ["example_id", "question_hash"]
    questions = gold.withColumn("question_hash", xxhash64("instruction"))
    pending = questions.select(*join_keys, "instruction").join(
        answer_store.read(table), join_keys, "left_anti"
    )
    for batch in instalments(pending, ["example_id"]):
        answers = generate(
            batch,
            assistant,
            "instruction",
            ["example_id"],
            keep_prompt="prompt_ids" in table.columns,
        )
        with answer_store.commit() as commit:
            commit.write(table, answers.withColumnRenamed("response", "prediction"))
    return questions.join(answer_store.read(table), join_keys).drop("question_hash")


def complete_predictions(
    gold: DataFrame, predictions: DataFrame, assistant: Assistant, store: Store
) -> DataFrame:
    """Upsert a prediction for every run and gold pair into ``COMPLETED``, and return those rows.

    Existing predictions are copied with origin ``saved``; missing ones are generated with origin ``new``. Each
    row stores a digest of its inputs, and is replaced when a later attempt, a changed question or a different
    assistant changes that digest.
    """
    generation_digest = when(
        col("missing"), xxhash64(lit(assistant.fingerprint), "instruction")
    )
    expected = align_predictions(
        gold.select("example_id", "instruction"), predictions
    ).withColumn(
        "digest", generation_digest.otherwise(xxhash64("prediction_id", "prediction"))
    )
    outdated = expected.join(store.read(COMPLETED), [*PAIR_KEY, "digest"], "left_anti")
    with cached(
        with_formulas(outdated, instruction="if(missing, instruction, NULL)")
    ) as pending:
        saved = pending.where("NOT missing")
        with store.commit() as commit:
            commit.write(
                COMPLETED,
                with_formulas(
                    saved, origin="'saved'", new_ids="CAST(NULL AS array<int>)"
                ),
            )
        for batch in instalments(
            pending.where("missing").select(*PAIR_KEY, "instruction", "digest"),
            PAIR_KEY,
        ):
            generated = generate(
                batch, assistant, "instruction", PAIR_KEY
            ).withColumnRenamed("response", "prediction")
            with store.commit() as commit:
                commit.write(
                    COMPLETED,
                    with_formulas(
                        generated, origin="'new'", prediction_id="CAST(NULL AS long)"
                    ),
                )
    current_keys = expand_gold_by_run(gold.select("example_id"), predictions)
    return (
        store.read(COMPLETED)
        .join(current_keys, list(PAIR_KEY), "left_semi")
        .drop("digest")
    )
