"""Evaluation jobs: score a model or saved runs and publish the scorecards."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tuneprep.filesystem import write_text
from tuneprep.jobs.answer import answer_gold_pairs
from tuneprep.models.encoders import TokenEncoder
from tuneprep.models.language import Assistant
from tuneprep.operators.alignment import align_predictions, find_unmatched_predictions
from tuneprep.operators.metrics import METRICS, scorecard, scorecard_long
from tuneprep.operators.ordering import head
from tuneprep.operators.relational import union_all
from tuneprep.runtime import materialize, choose_partition_count
from tuneprep.settings import EVALUATION_SIZE
from tuneprep.sources.sinks import write_metrics
from tuneprep.sources.store import Commit, Store, Table
from tuneprep.sources.tables import SCHEMAS

UNMATCHED_PREDICTIONS = Table(
    "quarantine", SCHEMAS["run_predictions"] + ", reason string"
)


def _write_scorecards(
    scorecards: DataFrame, commit: Commit, group_cols: Sequence[str] = ()
) -> Table:
    """Write the scorecards, then derive long-format chart data from the written table."""
    table = write_metrics(scorecards, commit)
    write_metrics(scorecard_long(commit.written(table), group_cols), commit, "chart")
    return table


def evaluate_model(
    gold: DataFrame,
    assistant: Assistant,
    encoder: TokenEncoder,
    store: Store,
    n_examples: int = EVALUATION_SIZE,
) -> DataFrame:
    """Evaluate on the first ``n_examples`` gold pairs and overwrite the results with one record of seven metrics.

    Returns each pair with its stored prediction. The aggregate scores are repeated on every row.
    """
    predictions = answer_gold_pairs(
        materialize(head(gold, n_examples).drop("position")), assistant, store
    )
    scores = publish_results(predictions, encoder, store)
    return predictions.withColumns(
        {name: lit(value).cast("double") for name, value in scores.items()}
    )


def publish_results(
    predictions: DataFrame, encoder: TokenEncoder, store: Store
) -> dict[str, float | None]:
    """Replace the store's results by the seven scores of these answers, also as ``results.json``; return them."""
    scorecard_df = scorecard(
        predictions.repartition(choose_partition_count(predictions), "example_id"),
        encoder,
    )
    with store.commit(replace=True) as commit:
        results = _write_scorecards(scorecard_df.select(*METRICS), commit)
    scores = store.read(results).first().asDict()
    write_text(
        store.spark,
        f"{store.folder}/results.json",
        json.dumps(scores, indent=4),
        overwrite=True,
    )
    return scores


def compare_models(
    gold: DataFrame,
    assistants: Mapping[str, Assistant],
    encoder: TokenEncoder,
    store: Store,
) -> DataFrame:
    """Evaluate each assistant on all gold pairs, then overwrite and return the scorecards by ``model_name``."""
    pairs = materialize(gold)
    prediction_dfs = [
        answer_gold_pairs(pairs, assistant, store).withColumn("model_name", lit(name))
        for name, assistant in assistants.items()
    ]
    predictions = union_all(prediction_dfs).repartition(
        choose_partition_count(gold), "example_id"
    )
    scorecards = scorecard(
        predictions, encoder, ["model_name"], n_capped="finish_reason = 'length'"
    )
    with store.commit(replace=True) as commit:
        results = _write_scorecards(scorecards, commit, ["model_name"])
    return store.read(results)


def compute_run_scorecards(
    gold: DataFrame, predictions: DataFrame, encoder: TokenEncoder
) -> DataFrame:
    """Score each run on all gold pairs. Missing predictions are counted in ``n_missing`` and scored as empty."""
    return scorecard(
        align_predictions(gold, predictions), encoder, ["run_id"], n_missing="missing"
    )


def evaluate_runs(
    gold: DataFrame, predictions: DataFrame, encoder: TokenEncoder, store: Store
) -> DataFrame:
    """Overwrite and return the run scorecards. Predictions without a gold pair go to ``UNMATCHED_PREDICTIONS``."""
    unmatched = find_unmatched_predictions(gold, predictions).withColumn(
        "reason", lit("no_test_pair")
    )
    with store.commit(replace=True) as commit:
        commit.write(UNMATCHED_PREDICTIONS, unmatched)
        results = _write_scorecards(
            compute_run_scorecards(gold, predictions, encoder), commit, ["run_id"]
        )
    return store.read(results)
