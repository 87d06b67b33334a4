"""Join saved predictions to the gold answers they are scored against.

``gold`` has one row per ``example_id``. ``predictions`` has one row per attempt, possibly with duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit, max_by, struct

from tuneprep.functions.numbers import sum_if
from tuneprep.functions.sql import aliased_exprs, with_formulas
from tuneprep.operators.relational import cross_join_variants, get_latest_records
from tuneprep.runtime import broadcast_if_small, spread

PAIR_KEY = ("run_id", "example_id")

# Deduplication order: keep the latest attempt, breaking ties by highest id.
ATTEMPT_ORDER = ("generated_at", "prediction_id")

# Maximum number of runs to pivot into a single row per example.
MAX_RUNS_PER_ROW = 32


def get_latest_attempts(predictions: DataFrame) -> DataFrame:
    """Return the latest attempt for each run and example, even if its prediction is null."""
    return get_latest_records(predictions, PAIR_KEY, ATTEMPT_ORDER)


def expand_gold_by_run(gold: DataFrame, predictions: DataFrame) -> DataFrame:
    """Cross join the gold pairs with each distinct ``run_id`` in ``predictions``."""
    return cross_join_variants(gold, predictions.select("run_id").distinct())


def align_predictions(gold: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return one row per run and gold pair, with ``prediction_id``, ``prediction`` and ``missing``.

    Absent or null predictions are flagged and replaced with the empty string, so they count against the run.
    Attempts are pivoted by run before the join, so each gold pair is shuffled once and a large run cannot skew
    scoring. With more than ``MAX_RUNS_PER_ROW`` runs, gold pairs are instead replicated per run before the join.
    """
    runs = sorted(
        run
        for (run,) in predictions.select("run_id")
        .distinct()
        .limit(MAX_RUNS_PER_ROW + 1)
        .collect()
    )
    if 0 < len(runs) <= MAX_RUNS_PER_ROW:
        latest_expr = f"max_by(struct(prediction_id, prediction), struct({', '.join(ATTEMPT_ORDER)}))"
        pivot_exprs = {
            f"_run_{i}": f"{latest_expr} FILTER (WHERE run_id = {run})"
            for i, run in enumerate(runs)
        }
        structs = (
            f"struct({run}L AS run_id, {col}.prediction_id, {col}.prediction)"
            for col, run in zip(pivot_exprs, runs)
        )
        attempts = predictions.groupBy("example_id").agg(*aliased_exprs(**pivot_exprs))
        joined = spread(gold, "example_id").join(attempts, "example_id", "left")
        aligned = joined.select(
            *gold.columns, expr(f"inline(array({', '.join(structs)}))")
        )
    else:
        attempts = get_latest_attempts(predictions).select(
            *PAIR_KEY, "prediction_id", "prediction"
        )
        aligned = spread(expand_gold_by_run(gold, predictions), *PAIR_KEY).join(
            attempts, list(PAIR_KEY), "left"
        )
    return with_formulas(
        aligned, missing="prediction IS NULL", prediction="coalesce(prediction, '')"
    )


def find_unmatched_predictions(gold: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return deduplicated attempts with no matching gold pair. The anti join uses ids only."""
    unmatched_ids = (
        predictions.select("example_id")
        .distinct()
        .join(gold, "example_id", "left_anti")
    )
    return predictions.join(
        broadcast_if_small(unmatched_ids), "example_id", "left_semi"
    ).dropDuplicates(["prediction_id"])


def prediction_coverage(gold: DataFrame, predictions: DataFrame) -> DataFrame:
    """Count each run's prediction rows by outcome, along with the gold pairs it never attempted."""
    attempts = predictions.groupBy(
        *PAIR_KEY, *ATTEMPT_ORDER, F.col("prediction").isNull().alias("is_null")
    ).count()
    example_stats = (
        attempts.groupBy(*PAIR_KEY)
        .agg(
            F.sum("count").alias("n_rows"),
            count("*").alias("n_attempts"),
            max_by("is_null", struct(*ATTEMPT_ORDER)).alias("is_null"),
        )
        .join(
            gold.select("example_id", lit(True).alias("is_gold")), "example_id", "left"
        )
    )
    is_gold = F.col("is_gold").isNotNull()
    is_null = F.col("is_null")
    n_attempts = F.col("n_attempts")
    run_stats = example_stats.groupBy("run_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(F.col("n_rows") - n_attempts).alias("n_repeats"),
        sum_if(~is_gold, n_attempts).alias("n_stray"),
        sum_if(is_gold, n_attempts - 1).alias("n_superseded"),
        count_if(is_gold & is_null).alias("n_null"),
        count_if(is_gold & ~is_null).alias("n_answered"),
    )
    return run_stats.withColumn(
        "n_absent",
        gold.agg(count("*")).scalar() - F.col("n_null") - F.col("n_answered"),
    )
