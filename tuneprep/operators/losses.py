"""Reports on the per-example losses logged during training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    day,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    row_number,
    try_divide,
    when,
    year,
)

from tuneprep.functions.numbers import (
    is_finite,
    ceil_to_multiple,
    floor_to_multiple,
    sum_if,
)
from tuneprep.functions.sql import aliased_exprs
from tuneprep.operators.dataset import select_split
from tuneprep.operators.relational import get_latest_records
from tuneprep.operators.time_joins import as_of_join
from tuneprep.runtime import materialize
from tuneprep.settings import DEFAULT_SCHEDULE, TRAIN, VALIDATION, TrainingSchedule

# A restarted run logs the same steps again, so only the latest record per step, run and example is kept.
RECORD_KEY = ("step", "run_id", "example_id")
RECORD_ORDER = ("logged_at", "record_id")


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate one split's records, keeping the latest for repeated records and replayed steps."""
    return get_latest_records(
        records.select(*RECORD_KEY, *RECORD_ORDER, "loss_sum", "n_tokens"),
        RECORD_KEY,
        RECORD_ORDER,
    )


def is_usable() -> Column:
    """Return whether a record has a finite loss and a positive token count."""
    return is_finite(col("loss_sum")) & (coalesce("n_tokens", lit(0)) > 0)


def loss_aggregates() -> list[Column]:
    """Return aggregate expressions for loss records. The mean is token-weighted, not a mean of per-record means."""
    usable = is_usable()
    n_tokens = sum_if(usable, col("n_tokens"))
    return [
        count_if(usable).alias("n_records"),
        count_if(~usable).alias("n_unusable"),
        n_tokens.alias("n_tokens"),
        try_divide(sum_if(usable, col("loss_sum")), n_tokens).alias("mean_loss"),
    ]


def with_end_step(
    records: DataFrame, schedule: TrainingSchedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Add ``end_step``, the last step of the record's logging interval."""
    return records.withColumn(
        "end_step", ceil_to_multiple(col("step"), schedule.log_every)
    )


def compute_loss_curve(
    train_records: DataFrame, schedule: TrainingSchedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Aggregate the loss by run and ``end_step``. The input must already be filtered to the train split."""
    deduplicated = with_end_step(deduplicate_records(train_records), schedule)
    return deduplicated.groupBy("run_id", "end_step").agg(*loss_aggregates())


def loss_curve(
    records: DataFrame, schedule: TrainingSchedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Each run's training loss, one point per logging interval."""
    return compute_loss_curve(select_split(records, TRAIN), schedule)


def checkpoint_losses(records: DataFrame) -> DataFrame:
    """Return each run's validation loss per checkpoint. ``is_best`` marks the lowest; ties go to the earliest step."""
    rank = row_number().over(Window.partitionBy("run_id").orderBy("mean_loss", "step"))
    return (
        deduplicate_records(select_split(records, VALIDATION))
        .groupBy("run_id", "step")
        .agg(*loss_aggregates())
        .where(col("n_records") > 0)
        .select(
            "run_id",
            "step",
            col("n_records").alias("n_examples"),
            "n_tokens",
            "mean_loss",
        )
        .withColumn("is_best", rank == 1)
    )


def get_saved_checkpoints(records: DataFrame) -> DataFrame:
    """Return each run's checkpoints with ``saved_at`` (the end of the validation pass) and ``validation_loss``, if any."""
    validation_passes = deduplicate_records(select_split(records, VALIDATION)).groupBy(
        "run_id", "step"
    )
    return validation_passes.agg(
        F.max("logged_at").alias("saved_at"), *loss_aggregates()
    ).selectExpr(
        "run_id", "step AS checkpoint_step", "saved_at", "mean_loss AS validation_loss"
    )


def match_predictions_to_checkpoints(
    predictions: DataFrame, records: DataFrame
) -> DataFrame:
    """Join each distinct prediction to its run's latest checkpoint as of ``generated_at``; ties go to the highest step."""
    distinct_predictions = predictions.select(
        "prediction_id", "run_id", "example_id", "generated_at"
    ).distinct()
    join_inputs = materialize(distinct_predictions), materialize(
        get_saved_checkpoints(records)
    )
    return as_of_join(
        *join_inputs, ["run_id"], "generated_at", "saved_at", ["checkpoint_step"]
    ).drop("generated_at")


def run_report(
    runs: DataFrame, records: DataFrame, schedule: TrainingSchedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Each run with its first and last training loss, the drop in percent, its last step and its hours."""
    loss_summary = (
        loss_curve(records, schedule)
        .where(col("mean_loss").isNotNull())
        .groupBy("run_id")
        .agg(
            *aliased_exprs(
                first_loss="min_by(mean_loss, end_step)",
                last_loss="max_by(mean_loss, end_step)",
            )
        )
        .withColumn(
            "drop_percent",
            try_divide(100 * (col("first_loss") - col("last_loss")), "first_loss"),
        )
    )
    elapsed_seconds = (
        (F.max("logged_at") - F.min("logged_at"))
        .cast("interval second")
        .cast("decimal(20, 6)")
    )
    durations = records.groupBy("run_id").agg(
        F.max("step").alias("last_step"),
        (elapsed_seconds.cast("double") / 3600).alias("hours"),
    )
    return runs.join(loss_summary, "run_id", "left").join(durations, "run_id", "left")


def restart_points(
    runs: DataFrame, records: DataFrame, schedule: TrainingSchedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Return each run's last step, the step to resume from if unfinished, and the number of steps already replayed."""
    progress = (
        select_split(records, TRAIN)
        .groupBy(*RECORD_KEY)
        .agg((F.min("record_id") != F.max("record_id")).alias("redone"))
        .groupBy("run_id", "step")
        .agg(bool_or("redone").alias("redone"))
        .groupBy("run_id")
        .agg(F.max("step").alias("last_step"), count_if("redone").alias("steps_redone"))
    )
    finished = col("last_step") >= col("planned_steps")
    resume_step = when(
        ~finished, floor_to_multiple(col("last_step"), schedule.checkpoint_every)
    )
    return (
        runs.join(progress, "run_id", "left")
        .fillna(0, ["last_step", "steps_redone"])
        .select(
            "run_id",
            "last_step",
            finished.alias("finished"),
            resume_step.alias("resume_step"),
            (col("planned_steps") - resume_step).alias("steps_left"),
            "steps_redone",
        )
    )


def hourly_progress(train_records: DataFrame) -> DataFrame:
    """Aggregate already distinct records by run and hour: record and token counts, highest step and non-finite losses."""
    # Build the hour from its date and time parts, since truncating a timestamp would depend on the session time zone.
    time_parts = (extract("logged_at") for extract in (year, month, day, hour))
    hour_start = make_timestamp_ntz(*time_parts, lit(0), lit(0))
    return train_records.groupBy("run_id", hour_start.alias("hour_start")).agg(
        count("*").alias("n_records"),
        sum_if(col("n_tokens") > 0, col("n_tokens")).alias("n_tokens"),
        F.max("step").alias("max_step"),
        count_if(~is_finite(col("loss_sum"))).alias("n_broken"),
    )
