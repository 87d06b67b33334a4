"""Plans for reporting on training runs from their loss logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tuneprep.operators import losses, sessions, spikes
from tuneprep.plans.inputs import InputTables
from tuneprep.settings import DEFAULT_SCHEDULE, TrainingSchedule


def loss_curve(
    spark: SparkSession, data_dir: str, schedule: TrainingSchedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Roll the per-example training losses up into each run's loss curve."""
    return losses.loss_curve(
        InputTables(spark, data_dir).table("loss_records"), schedule
    )


def checkpoint_validation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation loss at every checkpoint and flag each run's best checkpoint."""
    return losses.checkpoint_losses(InputTables(spark, data_dir).table("loss_records"))


def run_report(
    spark: SparkSession, data_dir: str, schedule: TrainingSchedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Summarize each run for its model card: hyperparameters, initial and final loss, loss reduction and duration."""
    inputs = InputTables(spark, data_dir)
    runs = inputs.table("training_runs").select(
        "run_id", "base_model", "lora_rank", "learning_rate"
    )
    return losses.run_report(runs, inputs.table("loss_records"), schedule)


def restart_points(
    spark: SparkSession, data_dir: str, schedule: TrainingSchedule = DEFAULT_SCHEDULE
) -> DataFrame:
    """Find unfinished runs, the checkpoint each must resume from, and the steps already replayed."""
    inputs = InputTables(spark, data_dir)
    return losses.restart_points(
        inputs.table("training_runs"), inputs.table("loss_records"), schedule
    )


def loss_spikes(
    spark: SparkSession,
    data_dir: str,
    rule: spikes.SpikeRule = spikes.DEFAULT_SPIKE_RULE,
) -> DataFrame:
    """Find the steps at which a run's training loss jumps above its recent level, and the examples behind each jump."""
    return spikes.find_loss_spikes(
        InputTables(spark, data_dir).table("loss_records"), rule
    )


def spike_examples(
    spark: SparkSession,
    data_dir: str,
    rule: spikes.SpikeRule = spikes.DEFAULT_SPIKE_RULE,
) -> DataFrame:
    """List the pairs that contributed to loss spikes, with each pair's text, spike count and run count."""
    return spikes.summarize_spike_examples(
        loss_spikes(spark, data_dir, rule),
        InputTables(spark, data_dir).table("qa_pairs"),
    )


def prediction_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each saved prediction to its run's latest checkpoint, including that checkpoint's loss."""
    inputs = InputTables(spark, data_dir)
    return losses.match_predictions_to_checkpoints(
        inputs.table("run_predictions"), inputs.table("loss_records")
    )


def training_sessions(
    spark: SparkSession, data_dir: str, gap_minutes: float = sessions.GAP_MINUTES
) -> DataFrame:
    """Sessionize each run's loss log by inactivity gap and report the stalls between sessions."""
    return sessions.sessionize_records(
        InputTables(spark, data_dir).table("loss_records"), gap_minutes
    )


def training_stalls(
    spark: SparkSession, data_dir: str, gap_minutes: float = sessions.GAP_MINUTES
) -> DataFrame:
    """List every stall with its downtime and lost steps, including ongoing stalls in unfinished runs."""
    runs = InputTables(spark, data_dir).table("training_runs")
    return sessions.find_stalls(
        training_sessions(spark, data_dir, gap_minutes), runs, gap_minutes
    )


def shared_stalls(
    spark: SparkSession, data_dir: str, gap_minutes: float = sessions.GAP_MINUTES
) -> DataFrame:
    """Count the other runs active or stalled during each stall, to distinguish outages from run-specific failures."""
    runs = InputTables(spark, data_dir).table("training_runs")
    return sessions.compute_stall_overlaps(
        training_sessions(spark, data_dir, gap_minutes), runs, gap_minutes
    )


def session_throughput(
    spark: SparkSession, data_dir: str, gap_minutes: float = sessions.GAP_MINUTES
) -> DataFrame:
    """Compute token count, loss and throughput per session, to detect speed or loss regressions after a stall."""
    return sessions.session_throughput(
        InputTables(spark, data_dir).table("loss_records"), gap_minutes
    )
