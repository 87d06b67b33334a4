"""Test that streaming results match the batch jobs regardless of arrival order or interruptions."""

import math
import random
from collections import defaultdict
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    session_setting,
    stop_after_writing,
    task_metrics,
)
from tuneprep import streaming
from tuneprep.jobs import monitor, scores
from tuneprep.plans import (
    dataset_sql,
    generation,
    runs_sql,
    scoring,
    scoring_sql,
    streams,
    tokens_sql,
)
from tuneprep.sources.tables import SCHEMAS, read_file_stream


@pytest.fixture
def bumpy_run(spark, tmp_path):
    """Return a function that runs a streaming plan on out-of-order and redelivered rows, failing it once mid-batch.

    The output is rewritten before the restart, so later micro-batches run against the rewritten tables.
    """

    def run(plan, table, stop_after, *args):
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        rows = random.Random(1).sample(
            awkward.TABLES[table], len(awkward.TABLES[table])
        )
        args = (spark, *args, str(input_dir), str(tmp_path / "output"))
        for file_index in (0, 1):
            awkward.write_table(
                input_dir / f"{file_index}.parquet", table, rows[file_index::3]
            )
        with stop_after_writing(stop_after, times=2, raised=StreamingQueryException):
            plan(*args, files_per_batch=1)
        streams.rewrite_output(spark, str(tmp_path / "output"), plan.__name__)
        for file_index, batch in enumerate([rows[2::6] + rows[::2], rows[2::3], []], 2):
            awkward.write_table(input_dir / f"{file_index}.parquet", table, batch)
        return plan(*args, files_per_batch=1)

    return run


def test_prepared_examples(bumpy_run, awkward_dir):
    examples_df = bumpy_run(
        streams.stream_prepare_examples, "dataset_lines", "lines", awkward_dir
    )
    truncated_sql = tokens_sql.label_and_truncate_pairs(
        f"FROM ({dataset_sql.VALIDATED_LINES}) WHERE status = 'ok'", "line_id"
    )
    assert_matches_sql(
        examples_df,
        awkward_dir,
        f"SELECT * EXCLUDE (full_length, n_supervised) FROM ({truncated_sql})",
    )


def test_answers(spark, bumpy_run, awkward_dir):
    answers_df = bumpy_run(
        streams.stream_answer_prompts, "prompt_requests", "answers", awkward_dir
    )
    assert_same_rows(
        collect_rows(answers_df.drop("requested_at")),
        collect_rows(generation.answer_prompts(spark, awkward_dir)),
    )
    request_times = {
        request_id: time for request_id, _, _, time in awkward.TABLES["prompt_requests"]
    }
    assert (
        dict(answers_df.select("request_id", "requested_at").collect()) == request_times
    )


def test_scorecards(bumpy_run, awkward_dir):
    scorecards_df = bumpy_run(
        streams.stream_scorecard, "run_predictions", "terms", awkward_dir
    )
    expected_sql = scoring_sql.aggregate_per_run(
        scoring_sql.LEXICAL_METRICS,
        scoring_sql.LEXICAL_PAIRS,
        scoring_sql.ATTEMPTED_PAIRS,
    )
    assert_matches_sql(scorecards_df, awkward_dir, expected_sql)


def test_loss_curves(bumpy_run, awkward_dir):
    curves_df = bumpy_run(streams.stream_loss_curve, "loss_records", "records")
    assert_matches_sql(curves_df, awkward_dir, runs_sql.LOSS_CURVES)


def test_hourly_progress(bumpy_run):
    hourly_records = defaultdict(list)
    for _, run_id, split, step, _, loss, n_tokens, time in {
        r[0]: r for r in awkward.TABLES["loss_records"]
    }.values():
        if split == "train":
            is_invalid_loss = loss is None or not math.isfinite(loss)
            hourly_records[run_id, time.replace(minute=0)].append(
                (max(n_tokens or 0, 0), step, is_invalid_loss)
            )
    expected = []
    for key, records in hourly_records.items():
        n_tokens, steps, is_invalid_loss = zip(*records)
        expected.append(
            (*key, len(records), sum(n_tokens), max(steps), sum(is_invalid_loss))
        )
    progress_df = bumpy_run(streams.stream_training_progress, "loss_records", "counted")
    assert sorted(progress_df.collect()) == sorted(expected)


def test_polling_stream_publishes_after_each_micro_batch(spark, store, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    query = streaming.stream_loss_curve(
        read_file_stream(spark, str(input_dir), "loss_records"), store, every="1 second"
    )
    try:
        # The second record reruns the same step, so it supersedes the first.
        for record_id, loss_sum in enumerate([8.0, 2.0]):
            record = (
                record_id,
                1,
                "train",
                7,
                1,
                loss_sum,
                4,
                awkward.minute(record_id),
            )
            awkward.write_table(tmp_path / "landing", "loss_records", [record])
            (tmp_path / "landing").rename(input_dir / f"{record_id}.parquet")
            query.processAllAvailable()
            assert store.read(monitor.LOSS_CURVE).collect() == [
                (1, 10, 1, 0, 4, loss_sum / 4)
            ]
    finally:
        query.stop()


def test_pair_scores_keep_latest_attempt_regardless_of_arrival_order(
    spark, awkward_dir, inputs, store
):
    predictions_df = inputs.table("run_predictions")
    scores.pin_gold(inputs.gold(), store, range_rows=5)
    scores.upsert_pair_scores(predictions_df.where("prediction_id % 3 = 2"), store)
    rows_before_failure = collect_rows(store.read(scores.PAIR_SCORES))
    with stop_after_writing("scores"):
        scores.upsert_pair_scores(predictions_df, store)
    assert_same_rows(collect_rows(store.read(scores.PAIR_SCORES)), rows_before_failure)

    for remainder in (0, 1):
        scores.upsert_pair_scores(
            predictions_df.where(f"prediction_id % 3 = {remainder}"), store
        )
    final_df = scoring.upsert_pair_scores(spark, awkward_dir, store.folder)
    latest_scores_sql = f"SELECT * EXCLUDE (prediction, reference) FROM pairs NATURAL JOIN ({scoring_sql.PAIR_ROUGE})"
    assert_matches_sql(
        final_df,
        awkward_dir,
        scoring_sql.over(scoring_sql.ATTEMPTED_PAIRS, latest_scores_sql),
    )
    assert spark.read.parquet(store.paths(scores.PAIR_SCORES)[-1]).isEmpty()


def test_upsert_rejects_different_gold_dataset(spark, awkward_dir, folder_with, store):
    scoring.upsert_pair_scores(spark, awkward_dir, store.folder)
    with mock.patch.object(
        scores,
        "content_digest",
        side_effect=AssertionError("the same files were read again"),
    ):
        scoring.upsert_pair_scores(spark, awkward_dir, store.folder)
    with pytest.raises(ValueError, match="different dataset"):
        scoring.upsert_pair_scores(
            spark, folder_with(qa_pairs=awkward.PAIRS[::2]), store.folder
        )


@pytest.mark.parametrize("apply", [scores.upsert_pair_scores, scores.update_scorecards])
def test_small_batch_scans_only_matching_gold_ranges(spark, store, apply):
    gold_df = spark.range(40_000).selectExpr(
        "id AS example_id", "'the cat' AS reference"
    )
    scores.pin_gold(gold_df, store, range_rows=1000)
    predictions = [
        (example_id, 1, example_id, "the cat", awkward.START_TIME)
        for example_id in (39_998, 39_999, 7)
    ]
    with task_metrics(spark) as tasks:
        apply(spark.createDataFrame(predictions, SCHEMAS["run_predictions"]), store)
    assert sum(task.scanned for task in tasks) < 4000
    stored_df = store.read(scores.PAIR_SCORES).unionByName(
        store.read(scores.PAIR_TERMS), allowMissingColumns=True
    )
    assert sorted(stored_df.select("example_id", "rougeL").collect()) == [
        (7, 1),
        (39_998, 1),
        (39_999, 1),
    ]


def test_large_batch_of_consecutive_ids_scans_only_matching_gold_ranges(spark, store):
    gold_df = spark.range(200_000).selectExpr(
        "id AS example_id", "'the cat' AS reference"
    )
    scores.pin_gold(gold_df, store, range_rows=5000)
    matched_df = scores.lookup_gold_references(
        spark.range(60_000, 80_000).toDF("example_id"), store
    )
    with task_metrics(spark) as tasks:
        assert matched_df.count() == 20_000
    # The scan count also includes the input batch's own rows.
    assert sum(task.scanned for task in tasks) < 20_000 + 32_000


def test_late_record_reprocesses_only_its_bucket_and_hour(spark, store):
    def make_records(ids_df):
        logged_at_expr = (
            "timestampadd(HOUR, id div 1000, timestamp_ntz'2025-01-01') AS logged_at"
        )
        constant_exprs = (
            "1L AS run_id",
            "'train' AS split",
            "1 AS step",
            "1D AS loss_sum",
            "2 AS n_tokens",
        )
        return ids_df.selectExpr("id AS record_id", logged_at_expr, *constant_exprs)

    with session_setting(spark, "spark.sql.files.maxRecordsPerFile", 2000):
        monitor.update_progress(
            make_records(spark.range(60_000).where("id != 7")), store
        )
    with task_metrics(spark) as tasks:
        monitor.update_progress(
            make_records(spark.range(59_990, 60_010).union(spark.range(7, 9))), store
        )
    assert sum(task.scanned for task in tasks) < 6000

    upserted_df = spark.read.parquet(store.paths(monitor.PROGRESS)[-1]).orderBy(
        "hour_start"
    )
    assert [row.n_records for row in upserted_df.collect()] == [1000, 10]
    assert (
        sorted(row.n_records for row in store.read(monitor.PROGRESS).collect())
        == [10] + [1000] * 60
    )
