"""Test stall costs and ongoing stall detection, from both the loss log and the stream's persisted sessions."""

from tests.awkward import minute
from tuneprep.plans import runs, streams


def test_past_and_ongoing_stalls(spark, folder_with, tmp_path):
    crashed = [(1, 1, 0), (1, 7, 5), (1, 4, 25), (1, 8, 30), (1, 9, 55), (1, 10, 60)]
    stalled = [(2, 3, 40)]
    finished = [(3, 20, 10)]
    paused = [(4, 1, 50)]
    unknown = [(9, 1, 0)]
    log_entries = enumerate(crashed + stalled + finished + paused + unknown)
    data_dir = folder_with(
        loss_records=[
            (record_id, run_id, "train", step, 1, 2.0, 1, minute(offset))
            for record_id, (run_id, step, offset) in log_entries
        ],
        training_runs=[
            (run_id, None, "base", 16, 0.001, 20, minute(0)) for run_id in (1, 2, 3, 4)
        ],
    )
    expected = [
        (1, minute(5), minute(25), 7, 4, 1200, 4),
        (1, minute(30), minute(55), 8, 9, 1500, 0),
        (2, minute(40), None, 3, None, 1200, None),
    ]
    assert sorted(runs.training_stalls(spark, data_dir).collect()) == expected

    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "sessions")
    spark.read.parquet(f"{data_dir}/loss_records.parquet").write.parquet(input_dir)
    streams.stream_training_sessions(spark, input_dir, output_dir)
    assert (
        sorted(streams.live_stalls(spark, data_dir, output_dir).collect()) == expected
    )
