"""Test row numbering, shuffling and other general-purpose row operations."""

import random
from itertools import accumulate, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    lit,
    spark_partition_id,
    when,
)

from tests import by_hand
from tests.helpers import index_by_key, collect_rows, session_setting, task_metrics
from tuneprep.operators import conversations, ordering
from tuneprep.operators.numbering import ascending, with_row_index, with_prefix_sum
from tuneprep.operators.relational import (
    cross_join_variants,
    instalments,
    join_skewed_aggregate,
    build_key_range_filter,
)
from tuneprep.plans import training
from tuneprep.settings import TrainingSchedule


@pytest.mark.parametrize("partitions", [8, 37])
def test_prefix_sum_handles_extreme_keys_and_skewed_or_null_groups(spark, partitions):
    rng = random.Random(1)
    keys = [
        -(2**63),
        2**63 - 1,
        *range(2**60, 2**60 + 50),
        *rng.sample(range(-1000, 1000), 300),
    ]
    rows = [
        (key, rng.choice(["hot", "hot", "hot", "cold", None]), rng.randrange(5))
        for key in keys
    ]
    df = spark.createDataFrame(rows, "key long, group string, weight int")
    with session_setting(spark, "spark.sql.shuffle.partitions", partitions):
        totals_df = with_prefix_sum(
            df, "total", col("weight"), ascending(df, "key"), ["group"]
        )
        actual = dict(totals_df.select("key", "total").collect())
    expected = {}
    for group in ("hot", "cold", None):
        group_keys, weights = zip(
            *sorted(
                (key, weight) for key, row_group, weight in rows if row_group == group
            )
        )
        expected.update(zip(group_keys, accumulate(weights, initial=0)))
    assert actual == expected


def test_row_index_distributes_large_group_across_partitions(spark):
    df = spark.range(40_000).select((col("id") * col("id")).alias("key"))
    partition_sizes = (
        with_row_index(df, ascending(df, "key"))
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert max(size for _, size in partition_sizes) < 40_000 / 6


def test_epochs_are_uncorrelated_permutations(spark, data_dir):
    ids = sorted(by_hand.ReferenceModel(data_dir).pairs("train"))
    rows = index_by_key(
        collect_rows(training.epoch_order(spark, data_dir)), "epoch", "example_id"
    )
    assert rows.keys() == set(product(range(3), ids))
    permutations = [
        [rows[epoch, example_id]["position"] for example_id in ids]
        for epoch in range(3)
    ]
    assert all(
        sorted(permutation) == list(range(len(ids))) for permutation in permutations
    )
    correlations = np.corrcoef([range(len(ids)), *permutations])[np.triu_indices(4, 1)]
    assert np.abs(correlations).max() < 4 / len(ids) ** 0.5

    first_epoch = dict(zip(ids, permutations[0]))
    batches = training.assign_batches(spark, data_dir).collect()
    assert sorted(batches) == sorted(
        (p, key, p // 2, p // 8 + 1, 0) for key, p in first_epoch.items()
    )


def test_epoch_order_depends_on_seed_not_partitioning(spark):
    ids_df = spark.range(500).toDF("example_id")
    baseline = set(ordering.epoch_order(ids_df).collect())
    with session_setting(spark, "spark.sql.shuffle.partitions", 23):
        assert set(ordering.epoch_order(ids_df.repartition(3)).collect()) == baseline
    assert set(ordering.epoch_order(ids_df, seed=1).collect()) != baseline


def test_epoch_keeps_partial_final_step(spark):
    batched_df = ordering.assign_batches(spark.range(47_169).toDF("position"))
    stats_df = batched_df.agg(
        count_distinct("micro_batch"),
        F.max("step"),
        count_if(col("step") == 5897),
        F.min(when(col("checkpoint_interval") == 1, col("step"))),
    )
    assert stats_df.first() == (23_585, 5897, 1, 1001)


@pytest.mark.parametrize(
    ("stopped_in", "checkpoint"), [(0, 0), (1, 0), (5, 0), (6, 5), (10, 5), (13, 10)]
)
def test_resumes_from_last_checkpoint_before_interrupted_step(
    spark, stopped_in, checkpoint
):
    schedule = TrainingSchedule(checkpoint_every=5)
    batched_df = ordering.assign_batches(spark.range(100).toDF("position"), schedule)
    remaining_df = ordering.get_rows_after_checkpoint(
        batched_df, stopped_in, schedule
    ).select("position", "checkpoint_step")
    assert sorted(remaining_df.collect()) == [
        (position, checkpoint) for position in range(8 * checkpoint, 100)
    ]


@pytest.mark.parametrize("n", [0, 3, 1500, 5000])
def test_head_and_rows_at_handle_any_offset(spark, n):
    df = spark.range(2000).select(
        (7000 - 3 * col("id")).alias("example_id"), lit("train").alias("split")
    )
    expected = list(enumerate(range(1003, 7001, 3)))
    assert (
        sorted(ordering.head(df, n).select("position", "example_id").collect())
        == expected[:n]
    )
    assert (
        ordering.rows_at(df, [n]).select("position", "example_id").collect()
        == expected[n : n + 1]
    )


def test_top_n_with_large_n_distributes_skewed_group_across_tasks(spark):
    df = spark.range(60_000).selectExpr(
        "least(id, 5) AS run", "id * 7919 % 60000 AS score"
    )
    with task_metrics(spark) as tasks:
        top_rows = (
            ordering.top_n_per_group(df, "run", ["score"], 1500, "place")
            .where("run = 5")
            .collect()
        )
    assert sorted(top_rows) == [
        (5, score, rank) for rank, score in enumerate(range(1, 1501), 1)
    ]
    assert max(task.shuffled for task in tasks) < 60_000 / 4


def test_long_chat_with_sparse_turn_numbers_is_distributed_across_tasks(spark, inputs):
    # The chat is synthetic.
    role_expr = "if(id % 2 = 0, 'user', 'assistant') AS role"
    chat_df = spark.range(60_000).selectExpr(
        "1L AS conv_id", "id * 5000 AS turn", role_expr, "string(id) AS text"
    )
    with task_metrics(spark) as tasks:
        pairs = conversations.pairs_from_conversations(chat_df).collect()
        (labelled,) = conversations.conversation_labels(
            chat_df, inputs.tokenizer(), max_length=4096
        ).collect()
    assert max(task.shuffled for task in tasks) < 60_000 / 4
    assert sorted(pairs) == [
        (1, 5000 * n, str(n), str(n + 1)) for n in range(0, 60_000, 2)
    ]
    conflicting_df = chat_df.union(
        chat_df.where("turn = 150000000").withColumn("text", lit("another"))
    )
    assert conversations.pairs_from_conversations(conflicting_df).collect() == []
    prefix = conversations.conversation_labels(
        chat_df.limit(300), inputs.tokenizer(), max_length=2000
    ).first()
    assert (len(labelled.input_ids), labelled.labels[:2000], labelled.truncated) == (
        4096,
        prefix.labels,
        True,
    )


@pytest.mark.parametrize("block_size", [2, 100])
@pytest.mark.parametrize("n_variants", [0, 9])
def test_cross_join_variants_returns_cartesian_product(spark, block_size, n_variants):
    rows = [(1,), (1,), (None,), (4,)]
    variants = [(n, f"v{n}" if n else None) for n in range(n_variants)]
    joined_df = cross_join_variants(
        spark.createDataFrame(rows, "x long"),
        spark.createDataFrame(variants, "n long, name string"),
        block_size,
    )
    expected = [row + variant for row, variant in product(rows, variants)]
    assert sorted(map(tuple, joined_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_join_skewed_aggregate_splits_hot_key_across_tasks(spark):
    df = spark.range(90_000).selectExpr("id", "greatest(id, 45000) AS key")
    with (
        session_setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
        ),
        session_setting(spark, "spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2),
        session_setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k"),
        task_metrics(spark) as tasks,
    ):
        joined = join_skewed_aggregate(df, df.groupBy("key").count(), "key").toArrow()
    assert sorted(joined["count"].to_pylist()) == [1] * 44_999 + [45_001] * 45_001
    assert max(task.shuffled for task in tasks) < 30_000


def test_chunks_cover_every_row_exactly_once(spark):
    chunks = [
        [row.id for row in chunk_df.collect()]
        for chunk_df in instalments(spark.range(500), ["id"], rows_per_task=10)
    ]
    assert len(chunks) > 1
    assert sorted(key for chunk in chunks for key in chunk) == list(range(500))
    assert not list(instalments(spark.range(0), ["id"]))


@pytest.mark.parametrize(
    ("n_runs", "n_passed"), [(0, 0), (3, 3 * 3), (100, 100 * 3), (150, 150 * 10)]
)
def test_key_range_filter_keeps_requested_keys_with_bounded_false_positives(
    spark, tmp_path, n_runs, n_passed
):
    spark.range(2000).selectExpr(
        "id div 10 - 1 AS run_id", "id % 10 AS step"
    ).write.parquet(str(tmp_path / "keys"))
    stored_df = spark.read.parquet(str(tmp_path / "keys"))
    requested_df = stored_df.where(f"run_id < {n_runs - 1} AND step IN (4, 6)")
    filtered_rows = stored_df.where(
        build_key_range_filter(requested_df, ["run_id", "step"])
    ).collect()
    assert set(requested_df.collect()) <= set(filtered_rows)
    assert len(filtered_rows) == n_passed


@pytest.mark.parametrize("n_clusters", [3, 400])
def test_key_range_filter_excludes_widest_gaps(spark, n_clusters):
    keys = [
        -(2**63),
        2**63 - 1,
        *(
            5000 * cluster + offset
            for cluster in range(n_clusters)
            for offset in (0, 9)
        ),
    ]
    range_filter = build_key_range_filter(
        spark.createDataFrame([(key,) for key in [*keys, None]], "id long"), ["id"]
    )
    candidates_df = spark.createDataFrame(
        [(key,) for key in [*keys, -(2**40), -1, 2**40]], "id long"
    )
    assert [row.id for row in candidates_df.where(range_filter).collect()] == keys
