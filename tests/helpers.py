"""Test helpers for comparing results, collecting execution metrics and injecting job failures."""

import math
import tracemalloc
import uuid
from collections import namedtuple
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from unittest import mock

import duckdb
import pyarrow.parquet as pq
import pytest

from tuneprep.sources.store import Commit
from tuneprep.sources.tables import SCHEMAS

TaskRows = namedtuple("TaskRows", "scanned shuffled")


def collect_rows(df):
    return df.toArrow().to_pylist()


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def index_by_key(rows, *keys):
    """Index rows by the given key columns, asserting that the key is unique."""
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order and allowing a small floating-point tolerance."""

    def sort_key(row):
        return repr([value for value in row.values() if not isinstance(value, float)])

    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        approx_equal_cols = [
            name
            for name, value in left.items()
            if isinstance(value, float)
            and isinstance(right[name], float)
            and math.isclose(value, right[name], rel_tol=1e-10, abs_tol=1e-12)
        ]
        assert left == {**right, **{name: left[name] for name in approx_equal_cols}}


def assert_matches_sql(df, data_dir, sql):
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def run_concurrently(request, param_name, func):
    """Call ``func`` for each value of ``param_name`` in the selected tests that use the calling fixture.

    Small queries spend most of their time in single-threaded planning, so several run concurrently. Each test
    retrieves its own result or exception from the returned futures.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    values = dict.fromkeys(item.callspec.params[param_name] for item in tests)
    with ThreadPoolExecutor(6) as pool:
        return {value: pool.submit(func, value) for value in values}


@contextmanager
def session_setting(spark, name, value):
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


@contextmanager
def task_metrics(spark):
    """Yield a list that is populated on exit with the input and shuffle-read row counts of each task in the block.

    AQE partition coalescing is disabled inside the block so small inputs are partitioned like large ones.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    tasks = []
    sc.setJobGroup(job_group, "measured by a test")
    try:
        with session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", False
        ):
            yield tasks
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    for stage in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        stage_tasks = status_store.taskList(stage, 0, 10_000)
        for metrics in (
            stage_tasks.apply(i).taskMetrics() for i in range(stage_tasks.size())
        ):
            if metrics.isDefined():
                read_metrics = (
                    metrics.get().inputMetrics(),
                    metrics.get().shuffleReadMetrics(),
                )
                tasks.append(
                    TaskRows(*(source.recordsRead() for source in read_metrics))
                )


@contextmanager
def executed_plans(spark):
    """Yield a list that is populated on exit with the physical plan of every query executed in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_last_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        count = status_store.executionsCount()
        return (
            status_store.executionsList(count - 1, 1).apply(0).executionId()
            if count
            else -1
        )

    first_id = get_last_execution_id() + 1
    yield plans
    executions = (
        status_store.execution(execution_id)
        for execution_id in range(first_id, get_last_execution_id() + 1)
    )
    plans += [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]
    assert plans


def measure_peak_memory(func):
    """Call ``func`` and return its result and its peak Python and NumPy memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_after_writing(table, times=1, raised=SimulatedCrash):
    """Simulate a crash after ``times`` writes to ``table``, before the last write is committed."""
    original_write, calls = Commit.write, []

    def write_then_crash(commit, target_table, df, **options):
        original_write(commit, target_table, df, **options)
        calls.append(target_table.name)
        if calls.count(table) == times:
            raise SimulatedCrash("the job was stopped")

    with mock.patch.object(Commit, "write", write_then_crash), pytest.raises(
        raised, match="was stopped"
    ):
        yield
