"""Check physical plans for scalability properties, and run every plan on empty tables."""

import inspect
import re
from unittest import mock

import pytest

from tests.helpers import (
    assert_matches_sql,
    executed_plans,
    session_setting,
    run_concurrently,
)
from tuneprep import cli, runtime
from tuneprep.operators import alignment
from tuneprep.plans import scoring_sql

TABLE_PLANS = {
    name: plan
    for name, plan in cli.discover_plans().items()
    if [
        p.name
        for p in inspect.signature(plan).parameters.values()
        if p.default is p.empty
    ]
    == ["spark", "data_dir"]
}

# Plans that return one row per run, model or token, even on empty input.
NONEMPTY_ON_EMPTY_INPUT = {
    "run_report",
    "restart_points",
    "validation_loss",
    "finetune_adapter",
    "dataset_files_to_scorecard",
}


@pytest.fixture
def large_plan(spark, awkward_dir, capsys):
    """Return a function that explains a plan as if its inputs were too large to auto-repartition or auto-broadcast."""

    def explain(name):
        with mock.patch.object(runtime, "ROW_GROUP_BYTES", 0):
            with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
                TABLE_PLANS[name](spark, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_nodes(plan, pattern):
    return len(re.findall(rf"^\(\d+\) (?:{pattern})", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "shuffles", "python_steps"),
    [
        ("render_training_text", 0, 0),
        ("render_with_templates", 0, 0),
        ("tokenize_text", 0, 1),
        ("truncate_sequences", 0, 1),
        ("split_long_pairs", 0, 1),
        ("pack_whole_examples", 1, 2),
        ("marker_conflicts", 0, 1),
        ("generate_greedy", 0, 1),
        ("decode_generations", 1, 1),
        ("pairs_from_conversations", 4, 0),
        ("max_length_sweep", 1, 1),
        ("validation_loss", 1, 2),
        ("align_predictions", 2, 0),
        ("rouge_n_scores", 2, 1),
        ("scorecard_long", 3, 1),
        ("loss_curve", 2, 0),
        ("epoch_order", 3, 0),
        ("pad_validation_batches", 4, 1),
    ],
)
def test_plans_have_no_unnecessary_shuffles_or_python_nodes(
    large_plan, name, shuffles, python_steps
):
    plan = large_plan(name)
    assert count_nodes(plan, "Exchange") == shuffles
    assert count_nodes(plan, r"ArrowEvalPython|\w+InArrow") == python_steps
    assert (
        count_nodes(plan, "BatchEvalPython|CartesianProduct|BroadcastNestedLoopJoin")
        == 0
    )
    # Only a global aggregate may finish in a single partition, since it receives just one partial row per task.
    assert plan.count("SinglePartition") == len(
        re.findall(r"Keys: \[\]\nFunctions \[\d+\]: \[partial_", plan)
    )


def find_node_inputs(plans, node):
    return re.findall(
        rf"^\(\d+\) {node}\nInput \[\d+\]: (.*)", "\n".join(plans), re.MULTILINE
    )


@pytest.mark.parametrize("name", ["packed_step_plan", "prepare_training_set"])
def test_packing_tokenizes_once_and_passes_no_tokens_to_packing_udf(
    spark, awkward_dir, name
):
    with executed_plans(spark) as plans:
        TABLE_PLANS[name](spark, awkward_dir).collect()
    for node in ("ArrowEvalPython", "FlatMapGroupsInArrow"):
        assert (
            sum(re.split(r"Initial Plan|\n\n", plan)[0].count(node) for plan in plans)
            == 1
        )
    token_column_pattern = re.compile("input_ids|labels")
    assert not any(
        map(
            token_column_pattern.search, find_node_inputs(plans, "FlatMapGroupsInArrow")
        )
    )
    assert any(
        map(token_column_pattern.search, find_node_inputs(plans, "Exchange"))
    ) == (name != "packed_step_plan")


def test_pack_whole_examples_shuffles_tokens_once_without_materializing_them(
    spark, awkward_dir
):
    with executed_plans(spark) as plans:
        TABLE_PLANS["pack_whole_examples"](spark, awkward_dir).collect()
    *earlier_plans, packing_plan = (
        re.split(r"Initial Plan|\n\n", plan)[0] for plan in plans
    )
    assert not re.search("ArrowEvalPython|WriteFiles", "".join(earlier_plans))
    nodes = re.findall(r"FlatMapGroupsInArrow|\bExchange|ArrowEvalPython", packing_plan)
    assert nodes == ["FlatMapGroupsInArrow", "Exchange", "ArrowEvalPython", "Exchange"]


def test_gold_answers_are_exploded_per_run_only_after_shuffle(large_plan):
    tree = large_plan("align_predictions").partition("\n\n")[0]
    assert re.findall("Generate|Join|Exchange", tree) == [
        "Generate",
        "Join",
        "Exchange",
        "Exchange",
    ]


def test_alignment_matches_sql_above_max_runs_per_row(spark, awkward_dir):
    with mock.patch.object(alignment, "MAX_RUNS_PER_ROW", 2):
        aligned_df = TABLE_PLANS["align_predictions"](spark, awkward_dir)
    assert_matches_sql(aligned_df, awkward_dir, scoring_sql.ALIGNED_PREDICTIONS)


def test_scans_use_predicate_pushdown_and_column_pruning(large_plan):
    assert "EqualTo(split,test)" in large_plan("corpus_bleu")
    restart_plan = large_plan("restart_points")
    assert "EqualTo(split,train)" in restart_plan
    assert "loss_sum" not in restart_plan


@pytest.mark.parametrize("name", ["conversation_labels"])
def test_window_group_limit_is_applied_before_shuffle(large_plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", large_plan(name))


@pytest.fixture(scope="module")
def results_without_data(request, spark, empty_dir):
    return run_concurrently(
        request, "name", lambda name: TABLE_PLANS[name](spark, empty_dir).collect()
    )


@pytest.mark.parametrize("name", TABLE_PLANS)
def test_empty_tables(results_without_data, name):
    assert bool(results_without_data[name].result()) == (
        name in NONEMPTY_ON_EMPTY_INPUT
    )
