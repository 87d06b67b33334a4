"""Test merging incoming lines into a dataset against a row-by-row reference. All texts are synthetic."""

import json
import random
from collections import defaultdict

import pytest

from tests.awkward import minute
from tests.helpers import stop_after_writing
from tests.test_leakage import TEXT_VARIANTS, normal
from tuneprep.jobs.merge import LINE_VERDICTS, MERGED_PAIRS, merge_lines
from tuneprep.operators.leakage import SPLIT_PRECEDENCE, compute_pair_digests
from tuneprep.operators.merging import classify_incoming_pairs
from tuneprep.plans import dataset
from tuneprep.sources.tables import SCHEMAS

EXISTING_PAIRS = [
    (3, "train", "Ateş?", "Dinlen"),
    (40, "test", "İlaç?", "Evet"),
    (7, "train", None, "Yanıt"),
]


def line(line_id, split, instruction, output):
    return (
        line_id,
        f"drop/{split}-0.jsonl",
        json.dumps({"instruction": instruction, "output": output}),
        minute(0),
    )


INCOMING_LINE_VERDICTS = {
    line(1, "train", " ilaç? ", "Hayır"): "leak",
    line(2, "test", "ATEŞ?", "Dinlen"): "leak",
    line(3, "train", "ateş?", "DİNLEN"): "copy",
    line(4, "train", "Ateş?", "Su iç"): "new_answer",
    line(5, "train", "Öksürük?", "Bal"): "leak",
    line(6, "validation", "Öksürük?", "Bal"): "new",
    line(7, "validation", "öksürük?", "bal"): "copy",
    line(8, "train", " ", "Bal"): "no_question",
    line(9, "train", "Ağrı?", None): "bad_field",
}


def make_skewed_rows(seed, n_rows, n_questions):
    """Generate random QA rows, about a third of which share the same question."""
    rng = random.Random(seed)
    questions = [None, " ", *map(str, range(n_questions))]
    return [
        (
            example_id,
            rng.choice([*SPLIT_PRECEDENCE, "train", "dev", "extra"]),
            rng.choice(TEXT_VARIANTS[:3] if example_id % 3 == 0 else questions),
            rng.choice([None, "", "Evet", "EVET ", "hayır"]),
        )
        for example_id in rng.sample(range(-2000, 2000), n_rows)
    ]


def reference_verdicts(existing_rows, incoming_rows, precedence):
    splits_by_question = defaultdict(set)
    seen_pairs = set()
    verdicts = {}

    def add_pair(split, question, answer):
        splits_by_question[question].add(split)
        seen_pairs.add((question, answer))

    for _, split, *texts in existing_rows:
        add_pair(split, *map(normal, texts))
    existing_questions = set(splits_by_question)
    ranks = {split: rank for rank, split in enumerate(precedence)}
    for example_id, split, *texts in sorted(
        incoming_rows, key=lambda row: (ranks.get(row[1], len(ranks)), row[1], row[0])
    ):
        question, answer = map(normal, texts)
        if not question:
            verdicts[example_id] = "no_question"
        elif splits_by_question[question] - {split}:
            verdicts[example_id] = "leak"
        elif answer is not None and (question, answer) in seen_pairs:
            verdicts[example_id] = "copy"
        else:
            verdicts[example_id] = (
                "new_answer" if question in existing_questions else "new"
            )
            add_pair(split, question, answer)
    return verdicts


@pytest.mark.parametrize("precedence", [SPLIT_PRECEDENCE, ("train",)])
def test_verdicts_match_row_by_row_reference(spark, precedence):
    existing_rows = make_skewed_rows(1, 400, 200)
    incoming_rows = make_skewed_rows(2, 1500, 300)
    digests = (
        compute_pair_digests(spark.createDataFrame(rows, SCHEMAS["qa_pairs"]))
        for rows in (existing_rows, incoming_rows)
    )
    actual = sorted(
        classify_incoming_pairs(*digests, precedence).drop("split").collect()
    )
    assert actual == sorted(
        reference_verdicts(existing_rows, incoming_rows, precedence).items()
    )
    assert len({verdict for _, verdict in actual}) == 5


def test_merge_appends_accepted_lines_and_is_crash_safe_and_idempotent(spark, store):
    lines_df = spark.createDataFrame(
        [*INCOMING_LINE_VERDICTS, *INCOMING_LINE_VERDICTS], SCHEMAS["dataset_lines"]
    )
    expected = {
        *EXISTING_PAIRS,
        (41, "train", "Ateş?", "Su iç"),
        (42, "validation", "Öksürük?", "Bal"),
    }

    def assert_merged():
        pairs = (
            store.read(MERGED_PAIRS)
            .select("example_id", "split", "instruction", "output")
            .collect()
        )
        assert sorted(pairs) == sorted(expected)

    merge_lines(
        spark.createDataFrame(EXISTING_PAIRS, SCHEMAS["qa_pairs"]), lines_df, store
    )
    with stop_after_writing("verdicts"):
        merge_lines(store.read(MERGED_PAIRS), lines_df, store)
    assert_merged()
    assert [row.verdict for row in sorted(store.read(LINE_VERDICTS).collect())] == list(
        INCOMING_LINE_VERDICTS.values()
    )

    merge_lines(store.read(MERGED_PAIRS), lines_df, store)
    assert_merged()
    assert store.read(LINE_VERDICTS).where("verdict LIKE 'new%'").isEmpty()


def test_merge_handles_empty_source_or_target(spark, folder_with):
    initial_load_df = dataset.merge_dataset_files(
        spark, folder_with(qa_pairs=[], dataset_lines=list(INCOMING_LINE_VERDICTS))
    )
    assert sorted(initial_load_df.select("example_id", "line_id").collect()) == [
        (0, 1),
        (1, 2),
        (2, 6),
    ]
    unchanged_df = dataset.merge_dataset_files(
        spark, folder_with(qa_pairs=EXISTING_PAIRS, dataset_lines=[])
    )
    assert sorted(unchanged_df.drop("line_id").collect()) == sorted(EXISTING_PAIRS)
