"""Check split leakage detection against a set-based Python reference. All texts are synthetic."""

import random
import unicodedata
from collections import defaultdict

import pytest
import regex
from pyspark.sql.functions import col

from tests import awkward
from tests.helpers import executed_plans, session_setting, task_metrics
from tuneprep.functions.normal_form import normalize_text
from tuneprep.operators import leakage
from tuneprep.plans import training
from tuneprep.settings import SPLITS
from tuneprep.sources.tables import SCHEMAS

TEXT_VARIANTS = [
    "İlaç IŞIK?",
    " ilaç  ışık?\r\n",
    "İlaç IŞIK?",
    "ilaç işik?",
    "ilaç ışık",
]


def normal(text):
    if text is None:
        return None
    lowered = (
        unicodedata.normalize("NFC", text).replace("İ", "i").replace("I", "ı").lower()
    )
    return regex.sub(r"\p{White_Space}+", " ", lowered).strip(" ")


def reference_leaked_pairs(rows, match):
    def match_key(row):
        question, answer = map(normal, row[2:])
        return (
            question
            if match == "question"
            else question and answer is not None and (question, answer)
        )

    test, validation, train = (
        {match_key(row) for row in rows if row[1] == split and match_key(row)}
        for split in SPLITS[::-1]
    )
    leaked_keys = {
        "validation": validation & test,
        "train": train & (validation | test),
    }
    return {row[:2] for row in rows if match_key(row) in leaked_keys.get(row[1], ())}


@pytest.fixture(scope="module")
def rows():
    """Generate skewed QA rows, about a third of which share the same normalized question."""
    rng = random.Random(1)
    questions = [*awkward.EDGE_CASE_TEXTS, *TEXT_VARIANTS, *map(str, range(400))]
    return [
        (
            example_id,
            rng.choice([*SPLITS, "train", "dev"]),
            rng.choice(TEXT_VARIANTS[:3] if example_id % 3 == 0 else questions),
            rng.choice([None, "", " ", "Evet", "EVET ", "hayır"]),
        )
        for example_id in rng.sample(range(-2000, 2000), 1500)
    ]


@pytest.fixture(scope="module")
def digests(spark, rows):
    return leakage.compute_pair_digests(
        spark.createDataFrame(rows, SCHEMAS["qa_pairs"])
    )


def test_normalize_text_matches_reference(spark):
    texts = [
        *awkward.EDGE_CASE_TEXTS,
        *TEXT_VARIANTS,
        "ΟΔΟΣ ΣΑΣ. Σ",
        "한 Å",
        "a\x1cb​c᠎d e",
    ]
    df = spark.createDataFrame(zip(texts), "text string")
    actual = df.select(
        "text", normalize_text(col("text")), normalize_text(col("text"), turkish=False)
    ).collect()
    assert [row[1] for row in actual] == [normal(row.text) for row in actual]
    assert (TEXT_VARIANTS[0], "ilaç ışık?", "i̇laç işik?") in actual


def test_matches_are_counted_across_splits_only(rows, digests):
    rows_by_question = defaultdict(list)
    for row in rows:
        rows_by_question[normal(row[2])].append((*row[:2], normal(row[3])))
    expected = []
    for question, group in rows_by_question.items():
        for example_id, split, answer in group:
            matches = [other for other in group if question and other[1] != split]
            n_pair_matches = sum(
                answer is not None and other[2] == answer for other in matches
            )
            expected.append(
                (
                    example_id,
                    split,
                    len(matches),
                    n_pair_matches,
                    *min(matches, default=[None] * 2)[:2],
                )
            )
    assert sorted(leakage.measure_split_leakage(digests).collect()) == sorted(expected)


@pytest.mark.parametrize("match", ["question", "pair"])
def test_leaked_and_clean_ids_match_reference(rows, digests, match):
    leaked = reference_leaked_pairs(rows, match)
    assert sorted(leakage.find_leaked_ids(digests, match).collect()) == sorted(leaked)
    assert sorted(leakage.find_clean_ids(digests, match).collect()) == sorted(
        {row[:2] for row in rows} - leaked
    )
    assert leaked and not reference_leaked_pairs(
        [row for row in rows if row[:2] not in leaked], match
    )


def test_skewed_join_key_is_split_across_tasks(spark):
    digest_sql = "unhex(sha2(string(if(id % 3 = 0, 0, id)), 256))"
    digests = spark.range(0, 90_000, 1, 16).selectExpr(
        "id AS example_id",
        "if(id % 2 = 0, 'train', 'test') AS split",
        f"{digest_sql} AS question",
        f"{digest_sql} AS pair",
    )
    with (
        session_setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1000
        ),
        session_setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionFactor", "1.2"
        ),
        session_setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", 1000),
        session_setting(spark, "spark.sql.shuffle.partitions", 32),
        task_metrics(spark) as tasks,
    ):
        leakage.measure_split_leakage(digests).write.format("noop").mode(
            "append"
        ).save()
    assert max(task.shuffled for task in tasks) < 30_000


def test_drop_leaks_uses_broadcast_anti_join(spark, awkward_dir):
    with executed_plans(spark) as plans:
        packed = training.prepare_training_set(
            spark, awkward_dir, drop_leaks=True
        ).collect()
    valid_keys = {
        row[:2] for row in awkward.PAIRS if row[1] in SPLITS[:2] and None not in row
    }
    assert (
        sorted(row[:2] for row in packed)
        == sorted(valid_keys - reference_leaked_pairs(awkward.PAIRS, "question"))
        != []
    )
    assert "BroadcastHashJoin LeftAnti" in "".join(plans)


def test_rejects_invalid_match_and_precedence(digests):
    with pytest.raises(ValueError, match="match"):
        leakage.find_leaked_ids(digests, "answer")
    with pytest.raises(ValueError, match="precedence"):
        leakage.find_leaked_ids(digests, precedence=["test", "train", "test"])


def test_exposures_label_test_pairs_by_train_overlap(spark, rows):
    train_pairs = {
        (normal(question), normal(answer))
        for _, split, question, answer in rows
        if split == "train"
    }

    def classify_exposure(question, answer):
        if not question or question not in {
            train_question for train_question, _ in train_pairs
        }:
            return "none"
        return (
            "pair"
            if answer is not None and (question, answer) in train_pairs
            else "question"
        )

    expected = {
        row[0]: classify_exposure(*map(normal, row[2:]))
        for row in rows
        if row[1] == "test"
    }
    digests = leakage.compute_pair_digests(
        spark.createDataFrame(rows, SCHEMAS["qa_pairs"])
    )
    assert sorted(leakage.exposures(digests).collect()) == sorted(expected.items())
    assert set(expected.values()) == {"none", "question", "pair"}
