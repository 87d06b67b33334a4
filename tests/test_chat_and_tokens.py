"""Tests chat formatting and tokenization on small, manually verifiable cases. All chat turns are synthetic."""

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from tests.awkward import TOKENS
from tuneprep.operators import chat, tokens
from tuneprep.operators.dataset import map_batches, project_pairs
from tuneprep.plans.dataset import chat_formatter
from tuneprep.settings import ChatTemplate

GOLDEN_TEXT = (
    "<|begin_of_text|><|start_header_id|>system<|end_header_id|>\n\nS<|eot_id|>"
    "<|start_header_id|>user<|end_header_id|>\n\nq<|eot_id|>"
    "<|start_header_id|>assistant<|end_header_id|>\n\nthe cat<|eot_id|>"
)


@pytest.fixture
def messages(spark):
    source_df = spark.createDataFrame(
        [(1, "q", "the cat", "S")],
        "number int, asked string, said string, persona string",
    )
    return chat.with_training_messages(
        project_pairs(source_df, "number", "asked", "said", ["persona"]), col("persona")
    )


def decode_supervised_text(row):
    return "".join(TOKENS[label] for label in row.labels if label != -100)


def test_renders_training_text_and_generation_prompt(messages):
    assert chat.render_training_text(messages).first().text == GOLDEN_TEXT
    prompt_df = chat.render_generation_prompt(
        chat.prompt_messages(messages, "S", "instruction")
    )
    assert prompt_df.first().text + "the cat<|eot_id|>" == GOLDEN_TEXT


def test_only_response_is_supervised_and_truncation_trims_labels(messages, inputs):
    labelled_df = tokens.response_labels(messages, inputs.tokenizer())
    row = labelled_df.first()
    assert (len(row.input_ids), row.n_supervised, decode_supervised_text(row)) == (
        23,
        3,
        "the cat<|eot_id|>",
    )
    for max_length, expected in {20: (True, 0), 22: (True, 2), 23: (False, 3)}.items():
        row = tokens.truncate(labelled_df, max_length).first()
        assert (row.truncated, row.n_supervised, row.full_length, len(row.labels)) == (
            *expected,
            23,
            max_length,
        )


def test_labels_account_for_template_trimming_and_preamble(spark, inputs):
    pair_df = spark.createDataFrame(
        [(" 🙂 ", "\n the cat \xa0")], "instruction string, output string"
    )
    template = ChatTemplate(system_preamble="the mat\n", trim_content=True)
    row = tokens.training_examples(
        pair_df, inputs.tokenizer(), template=template
    ).first()
    assert decode_supervised_text(row) == "the cat<|eot_id|>"


def test_attention_mask_distinguishes_padding_from_token_with_pad_id(spark):
    batch_df = spark.createDataFrame(
        [(0, [5, 9]), (0, [1, 2, 3])], "batch_no long, input_ids array<int>"
    )
    for side, expected in {
        "left": ([9, 5, 9], [0, 1, 1]),
        "right": ([5, 9, 9], [1, 1, 0]),
    }.items():
        assert (
            tuple(
                max(
                    tokens.pad_batch(batch_df, 9, side)
                    .select("input_ids", "attention_mask")
                    .collect()
                )
            )
            == expected
        )
    with pytest.raises(ValueError, match="side"):
        tokens.pad_batch(batch_df, 9, "middle")


def test_batch_size_does_not_change_formatted_rows(inputs):
    pairs_df = inputs.table("qa_pairs")
    schema = "text string, n_chars long"
    assert set(map_batches(pairs_df, chat_formatter, schema, 7).collect()) == set(
        map_batches(pairs_df, chat_formatter, schema).collect()
    )


def test_formatter_can_replace_existing_column(spark):
    doubled_df = map_batches(
        spark.range(3),
        lambda batch: {"id": [str(2 * n) for n in batch["id"]]},
        "id string",
    )
    assert sorted(row.id for row in doubled_df.collect()) == ["0", "2", "4"]


@pytest.mark.parametrize(
    ("returned", "complaint"),
    [
        ({"n": [1]}, "1 values of n for 3 rows"),
        ({"m": [1, 2, 3]}, r"instead of \['n'\]"),
    ],
)
def test_invalid_formatter_output_raises_descriptive_error(spark, returned, complaint):
    with pytest.raises(PythonException, match=complaint):
        map_batches(spark.range(0, 3, 1, 1), lambda batch: returned, "n long").collect()
