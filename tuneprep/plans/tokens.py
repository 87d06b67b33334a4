"""Plans that tokenize, label, truncate, pad and decode sequences."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, array_size, col

from tuneprep.models.tokenizers import BytePairTokenizer
from tuneprep.operators import conversations, cutting, tokens
from tuneprep.operators.chat import (
    prompt_messages,
    render_generation_prompt,
    render_training_text,
    with_training_messages,
)
from tuneprep.operators.dataset import select_complete_pairs
from tuneprep.operators.ordering import assign_batches_by_key
from tuneprep.plans.inputs import InputTables
from tuneprep.runtime import spread
from tuneprep.settings import (
    DEFAULT_SCHEDULE,
    END_OF_TURN,
    MAX_LENGTH,
    TRAIN,
    UNKNOWN,
    VALIDATION,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each training text, returning its token ids, offsets and token count."""
    inputs = InputTables(spark, data_dir)
    texts = render_training_text(
        with_training_messages(spread(inputs.table("qa_pairs"), "example_id"))
    )
    return tokens.tokenize(texts, inputs.tokenizer()).select(
        "example_id", "input_ids", "offsets", "n_tokens"
    )


def tokenize_byte_pairs(
    spark: SparkSession, data_dir: str, vocabulary_file: str | None = None
) -> DataFrame:
    """Tokenize and label the pairs with a byte-pair encoding (BPE) vocabulary.

    ``vocabulary_file`` defaults to the byte-level vocabulary in the ``TOKENIZER_DIR`` directory.
    """
    if vocabulary_file is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"give a vocabulary_file, or set TOKENIZER_DIR to the folder of {DEFAULT_VOCABULARY}"
            )
        vocabulary_file = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    messages = with_training_messages(InputTables(spark, data_dir).pairs())
    labelled = tokens.response_labels(messages, BytePairTokenizer(vocabulary_file))
    return labelled.select(
        "example_id", "input_ids", "labels", array_size("input_ids").alias("n_tokens")
    )


def response_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the prompt tokens in the labels, so that only answer tokens contribute to the loss."""
    inputs = InputTables(spark, data_dir)
    labelled = tokens.response_labels(
        with_training_messages(inputs.pairs()), inputs.tokenizer()
    )
    return labelled.select("example_id", "input_ids", "labels", "n_supervised")


def truncate_sequences(
    spark: SparkSession, data_dir: str, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Truncate the labelled examples to ``max_length`` and flag those that lose some or all of their answer."""
    examples = InputTables(spark, data_dir).examples(max_length=max_length)
    return examples.select(
        "example_id",
        "split",
        "input_ids",
        "labels",
        "full_length",
        "truncated",
        "n_supervised",
    )


def split_long_pairs(
    spark: SparkSession, data_dir: str, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Split long answers at sentence boundaries to avoid truncation, repeating the question for each chunk."""
    inputs = InputTables(spark, data_dir)
    return cutting.split_long_pairs(
        inputs.pairs(TRAIN, VALIDATION), inputs.tokenizer(), max_length=max_length
    )


def conversation_labels(
    spark: SparkSession, data_dir: str, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Label multi-turn conversations for training, supervising every assistant turn."""
    inputs = InputTables(spark, data_dir)
    return conversations.conversation_labels(
        inputs.table("conversations"), inputs.tokenizer(), max_length=max_length
    )


def marker_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs with special tokens in their content, which a trainer that searches for headers would mislabel."""
    inputs = InputTables(spark, data_dir)
    conflicts = tokens.marker_conflicts(
        select_complete_pairs(inputs.table("qa_pairs")), inputs.tokenizer()
    )
    return conflicts.select(
        "example_id", "n_markers", "n_supervised", "n_supervised_by_search"
    )


def pad_prompt_batches(
    spark: SparkSession, data_dir: str, batch_size: int = 8
) -> DataFrame:
    """Build left-padded prompt batches with attention masks for batched generation."""
    inputs = InputTables(spark, data_dir)
    tokenizer = inputs.tokenizer()
    prompts = (
        inputs.table("prompt_requests")
        .select("request_id", "prompt")
        .dropna()
        .distinct()
    )
    return (
        assign_batches_by_key(prompts, "request_id", batch_size)
        .transform(prompt_messages)
        .transform(render_generation_prompt)
        .transform(tokens.tokenize, tokenizer)
        .transform(tokens.pad_batch, tokenizer.token_id(END_OF_TURN), "left")
        .select(
            "request_id",
            "batch_no",
            col("padded_length").alias("prompt_len"),
            "input_ids",
            "attention_mask",
        )
    )


def pad_validation_batches(
    spark: SparkSession, data_dir: str, batch_size: int = DEFAULT_SCHEDULE.batch_size
) -> DataFrame:
    """Build the trainer's right-padded validation batches, with attention masks and labels that ignore padding."""
    inputs = InputTables(spark, data_dir)
    tokenizer = inputs.tokenizer()
    return (
        assign_batches_by_key(
            select_complete_pairs(inputs.table("qa_pairs"), VALIDATION),
            "example_id",
            batch_size,
        )
        .transform(tokens.training_examples, tokenizer)
        .transform(tokens.pad_batch, tokenizer.token_id(END_OF_TURN), "right")
        .select("example_id", "batch_no", "input_ids", "labels", "attention_mask")
    )


def strip_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the echoed prompt from the raw output of model servers."""
    return tokens.strip_prompt(InputTables(spark, data_dir).generations()).select(
        "generation_id", "new_ids", "n_new"
    )


def decode_generations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw model output into the response text and the full text including special tokens."""
    inputs = InputTables(spark, data_dir)
    decoded = tokens.decode_generations(inputs.generations(), inputs.tokenizer())
    return decoded.select("generation_id", "response", "full_text", "n_invalid")


def token_round_trip(
    spark: SparkSession, data_dir: str, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Decode the truncated examples to show the actual training text and whether the round trip is lossless."""
    inputs = InputTables(spark, data_dir)
    tokenizer = inputs.tokenizer()
    known_ids = array_remove("input_ids", tokenizer.token_id(UNKNOWN))
    return (
        render_training_text(with_training_messages(inputs.pairs()))
        .transform(tokens.tokenize, tokenizer)
        .withColumn("input_ids", F.slice("input_ids", 1, max_length))
        .transform(tokens.decode, tokenizer, "input_ids", "decoded")
        .select(
            "example_id",
            "decoded",
            (array_size("input_ids") - array_size(known_ids)).alias("n_unknown"),
            (col("decoded") == col("text")).alias("lossless"),
        )
    )
