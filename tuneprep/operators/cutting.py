"""Split long answers at sentence boundaries so that no answer tokens are lost to truncation."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udtf, element_at
from pyspark.sql.udtf import UserDefinedTableFunction

from tuneprep.functions.batches import Ragged, fill_null_strings, slice_batches
from tuneprep.functions.chat import assistant_mask_runs, render_chat_text
from tuneprep.models.tokenizers import Tokenizer
from tuneprep.operators.chat import with_training_messages
from tuneprep.operators.dataset import select_complete_pairs
from tuneprep.runtime import broadcast_model
from tuneprep.settings import (
    DEFAULT_TEMPLATE,
    IGNORED_LABEL,
    MAX_LENGTH,
    SYSTEM_PROMPT,
    ChatTemplate,
    require_positive,
)

PIECE_SCHEMA = "example_id long, piece_no int, split string, status string, input_ids array<int>, labels array<int>"

# Tokens that end a sentence when followed by a space.
SENTENCE_TERMINATORS = (".", "!", "?")


def split_long_pairs(
    pairs: DataFrame,
    tokenizer: Tokenizer,
    system_prompt: str = SYSTEM_PROMPT,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    max_length: int = MAX_LENGTH,
) -> DataFrame:
    """Convert complete pairs to labelled examples of at most ``max_length`` tokens, in one pass with no shuffle.

    Each row holds a pair's prompt and one piece of its answer, so every answer token is supervised exactly once.
    ``status`` is ``whole`` or ``cut``. A prompt that reaches ``max_length`` yields one ``no_room`` row with null arrays.
    """
    texts = with_training_messages(select_complete_pairs(pairs), system_prompt).select(
        "example_id",
        "split",
        render_chat_text(template).alias("text"),
        element_at(assistant_mask_runs(template), -1).alias("answer_chars"),
    )
    return make_answer_split_udtf(pairs.sparkSession, tokenizer, max_length)(
        texts.asTable()
    )


def make_answer_split_udtf(
    spark: SparkSession, tokenizer: Tokenizer, max_length: int = MAX_LENGTH
) -> UserDefinedTableFunction:
    """Build the Arrow UDTF used by ``split_long_pairs``. Register it with ``spark.udtf.register`` to call it from SQL.

    The UDTF takes a table of ``example_id``, ``split``, ``text`` and ``answer_chars``, the number of trailing code
    points in the text that make up the answer.
    """
    require_positive(max_length=max_length)
    tokenizer_broadcast = broadcast_model(
        spark, (tokenizer, _BoundaryFlags.of(tokenizer))
    )

    class AnswerSplitter:
        def eval(self, texts: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches([texts]):
                yield _split_batch(batch, *tokenizer_broadcast.value, max_length)

    return arrow_udtf(AnswerSplitter, returnType=PIECE_SCHEMA).asDeterministic()


def compute_piece_lengths(is_boundary: np.ndarray, max_tokens: int) -> list[int]:
    """Return piece lengths of at most ``max_tokens``. ``is_boundary`` flags the token gaps that are sentence boundaries.

    Minimizes, in order, the number of mid-sentence cuts, the number of pieces and the sum of squared lengths. Ties put
    shorter pieces first. A mid-sentence cut can only be optimal if it does not increase the number of pieces its
    sentence needs, so the backward dynamic programming pass visits few positions other than sentence boundaries.
    """
    n = len(is_boundary) + 1
    is_end = np.r_[True, is_boundary, True]
    ends = np.flatnonzero(is_end)
    positions = np.arange(n + 1)
    n_before = positions - ends[np.cumsum(is_end) - 1]
    n_after = ends[np.searchsorted(ends, positions)] - positions
    cut_points = np.flatnonzero(
        -n_before // max_tokens + -n_after // max_tokens
        == -(n_before + n_after) // max_tokens
    )

    # One mid-sentence cut costs more than any number of extra pieces.
    penalty = np.where(is_end[cut_points], 1, n + 2)
    squared_sums = np.zeros_like(cut_points)
    next_cut = np.zeros_like(cut_points)
    window_ends = np.searchsorted(cut_points, cut_points + max_tokens, "right")
    for i in reversed(range(len(cut_points) - 1)):
        penalties = penalty[i + 1 : window_ends[i]]
        candidates = i + 1 + np.flatnonzero(penalties == penalties.min())
        candidate_sums = (
            squared_sums[candidates] + (cut_points[candidates] - cut_points[i]) ** 2
        )
        next_cut[i], squared_sums[i] = (
            candidates[candidate_sums.argmin()],
            candidate_sums.min(),
        )
        penalty[i] += penalty[next_cut[i]]

    best_path = [0]
    while best_path[-1] < len(cut_points) - 1:
        best_path.append(next_cut[best_path[-1]])
    return np.diff(cut_points[best_path]).tolist()


@dataclass(frozen=True)
class _BoundaryFlags:
    """Boolean lookup arrays, indexed by token id, for detecting sentence boundaries."""

    ends_line: np.ndarray
    is_mark: np.ndarray
    opens_with_space: np.ndarray

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> _BoundaryFlags:
        tokens = tokenizer.decode(
            Ragged.from_matrix(np.arange(tokenizer.size)[:, None]), skip_special=False
        )
        flags = (
            pc.ends_with(tokens, "\n"),
            pc.is_in(tokens, pa.array(SENTENCE_TERMINATORS)),
            pc.starts_with(tokens, " "),
        )
        return cls(*map(np.asarray, flags))

    def between(self, ids: np.ndarray) -> np.ndarray:
        return self.ends_line[ids[:-1]] | (
            self.is_mark[ids[:-1]] & self.opens_with_space[ids[1:]]
        )


def _split_batch(
    batch: pa.RecordBatch,
    tokenizer: Tokenizer,
    boundary_flags: _BoundaryFlags,
    max_length: int,
) -> pa.RecordBatch:
    texts = fill_null_strings(batch["text"])
    ids, offsets = tokenizer.encode(texts)
    prompt_chars = (
        pc.utf8_length(texts).to_numpy() - batch["answer_chars"].fill_null(0).to_numpy()
    )
    n_prompt = ids.like(offsets < np.repeat(prompt_chars, ids.lengths)).sums()
    bounds = ids.bounds
    prompt_too_long = n_prompt >= max_length
    needs_split = (ids.lengths > max_length) & ~prompt_too_long

    piece_lengths = (ids.lengths - n_prompt)[:, None].tolist()
    for row in np.flatnonzero(needs_split):
        answer_ids = ids.values[bounds[row] + n_prompt[row] : bounds[row + 1]]
        piece_lengths[row] = compute_piece_lengths(
            boundary_flags.between(answer_ids), max_length - n_prompt[row]
        )
    pieces = Ragged.from_arrow(pa.array(piece_lengths))
    source_rows = pieces.rows

    # Each output row concatenates two spans of token ids: the pair's prompt, then one piece of its answer.
    span_starts = np.column_stack(
        [
            bounds[source_rows],
            (bounds[:-1] + n_prompt)[source_rows] + pieces.sums_before(),
        ]
    )
    span_lengths = (
        np.column_stack([n_prompt[source_rows], pieces.values])
        * ~prompt_too_long[source_rows, None]
    )
    spans = Ragged(
        np.repeat(span_starts.ravel(), span_lengths.ravel()), span_lengths.ravel()
    )
    sequences = Ragged(
        ids.values[spans.values + spans.places], span_lengths.sum(axis=1)
    )

    def to_list_array(values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            sequences.bounds,
            values.astype(np.int32),
            mask=pa.array(prompt_too_long[source_rows]),
        )

    return pa.record_batch(
        {
            "example_id": batch["example_id"].take(source_rows),
            "piece_no": pieces.places.astype(np.int32),
            "split": batch["split"].take(source_rows),
            "status": pa.array(["whole", "cut", "no_room"]).take(
                (needs_split + 2 * prompt_too_long)[source_rows]
            ),
            "input_ids": to_list_array(sequences.values),
            "labels": to_list_array(
                np.where(spans.rows % 2, sequences.values, IGNORED_LABEL)
            ),
        }
    )
