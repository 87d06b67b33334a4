"""Structured Streaming versions of the incremental jobs.

Late rows must not be dropped and duplicates must not be counted, so a state store alone would grow without bound.
Instead, each micro-batch is applied to the job's stored tables, reading only the key ranges that it affects.
Batch processing is idempotent, so replaying a batch after a restart is safe. The training sessions stream also
deduplicates with a watermarked state store before writing to its tables; see ``sessions``.
"""

from tuneprep.streaming.follow import (
    stream_answer_prompts,
    stream_loss_curve,
    stream_prepare_examples,
    stream_scorecard,
    stream_training_progress,
)
from tuneprep.streaming.sessions import stream_training_sessions

__all__ = [
    "stream_answer_prompts",
    "stream_loss_curve",
    "stream_prepare_examples",
    "stream_scorecard",
    "stream_training_progress",
    "stream_training_sessions",
]
