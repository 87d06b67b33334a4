"""Default fine-tuning settings and the configuration classes that override them."""

from __future__ import annotations

from dataclasses import dataclass

TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")
SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"

# System message prepended to every training text and generation prompt.
SYSTEM_PROMPT = (
    "Sen tıp alanında uzmanlaşmış, Türkçe yanıt veren bir yapay zeka asistanısın. "
    "Soruları doğru, kapsamlı ve anlaşılır biçimde yanıtla."
)

# Special tokens of the default chat format.
BEGIN_OF_TEXT = "<|begin_of_text|>"
START_HEADER = "<|start_header_id|>"
END_HEADER = "<|end_header_id|>"
END_OF_TURN = "<|eot_id|>"
CHAT_MARKERS = (BEGIN_OF_TEXT, START_HEADER, END_HEADER, END_OF_TURN)
UNKNOWN = "<|unk|>"

# Size limits: tokens per training row, tokens per generated answer and pairs per quick evaluation.
MAX_LENGTH = 1024
MAX_NEW_TOKENS = 256
EVALUATION_SIZE = 500

# LoRA alpha: the adapter's output is scaled by alpha / rank.
ADAPTER_ALPHA = 32.0

# Peak learning rate and the number of warmup steps to reach it.
LEARNING_RATE = 2e-4
WARMUP_STEPS = 10

# Random seed for all shuffling, sampling and weight initialisation.
SEED = 3407

# Label for tokens that are excluded from the loss.
IGNORED_LABEL = -100


def require_positive(**values: float) -> None:
    """Raise a ``ValueError`` naming the first setting that is not positive."""
    for name, value in values.items():
        if not value > 0:
            raise ValueError(f"{name} must be positive, got {value}")


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering a list of messages as a single string.

    The output is ``begin_text`` followed, for each message, by ``header_open``, the role, ``header_close``, the
    content and ``turn_end``. ``trim_content`` strips leading and trailing whitespace from each message's content.
    ``system_preamble`` is prepended to a system message's content after trimming.
    """

    begin_text: str = BEGIN_OF_TEXT
    header_open: str = START_HEADER
    header_close: str = END_HEADER + "\n\n"
    turn_end: str = END_OF_TURN
    system_preamble: str | None = None
    trim_content: bool = False

    def header(self, role: str) -> str:
        return self.header_open + role + self.header_close


@dataclass(frozen=True)
class Sampling:
    """Sampling parameters for text generation.

    The ``top_k`` highest-scoring tokens get probabilities proportional to ``exp(score / temperature)``. The next
    token is sampled from the smallest set of top tokens whose cumulative probability reaches ``top_p``.
    """

    temperature: float = 0.1
    top_p: float = 0.8
    top_k: int = 20
    max_new_tokens: int = MAX_NEW_TOKENS
    seed: int = SEED

    def __post_init__(self) -> None:
        require_positive(
            temperature=self.temperature,
            top_k=self.top_k,
            max_new_tokens=self.max_new_tokens,
        )
        if not 0 < self.top_p <= 1:
            raise ValueError(f"top_p must lie in (0, 1], got {self.top_p}")


@dataclass(frozen=True)
class TrainingSchedule:
    """Batching, checkpointing and logging settings. ``checkpoint_every`` and ``log_every`` count optimiser steps."""

    batch_size: int = 2
    accumulation: int = 4
    checkpoint_every: int = 1000
    log_every: int = 10

    def __post_init__(self) -> None:
        require_positive(**vars(self))

    @property
    def rows_per_step(self) -> int:
        return self.batch_size * self.accumulation


DEFAULT_TEMPLATE = ChatTemplate()
DEFAULT_SAMPLING = Sampling()
DEFAULT_SCHEDULE = TrainingSchedule()
GREEDY = Sampling(top_k=1)
