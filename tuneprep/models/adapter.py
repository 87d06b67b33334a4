"""A low-rank adapter (LoRA; Hu et al., 2021) applied to a next-token model's logits."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Maximum number of adapter logits held in memory at once, regardless of vocabulary size.
MAX_SCORE_CELLS = 1 << 21


@dataclass(frozen=True)
class Adapter:
    """Adds ``alpha / rank * lora_a[p] . lora_b[t]`` to the logit of token t following token p."""

    lora_a: np.ndarray
    lora_b: np.ndarray
    alpha: float

    @property
    def scale(self) -> float:
        return self.alpha / self.lora_a.shape[1]

    @property
    def block_rows(self) -> int:
        """Number of previous tokens to pass to ``shifts`` per call."""
        return max(1, MAX_SCORE_CELLS // len(self.lora_b))

    def shifts(self, prev_tokens: np.ndarray) -> np.ndarray:
        """Return logit deltas for the full vocabulary, with one row per previous token."""
        return self.scale * self.lora_a[prev_tokens] @ self.lora_b.T

    def shifts_of(self, prev_tokens: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return logit deltas only for ``tokens``, which has one row per previous token."""
        return self.scale * np.einsum(
            "pr,ptr->pt", self.lora_a[prev_tokens], self.lora_b[tokens]
        )
