"""Test that TableModel scores targets in blocks to bound memory usage without changing results."""

from unittest import mock

import numpy as np

from tests.helpers import assert_same_rows, collect_rows, measure_peak_memory
from tuneprep.functions.batches import Ragged
from tuneprep.models import language
from tuneprep.models.adapter import Adapter
from tuneprep.operators.training import transition_sums


def test_token_losses_do_not_materialize_all_scores():
    rng = np.random.default_rng(1)
    vocab_size = 100
    n_candidates = 50
    candidates = np.array(
        [rng.permutation(vocab_size)[:n_candidates] for _ in range(vocab_size)],
        np.int32,
    )
    adapter = Adapter(*rng.normal(size=(2, vocab_size, 4)), alpha=1.0)
    model = language.TableModel(
        candidates, *rng.normal(size=(2, vocab_size, n_candidates)), adapter
    )
    ids = rng.integers(vocab_size, size=(1000, 200), dtype=np.int32)

    def compute_losses(batch):
        sequences = Ragged.from_matrix(batch)
        return model.token_losses(sequences, sequences.places > 0)

    losses, peak_bytes = measure_peak_memory(lambda: compute_losses(ids))
    assert peak_bytes < losses.nbytes * n_candidates / 2
    assert np.array_equal(
        losses, np.concatenate([compute_losses(batch) for batch in np.split(ids, 100)])
    )
    assert len(compute_losses(ids[:, :1])) == 0


def test_transition_sums_are_independent_of_block_size(inputs):
    examples = inputs.examples("train")
    model = inputs.model("base")
    expected = collect_rows(transition_sums(examples, model))
    with mock.patch.object(language, "FORECAST_CELLS", 7 * model.candidates.shape[1]):
        assert_same_rows(collect_rows(transition_sums(examples, model)), expected)
