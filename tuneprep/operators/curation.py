"""Select the pairs to exclude from the next training set, based on split leakage and loss spikes in earlier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_distinct, lit

from tuneprep.operators.dataset import select_complete_pairs, select_split
from tuneprep.operators.leakage import MatchKey, find_leaked_ids, compute_pair_digests
from tuneprep.operators.relational import join_skewed_aggregate
from tuneprep.settings import TRAIN, require_positive

LEAK, SPIKE = "leak", "spike"

# A spike in a single run may be caused by the run rather than the data.
MIN_RUNS = 2


def find_rejected_examples(
    pairs: DataFrame,
    spikes: DataFrame,
    min_runs: int = MIN_RUNS,
    match: MatchKey = "question",
) -> DataFrame:
    """Return one row per rejected complete pair, with its ``example_id`` and ``reason`` (leak takes priority over spike).

    Incomplete pairs are not used for training or evaluation, so they are ignored when detecting leakage.
    """
    digests = compute_pair_digests(select_complete_pairs(pairs))
    leaked = find_leaked_ids(digests, match).select(
        "example_id", lit(LEAK).alias("reason")
    )
    return leaked.join(
        find_loss_spike_ids(digests, spikes, min_runs), "example_id", "full"
    ).fillna(SPIKE, ["reason"])


def find_loss_spike_ids(
    digests: DataFrame, spikes: DataFrame, min_runs: int = MIN_RUNS
) -> DataFrame:
    """Return the ``example_id`` of each train pair whose text ``find_loss_spikes`` flagged in at least ``min_runs`` runs.

    Spikes are aggregated by pair digest (see ``compute_pair_digests``). Otherwise, duplicates of a harmful text would
    remain under other ids.
    """
    require_positive(min_runs=min_runs)
    text_key = coalesce("pair", col("example_id").cast("string").cast("binary"))
    train = select_split(digests, TRAIN).select("example_id", text_key.alias("text"))
    spike_examples = (
        spikes.select("example_id", "run_id").distinct().join(train, "example_id")
    )
    recurring_texts = (
        spike_examples.groupBy("text")
        .agg(count_distinct("run_id").alias("n_runs"))
        .where(f"n_runs >= {min_runs}")
    )
    return join_skewed_aggregate(train, recurring_texts, "text", "left_semi").select(
        "example_id"
    )
