"""Incrementally update stored scores with each delivery of predictions, scoring only the changed rows."""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from tuneprep.functions.sql import aliased_exprs
from tuneprep.operators.alignment import ATTEMPT_ORDER, PAIR_KEY, get_latest_attempts
from tuneprep.operators.metrics import (
    BLEU_COUNTS,
    EXACT_SUM_TYPE,
    ROUGE_METRICS,
    pair_scores,
    rouge_f1,
    aggregate_scores,
    with_bleu,
    with_mean_scores,
)
from tuneprep.operators.numbering import get_range_id, sample_range_bounds
from tuneprep.operators.relational import content_digest, build_key_range_filter
from tuneprep.runtime import broadcast_if_small, choose_partition_count
from tuneprep.sources.store import Store, Table

_ATTEMPT_SCHEMA = (
    "run_id long, example_id long, prediction_id long, generated_at timestamp_ntz"
)
_ROUGE_SCHEMA = ", ".join(f"{name} double" for name in ROUGE_METRICS)
_ROUGE_SUMS_SCHEMA = ", ".join(f"{name}_sum {EXACT_SUM_TYPE}" for name in ROUGE_METRICS)
_BLEU_COUNTS_SCHEMA = ", ".join(f"{name} long" for name in BLEU_COUNTS)

PAIR_SCORES = Table("scores", f"{_ATTEMPT_SCHEMA}, {_ROUGE_SCHEMA}", key=PAIR_KEY)
PAIR_TERMS = Table(
    "terms", f"{_ATTEMPT_SCHEMA}, {_ROUGE_SCHEMA}, {_BLEU_COUNTS_SCHEMA}", key=PAIR_KEY
)
SCORECARDS = Table(
    "scorecards",
    f"run_id long, n_pairs long, bleu double, {_ROUGE_SCHEMA}, {_BLEU_COUNTS_SCHEMA}, {_ROUGE_SUMS_SCHEMA}",
    whole=True,
)
GOLD = Table(
    "pairs",
    "example_id long, reference string, id_range int",
    partition_by=["id_range"],
)

GOLD_RANGE_ROWS = 50_000
MAX_GOLD_RANGES = 4096


def pin_gold(
    gold: DataFrame,
    store: Store,
    source: str | None = None,
    range_rows: int = GOLD_RANGE_ROWS,
) -> None:
    """Store the gold references with the scores, partitioned by id range so that lookups can prune partitions.

    Fails if the store was scored against different gold pairs. That check needs a full scan, which is skipped if
    ``source`` has already been validated. ``source`` can be any identifier that changes whenever the gold pairs do.
    """
    gold_store = store.child("gold")
    references = gold.select("example_id", "reference")
    if source and gold_store.claimed(f"source-{source}"):
        return
    store.claim("dataset", content_digest(references))
    if not gold_store.paths(GOLD):
        n_ranges = min(math.ceil(references.count() / range_rows), MAX_GOLD_RANGES)
        bounds = (
            sample_range_bounds(references, col("example_id"), n_ranges)
            if n_ranges > 1
            else []
        )
        partitioned = references.withColumn(
            "id_range", get_range_id(col("example_id"), bounds)
        ).hint("rebalance", "id_range")
        with gold_store.commit(note=json.dumps(bounds)) as commit:
            commit.write(
                GOLD, partitioned.sortWithinPartitions("id_range", "example_id")
            )
    if source:
        gold_store.claim(f"source-{source}", "checked")


def lookup_gold_references(example_ids: DataFrame, store: Store) -> DataFrame:
    """Look up the pinned gold references for distinct ``example_id`` values, reading only the matching partitions."""
    gold_store = store.child("gold")
    if not gold_store.paths(GOLD):
        raise ValueError(f"{store.folder} holds no gold pairs; call pin_gold first")
    gold = gold_store.read(GOLD)
    if bounds := json.loads(gold_store.note()):
        range_ids = [
            range_id
            for (range_id,) in example_ids.select(
                get_range_id(col("example_id"), bounds)
            )
            .distinct()
            .collect()
        ]
        gold = gold.where(
            col("id_range").isin(range_ids)
            & build_key_range_filter(example_ids, ["example_id"])
        )
    return gold.drop("id_range").join(example_ids, "example_id", "left_semi")


def _get_upsert_changes(
    delivery: DataFrame, store: Store, table: Table
) -> tuple[DataFrame, DataFrame]:
    """Return the delivery's new or newer attempts, with their ``reference``, and the stored rows they may replace.

    Gold pairs and stored rows are filtered to the delivery's examples before the shuffle.
    """
    example_ids = broadcast_if_small(delivery.select("example_id").distinct())
    references = lookup_gold_references(example_ids, store)
    existing = store.read_near(table, delivery, PAIR_KEY).join(
        example_ids, "example_id", "left_semi"
    )
    updates = (
        get_latest_attempts(delivery)
        .join(
            existing.select(*PAIR_KEY, struct(*ATTEMPT_ORDER).alias("held")),
            list(PAIR_KEY),
            "left",
        )
        .where(col("held").isNull() | (struct(*ATTEMPT_ORDER) > col("held")))
        .join(references, "example_id")
        .repartition(choose_partition_count(references), "example_id")
    )
    return updates, existing


def upsert_pair_scores(delivery: DataFrame, store: Store) -> None:
    """Score a delivery and upsert it into ``PAIR_SCORES``, ignoring stale attempts. Call ``pin_gold`` first."""
    updates, _ = _get_upsert_changes(delivery, store, PAIR_SCORES)
    with store.commit() as commit:
        commit.write(PAIR_SCORES, rouge_f1(updates).sortWithinPartitions(*PAIR_KEY))


def update_scorecards(delivery: DataFrame, store: Store) -> None:
    """Apply a delivery of predictions to ``SCORECARDS``, which cover the pinned pairs that each run has attempted.

    Each run's totals are updated by adding the terms of new attempts and subtracting those of replaced attempts. The
    sums are exact, so the result does not depend on how the predictions were split into deliveries.
    """
    updates, existing = _get_upsert_changes(delivery, store, PAIR_TERMS)
    with store.commit() as commit:
        commit.write(PAIR_TERMS, pair_scores(updates).sortWithinPartitions(*PAIR_KEY))
        added = commit.written(PAIR_TERMS)
        replaced = existing.join(added, list(PAIR_KEY), "left_semi")
        signed_terms = added.withColumn("sign", lit(1)).unionByName(
            replaced.withColumn("sign", lit(-1))
        )
        deltas = aggregate_scores(signed_terms, ["run_id"], weight="sign")
        sum_exprs = aliased_exprs(
            **{name: f"sum({name})" for name in deltas.columns if name != "run_id"}
        )
        totals = (
            deltas.union(store.read(SCORECARDS).selectExpr(*deltas.columns))
            .groupBy("run_id")
            .agg(*sum_exprs)
        )
        commit.write(SCORECARDS, with_bleu(with_mean_scores(totals)))
