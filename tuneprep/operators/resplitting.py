"""Resplit a dataset so that each question belongs to exactly one split. Unlike cleaning, this keeps all pairs.

Hashing each question to a split would meet the target sizes only on average, and one frequent question could dominate
the test split. Instead, questions are ordered randomly and a distributed prefix sum is computed over their row counts.
The holdout splits are then cut off at the target counts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    lit,
    lower,
    sha2,
    shiftright,
    substring,
    unhex,
    when,
)

from tuneprep.operators.numbering import RangeOrdering, with_prefix_sum
from tuneprep.operators.relational import join_skewed_aggregate
from tuneprep.runtime import stage, choose_partition_count
from tuneprep.settings import SEED, TEST, TRAIN, VALIDATION, require_positive


@dataclass(frozen=True)
class HoldoutConfig:
    """Fractions of rows to hold out. Questions with over ``max_rows`` rows would skew scores, so they go to train."""

    test_share: float = 0.075
    validation_share: float = 0.075
    max_rows: int = 10
    seed: int = SEED

    def __post_init__(self) -> None:
        require_positive(max_rows=self.max_rows)
        if not (
            min(self.test_share, self.validation_share) >= 0
            and self.test_share + self.validation_share <= 1
        ):
            raise ValueError(
                "the shares must not be negative, nor add up to more than 1"
            )


DEFAULT_HOLDOUT_CONFIG = HoldoutConfig()


def split_by_question(
    digests: DataFrame, config: HoldoutConfig = DEFAULT_HOLDOUT_CONFIG
) -> DataFrame:
    """Return each ``example_id`` from ``compute_pair_digests`` with its new ``split`` and its ``former_split``.

    Each holdout split differs from its target size (rounded up) by fewer than ``max_rows`` rows, unless too few
    questions are eligible; the test split is filled first. Rows with a null or blank question are assigned
    individually. The result depends only on the seed and the rows, not on their order or partitioning.
    """
    question_key = coalesce(lower(F.hex("question")), col("example_id").cast("string"))
    seeded_hash = unhex(sha2(concat(lit(f"{config.seed}:"), question_key), 256))
    rows = digests.select(
        "example_id", col("split").alias("former_split"), seeded_hash.alias("lot")
    )
    eligible = stage(
        rows.groupBy("lot").count().where(col("count") <= config.max_rows), "questions"
    )

    n_rows = digests.count()
    test_end = math.ceil(config.test_share * n_rows)
    validation_end = test_end + math.ceil(config.validation_share * n_rows)
    holdout = (
        with_prefix_sum(
            eligible,
            "before",
            col("count"),
            _order_by_hash(choose_partition_count(eligible)),
        )
        .where(col("before") < validation_end)
        .select(
            "lot",
            when(col("before") < test_end, TEST).otherwise(VALIDATION).alias("split"),
        )
    )
    assigned = join_skewed_aggregate(rows, holdout, "lot", "left").fillna(
        TRAIN, ["split"]
    )
    return assigned.select("example_id", "split", "former_split")


def _order_by_hash(n_ranges: int) -> RangeOrdering:
    """Order by the ``lot`` hash. It is uniform, so its first four bytes give balanced ranges without sampling."""
    hash_prefix = conv(F.hex(substring("lot", 1, 4)), 16, 10).cast("long")
    return RangeOrdering(
        [col("lot")], shiftright(hash_prefix * n_ranges, 32).cast("int"), n_ranges
    )
