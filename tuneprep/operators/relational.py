"""General-purpose relational operations shared by several jobs."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from tuneprep.runtime import (
    SMALL_TASK_ROWS,
    cached,
    new_scratch_path,
    choose_partition_count,
)

# Maximum number of variants that one task holds in memory.
VARIANTS_PER_BLOCK = 256

# Integer keys are grouped into buckets of 2 ** KEY_BUCKET_BITS values, widened if there are too many buckets. The
# closest buckets are then merged until the resulting ranges fit into one scan filter.
KEY_BUCKET_BITS = 10
MAX_KEY_BUCKETS = 20_000
MAX_KEY_RANGES = 100

# Number of rows each task processes between checkpoints of a resumable job.
INCREMENTAL_ROWS_PER_TASK = 50_000


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``. Partial aggregation keeps one row per key before the shuffle."""
    value_cols = [f"`{column}`" for column in df.columns if column not in keys]
    latest = expr(
        f"max_by(struct({', '.join(value_cols)}), struct({', '.join(order_by)})) AS winner"
    )
    return df.groupBy(*keys).agg(latest).selectExpr(*keys, "winner.*")


def join_skewed_aggregate(
    df: DataFrame, agg_df: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a per-key aggregate back to rows whose join key may be heavily skewed.

    Adaptive execution splits a hot key across tasks only in a sort-merge join whose sides both come directly from a
    shuffle. An aggregate on the join key would reuse its existing partitioning, so ``coalesce`` hides that first.
    """
    return df.join(
        agg_df.coalesce(max(choose_partition_count(df), 2)).hint("merge"), key, how
    )


def content_digest(df: DataFrame) -> str:
    """Return a fingerprint of a table's rows that is independent of their order and partitioning."""
    n_rows, hash_sum = df.agg(
        count("*"), F.sum(xxhash64(*df.columns).cast("decimal(38, 0)"))
    ).first()
    return f"{n_rows}-{int(hash_sum or 0) % 2**64:016x}"


def build_key_range_filter(df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a data-skipping predicate that matches a superset of the integer ``keys`` in ``df``.

    For each combination of the leading keys, it covers the buckets of the last key that occur in ``df``, so an outlier
    adds only its own bucket. With more than ``MAX_KEY_RANGES`` combinations, it falls back to the first key alone.
    Parquet statistics can then prune files and pages without reading them.
    """
    *group_keys, range_key = keys
    for bits in range(KEY_BUCKET_BITS, 64, 12):
        bucket = shiftright(col(range_key).cast("long"), bits).alias("_bucket")
        bounds = (
            df.groupBy(*group_keys, bucket)
            .agg(F.min(range_key), F.max(range_key))
            .drop("_bucket")
            .dropna()
        )
        ranges = sorted(
            (values, low, high)
            for *values, low, high in bounds.limit(MAX_KEY_BUCKETS + 1).collect()
        )
        if len({tuple(values) for values, _, _ in ranges}) > MAX_KEY_RANGES:
            return build_key_range_filter(df, keys[:1])
        if len(ranges) <= MAX_KEY_BUCKETS:
            break
    if not ranges:
        return lit(False)

    gaps = {
        i: b[1] - a[2] if a[0] == b[0] else math.inf
        for i, (a, b) in enumerate(pairwise(ranges), 1)
    }
    split_points = nlargest(
        MAX_KEY_RANGES - 1,
        (i for i, gap in gaps.items() if gap > 1 << KEY_BUCKET_BITS),
        key=gaps.get,
    )
    predicates = []
    for start, end in pairwise([0, *sorted(split_points), len(ranges)]):
        (values, low, _), (_, _, high) = ranges[start], ranges[end - 1]
        equalities = (f"{key} = {value}" for key, value in zip(group_keys, values))
        predicates.append(
            " AND ".join([*equalities, f"{range_key} BETWEEN {low} AND {high}"])
        )
    return expr(" OR ".join(predicates))


def cross_join_variants(
    df: DataFrame, variants: DataFrame, block_size: int = VARIANTS_PER_BLOCK
) -> DataFrame:
    """Cross join ``df`` with ``variants``, such as runs or templates.

    Up to ``block_size`` variants are inlined as literals to avoid a shuffle. Larger sets are grouped into
    blocks of about that size, and rows are matched to each block with a salted join.
    """
    head_rows = variants.limit(block_size + 1).collect()
    if len(head_rows) <= block_size:
        literals = array(*(struct(*map(lit, variant)) for variant in head_rows))
        return df.select(
            "*", inline(literals.cast(f"array<{variants.schema.simpleString()}>"))
        )

    n_blocks = math.ceil(variants.count() / block_size)
    n_salts = choose_partition_count(df)
    blocks = (
        variants.groupBy(pmod(F.hash(*variants.columns), n_blocks).alias("_block"))
        .agg(collect_list(struct(*variants.columns)).alias("_variants"))
        .withColumn("_salt", explode(sequence(lit(0), lit(n_salts - 1))))
    )
    return (
        df.withColumn("_salt", pmod(F.hash(*df.columns), n_salts))
        .withColumn("_block", explode(sequence(lit(0), lit(n_blocks - 1))))
        .join(blocks.hint("shuffle_merge"), ["_block", "_salt"])
        .select(*df.columns, inline("_variants"))
    )


def instalments(
    pending: DataFrame,
    keys: Sequence[str],
    rows_per_task: int = INCREMENTAL_ROWS_PER_TASK,
) -> Iterator[DataFrame]:
    """Yield ``pending`` in batches sized to use the whole cluster. Yields nothing if it is empty.

    A job that saves its results after each batch loses at most one batch if interrupted.
    """
    spark = pending.sparkSession
    with cached(pending):
        n_rows = pending.count()
        n_tasks = max(
            spark.sparkContext.defaultParallelism,
            min(choose_partition_count(pending), n_rows // SMALL_TASK_ROWS),
        )
        n_batches = math.ceil(n_rows / (n_tasks * rows_per_task))
        if n_batches <= 1:
            if n_rows:
                yield pending.repartition(n_tasks, *keys)
            return
        scratch_path = new_scratch_path(spark, "instalments")
        pending.withColumn("part", pmod(xxhash64(*keys), n_batches)).write.partitionBy(
            "part"
        ).parquet(scratch_path)
    staged = spark.read.parquet(scratch_path)
    for batch_no in range(n_batches):
        yield staged.where(col("part") == batch_no).drop("part").repartition(
            n_tasks, *keys
        )
