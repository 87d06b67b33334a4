"""Tests that key filtering is independent of key count and duplicate numbering is independent of partitioning."""

from collections import Counter
from unittest import mock

import pytest
from pyspark.sql.functions import col, concat, concat_ws, expr, lit, nullifzero, sha2

from tests.helpers import session_setting
from tests.llm.corpus import measure_shuffle_bytes, without_python
from tuneprep.llm import tables
from tuneprep.llm.packing import pack_examples
from tuneprep.llm.sharding import assign_shards
from tuneprep.runtime import stage

N_DOCS, TEXT_BYTES = 20_000, 1024


@pytest.fixture(scope="module")
def docs(spark):
    """Return documents with poorly compressible hex text and columns that collide with the filter's internal names."""
    text = concat(
        *(
            sha2(concat_ws(":", "id", lit(part)), 512)
            for part in range(TEXT_BYTES // 128)
        )
    )
    df = spark.range(N_DOCS).select(
        nullifzero("id").alias("doc_id"), text.alias("text")
    )
    return stage(
        df.withColumns({name: lit("mine") for name in ("listed", "block", "bitmap")}),
        "docs",
    )


@pytest.mark.parametrize(
    ("filter_blocks", "share"), [(tables.MAX_FILTER_BLOCKS, 0.2), (0, 1.2)]
)
def test_shuffle_size_is_bounded_when_keys_exceed_broadcast_limit(
    spark, docs, filter_blocks, share
):
    is_selected = expr("coalesce(doc_id, 0) % 10 = 0")
    keys_df = stage(
        tables.select_keyed_texts(docs.where(is_selected), "doc_id", "text").select(
            "key"
        ),
        "keys",
    )
    with (
        mock.patch.multiple(
            tables, MAX_BROADCAST_IDS=-1, MAX_FILTER_BLOCKS=filter_blocks
        ),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        without_python(spark),
    ):
        for filter_fn, predicate in (
            (tables.with_texts, is_selected),
            (tables.without_texts, ~is_selected),
        ):
            rows, shuffle_bytes = measure_shuffle_bytes(
                spark, filter_fn(docs, "doc_id", "text", keys_df).collect
            )
            assert Counter(rows) == Counter(docs.where(predicate).collect())
            assert 0 < shuffle_bytes < share * N_DOCS * TEXT_BYTES


def test_duplicates_are_numbered_consecutively(spark):
    df = spark.range(10_003).selectExpr(
        "if(id < 10000, NULL, id div 2) AS id", "'same' AS text"
    )
    expected = [(None, copy) for copy in range(10_000)] + [
        (5000, 0),
        (5000, 1),
        (5001, 0),
    ]
    assert Counter(tables.number_copies(df).select("id", "copy").collect()) == Counter(
        expected
    )


@pytest.mark.parametrize(
    "lay_out",
    [
        lambda df: pack_examples(
            df.withColumn("labels", col("input_ids")), id="doc_id", pool_bytes=50_000
        ),
        lambda df: assign_shards(df, lit(10), ["source"], n_shards=4),
    ],
    ids=["packing", "sharding"],
)
def test_layout_with_skewed_id_is_independent_of_partitioning(spark, lay_out):
    columns = (
        "if(id % 2 = 0, NULL, id) AS doc_id",
        "array_repeat(7, 1 + int(id % 3)) AS input_ids",
        "id % 3 AS source",
    )
    first, second = (
        lay_out(spark.range(0, 3000, 1, n_partitions).selectExpr(*columns)).collect()
        for n_partitions in (1, 7)
    )
    assert sorted(map(repr, first)) == sorted(map(repr, second))
