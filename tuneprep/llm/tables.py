"""Schemas of the corpus tables in a data directory, and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
import uuid
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    col,
    count,
    decode,
    explode,
    expr,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from tuneprep.runtime import stage, choose_partition_count

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
}

# Maximum number of ids or text keys to broadcast (up to about 200 MB per executor).
MAX_BROADCAST_IDS = 1_000_000

# Larger key sets are broadcast as a Bloom filter. Each block is a 4 KB Spark bitmap, for at most 256 MB in total.
BLOCK_BITS = 1 << 15
MAX_FILTER_BLOCKS = 1 << 16
FILTER_BITS_PER_KEY = 16
MAX_FILTER_PROBES = 4

# Duplicates of a row are numbered in chunks of this size, which are spread across tasks to avoid skew.
COPIES_PER_RUN = 1 << 12


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def add_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing same-named columns and leaving the rest unchanged."""
    temp_col = f"fields_{uuid.uuid4().hex}"
    with_struct = df.withColumn(temp_col, struct)
    field_names = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {name: col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def number_copies(rows: DataFrame) -> DataFrame:
    """Add ``copy``, a zero-based index within each group of identical rows, independent of partitioning."""
    counts = rows.groupBy(*rows.columns).agg(
        expr(f"sequence(0, count(*) - 1, {COPIES_PER_RUN})"), count("*")
    )
    chunks = counts.toDF(*rows.columns, "run", "n_copies").withColumn(
        "run", explode("run")
    )
    copy_index = expr(
        f"explode(sequence(run, least(run + {COPIES_PER_RUN}, n_copies) - 1)) AS copy"
    )
    return chunks.repartition(choose_partition_count(rows)).select(
        *rows.columns, copy_index
    )


def filter_by_ids(docs: DataFrame, id: str, ids: DataFrame) -> DataFrame:
    """Keep rows whose ``id`` is in ``ids``, which must have one column and be cheap to read twice."""
    return _join_on_keys(docs, docs[id], ids, "left_semi")


def select_keyed_texts(docs: DataFrame, id: str, text: str) -> DataFrame:
    """Select ``text`` with a composite ``key`` that distinguishes different texts even with null or duplicate ids."""
    return docs.select(_text_key(docs, id, text).alias("key"), docs[text].alias("text"))


def with_texts(docs: DataFrame, id: str, text: str, keys: DataFrame) -> DataFrame:
    """Keep rows whose ``select_keyed_texts`` key is in ``keys``, a single column that must be cheap to read twice."""
    return _join_on_keys(docs, _text_key(docs, id, text), keys, "left_semi")


def without_texts(docs: DataFrame, id: str, text: str, keys: DataFrame) -> DataFrame:
    """Drop rows whose ``select_keyed_texts`` key is in ``keys``, a single column that must be cheap to read twice."""
    return _join_on_keys(docs, _text_key(docs, id, text), keys, "left_anti")


def _text_key(docs: DataFrame, id: str, text: str) -> Column:
    return F.struct(docs[id].alias("id"), xxhash64(docs[text]).alias("hash"))


def _join_on_keys(docs: DataFrame, key: Column, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join ``docs`` to ``keys``, using a broadcast join for few keys and a shuffle join otherwise.

    Only rows that pass a Bloom filter of the keys are shuffled, unless there are too many keys for the filter.
    """
    keys_df = keys.toDF("listed")
    n_keys = keys_df.count()
    join_condition = key.eqNullSafe(keys_df["listed"])
    if n_keys <= MAX_BROADCAST_IDS:
        return docs.join(broadcast(keys_df), join_condition, how)
    if n_keys > MAX_FILTER_BLOCKS * BLOCK_BITS:
        return docs.join(keys_df, join_condition, how)

    cast_keys = keys_df.select(keys_df["listed"].cast(docs.select(key).dtypes[0][1]))
    candidates, unmatched = _split_by_bloom_filter(docs, key, cast_keys, max(n_keys, 1))
    joined = candidates.join(keys_df, join_condition, how)
    return joined if how == "left_semi" else unmatched.union(joined)


def _split_by_bloom_filter(
    docs: DataFrame, key: Column, keys: DataFrame, n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows whose key may be in ``keys`` and rows whose key definitely is not."""
    n_blocks = min(
        math.ceil(n_keys * FILTER_BITS_PER_KEY / BLOCK_BITS), MAX_FILTER_BLOCKS
    )
    n_probes = min(math.ceil(n_blocks * BLOCK_BITS / n_keys / 2), MAX_FILTER_PROBES)

    def hash_to_block(value: Column) -> Column:
        return pmod(xxhash64(value), n_blocks)

    def hash_to_bits(value: Column) -> list[Column]:
        return [
            pmod(xxhash64(value, lit(probe)), BLOCK_BITS).cast("int")
            for probe in range(n_probes)
        ]

    entries = keys.select(
        hash_to_block(keys[0]).alias("block"),
        explode(array(hash_to_bits(keys[0]))).alias("bit"),
    )
    blocks = stage(
        entries.groupBy("block").agg(bitmap_construct_agg("bit").alias("bitmap")),
        "filter",
    )
    with_bitmap = docs.join(
        broadcast(blocks), hash_to_block(key) == blocks["block"], "left"
    )

    def is_set(bit: Column) -> Column:
        byte = F.ascii(
            decode(substring(blocks["bitmap"], shiftright(bit, 3) + 1, 1), "ISO-8859-1")
        )
        return getbit(byte, bit % 8).eqNullSafe(1)

    might_contain = reduce(and_, map(is_set, hash_to_bits(key)))
    return with_bitmap.where(might_contain).select(docs["*"]), with_bitmap.where(
        ~might_contain
    ).select(docs["*"])
