"""Small test corpora and related helpers. All texts are synthetic."""

import random
import re
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.helpers import assert_same_rows, executed_plans, collect_rows
from tuneprep.llm.tables import SCHEMAS

SYLLABLES = ["ka", "lo", "mi", "ne", "su", "ter", "van", "dor", "pe", "rı", "şu", "bé"]


def words(n, seed=0):
    """Generate ``n`` words, mixing synthetic words with English stop words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(["the", "of", "and", "to"])
            if i % 4 == 3
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        for i in range(n)
    ]


def make_text(n, seed=0):
    return " ".join(words(n, seed))


LONG_TEXT = make_text(200_000, seed=99)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "İki\u00a0kelime 🙂 şu\x00 \x1cΟΔΟΣ\u2003<|endoftext|>",
    "a line\r\na line\r\n\n\na line",
    make_text(60, seed=1),
    make_text(60, seed=1),
    LONG_TEXT,
]

# Includes the minimum and maximum int64 ids. The last row is duplicated.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (-(2**63), make_text(40, 2)),
    (2**63 - 1, make_text(40, 3)),
    (2**63 - 1, make_text(40, 3)),
]

# Output and intermediate column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    "id node root digest weight signature copies class_id n_links listed item item_id hash size words shingle row "
    "member group shard slot key place pool draw start length ids score quality kept n_words signals learn label "
    "lang_pred secrets status _range a.b"
).split()


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` tuples, or from plain texts with ids assigned from 0."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, pair)) for pair in pairs], schema)
    )


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def assert_conflicting_columns_preserved(df, *replaced_cols):
    preserved_cols = [name for name in CONFLICTING_COLUMNS if name not in replaced_cols]
    assert {
        row[name]
        for row in collect_rows(df.select([f"`{name}`" for name in preserved_cols]))
        for name in preserved_cols
    } == {"mine"}


@contextmanager
def without_python(spark):
    """Assert that no query executed in the block has a Python operator in its physical plan."""
    with executed_plans(spark) as plans:
        yield
    assert (
        re.findall(
            r"^\(\d+\) \w*(?:Python|Pandas|Arrow)", "\n".join(plans), re.MULTILINE
        )
        == []
    )


def measure_shuffle_bytes(spark, func):
    """Call ``func`` and return its result and the number of shuffle bytes it wrote."""

    def get_total_shuffle_bytes():
        sc = spark.sparkContext._jsc.sc()
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorList(True).apply(0).totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    return func(), get_total_shuffle_bytes() - bytes_before


def write_corpus(output_dir, **tables):
    """Write all corpus tables as Parquet. Omitted tables are empty, and missing trailing values are null."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def assert_matches_corpus_sql(df, data_dir, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        assert_same_rows(
            collect_rows(df), connection.sql(sql).to_arrow_table().to_pylist()
        )
