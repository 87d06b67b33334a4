"""Tests deduplication and clustering against independent DuckDB SQL implementations."""

import pytest

from tests.llm.corpus import assert_matches_corpus_sql
from tuneprep.llm import plans, plans_sql

SQL_BY_PLAN = {
    plans.near_duplicate_components: plans_sql.NEAR_DUPLICATE_COMPONENTS,
    plans.embedding_clusters: plans_sql.VECTOR_CLUSTERS,
}


@pytest.mark.parametrize("plan", SQL_BY_PLAN)
def test_plan_matches_reference_sql(spark, sample_dir, plan):
    assert_matches_corpus_sql(plan(spark, sample_dir), sample_dir, SQL_BY_PLAN[plan])
