"""Test that corpus query results can be recomputed after all executor state is lost."""

import pytest

from placeweave.llm import queries
from tests.builders import rows
from tests.test_lost_executors import simulate_executor_loss


@pytest.mark.parametrize(
    "query",
    [
        queries.deduplicated_lines,
        queries.embedding_duplicates,
        queries.packed_documents,
        queries.simhash_duplicates,
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, data_dir, query):
    result = query(spark, data_dir)
    expected = rows(result)
    simulate_executor_loss(spark)
    assert expected and rows(result) == expected
