"""Check that jobs that assign row numbers or write files give the same result after shuffle data loss."""

import pytest

from routeloom.llm import jobs
from tests.support import to_row_multiset
from tests.test_recovery import losing_shuffle_data


@pytest.mark.parametrize(
    "job", [jobs.near_duplicate_groups, jobs.encode_documents, jobs.shard_documents]
)
def test_stage_recomputation_after_shuffle_loss_is_deterministic(
    spark, corpus_dir, job
):
    with losing_shuffle_data(spark):
        recovered = job(spark, corpus_dir).toArrow()
    assert to_row_multiset(recovered) == to_row_multiset(job(spark, corpus_dir))
