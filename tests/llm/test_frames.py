import pytest
from pyspark.sql import functions as F

from routeloom.llm import frames
from routeloom.llm.frames import (
    join_findings,
    bloom_might_contain,
    row_key,
    anti_join_findings,
)
from routeloom.scale.workspace import materialize
from tests.support import rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.range(20_000).selectExpr(
        "nullif(id, 0) AS doc_id", "string(id) AS text"
    )


@pytest.fixture(scope="module")
def findings(docs):
    flagged_df = docs.where("int(text) % 20 = 0")
    return materialize(
        flagged_df.select(row_key(flagged_df).alias("key"), F.lit(1).alias("found"))
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(docs, findings):
    candidates_df = docs.where(bloom_might_contain(docs, findings))
    assert candidates_df.where("int(text) % 20 = 0").count() == 1_000
    assert candidates_df.count() < 1_100


def test_saturated_bloom_filter_does_not_change_join_results(
    docs, findings, as_if_large, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_FILTER_BITS", 2_000)
    assert rows(join_findings(docs, findings).agg(F.count("*"), F.sum("found"))) == [
        (20_000, 1_000)
    ]
    assert anti_join_findings(docs, findings, row_key(docs)).count() == 19_000
