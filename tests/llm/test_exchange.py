"""Test that single- and multi-stage shuffles preserve packed records and co-locate them by key."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from motionlake.llm import exchange as packing
from tests.llm.corpora import get_executed_plan


@pytest.mark.parametrize(("fan_out", "n_hops"), [(100, 1), (3, 3)])
def test_round_trip(spark, monkeypatch, fan_out, n_hops):
    monkeypatch.setattr(packing, "MAX_FAN_OUT", fan_out)
    docs_df = spark.range(0, 2_500, 1, 4).select(
        col("id").alias("doc_id"), lit("x").alias("text")
    )
    exchange = packing.Exchange(docs_df, chunk_bytes=100)

    def pack_chunk(chunk):
        doc_ids = chunk["doc_id"].to_numpy()
        blocks = exchange.pack(doc_ids % 1_000, doc_ids % 1_000, doc_ids - 2**62)
        assert len(blocks[0]) <= fan_out
        return blocks

    def add_counts(key, value):
        return [key, value, np.bincount(key)[key], np.full(len(key), len(key))]

    schema = "key long, value long, n_of_key long, n_in_bucket long"
    result_df = exchange.gather(
        exchange.scatter(docs_df, pack_chunk), add_counts, schema
    )
    assert get_executed_plan(result_df).count("Exchange") == n_hops
    rows = result_df.collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (x % 1_000, x - 2**62, 3 if x % 1_000 < 500 else 2) for x in range(2_500)
    )
    assert max(row.n_in_bucket for row in rows) < 200
