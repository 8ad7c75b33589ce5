"""Tests that Python workers return each group's result to the JVM in small batches."""

import pyarrow as pa

from shelfwise.llm import batches


def test_large_result_is_split_into_small_batches_without_data_loss():
    result = pa.table({"values": [bytes([i]) * 500_000 for i in range(40)]})
    rebatched = batches.finalize_group_result(result)
    assert rebatched.equals(result)
    assert (
        max(batch.nbytes for batch in rebatched.to_batches())
        <= batches.RESULT_BATCH_BYTES
    )
    assert batches.finalize_group_result(result.slice(0, 0)).schema == result.schema
