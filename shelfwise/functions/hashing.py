"""Deterministic sampling based on a hash of the row key."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, lit, md5

DEFAULT_SEED = 42
TRAIN_FRACTION = 0.8


def in_training_split(
    *keys: str, share: float = TRAIN_FRACTION, seed: int = DEFAULT_SEED
) -> Column:
    """Return true for rows in the training split, which covers about ``share`` of all keys.

    The split uses the MD5 hash of ``seed|key|...``, so it is independent of row order,
    partitioning and engine, which ``DataFrame.randomSplit`` does not guarantee.
    """
    if not 0 < share < 1:
        raise ValueError(f"the training share must lie between 0 and 1, got {share}")
    threshold = format(min(math.ceil(share * 16**8), 16**8 - 1), "08x")
    hash_input = concat_ws(
        "|", lit(str(seed)), *(col(key).cast("string") for key in keys)
    )
    return md5(hash_input) < threshold
