"""Streaming deduplication."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per value of the integer column `key`, however far apart duplicates arrive.

    A streaming `dropDuplicates` does no partial aggregation before its shuffle, so every duplicate
    of a row would go to one task. Each Arrow batch is therefore deduplicated locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])
