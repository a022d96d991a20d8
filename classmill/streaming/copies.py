"""Deduplication for streams that may redeliver a row any number of times."""

import logging

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on a non-null integer ``key`` column.

    Duplicates can arrive arbitrarily late, so keys stay in state without a watermark. Unlike batch
    deduplication, streaming deduplication shuffles every row to look up its key in the state store.
    Each Arrow batch is therefore deduplicated before the shuffle, so that a hot key does not
    overload a single task. Only the key column is sent to Python.
    """
    provider = stream_df.sparkSession.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    if "RocksDB" not in provider:
        log.warning(
            "Every key seen will stay on the heap; see classmill.session.STREAM_SETTINGS"
        )

    @F.arrow_udf("boolean")
    def is_first_occurrence(keys: pa.Array) -> pa.Array:
        return pa.array(~pd.Index(keys.to_numpy()).duplicated())

    return stream_df.where(
        is_first_occurrence.asNondeterministic()(key)
    ).dropDuplicates([key])
