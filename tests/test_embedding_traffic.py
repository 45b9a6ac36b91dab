"""Training shuffles few vectors, and its results do not depend on vector placement."""

import json
import multiprocessing
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id
from emberkit.runtime import BucketKeyMap

NUM_DOCUMENTS = 10_000
SENTENCES_SCHEMA = "sentence_id bigint, words array<string>, label string"


@pytest.mark.parametrize("count", [2, 15, 60])
def test_each_bucket_maps_to_a_distinct_partition(spark, count):
    keys_df = spark.range(count).select(
        BucketKeyMap(spark, count).of(col("id")).alias("place")
    )
    partitions = (
        keys_df.repartition(count, "place").select(spark_partition_id()).collect()
    )
    assert sorted(partition_id for (partition_id,) in partitions) == list(range(count))
