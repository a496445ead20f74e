import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from paddock.llm import parcels
from paddock.llm.parcels import RecordPartitioner, shuffle_by_group

RECORD_DTYPE = np.dtype([("key", "i8")])


def shuffle_sample_records(spark, n_groups: int):
    """Shuffle three records per group and return the partitioner and the resulting Arrow table."""
    partitioner = RecordPartitioner(
        RECORD_DTYPE, n_groups, lambda records: records["key"] % n_groups
    )
    packed_df = spark.createDataFrame(
        pa.table(partitioner.pack(np.arange(3 * n_groups).view(RECORD_DTYPE)))
    )
    return (
        partitioner,
        shuffle_by_group(packed_df, partitioner)
        .withColumn("task", spark_partition_id())
        .toArrow(),
    )


@pytest.mark.parametrize("n_groups", [1, 600, parcels.FAN_OUT + 200])
def test_shuffle_keeps_groups_intact_and_bounds_groups_per_task(spark, n_groups):
    partitioner, shuffled = shuffle_sample_records(spark, n_groups)
    groups = [
        (group, sorted(np.concatenate(list(chunks))["key"]))
        for group, chunks in partitioner.unpack(shuffled.to_batches())
    ]
    assert sorted(groups) == [
        (group, list(range(group, 3 * n_groups, n_groups))) for group in range(n_groups)
    ]
    groups_per_task = shuffled.group_by("task").aggregate(
        [("group", "count_distinct")]
    )["group_count_distinct"]
    assert max(groups_per_task.to_pylist()) <= 2 * parcels.GROUPS_PER_TASK
