from __future__ import annotations

from roompulse.session import ensure_parallelism, session_sized_for, shuffle_partitions


def test_small_input_gets_cloned_session_with_fewer_shuffle_partitions(spark):
    base_session = spark.newSession()
    base_session.conf.set("spark.sql.shuffle.partitions", 5000)
    base_session.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")

    sized_session = session_sized_for(base_session.range(10))
    assert shuffle_partitions(sized_session) == spark.sparkContext.defaultParallelism
    assert sized_session.conf.get("spark.sql.session.timeZone") == "Asia/Shanghai"
    assert shuffle_partitions(base_session) == 5000
    assert session_sized_for(base_session.range(10**12)) is base_session


def test_ensure_parallelism_repartitions_only_small_inputs(spark):
    large_df = spark.range(10**12)
    assert ensure_parallelism(large_df) is large_df
    repartitioned_df = ensure_parallelism(spark.range(100, numPartitions=1))
    assert (
        repartitioned_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    )
