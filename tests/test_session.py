from urbansense.session import CLUSTER_DEFAULTS, cluster_conf


def test_overrides_replace_defaults_and_add_keys():
    conf = cluster_conf(spark__sql__shuffle__partitions=4000, spark__executor__cores="4")
    assert conf["spark.sql.shuffle.partitions"] == "4000"
    assert conf["spark.executor.cores"] == "4"
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert "spark.checkpoint.dir" not in conf
    assert CLUSTER_DEFAULTS["spark.sql.shuffle.partitions"] == "2000"
