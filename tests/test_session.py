"""Where jobs write when they are given no target."""

import os
from types import SimpleNamespace

import pytest

from thetaforge.session import OUTPUT_ROOT_CONF, WAREHOUSE_CONF, output_root


def session(master, **settings):
    return SimpleNamespace(
        conf=SimpleNamespace(get=lambda key, default=None: settings.get(key, default)),
        sparkContext=SimpleNamespace(master=master),
    )


@pytest.mark.parametrize("prefix", ["", "file:", "file://"])
def test_default_warehouse_serves_one_machine_only(prefix):
    """A cluster may hold the default folder on shared storage, so it serves there too."""
    default = prefix + os.path.join(os.getcwd(), "spark-warehouse")
    assert output_root(session("local[8]", **{WAREHOUSE_CONF: default})) == default
    assert output_root(session("yarn", **{WAREHOUSE_CONF: default})) == default
    assert output_root(session("spark://host:7077", **{WAREHOUSE_CONF: default})) == default


def test_named_folders_serve_a_cluster():
    assert output_root(session("yarn", **{WAREHOUSE_CONF: "hdfs://store/warehouse/"})) == "hdfs://store/warehouse"
    assert output_root(session("yarn", **{OUTPUT_ROOT_CONF: "s3a://bucket/out", WAREHOUSE_CONF: "unused"})) == "s3a://bucket/out"
