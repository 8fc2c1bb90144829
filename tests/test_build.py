"""The warehouse build: dependency order, the report, and stopping on a failing job."""

import pytest

from partsmart.plans import warehouse
from partsmart.plans.warehouse import JOBS, TableJob, WarehouseBuild, build_warehouse, dependency_layers
from tests.conftest import data_dir


def test_layers_respect_dependencies():
    layers = dependency_layers(["dim_dealer", "fct_lineitem"])
    position = {name: i for i, layer in enumerate(layers) for name in layer}
    assert position["stage_contact"] < position["contact_survivors"] < position["int_dealer"] < position["dim_dealer"]
    assert position["stage_lineitem"] < position["int_lineitem"] < position["fct_lineitem"]


def test_report_lists_each_published_table_once(spark):
    b = WarehouseBuild(spark, data_dir("sf0.001"))
    rows = {r.table_name: r.row_count for r in build_warehouse(b).collect()}
    assert set(rows) == {n for n in warehouse.PUBLISHED if n not in warehouse.VIEWS}
    assert rows["stage_contact"] == b.table("stage_contact").count()


def test_failing_job_stops_the_build_and_keeps_earlier_tables(spark, monkeypatch):
    def broken(_):
        raise RuntimeError("broken job")

    monkeypatch.setitem(JOBS, "dim_dealer", TableJob(("int_dealer",), broken))
    b = WarehouseBuild(spark, data_dir("sf0.001"))
    with pytest.raises(RuntimeError, match="broken job"):
        b.build(["dim_dealer"])
    assert b.warehouse.read("int_dealer").count() >= 0
    assert b.warehouse.read("stage_contact").count() > 0
