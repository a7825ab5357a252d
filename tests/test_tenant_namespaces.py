"""Tenants' own copies of the readings that they may see."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from sensorlake.jobs import store_admin
from sensorlake.plans import tenants as tenant_plans
from sensorlake.sources.folders import Folders
from sensorlake.sources.namespaces import TenantNamespaces
from sensorlake.sources.tables import readings, tenant_sensors, tenants

from reference_tables import assert_same_rows, duck_for


def test_namespaces_match_reference(spark, small, odd):
    for folder in (small, odd):
        expected = duck_for(folder).execute(tenant_plans.TENANT_READINGS_SQL.format(run_date="2025-06-15")).df()
        assert {"hot", "cold"} == set(expected["tier"])
        assert_same_rows(store_admin.tenant_namespaces(spark, folder), expected)


def _copies(spark, folder, sensors):
    return tenant_plans.tenant_readings(readings(spark, folder), tenants(spark, folder), sensors)


def _sorted(rows):
    return sorted(map(str, rows.collect()))


def test_sensors_that_left_a_subset_are_gone_after_a_later_run(spark, small, monkeypatch):
    root = tempfile.mkdtemp(prefix="sensorlake-tenants-")
    namespaces = TenantNamespaces(spark, root)
    all_sensors = tenant_sensors(spark, small)
    namespaces.replace(_copies(spark, small, all_sensors))
    first = _sorted(namespaces.rows())
    one, *others = sorted(r[0] for r in namespaces.rows().select("tenant_id").distinct().collect())
    fewer = _copies(spark, small, all_sensors.where((F.col("tenant_id") != one) & (F.col("sensor_id") != 9)))

    move = Folders.move

    def stopping(self, source, target):
        if others[-1] in source or "_staged" in source:
            raise ConnectionError("made up for the test")
        return move(self, source, target)

    monkeypatch.setattr(Folders, "move", stopping)
    with pytest.raises(ConnectionError):
        namespaces.replace(fewer)
    monkeypatch.setattr(Folders, "move", move)
    namespaces.replace(fewer)
    assert _sorted(namespaces.rows()) == _sorted(fewer) != first
    names = [r[0] for r in namespaces.rows().select("namespace").distinct().limit(1).collect()]
    assert {r["namespace"] for r in namespaces.rows(names).collect()} == set(names)
