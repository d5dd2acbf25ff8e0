"""Regional extract and contact-map jobs against SQL statements of the same results."""

from __future__ import annotations

import pytest
from civitas.plans import regional as R


def test_areas_stand_alone_and_are_read_alone(spark, sf001):
    from civitas.sources import tables

    filings, areas = tables.filings(spark, sf001), tables.area_lists(spark, sf001)
    every = R.regional_extract_by_area(spark, sf001)
    names = [r.area for r in every.select("area").distinct().collect()]
    assert len(names) > 2
    for name in names[:2]:
        alone = R.build_area_extracts(filings, areas.where(areas.area == name))
        assert alone.exceptAll(every.where(every.area == name)).isEmpty() and alone.count() == every.where(every.area == name).count()
    one = spark.table("regional_extract_by_area").where(f"area = '{names[0]}'")
    assert len(one.inputFiles()) < len(every.inputFiles()) or "PartitionFilters: [isnotnull(area" in one._jdf.queryExecution().toString()


def test_area_names_that_look_like_numbers_stay_text(spark, sf001):
    from civitas.sources import io

    rows = spark.createDataFrame([("007", 1), ("010", 2)], "area string, v int")
    assert sorted(io.write_table(rows, "numbered_areas", partition_by=["area"]).collect()) == [("007", 1), ("010", 2)]
