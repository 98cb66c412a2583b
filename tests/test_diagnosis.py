"""Nearest sites and the snapshot store. All rows are made up for the tests."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from hindcast.operators.neighbours import nearest_sites
from hindcast.sources import snapshots

SCHEMA = StructType([StructField("location_id", LongType()), StructField("tmax_c", DoubleType())])


def test_nearest_sites_equal_a_full_search(spark):
    """A dense town, sites at one and the same place, both poles, the date line and lonely sites."""
    rng = random.Random(5)
    spots = [(48 + rng.random() / 50, 11 + rng.random() / 50) for _ in range(150)]
    spots += [(10.5, 20.25)] * 40 + [(90.0, 0.0), (-90.0, 7.0), (0.0, 180.0), (0.001, -179.999)]
    spots += [(math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for _ in range(150)]
    sites = [(i, *s) for i, s in enumerate(spots)]
    table = spark.createDataFrame([*sites, (999, math.nan, 1.0)], "location_id long, latitude double, longitude double")
    found = {}
    for a, b in nearest_sites(table, 5).collect():
        found.setdefault(a, set()).add(b)

    def distance(a, b):
        (la, lo), (lb, lp) = ([math.radians(x) for x in s[1:]] for s in (a, b))
        return math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - lp) / 2) ** 2

    for a in sites:
        nearest = sorted((b for b in sites if b != a), key=lambda b: (distance(a, b), b[0]))[:5]
        assert found.pop(a[0]) == {b[0] for b in nearest}
    assert not found
    few = table.filter("location_id < 3")
    assert sorted(map(tuple, nearest_sites(few, 5).collect())) == [(a, b) for a in range(3) for b in range(3) if a != b]


def test_snapshot_store(spark, tmp_path):
    root = str(tmp_path)
    day = lambda m, d: dt.date(2029, m, d)

    def store(*rows, dates=()):
        snapshots.store_snapshots(spark.createDataFrame(list(rows), "location_id long, tmax_c double, snapshot_date date"), root, dates)

    read = lambda: sorted(map(tuple, snapshots.read_snapshots(spark, root, SCHEMA).collect()))
    with pytest.raises(FileNotFoundError):
        read()
    assert snapshots.compact_snapshots(spark, root, SCHEMA) == []
    first = [(1, 5.0, day(1, 1)), (1, 5.0, day(1, 1)), (2, None, day(1, 2)), (3, 1.0, day(2, 1))]
    store(*first)
    store((4, 2.0, day(1, 3)))
    everything = read()
    assert len(everything) == 5
    february = lambda: snapshots.current_files(spark, root).filter(F.month("snapshot_date") == 2).collect()
    before = february()
    assert snapshots.compact_snapshots(spark, root, SCHEMA) == [day(1, 1)]
    assert read() == everything and february() == before
    assert snapshots.compact_snapshots(spark, root, SCHEMA) == []
    store((9, 9.0, day(1, 1)))  # written again after compaction
    assert read() == [(2, None, day(1, 2)), (3, 1.0, day(2, 1)), (4, 2.0, day(1, 3)), (9, 9.0, day(1, 1))]
    # A write that failed before its list leaves files that nobody reads.
    stray = spark.createDataFrame([(7, 7.0, day(1, 9))], "location_id long, tmax_c double, snapshot_date date")
    stray.write.parquet(f"{root}/data/month=2029-01-01/part=pstray")
    assert len(read()) == 4
    store(dates=[day(2, 1)])
    assert [r[0] for r in read()] == [2, 4, 9]
    months = snapshots.months_stored(snapshots.read_snapshots(spark, root, SCHEMA)).collect()
    assert list(map(tuple, months)) == [(day(1, 1), day(1, 1), day(1, 3), 3, 3)]
