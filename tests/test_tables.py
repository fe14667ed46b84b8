"""Month-partitioned table rewrites: delete, range replacement and compaction."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from tidemark.operators.tables import MonthTable
from tidemark.schemas import WEATHER, WEATHER_READINGS


def _rows(spark, loc, start, hours, value, loaded):
    data = []
    for i in range(hours):
        t = start + dt.timedelta(hours=i)
        data.append((loc, t, *[float(value)] * len(WEATHER_READINGS), loaded, t.year * 100 + t.month))
    return spark.createDataFrame(data, WEATHER.schema)


def _table(spark):
    return MonthTable(spark, f"weather_{uuid.uuid4().hex[:8]}", WEATHER).create()


def test_delete_where_drops_emptied_months(spark):
    t = _table(spark)
    t.append(_rows(spark, 1, dt.datetime(2025, 1, 31, 20), 8, 1.0, dt.datetime(2025, 2, 1)))
    assert t.months() == [202501, 202502]
    n = t.delete_where(F.col("yyyymm") == 202502)
    assert n == 4
    assert t.months() == [202501]
    assert t.read().count() == 4
    assert t.delete_where(F.col("yyyymm") == 202502) == 0


def test_replace_range_is_not_an_upsert(spark):
    t = _table(spark)
    t.append(_rows(spark, 1, dt.datetime(2025, 1, 1), 48, 1.0, dt.datetime(2025, 1, 3)))
    t.append(_rows(spark, 2, dt.datetime(2025, 1, 1), 48, 1.0, dt.datetime(2025, 1, 3)))
    batch = _rows(spark, 1, dt.datetime(2025, 1, 1, 10), 5, 2.0, dt.datetime(2025, 1, 4))
    bounds = spark.createDataFrame([(1, dt.datetime(2025, 1, 1, 10), dt.datetime(2025, 1, 1, 20))], "location_id long, lo timestamp_ntz, hi timestamp_ntz")
    t.replace_range(batch, bounds, ["location_id"], [202501])
    rows = t.read().collect()
    loc1 = {r["observation_time"]: r["temperature"] for r in rows if r["location_id"] == 1}
    # hours 15..20 were inside the range but not in the batch: gone
    assert len(loc1) == 48 - 11 + 5
    assert loc1[dt.datetime(2025, 1, 1, 12)] == 2.0
    assert dt.datetime(2025, 1, 1, 18) not in loc1
    assert sum(r["location_id"] == 2 for r in rows) == 48
    # applying the same batch again changes nothing
    t.replace_range(batch, bounds, ["location_id"], [202501])
    assert sorted(map(tuple, t.read().collect())) == sorted(map(tuple, rows))


def test_compact_keeps_latest_version(spark):
    t = _table(spark)
    t.append(_rows(spark, 1, dt.datetime(2025, 1, 1), 3, 1.0, dt.datetime(2025, 1, 2)))
    t.append(_rows(spark, 1, dt.datetime(2025, 1, 1), 3, 5.0, dt.datetime(2025, 1, 3)))
    t.append(_rows(spark, 1, dt.datetime(2025, 2, 1), 3, 7.0, dt.datetime(2025, 2, 2)))
    assert t.compact([202501]) == [202501]
    rows = t.read().collect()
    assert sorted(r["temperature"] for r in rows if r["yyyymm"] == 202501) == [5.0, 5.0, 5.0]
    assert len(rows) == 6


def test_compaction_finishes_an_interrupted_one(spark, monkeypatch):
    """The driver is lost after a month's files are gone: the next compaction restores the month."""
    t = _table(spark)
    for month in (1, 2):
        for value in (1.0, 5.0):
            t.append(_rows(spark, 1, dt.datetime(2025, month, 1), 3, value, dt.datetime(2025, 3, int(value))))

    def lose(self, stage, month):
        self.drop_months([month])
        raise KeyboardInterrupt

    with monkeypatch.context() as broken:
        broken.setattr(MonthTable, "_put_in_place", lose)
        try:
            t.compact()
        except KeyboardInterrupt:
            pass
    assert t.months() == [202502]
    assert t.compact([202502]) == [202502]
    assert sorted((r["yyyymm"], r["temperature"]) for r in t.read().collect()) == [(202501, 5.0)] * 3 + [(202502, 5.0)] * 3
    assert t.compact() == [202501, 202502] and t.read().count() == 6


def test_append_fills_omitted_columns(spark):
    t = _table(spark)
    t.append(spark.createDataFrame([(dt.datetime(2025, 4, 1, 5), 2.5)], "observation_time timestamp_ntz, temperature float"))
    row = t.read().first().asDict()
    assert row.pop("loaded_at") > dt.datetime(2026, 1, 1)
    assert (row.pop("observation_time"), row.pop("temperature"), row.pop("yyyymm")) == (dt.datetime(2025, 4, 1, 5), 2.5, 202504)
    assert set(row.values()) == {0}


def test_sorted_layout_files_hold_disjoint_sorted_ranges(spark, small):
    """Every file is sorted by ride id then load time; files of a month do not overlap."""
    import pyarrow.parquet as pq

    from tidemark.plans.maintenance import sorted_month_layout

    df = sorted_month_layout(spark, small)
    files = [r[0] for r in df.select(F.col("_metadata.file_path")).distinct().collect()]
    assert files
    ranges: dict[str, list[tuple[str, str]]] = {}
    for f in files:
        path = f.removeprefix("file:")
        t = pq.read_table(path, columns=["ride_id", "loaded_at"]).to_pylist()
        keys = [(r["ride_id"], r["loaded_at"]) for r in t]
        assert keys == sorted(keys), f
        month = next(p for p in path.split("/") if p.startswith("yyyymm="))
        ranges.setdefault(month, []).append((keys[0][0], keys[-1][0]))
    for month, spans in ranges.items():
        spans.sort()
        for (_, hi), (lo, _) in zip(spans, spans[1:]):
            assert hi <= lo, month
    assert df.count() == spark.read.parquet(f"{small}/trip_store.parquet").count()
