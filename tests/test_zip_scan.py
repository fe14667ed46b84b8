"""Trip members of ZIP archives: their rows, and how they are dealt to tasks."""

from __future__ import annotations

import zipfile

from pyspark.sql import functions as F

from tidemark.sources.zip_scan import dealt_by_size, read_trip_archives, refused_archives


def test_rows_of_members_with_different_headers(spark, tmp_path):
    """Made-up archives: quoted text, a missing column, other entries, and one archive without a trip member."""
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as archive:
        archive.writestr("x/1.csv", 'ride_id,station\nr1,"A, ""B"""\nr2,\n')
        archive.writestr("2.csv", "station,ride_id\nC,r3\n")
        archive.writestr("3.csv", "ride_id\nr4\n")
        archive.writestr("__MACOSX/1.csv", "ride_id\nno\n")
        archive.writestr("notes.CSV", "ride_id\nno\n")
    with zipfile.ZipFile(tmp_path / "b.zip", "w") as archive:
        archive.writestr("readme.txt", "nothing")
    rows = read_trip_archives(spark, str(tmp_path), ["ride_id", "station"]).collect()
    assert sorted(tuple(r)[1:] for r in rows) == [("2.csv", 1, "r3", "C"), ("3.csv", 1, "r4", None), ("x/1.csv", 1, "r1", 'A, "B"'), ("x/1.csv", 2, "r2", "")]
    assert [r["archive"].rsplit("/", 1)[-1] for r in refused_archives(spark, str(tmp_path)).collect()] == ["b.zip"]


def test_a_large_member_has_a_task_with_little_else(spark):
    sizes = [1000] + [100 + i for i in range(39)]
    members = spark.createDataFrame([("a.zip", f"{i}.csv", size) for i, size in enumerate(sizes)], "archive string, member string, member_bytes long")
    tasks = dealt_by_size(members, 8).groupBy(F.spark_partition_id()).agg(F.sum("member_bytes").alias("total"), F.count("*").alias("n")).collect()
    assert [t["n"] for t in tasks] == [5] * 8
    totals = sorted(t["total"] for t in tasks)
    assert totals[-1] <= 1000 + 4 * 139 and totals[-2] - totals[0] <= 40
