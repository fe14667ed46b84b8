"""Version merge and pending-version counts against a brute-force Python merge."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from tidemark.operators.versions import latest_version, pending_versions

SCHEMA = "yyyymm int, ride_id string, loaded_at timestamp_ntz, station string"


def _rows(seed: int = 7, n: int = 400):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for _ in range(n):
        # a hot empty key, a few shared ids, repeated stamps and repeated rows
        rid = rnd.choice(["", "", "r1", "r2", "r3", f"x{rnd.randint(0, 40)}"])
        rows.append((rnd.choice([202401, 202402]), rid, base + dt.timedelta(hours=rnd.randint(0, 3)), rnd.choice(["A", "B", None])))
    rows += rows[:25]
    return rows


def _best(rows):
    def rank(r):
        return (r[2], r[3] is not None, r[3] or "")

    best = {}
    for r in rows:
        k = (r[0], r[1])
        if k not in best or rank(r) > rank(best[k]):
            best[k] = r
    return best


def test_latest_version_matches_python(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r[0], r[1]): tuple(r) for r in latest_version(df, ["yyyymm", "ride_id"]).collect()}
    assert got == _best(rows)


def test_pending_versions_match_python(spark):
    rows = _rows(11)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["yyyymm"]: r.asDict() for r in pending_versions(df).collect()}
    by_month = defaultdict(list)
    for r in rows:
        by_month[r[0]].append(r)
    for m, rs in by_month.items():
        keys = {r[1] for r in rs}
        seen, repeats = set(), 0
        for r in rs:
            repeats += r in seen
            seen.add(r)
        tied = 0
        for k in keys:
            krows = [r for r in rs if r[1] == k]
            top = max(r[2] for r in krows)
            tied += len({r for r in krows if r[2] == top}) >= 2
        assert got[m] == {
            "yyyymm": m,
            "n_rows": len(rs),
            "n_keys": len(keys),
            "n_redundant": len(rs) - len(keys),
            "n_repeats": repeats,
            "n_tied_keys": tied,
        }
