"""Feed latency per agency against a direct computation on collected files."""

from __future__ import annotations

import math
import os

from enrolstat.plans import feed
from enrolstat.sources import tables


def test_latency_quantiles_match_the_files(spark, root):
    lines = tables.feed_lines(spark, os.path.join(root, "odd"))
    got = {r.agency_code: r for r in feed.agency_feed_latency(lines).collect()}
    files = {}
    for r in lines.select("file_name", "received_at").collect():
        t = r.received_at.timestamp()
        files[r.file_name] = min(t, files.get(r.file_name, t))
    by_agency = {}
    for name, t in files.items():
        day = name.split("/")[1]
        code = name.split("/")[2].split("_")[1]
        import datetime as dt
        end = dt.datetime.strptime(day, "%Y%m%d").replace(tzinfo=dt.timezone.utc).timestamp() + 86400
        by_agency.setdefault(code, []).append((t - end) / 3600.0)
    assert set(got) == set(by_agency)
    for code, hours in by_agency.items():
        hours.sort()
        n = len(hours)
        assert got[code].files == n
        for q, value in [(0.5, got[code].median_hours), (0.95, got[code].p95_hours)]:
            rank = hours.index(value) + 1
            assert abs(rank - math.ceil(q * n)) <= max(1, 0.01 * n)
