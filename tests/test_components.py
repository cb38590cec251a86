"""Place-name groups equal those of a plain union-find over the same links."""

from __future__ import annotations

import os

from enrolstat.plans import quality
from enrolstat.sources import tables


def brute_force(enrolment_rows, known_codes):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_code = {}
    for pincode, state, district in enrolment_rows:
        node = (state, district)
        parent.setdefault(node, node)
        if pincode in known_codes:
            by_code.setdefault(pincode, []).append(node)
    for nodes in by_code.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    return {node: min(members) for members in groups.values() for node in members}


def test_components_match_union_find(spark, root):
    data = os.path.join(root, "odd")
    e = tables.enrolment_counts(spark, data)
    directory = tables.pincode_directory(spark, data)
    rows = [tuple(r) for r in e.select("pincode", "state", "district").distinct().collect()]
    known = {r.pincode for r in directory.select("pincode").collect()}
    want = brute_force(rows, known)
    got = {(r.state, r.district): (r.component_state, r.component_district)
           for r in quality.place_name_components(e, directory).collect()}
    assert got == want
    assert len({v for v in want.values()}) < len(want), "some spellings are linked"


def test_components_on_a_chain(spark):
    # Made-up places: A-B share code 1, B-C share code 2, D is alone.
    e = spark.createDataFrame(
        [("1", "S", "A"), ("1", "S", "B"), ("2", "S", "B"), ("2", "T", "C"), ("3", "U", "D")],
        "pincode string, state string, district string")
    directory = spark.createDataFrame([("1",), ("2",), ("3",)], "pincode string")
    got = {(r.state, r.district): (r.component_state, r.component_district)
           for r in quality.place_name_components(e, directory).collect()}
    assert got == {("S", "A"): ("S", "A"), ("S", "B"): ("S", "A"), ("T", "C"): ("S", "A"),
                   ("U", "D"): ("U", "D")}
