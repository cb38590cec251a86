"""Source mixes, vector codes and filter audits, against plain recomputation.

All texts, labels and vectors here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np
import pytest

from enrolstat.llm import filter_audit, source_mix, vector_codes

DOCUMENTS = "doc_id long, text string, source string, lang string, source_size string, _row string"


def plain_targets(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    """Excess over a source's limit is shared by weight until none is above it."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    total, fixed = sum(sizes.values()), {}
    while True:
        rest = [s for s in names if s not in fixed]
        amount = (total - sum(fixed.values())) / (sum(weight[s] for s in rest) or 1)
        above = [s for s in rest if amount * weight[s] > most * sizes[s]]
        if not above:
            return fixed | {s: amount * weight[s] for s in rest}
        fixed |= {s: most * sizes[s] for s in above}


def test_mix_meets_its_targets(spark):
    rng = random.Random(1)
    made = [(k, "word " * rng.randint(1, 60), f"site{k % 5}", "x", "taken", "name") for k in range(1000)]
    made += [(2000 + k, "word " * 40, name, "x", None, None) for k in range(30) for name in (None, "", "ärger")]
    made += [(3000, None, "empty", "x", None, None), (3001, " \t", "empty", "x", None, None),
             (None, "no id", "site1", None, None, None), (5, "w " * 20_000, "hot", None, None, None)]
    data = spark.createDataFrame(made + made[:3], DOCUMENTS)
    found = source_mix.mix_sources(data).collect()
    assert len(found) == len(made) + 3
    sizes: dict = {}
    for _, text, source, *_ in made + made[:3]:
        sizes[source] = sizes.get(source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    targets = plain_targets(sizes)
    for source, size in sizes.items():
        own = [r for r in found if r["source"] == source]
        assert all(r["source_size"] == size and r["target"] == pytest.approx(targets[source]) for r in own)
        assert all(r["taken"] == r["size"] * r["copies"] <= 3 * r["size"] for r in own)
        assert abs(sum(r["taken"] for r in own) - targets[source]) <= max(r["size"] for r in own) / 2 + 1e-6
        assert max(r["copies"] for r in own) - min(r["copies"] for r in own) <= 1
    again = source_mix.mix_sources(data.repartition(7)).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, found))
    assert source_mix.mix_sources(data.where("false")).count() == 0


def test_each_document_has_its_due_chance(spark):
    data = spark.createDataFrame([(k, "one two three", "ab"[k % 2]) for k in range(400)],
                                 "doc_id long, text string, source string")
    taken = np.zeros(400)
    for seed in range(12):
        for r in source_mix.mix_sources(data, weights=(3, 1), seed=seed).select("doc_id", "copies").collect():
            taken[r["doc_id"]] += r["copies"]
    # Half of the first source is taken twice, half of the second once.
    assert taken[0::2].sum() == 12 * 300 and taken[1::2].sum() == 12 * 100
    assert 12 < taken[0::2].min() and taken[0::2].max() < 24 and taken[1::2].max() < 12


def plain_codes(vectors: list[list[float]], entries: int, rounds: int, scale=1024, parts=4):
    whole = [[int(np.floor(x * scale)) for x in v] for v in vectors]
    cuts = [len(whole[0]) * k // parts for k in range(parts + 1)]
    cut = [[v[a:b] for a, b in zip(cuts, cuts[1:])] for v in whole]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def nearest(x, book):
        distances = [sum((a - b) ** 2 for a, b in zip(x, e)) for e in book]
        return distances.index(min(distances)), min(distances)

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [nearest(v[p], book)[0] for v in cut]
            for k in set(members):
                own = [v[p] for v, m in zip(cut, members) if m == k]
                book[k] = [sum(c) // len(own) for c in zip(*own)]
    found = [[nearest(v[p], book) for p, book in enumerate(books)] for v in cut]
    return books, ["".join(f"{k:02x}" for k, _ in f) for f in found], [sum(d for _, d in f) for f in found]


@pytest.mark.parametrize("size", [1.0, 3e5, 1e30])
def test_vector_codes_are_exact(spark, size):
    rng = np.random.default_rng(3)
    made = [[float(x) for x in v] for v in rng.normal(size=(120, 10))]
    made[7] = [x * size for x in made[7]]
    made[50:60] = [made[3]] * 10
    unusable = [None, [None] * 10, [float("nan")] * 10, [1.0] * 9 + [float("inf")], [1.0] * 4, []]
    table = spark.createDataFrame([(k, v, "kept", 0) for k, v in enumerate(made + unusable)],
                                  "vec_id long, embedding array<double>, label string, error int").repartition(5)
    books = vector_codes.fit_codebooks(table, entries=20, rounds=3)
    found = {r["vec_id"]: r for r in vector_codes.encode_vectors(table, books).collect()}
    expected_books, codes, errors = plain_codes(made, 20, 3)
    assert [p.tolist() for p in books.parts] == expected_books
    assert {k: (r["code"], r["error"], r["label"]) for k, r in found.items()} == {
        k: (code, min(error, vector_codes.LONGEST), "kept") for k, (code, error) in enumerate(zip(codes, errors))}
    assert np.sum((books.decode(codes[3]) * 1024 - np.floor(np.array(made[3]) * 1024)) ** 2) == errors[3]


def test_no_usable_vector_gives_no_codebooks(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert vector_codes.fit_codebooks(table) is None and vector_codes.fit_codebooks(table.where("false")) is None


def test_limbs_add_up(spark):
    numbers = np.array([[0, -1, 5, 2**61 + 3, -2**61 - 7]])
    parts = vector_codes.limbs(numbers, 20)
    assert sum(p.astype(np.int64) << 20 * k for k, p in enumerate(parts)).tolist() == numbers.tolist()
    assert all(np.abs(p).max() <= 2**20 for p in parts)


def plain_audit(documents, good, toxic):
    """Every order of the filters, applied to every document."""
    documents = [(i if i is not None else 1 << 63, t or "", lang or "") for i, t, lang in documents]
    failed = []
    for i, text, part in documents:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        holds = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 bool(re.search(r"[#$%&*|]", text)), any(t == text and j < i for j, t, _ in documents)]
        failed.append((i, part, {f for f, h in zip("ABCDE", holds) if h}))
    rows = {}
    for part in {p for _, p, _ in failed}:
        every = [(i, f) for i, p, f in failed if p == part]
        removed = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = every
            for step, name in enumerate(order, 1):
                out = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                removed[name] += len(out)
                rows[part, "".join(order), step] = (
                    len(left), len(out), sum(name in f for _, f in every) - len(out), sum(f == {name} for _, f in every),
                    sum(i in good for i, _ in out), sum(i in toxic for i, _ in out), name)
        for key, row in rows.items():
            if key[0] == part:
                rows[key] = (*row[:6], removed[row[6]])
    return rows


def test_filter_audit_matches_every_order(spark, scratch_dir):
    rng = random.Random(4)
    texts = [" ".join(rng.choices("abcdefgh", k=n)) + end for n in (3, 250) for end in ("", " X#", " ONE TWO THREE", "\n\t ")]
    texts += [" ".join(f"w{k}" for k in range(300)), None, "", "long " * 50_000, " \x0b\x1f "]
    made = [(k, rng.choice(texts), rng.choice(["de", "en", None, ""])) for k in range(120)]
    made += [made[5], (7, "used twice", "en"), (None, texts[0], "en"), (None, "only here", "en"), (None, "only here", "de")]
    # Later files hold smaller ids of the same texts, so counts must be taken back.
    order = sorted(made, key=lambda r: -(r[0] or 0))
    path = f"{scratch_dir}/documents.parquet"
    for at in range(0, len(order), 40):
        spark.createDataFrame([(*r, "clash", True) for r in order[at:at + 40]],
                              "doc_id long, text string, lang string, part string, good boolean").coalesce(1).write.mode("append").parquet(path)
    labels = spark.createDataFrame([(k, k % 3 % 2, k % 5 % 2) for k in range(60)] + [(4, 0, 1), (61, None, 1), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    good = {k for k in range(60) if k % 3 == 1}
    toxic = {k for k in range(60) if k % 5 in (1, 3)} | {4, 61}
    found = filter_audit.audit_orders(filter_audit.count_failures(spark, path, labels, batches=4)).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == plain_audit(made, good, toxic)


def test_filter_audit_of_nothing_is_empty(spark, scratch_dir):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    empty.write.parquet(f"{scratch_dir}/documents.parquet")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    failures = filter_audit.count_failures(spark, f"{scratch_dir}/documents.parquet", labels)
    assert filter_audit.audit_orders(failures).count() == 0
