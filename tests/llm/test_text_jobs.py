"""The training-data operators on small rows, against plain recomputation.

All texts, names, numbers and dialogues here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from enrolstat.llm import decontamination, disclosure, jaccard_join, language, neighbours, packing
from enrolstat.llm import perplexity, perspectives, token_counts, tokens, toxicity

ODD = [(None, "a row without an id but with words"), (101, None), (102, ""), (103, " \n\t "), (104, "one"),
       (105, "x" * 200_000), (106, "same words here"), (106, "same words here")]


def rows(spark, values, schema="doc_id long, text string"):
    return spark.createDataFrame(values, schema)


def prose(seed: int, n: int, letters="abcdefgh") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n)]


def tokenizer(name: str):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(folder, name)
    return path, tokenizers.Tokenizer.from_file(path)


TEXTS = ODD + [(1, "It's 12,5 %%% THE end!!  two spaces\n\n and a b \n c<|endoftext|>d"),
               (2, " ".join(prose(1, 5000))), (3, "café été 你好 \U0001f600 ...")]


def test_token_counts_equal_the_tokenizer(spark):
    path, plain = tokenizer("byte_bpe_50k.json")
    found = token_counts.token_counts(rows(spark, TEXTS), path).collect()
    expected = [(i, len((t or "").encode()), len(plain.encode(t or "", add_special_tokens=False).ids)) for i, t in TEXTS]
    assert sorted(map(repr, [tuple(r)[:3] for r in found])) == sorted(map(repr, expected))


def test_special_strings_between_single_spaces_are_one_token(spark):
    path, _ = tokenizer("byte_bpe_50k.json")
    found = token_counts.token_counts(rows(spark, [(1, "one <|endoftext|> two")]), path).first()
    assert found["n_tokens"] == 4


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_any_text_has_the_tokens_of_the_library(name):
    path, plain = tokenizer(name)
    known = tokens.WordTokens(path, tokens.whole_words(path))
    rng = random.Random(8)
    parts = ["word", "The", "İ", "TÜRKİYE", "é", "e\u0301", "\u0301", "12", "3.5", ".", "!!", "'s", "it's", "<|endoftext|>", "<|ENDOFTEXT|>",
             "<|end", "你好", "ß", "a_b", "#", "—", "\u200d", "😀", "ΑΣ", "²", "x" * 30]
    spaces = [" "] * 12 + ["\n"] * 3 + ["\n\n", "  ", "   ", "\n\n\n", " \n", "\n ", "\t", "\t ", "\r\n", "\x0b", "\x1c", "\x85", "\u3000"]
    texts = ["", " ", "The end ", "one ", "\n\n", None] + [
        "".join(rng.choice(spaces) * (rng.random() < 0.6) + rng.choice(parts) for _ in range(rng.randint(0, 12)))
        + rng.choice(["", "", " ", "\n", "  ", "\n\n"]) for _ in range(15_000)]
    for at in range(0, len(texts), 500):
        some = texts[at:at + 500]
        for text, ids in zip(some, tokens.encoded(pa.array(some), known)):
            found = np.frombuffer(b"".join(ids)[len(known.line_break):], "<u4").tolist()
            assert found == plain.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_packing_is_a_round_trip_without_padding(spark):
    path, plain = tokenizer("word_bpe_49k.json")
    texts = [(i, t) for i, t in TEXTS if i not in (None, 106)]
    found = packing.pack_documents(rows(spark, texts), path).collect()
    for i, text in texts:
        ids, at = np.array(plain.encode(text or "", add_special_tokens=False).ids + [1], "<u4"), 0
        for r in sorted((r for r in found if r["doc_id"] == i), key=lambda r: r["start"]):
            assert r["start"] == at and r["ids_crc32"] == zlib.crc32(ids[at:at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    sequences = {}
    for r in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert all(n <= 2048 and n & (n - 1) == 0 for n in sequences.values())


def test_similar_documents_match_brute_force(spark):
    base = prose(2, 120)
    texts = list(ODD)
    for k in range(60):
        edited = list(base)
        for at in random.Random(k).sample(range(120), k % 7):
            edited[at] = f"edit{k}"
        texts.append((1000 + k, " ".join(edited[:110 + k % 10]).upper() if k % 5 == 0 else " ".join(edited)))
    texts += [(2000 + k, " ".join(prose(50 + k, 60) + base[:40])) for k in range(20)]

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())

    sets = [(i, shingles(t)) for i, t in texts if i is not None]
    group = {i: i for i, _ in sets}
    for (a, x), (b, y) in combinations(sets, 2):
        if x and y and 100 * len(x & y) >= 80 * len(x | y) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = jaccard_join.similar_documents(rows(spark, texts)).collect()
    assert len(found) == len(texts)
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in found if r["doc_id"] is not None} == {
        (i, len(s), group[i]) for i, s in sets}
    kept = [r["doc_id"] for r in jaccard_join.one_of_each_group(rows(spark, texts)).collect()]
    assert sorted(i for i in kept if i is not None) == sorted(set(group.values()))


def test_long_words_that_differ_far_apart_are_told_apart(spark):
    word = "".join(random.Random(9).choices("abcdefgh", k=3000))
    swapped = word[:5] + word[1029] + word[6:1029] + word[5] + word[1030:]
    assert word[5] != word[1029]
    found = jaccard_join.similar_documents(rows(spark, [(1, word), (2, swapped), (3, word)])).collect()
    assert {(r["doc_id"], r["component_id"]) for r in found} == {(1, 1), (2, 2), (3, 1)}


def test_large_groups_in_tiles_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", 8)
    shared = prose(11, 400)
    texts = [(k, " ".join(shared[:20 + 3 * k] + [f"own{k}"])) for k in range(120)]
    found = jaccard_join.similar_documents(rows(spark, texts)).collect()
    sets = [{tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)} for _, t in texts]
    group = list(range(120))
    for a, b in combinations(range(120), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(group))


def test_a_value_in_most_texts_removes_no_ordinary_word(spark):
    texts = [(k, f"write to ann@mail.example about the {'red green blue'.split()[k % 3]} letter") for k in range(20)]
    clean = {r["doc_id"]: r["text"] for r in disclosure.sanitise(rows(spark, texts)).collect()}
    assert clean == {k: t.replace("ann@mail.example", "[EMAIL]") for k, t in texts}


def test_other_columns_stay_whatever_their_names(spark):
    names = ["_key", "limit", "row", "_spans", "_lang", "key", "half", "found", "row_key", "n"]
    data = spark.createDataFrame([(k, " ".join(prose(k, 80)) + f" a{k}@b.example", "xx", *names) for k in range(40)],
                                 ["doc_id", "text", "lang", *names])
    for kept in (disclosure.sanitise(data), perplexity.assess_quality(data, data.select("doc_id")),
                 jaccard_join.one_of_each_group(data)):
        assert kept.columns[:13] == data.columns and {tuple(r[3:13]) for r in kept.collect()} == {tuple(names)}


def test_personal_data_matches_plain_patterns(spark):
    text = ("a@b.c_d@e.f 1.2.3.4.5 999.1.1.1 é 4111 1111-1111 1111 +1 (234) 567-8901 +12 x@y "
            "4111111111111112 / 001.02.3.4")
    found = {r["doc_id"]: r for r in disclosure.disclosure_report(rows(spark, ODD + [(1, text)])).collect()}
    assert found[1]["spans"] == ("email:0:5,email:5:11,ip:12:19,card:34:53,phone:54:71,"
                                 f"ip:{text.index('001')}:{len(text)}")
    assert (found[1]["n_email"], found[1]["n_ip"], found[1]["n_card"], found[1]["n_phone"]) == (2, 2, 1, 1)
    assert found[101]["spans"] == found[102]["spans"] == found[105]["spans"] == ""


def test_words_that_disclose_are_removed(spark):
    texts = [(k, f"filler{'abc'[k % 3]} goldsmith ann@mail.example wrote the letter") for k in range(6)]
    texts += [(10 + k, f"the letter and bob{k}@mail.example the letter") for k in range(40)]
    clean = {r["doc_id"]: r["text"] for r in disclosure.sanitise(rows(spark, texts)).collect()}
    assert "goldsmith" not in clean[0] and "[EMAIL]" in clean[0] and "the letter" in clean[0]
    assert clean[10] == "the letter and [EMAIL] the letter"


def test_disclosing_words_are_removed_far_from_the_value(spark):
    far = " the letter" * 50
    texts = [(k, f"ann@mail.example wrote{far} Goldsmith{far} goldsmith, goldsmiths") for k in range(6)]
    texts += [(10 + k, f"bob{k}@mail.example wrote{far} goldsmiths") for k in range(40)]
    clean = {r["doc_id"]: r["text"] for r in disclosure.sanitise(rows(spark, texts + texts[:2])).collect()}
    assert clean[0] == f"[EMAIL] wrote{far} {far} , goldsmiths" and clean[10] == f"[EMAIL] wrote{far} goldsmiths"


def test_reordered_benchmark_passages_are_found(spark):
    item = prose(3, 40)
    bench = rows(spark, [(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    texts = ODD + [(1, " ".join(item[20:] + ["between"] + item[:20])), (2, " ".join(item[:15] + prose(4, 50))),
                   (3, ", ".join(item).upper())]
    found = decontamination.contaminated_documents(rows(spark, texts), bench).collect()
    assert {(r["doc_id"], r["item_id"], r["coverage"], r["tiles"]) for r in found} == {(1, 7, 1.0, 2), (3, 7, 1.0, 1)}


def test_short_items_and_repeated_words_are_found(spark):
    bench = rows(spark, [(1, "three short words"), (2, " ".join(["again"] * 1000)), (3, "")], "item_id long, text string")
    texts = ODD + [(1, "with three SHORT words."), (2, "short words three"), (3, " ".join(["again"] * 100_000))]
    found = decontamination.contaminated_documents(rows(spark, texts), bench).collect()
    assert {(r["doc_id"], r["item_id"], r["coverage"], r["tiles"]) for r in found} == {(1, 1, 1.0, 1), (3, 2, 1.0, 1)}


def test_tiles_match_a_plain_search():
    rng = random.Random(10)
    for _ in range(300):
        text, item = ([rng.randrange(4) for _ in range(rng.randint(1, n))] for n in (60, 30))
        used, item_used, expected = set(), set(), []
        while True:     # the longest run that is free in both, the first in the item, then in the text
            runs = [(-n, j, i) for j in range(len(item)) for i in range(len(text))
                    for n in range(3, min(len(item) - j, len(text) - i) + 1)
                    if item[j:j + n] == text[i:i + n] and not item_used & set(range(j, j + n)) and not used & set(range(i, i + n))]
            if not runs:
                break
            n, j, i = min(runs)
            expected.append((i, j, -n))
            used |= set(range(i, i - n))
            item_used |= set(range(j, j - n))
        hashes = np.random.default_rng(1).integers(1, 2**63, 4, dtype=np.uint64)
        assert decontamination.tile(hashes[text], hashes[item], 3) == expected


def test_languages_are_told_apart_on_held_out_text(spark):
    sounds = {"de": "abcdxyz", "en": "abcdefg", "fr": "mnopqrs", "es": "mnoptuv"}
    made = [(k, " ".join(prose(k * 7 + j, 30, s)), name) for k in range(60) for j, (name, s) in enumerate(sounds.items())]
    data = rows(spark, made, "doc_id long, text string, lang string")
    model = language.fit_language_model(data.where("doc_id < 40"))
    tested = data.where("doc_id >= 40").withColumn("p", language.predict_language(F.col("text"), model)["lang_pred"])
    assert tested.where("p = lang").count() >= 0.95 * tested.count()
    odd = rows(spark, [(1, None), (2, ""), (3, "123 !")]).select(language.predict_language(F.col("text"), model).alias("p"))
    assert {(r["p"]["lang_pred"], r["p"]["score"]) for r in odd.collect()} == {("und", 0.0)}


def test_severity_rises_over_ordered_grades(spark):
    worse = ["", "darn", "darn blast", "darn blast vile"]
    made = [(" ".join(prose(k, 20)) + " " + worse[k % 4], k % 4) for k in range(400)]
    model = toxicity.fit_severity_model(rows(spark, made, "text string, grade int"))
    asked = rows(spark, [(g, " ".join(prose(900 + g, 20)) + " " + w) for g, w in enumerate(worse)] + [(9, None)])
    found = {r["doc_id"]: r["e"] for r in asked.select("doc_id", toxicity.expected_severity(F.col("text"), model).alias("e")).collect()}
    assert all(abs(found[g] - g) < 0.5 for g in range(4)) and len(model.thresholds) == 3 and found[9] < 1


def plain_kneser_ney(texts: list[str], asked: str, order: int = 4) -> float:
    """Mean surprise of a character by the textbook formulas, with dictionaries."""
    counts = {order: {}}
    for text in texts:
        text = " " * (order - 1) + text
        for k in range(order, len(text) + 1):
            gram = text[k - order:k]
            counts[order][gram] = counts[order].get(gram, 0) + 1
    for n in range(order - 1, 0, -1):
        counts[n] = {}
        for gram in counts[n + 1]:
            counts[n][gram[1:]] = counts[n].get(gram[1:], 0) + 1
    cuts = {}
    for n, level in counts.items():
        n1, n2, n3, n4 = (sum(c == k for c in level.values()) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2) if n1 else 0
        cuts[n] = ([min(max(c, 0.1), most) for c, most in zip((1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3), (0.9, 1.9, 2.9))]
                   if n1 and n2 and n3 and n4 else [0.5] * 3)

    def chance(gram: str) -> float:
        if not gram:
            return 1 / (len(counts[1]) + 1)
        level, shorter = counts[len(gram)], chance(gram[1:])
        same = {g: c for g, c in level.items() if g[:-1] == gram[:-1]}
        if not same:
            return shorter
        cut = {g: cuts[len(gram)][min(c, 3) - 1] for g, c in same.items()}
        total = sum(same.values())
        return (same.get(gram, 0) - cut.get(gram, 0)) / total + sum(cut.values()) / total * shorter

    text = " " * (order - 1) + asked
    return -sum(np.log(chance(text[k - order:k])) for k in range(order, len(text) + 1)) / len(asked)


@pytest.mark.parametrize("shard_grams", [10**6, 150])
def test_perplexity_equals_the_textbook(spark, monkeypatch, shard_grams):
    monkeypatch.setattr(perplexity, "SHARD_GRAMS", shard_grams)
    learned = [" ".join(prose(k, 12)) + "." for k in range(8)] + ["你好 über 10 Äpfel", "aaaa bbbb aaaa"]
    asked = [learned[0], "abc 你好", "unseen XYZ 😀!", "a", " ", learned[3] * 3]
    counts = perplexity.count_grams(rows(spark, [(t, k % 2) for k, t in enumerate(learned)] + [(None, 0), ("", 1)], "text string, half int"))
    model = perplexity.fit_perplexity_model(counts)
    assert (model.shards > 1) == (shard_grams == 150)
    data = rows(spark, [(k, t) for k, t in enumerate(asked)] + [(90, None), (91, ""), (92, asked[1])])
    found = {r["doc_id"]: r["p"] for r in perplexity.with_log_perplexity(data, F.col("text"), model, "p").collect()}
    assert found[90] is None and found[91] is None and found[92] == found[1]
    for k, text in enumerate(asked):
        assert found[k] == pytest.approx(plain_kneser_ney(learned, text), rel=1e-4)


def test_quality_keeps_prose_and_rejects_symbols(spark):
    made = [(k, " ".join(prose(k, 80)) + ".", "xx") for k in range(200)]
    made += [(1000, "THE!! END!! " * 60, "xx"), (1001, None, "xx"), (1002, " ".join(prose(999, 80)) + ".", None)]
    data = rows(spark, made, "doc_id long, text string, lang string")
    found = perplexity.assess_quality(data, data.where("doc_id < 150").select("doc_id")).select("doc_id", "keep").collect()
    keep = dict(map(tuple, found))
    assert sum(keep[k] for k in range(200)) >= 195
    assert (keep[1000], keep[1001], keep[1002]) == (False, False, True)


def test_one_trusted_text_does_not_reject_its_language(spark):
    made = [(k, " ".join(prose(k, 80)) + ".", "xx") for k in range(200)]
    made += [(1000 + k, " ".join(prose(1000 + max(k, 4), 80)) + ".", "yy") for k in range(40)]
    data = rows(spark, made, "doc_id long, text string, lang string")
    # The first five texts of the rare language are copies of one.
    trusted = data.where("doc_id < 150 OR doc_id BETWEEN 1000 AND 1004").select("doc_id")
    kept = perplexity.assess_quality(data, trusted).where("keep AND lang = 'yy'").count()
    assert kept >= 36


def test_every_trusted_text_is_learned(spark):
    made = [(k, " ".join(prose(k, 80)) + ".", "xx") for k in range(60)]
    made += [(1000 + k, " ".join(prose(k, 80, letters)) + ".", letters)
             for k in range(8) for letters in ("mnop", "qrst", "uvwx", "ijkl", "yzij", "klqr")]
    data = rows(spark, made, "doc_id long, text string, lang string")
    trusted = data.where("doc_id <= 1000").select("doc_id")   # one text of each rare language
    found = perplexity.assess_quality(data, trusted).where("doc_id >= 1000").collect()
    assert all(r["log_perplexity"] < 3 for r in found) and sum(r["keep"] for r in found) >= 44


def test_neighbours_reach_brute_force(spark):
    rng = np.random.default_rng(5)
    made = [(k, [float(x) for x in v]) for k, v in enumerate(rng.normal(size=(600, 16)))]
    made += [(1000 + k, made[3][1]) for k in range(50)]
    unusable = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (None, made[0][1])]
    data = rows(spark, made + unusable, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(data, F.col("vec_id") % 20 == 0, 10).collect()
    ids, vectors = np.array([k for k, _ in made]), np.array([v for _, v in made])
    right = total = 0
    for query in ids[ids % 20 == 0]:
        scores = vectors @ vectors[ids == query][0]
        best = [k for k in ids[np.lexsort((ids, -np.round(scores, 9)))] if k != query][:10]
        own = sorted((r["rank"], r["vec_id"]) for r in found if r["query_id"] == query)
        assert [k for k, _ in own] == list(range(1, 11))
        right, total = right + len({v for _, v in own} & set(best)), total + 10
    assert right >= 0.9 * total


@pytest.mark.parametrize("longest", [1, 100_000])
def test_neighbours_of_random_vectors_in_several_shards(spark, longest, monkeypatch):
    monkeypatch.setattr(neighbours.build_index, "__defaults__", (2500,))
    vectors = np.random.default_rng(6).normal(size=(6000, 64))
    vectors[17] *= longest
    data = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(data, F.col("vec_id") % 20 == 0).toPandas().groupby("query_id")["vec_id"].agg(set)
    asked = np.arange(0, 6000, 20)
    scores = vectors[asked] @ vectors.T
    scores[np.arange(len(asked)), asked] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    assert np.mean([len(found[q] & set(b.tolist())) / 20 for q, b in zip(asked, best)]) >= 0.9


def test_each_speaker_learns_from_own_words(spark):
    turns = [(1, 0, "system", "Scene."), (1, 1, "ann", "Hi <|end|>"), (1, 2, "bob", "Yes"), (1, 2, "bob", "Yes"),
             (1, 70, "ann", None), (None, 0, "ann", "lost"), (2, 0, None, "alone")]
    found = {(r["conv_id"], r["speaker"], r["part"]): r for r in perspectives.rotate_perspectives(
        rows(spark, turns, "conv_id long, turn long, role string, text string")).collect()}
    assert set(found) == {(1, "ann", 0), (1, "bob", 0), (1, "ann", 1), (1, "bob", 1), (2, "unknown", 0)}
    ann = found[1, "ann", 0]
    assert ann["text"] == ("<|system|>\nScene.<|end|>\n<|assistant|>\nHi < |end|><|end|>\n"
                           "<|user name=bob|>\nYes<|end|>\n")
    later = found[1, "bob", 1]
    assert later["text"].startswith("<|system|>\nScene.") and later["text"].endswith("<|user name=ann|>\n<|end|>\n")
    assert later["loss_spans"] == [] and (later["n_turns"], ann["n_turns"]) == (1, 3)
    assert [ann["text"][s["start"]:s["end"]] for s in ann["loss_spans"]] == ["Hi < |end|><|end|>\n"]
