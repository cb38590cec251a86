"""Personal data in texts, and the words beside it that would give it away.

Email, IP, card and phone numbers are found by their form.  A word that occurs in
the same documents as one such value again and again, and seldom in others, tells
a reader who is meant even after the value is gone.  How much it tells is measured over the
whole corpus: the information that the word carries about the value, as a share
of all the information that naming the value would give.  Words beyond one
threshold are generalised, beyond a higher one removed.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrolstat.operators.joins import broadcast_if_small
from enrolstat.session import materialize

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers keep the time linear on very long runs: each run is
# tried once from its start (or from the end of the match before it).
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_WORD = r"\p{L}{3,}"


def located(text: Column, pattern: Column | str) -> Column:
    """All matches of a pattern in a text: value, start and end in characters."""
    values, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, F.lit(pattern), -1)
    none = F.from_json(F.lit('{"at": 0, "found": []}'),
                       "at int, found array<struct<value: string, start: int, end: int>>")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.char_length(pair["gap"])
        end = start + F.char_length(pair["value"])
        return F.struct(end.alias("at"), F.array_append(state["found"], F.struct(
            pair["value"].alias("value"), start.alias("start"), end.alias("end"))).alias("found"))

    pairs = F.zip_with(values, F.slice(gaps, 1, F.size(values)),
                       lambda v, g: F.struct(v.alias("value"), g.alias("gap")))
    return F.aggregate(pairs, none, add)["found"]


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: every second digit from the right counts
    double, less 9 if that exceeds 9."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, k: F.when(
        k % 2 == 1, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    return F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike(
            "^(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "card":
        return F.when(F.char_length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    return F.char_length(digits).between(9, 15)


def _of_kind(text: Column, kind: int) -> Column:
    name = KINDS[kind]
    found = F.filter(located(text, _PATTERNS[name]), lambda m: _is_valid(name, m["value"]))
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end"), m["value"].alias("value")))


def personal_data(text: Column) -> Column:
    """The personal data in a whole text: start, kind (its place in KINDS), end
    and value, by start and then kind.  A null text has none."""
    none = F.from_json(F.lit("[]"), "array<struct<start: int, kind: int, end: int, value: string>>")
    two_digits = text.rlike(r"[0-9][\x20.-]?[0-9]")
    possible = {"email": F.contains(text, F.lit("@")), "ip": two_digits, "card": two_digits,
                "phone": F.contains(text, F.lit("+"))}
    return F.sort_array(F.concat(*[F.when(possible[name], _of_kind(text, kind)).otherwise(none)
                                   for kind, name in enumerate(KINDS)]))


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _words(text: Column) -> Column:
    """The different words of a text, as they are written."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)))


def _terms(text: Column) -> Column:
    """The different words of a text, whatever their case."""
    return F.array_distinct(F.transform(_words(text), F.lower))


def find_disclosures(documents: DataFrame, generalise_at: float = 0.7, remove_at: float = 0.9,
                     min_documents: int = 3, least_bits: float = 1.0, evidence_bits: float = 15.0) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): its personal data and the words
    that disclose it.

    Returns doc_id, ``row_key`` (a hash of doc_id and text), ``found`` (as
    ``personal_data`` gives it) and ``terms``, spans of words with ``removed``.  A
    word discloses a value if both occur in at least ``min_documents`` documents
    together and its information about the value reaches ``generalise_at`` of the
    value's own.  That information must also be ``least_bits`` at least, which twice
    the chance of meeting the value are, and ``evidence_bits`` over all documents
    that have both: a word tells nothing of a value that is in most documents, and
    rare words meet a value by chance.  Every word of every text counts, and a disclosing word is found
    wherever it stands in a document that names the value.  A null or empty text
    has no spans; repeated rows have equal ones.
    """
    text = F.col("text")
    keyed = documents.select("doc_id", "text", _row_key().alias("row_key"))
    rows = materialize(keyed.withColumn("found", personal_data(text))
                       .select("doc_id", "row_key", "found",
                               F.when(F.size("found") > 0, _terms(text)).alias("words")), "personal-data")

    # Values named in too few documents have no disclosing words.
    entities = F.array_distinct(F.transform("found", lambda m: F.sha2(F.lower(m["value"]), 256)))
    value = (rows.where(F.size("found") > 0).select("row_key", F.explode(entities).alias("entity"))
             .groupBy("row_key", "entity").agg(F.count("*").alias("copies")))
    named = materialize(value.groupBy("entity").agg(F.sum("copies").alias("named"), F.count("*").alias("documents"))
                        .where(F.col("documents") >= min_documents).drop("documents"), "values")
    value = materialize(value.join(broadcast_if_small(named), "entity"), "named-values")
    mentions = (rows.join(broadcast_if_small(value.select("row_key").distinct()), "row_key", "left_semi")
                .select("row_key", F.explode("words").alias("term")))

    # In how many documents a word is used at all.
    common = mentions.groupBy("term").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents).select("term")
    common = materialize(common, "words")
    used = materialize(documents.select(F.explode(_terms(text)).alias("term"))
                       .join(broadcast_if_small(common), "term", "left_semi")
                       .groupBy("term").agg(F.count("*").alias("used")), "word-uses")

    # Even if it stood in all documents that name the value, a word used in too
    # many others could not disclose it: such pairs are left out before counting.
    chance = F.col("named") / F.lit(float(rows.count() + 1))
    most = F.least(F.lit(1.0), F.col("named") / F.col("used"))
    possible = (most >= 0.999 * F.pow(chance, F.lit(1 - generalise_at))) & (most >= 0.999 * 2 ** least_bits * chance)
    pairs = materialize(mentions.join(broadcast_if_small(used), "term").join(value, "row_key").where(possible),
                        "word-pairs")
    share = 1 + F.log(F.col("together") / F.col("used")) / -F.log(chance)
    disclosing = (pairs.groupBy("entity", "term", "named", "used")
                  .agg(F.count("*").alias("together"), F.round(F.sum(1 / F.col("copies"))).alias("documents"))
                  .where(F.col("documents") >= min_documents).withColumn("share", share)
                  .withColumn("bits", F.log2(F.col("together") / F.col("used") / chance))
                  .where((F.col("share") >= generalise_at) & (F.col("bits") >= least_bits)
                         & (F.col("bits") * F.col("documents") >= evidence_bits))
                  .select("entity", "term", (F.col("share") >= remove_at).alias("removed")))
    told = materialize(pairs.join(disclosing, ["entity", "term"])
                       .groupBy("row_key", "term").agg(F.max("removed").alias("removed"))
                       .groupBy("row_key").agg(F.collect_list("term").alias("told"),
                                               F.collect_list(F.when(F.col("removed"), F.col("term"))).alias("gone")),
                       "disclosing-words")

    # All places of these words, but for those inside the values themselves.
    written = F.filter(_words(text), lambda w: F.array_contains("told", F.lower(w)))
    places = located(text, F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(written, "|"), F.lit(r")(?!\p{L})")))
    outside = F.filter(places, lambda w: ~F.exists("found", lambda m: (m["start"] < w["end"]) & (w["start"] < m["end"])))
    terms = F.transform(outside, lambda w: F.struct(
        w["start"].alias("start"), w["end"].alias("end"), F.array_contains("gone", F.lower(w["value"])).alias("removed")))
    found = rows.join(told, "row_key").select("row_key", "found", "told", "gone").dropDuplicates(["row_key"])
    terms = (keyed.select("row_key", "text").join(broadcast_if_small(found), "row_key")
             .select("row_key", terms.alias("terms")).dropDuplicates(["row_key"]))
    none = F.from_json(F.lit("[]"), "array<struct<start: int, end: int, removed: boolean>>")
    return (rows.select("doc_id", "row_key", "found").join(terms, "row_key", "left")
            .withColumn("terms", F.coalesce("terms", none)))


def sanitise(documents: DataFrame, **thresholds) -> DataFrame:
    """``documents`` (doc_id, text and any others) with personal data replaced by
    its kind, as in ``[EMAIL]``, and disclosing words by ``[WORD]`` or nothing.
    Other columns stay, whatever their names."""
    found = find_disclosures(documents, **thresholds).where((F.size("found") > 0) | (F.size("terms") > 0))
    labels = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    spans = F.sort_array(F.concat(
        F.transform("found", lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"),
                                                F.get(labels, m["kind"]).alias("label"))),
        F.transform("terms", lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"),
                                                F.when(t["removed"], "").otherwise("[WORD]").alias("label")))))
    cuts = materialize(found.select(F.col("row_key").alias("_key"), spans.alias("_spans")).dropDuplicates(["_key"]),
                       "cuts")
    text, none = F.col("row.text"), F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def add(state: Column, span: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        label = F.when(span["start"] >= state["at"], span["label"]).otherwise("")   # else it overlaps the last
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.concat(state["text"], kept, label).alias("text"))

    done = F.aggregate("_spans", none, add)
    rest = F.substring(text, done["at"] + 1, F.char_length(text))
    clean = F.when(F.col("_spans").isNull(), text).otherwise(F.concat(done["text"], rest))
    return (documents.select(F.struct(*documents.columns).alias("row"), _row_key().alias("_key"))
            .join(broadcast_if_small(cuts), "_key", "left")
            .select(F.col("row").withField("text", clean).alias("row")).select("row.*"))


def disclosure_report(documents: DataFrame) -> DataFrame:
    """Per row of ``documents``: how many values of each kind it has, a digest of
    their places, and the places of all spans as ``kind:start:end``."""
    names = F.array(*[F.lit(k) for k in (*KINDS, "term")])

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda m: F.concat_ws(
            ":", F.get(names, m["kind"]), m["start"], m["end"])), ",")

    base = F.transform("found", lambda m: F.struct(m["start"].alias("start"), m["kind"].alias("kind"), m["end"].alias("end")))
    terms = F.transform("terms", lambda t: F.struct(t["start"].alias("start"), F.lit(len(KINDS)).alias("kind"),
                                                    t["end"].alias("end")))
    kinds = F.transform("found", lambda m: m["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}")
              for k, name in enumerate(KINDS)]
    return find_disclosures(documents).select(
        "doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.sort_array(F.concat(base, terms))).alias("spans"))
