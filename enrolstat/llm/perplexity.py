"""Quality by perplexity under an n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model over groups of four
characters, just as they are written.  Counts, context totals and the
probabilities of shorter n-grams are tables sharded by n-gram, which joins bring
together; they grow with the trusted text.  To score a text, its n-grams are joined
with those of the model.  A task looks them up in one shard at a time, which holds
all that follows certain characters, so that no task needs the whole model.

A text is rejected when its perplexity lies above what trusted text of its language
reaches, or below it, as that of endlessly repeated text can.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrolstat.llm.texthash import text_slices
from enrolstat.operators.joins import broadcast_if_small
from enrolstat.session import materialize

ORDER = 4
# N-grams in one shard of the model, some 60 MB in every executor.
SHARD_GRAMS = 4_000_000
# Texts are looked up in slices of about this many bytes.
SLICE_BYTES = 1 << 19
# A text of this many characters counts half towards its deviation.
STEADY_CHARS = 200
# With this many different texts of a language, its limits move out by their full
# distance, and count as much as those of all languages together.
FEW_TEXTS = 10

# Odd factors for the characters of an n-gram, the last one first.
_FACTORS = np.random.default_rng(4).integers(1, 2**63, ORDER, dtype=np.uint64) | np.uint64(1)


def _hashes(points: np.ndarray, at: np.ndarray, order: int) -> np.ndarray:
    """Hash of the ``order`` characters that end at each place."""
    total = np.zeros(len(at), np.uint64)
    for k in range(order):
        total += (points[at - k].astype(np.uint64) + np.uint64(1)) * _FACTORS[k]
    return total


def _characters(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For some texts at a time: number of the first, length of each, all code
    points, and where each character is.  White space stands before a text."""
    for row, some in text_slices(texts, SLICE_BYTES):
        lead = " " * (ORDER - 1)
        points = np.frombuffer((lead + lead.join(some)).encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.array([len(t) for t in some])
        inside = np.ones(len(points), bool)
        starts = np.cumsum(lengths + ORDER - 1) - lengths - ORDER + 1
        for k in range(ORDER - 1):
            inside[starts + k] = False
        yield row, lengths, points, np.flatnonzero(inside)


def count_grams(texts: DataFrame) -> DataFrame:
    """Occurrences (``n``) of every n-gram (``gram``) of highest order in the
    column ``text``, for each ``half`` (0 or 1).  Every slice of text adds up its own
    before anything is shuffled."""
    def count(batches):
        for batch in batches:
            halves = batch["half"].to_numpy()
            for row, lengths, points, at in _characters(batch["text"]):
                half = np.repeat(halves[row:row + len(lengths)], lengths)
                for k in (0, 1):
                    own = at[half == k]
                    _, which, n = np.unique(_hashes(points, own, ORDER), return_inverse=True, return_counts=True)
                    place = np.empty(len(n), np.int64)
                    place[which] = own
                    letters = points[place[:, None] + np.arange(1 - ORDER, 1)]
                    joined = letters.tobytes().decode("utf-32-le", "replace")
                    grams = [joined[i:i + ORDER] for i in range(0, len(joined), ORDER)]
                    yield pa.RecordBatch.from_arrays([pa.array(grams, pa.string()), pa.array(np.full(len(n), k, np.int32)),
                                                      pa.array(n.astype(np.int64))], ["gram", "half", "n"])

    return (texts.where("text IS NOT NULL").select("text", F.col("half").cast("int"))
            .mapInArrow(count, "gram string, half int, n long").groupBy("gram", "half").agg(F.sum("n").alias("n")))


@dataclass(frozen=True)
class PerplexityModel:
    """A fitted model: ``grams`` has the log ``value`` of the probability of each
    n-gram's last character after the others, and that of the share that a context
    (``reserve``) keeps for characters not seen after it.  ``unknown`` is that of a
    character never seen."""
    grams: DataFrame
    unknown: float
    shards: int

    def shard(self, k: int) -> PerplexityShard:
        """All n-grams whose last but one character belongs to shard ``k``."""
        last = F.when(F.col("reserve"), F.substring("gram", -1, 1)).otherwise(F.substring("gram", -2, 1))
        single = (F.char_length("gram") == 1) & ~F.col("reserve")
        own = self.grams.where(single | (F.ascii(last) % self.shards == k)).toArrow()
        tables = {}
        reserve, gram, value = (own[c].to_numpy() for c in ("reserve", "gram", "value"))
        sizes = np.array([len(g) for g in gram], np.int64)
        for kept in (False, True):
            for order in range(1, ORDER + 1):
                rows = np.flatnonzero((sizes == order) & (reserve == kept))
                points = np.frombuffer("".join(gram[rows]).encode("utf-32-le"), np.uint32)
                hashes = _hashes(points, np.arange(len(rows)) * order + order - 1, order)
                by_hash = np.argsort(hashes)
                tables[kept, order] = hashes[by_hash], value[rows][by_hash].astype(np.float32)
        return PerplexityShard(tables, self.unknown, k, self.shards)


@dataclass(frozen=True)
class PerplexityShard:
    tables: dict[tuple[bool, int], tuple[np.ndarray, np.ndarray]]
    unknown: float
    number: int
    shards: int

    def surprise(self, points: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Minus the log probability of each character after those before it; 0 for
        characters that another shard knows about."""
        total = np.zeros(len(at))
        left = np.flatnonzero(points[at - 1] % self.shards == self.number)
        for order in range(ORDER, 0, -1):
            known, value = self._find(False, order, points, at[left])
            total[left[known]] -= value
            left = left[~known]
            if order > 1:   # an unseen n-gram takes its context's reserved share of the shorter one's chance
                known, value = self._find(True, order - 1, points, at[left] - 1)
                total[left[known]] -= value
        total[left] -= self.unknown
        return total

    def _find(self, reserve: bool, order: int, points: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which places have an n-gram of the table, and the values of those."""
        hashes, values = self.tables[reserve, order]
        if not len(hashes):
            return np.zeros(len(at), bool), np.empty(0)
        wanted = _hashes(points, at, order)
        place = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
        known = hashes[place] == wanted
        return known, values[place[known]]


def fit_perplexity_model(counts: DataFrame) -> PerplexityModel:
    """Learn from the ``counts`` (gram, n) of trusted text.  Without any text every
    character is equally likely."""
    level = materialize(counts.groupBy("gram").agg(F.sum("n").alias("n")), "gram-counts")
    levels = {ORDER: level}
    for order in range(ORDER - 1, 0, -1):
        # A shorter n-gram counts once for each different character before it.
        level = level.groupBy(F.substring("gram", 2, order).alias("gram")).agg(F.count("*").alias("n"))
        level = levels[order] = materialize(level, "gram-counts")

    unseen, shorter, found = 1 / (levels[1].count() + 1), None, []
    for order in range(1, ORDER + 1):
        cut = _discount(levels[order])
        level = levels[order].select("gram", "n", cut.alias("cut"), F.substring("gram", 1, order - 1).alias("context"),
                                     F.substring("gram", 2, order - 1).alias("shorter"))
        contexts = level.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("cut") / F.sum("n")).alias("reserved"))
        seen = level.join(contexts, "context")
        if order == 1:
            seen = seen.withColumn("p", F.lit(unseen))
            unseen *= next((r["reserved"] for r in contexts.collect()), 1.0)
        else:
            seen = seen.join(shorter.withColumnRenamed("gram", "shorter"), "shorter")
            found.append(contexts.select(F.lit(True).alias("reserve"), F.col("context").alias("gram"), F.log("reserved").alias("value")))
        p = (F.col("n") - F.col("cut")) / F.col("total") + F.col("reserved") * F.col("p")
        shorter = materialize(seen.select("gram", p.alias("p")), "gram-chances")
        found.append(shorter.select(F.lit(False).alias("reserve"), "gram", F.log("p").alias("value")))
    grams = found[0]
    for more in found[1:]:
        grams = grams.unionByName(more)
    grams = materialize(grams, "perplexity-model")
    return PerplexityModel(grams, math.log(unseen), grams.count() // SHARD_GRAMS + 1)


def _discount(level: DataFrame) -> Column:
    """What is taken off the count of an n-gram that is seen once, twice or more
    often.  The three discounts follow from how many are seen one to four times."""
    times = {r["n"]: r["grams"] for r in level.where("n <= 4").groupBy("n").agg(F.count("*").alias("grams")).collect()}
    n1, n2, n3, n4 = (times.get(k, 0) for k in (1, 2, 3, 4))
    if n1 and n2 and n3 and n4:
        y = n1 / (n1 + 2 * n2)
        cuts = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
        cuts = [min(max(c, 0.1), k) for k, c in zip((0.9, 1.9, 2.9), cuts)]
    else:
        cuts = [0.5, 0.5, 0.5]
    return F.when(F.col("n") == 1, cuts[0]).when(F.col("n") == 2, cuts[1]).otherwise(cuts[2])


def with_log_perplexity(texts: DataFrame, text: Column, model: PerplexityModel, name: str) -> DataFrame:
    """``texts`` with the mean surprise of a character of each whole ``text``, in
    nats, as ``name``; null for a text that is null or empty.

    Every executor holds one shard of the model at a time.  If there are several,
    what each says of a text is stored and then added up.
    """
    context = texts.sparkSession.sparkContext
    if model.shards == 1:
        return texts.withColumn(name, _mean_surprise(text, context.broadcast(model.shard(0))))
    key, parts = F.struct(F.xxhash64(text), F.hash(text)), []
    for k in range(model.shards):
        shard = context.broadcast(model.shard(k))
        parts.append(materialize(texts.select(key.alias("_text_key"), _mean_surprise(text, shard).alias("_part"))
                                 .dropDuplicates(["_text_key"]), "surprise"))
        shard.destroy()
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    total = every.groupBy("_text_key").agg(F.sum("_part").alias(name))
    return texts.withColumn("_text_key", key).join(total, "_text_key", "left").drop("_text_key")


def _mean_surprise(text: Column, shard: Broadcast) -> Column:
    @F.arrow_udf("double")
    def surprise(texts: pa.Array) -> pa.Array:
        known, out = shard.value, np.full(len(texts), np.nan)
        for row, lengths, points, at in _characters(texts):
            full = np.flatnonzero(lengths)
            if len(full):
                # Every different n-gram of the slice is looked up once, at any of its places.
                grams, which = np.unique(_hashes(points, at, ORDER), return_inverse=True)
                place = np.empty(len(grams), np.int64)
                place[which] = at
                starts = (np.cumsum(lengths) - lengths)[full]
                out[row + full] = np.add.reduceat(known.surprise(points, place)[which], starts) / lengths[full]
        return pa.array(out, from_pandas=True)

    return surprise(text)


def _deviation(log_perplexity: Column | str, usual: Column | str, chars: Column | str = "chars") -> Column:
    """How far a perplexity lies from the usual one; less for short texts, whose
    mean rests on few characters."""
    log_perplexity, usual, chars = (F.col(c) if isinstance(c, str) else c for c in (log_perplexity, usual, chars))
    return (log_perplexity - usual) * chars / (chars + STEADY_CHARS)


def language_limits(trusted: DataFrame, quantile: float, slack: float) -> DataFrame:
    """Per ``lang``, and once for all languages together (``lang`` null), what is
    usual among ``trusted`` texts and how far from it is accepted.

    ``learned`` is the log perplexity of a text by a model that has learned it,
    ``fresh`` by one that has not; equally good new text lies between the two.
    ``least`` is therefore the lowest accepted deviation from the usual
    ``learned`` one, and ``most`` the highest from the usual ``fresh`` one.  Both
    are quantiles, moved outwards by ``slack`` times the distance between the low
    and the high one.  Few texts say little about how far good ones go, so the
    fewer there are, the further out the limits move, and the more they follow
    those of all languages.  Copies of a text (``key``, of ``chars`` characters)
    count once, and its two scores may be in different rows.
    """
    scored = materialize(trusted.groupBy("lang", "key", "chars").agg(F.max("learned").alias("learned"),
                                                                     F.max("fresh").alias("fresh"))
                         .where("learned IS NOT NULL"), "trusted-texts")
    each = F.explode(F.array_distinct(F.array("lang", F.lit(None).cast("string")))).alias("lang")
    scored = scored.select(each, "learned", "fresh", "chars")
    usual = scored.groupBy("lang").agg(*[F.percentile_approx(c, 0.5, 10000).alias(f"usual_{c}")
                                         for c in ("learned", "fresh")])

    def spread(name: str) -> Column:
        return F.percentile_approx(_deviation(name, f"usual_{name}"), [1 - quantile, quantile], 10000)

    def moved(name: str, end: int) -> Column:
        low, high = F.element_at(name, 1), F.element_at(name, 2)
        return (high if end > 0 else low) + end * F.col("slack") * (high - low)

    own = materialize(
        scored.join(broadcast_if_small(usual), scored["lang"].eqNullSafe(usual["lang"])).drop(usual["lang"])
        .groupBy("lang", "usual_learned", "usual_fresh")
        .agg(spread("learned").alias("learned"), spread("fresh").alias("fresh"),
             (slack + FEW_TEXTS / F.count("*")).alias("slack"),
             (F.count("*") / (F.count("*") + FEW_TEXTS)).alias("weight"))
        .select("lang", "usual_learned", "usual_fresh", "weight", moved("learned", -1).alias("least"),
                moved("fresh", 1).alias("most")), "own-limits")
    pooled = own.where("lang IS NULL").select(F.col("least").alias("_least"), F.col("most").alias("_most"))
    weight = F.when(F.col("lang").isNull(), 1.0).otherwise(F.col("weight"))
    return own.crossJoin(F.broadcast(pooled)).select("lang", "usual_learned", "usual_fresh", *[
        (weight * F.col(c) + (1 - weight) * F.col(f"_{c}")).alias(c) for c in ("least", "most")])


def assess_quality(documents: DataFrame, trusted_ids: DataFrame, quantile: float = 0.995,
                   slack: float = 0.25) -> DataFrame:
    """``documents`` (doc_id, text, lang and any others) with ``log_perplexity``
    and ``keep``.

    Documents whose doc_id is in ``trusted_ids`` are trusted.  The model learns
    from all of them.  Since text that a model has learned surprises it less than
    equally good new text, each half of them is also scored by a model of the
    other half, to set the limits; copies of a text are in the same half.  A
    language without trusted text, or a null one, is held to the limits of all
    languages together.  A null or empty text is not kept.  Columns of the two
    new names are replaced.
    """
    documents = documents.drop("log_perplexity", "keep")
    half = F.pmod(F.xxhash64("text"), F.lit(2))
    ids = broadcast_if_small(trusted_ids.select("doc_id").where("doc_id IS NOT NULL"))
    trusted = documents.select("doc_id", "text", "lang", half.alias("half")).join(ids, "doc_id", "left_semi")
    counts = materialize(count_grams(trusted), "half-counts")

    def scores(texts: DataFrame, model: PerplexityModel, name: str) -> DataFrame:
        return materialize(with_log_perplexity(texts, F.col("text"), model, name).select(
            "lang", F.xxhash64("text").alias("key"), F.char_length("text").alias("chars"), name), "trusted-scores")

    model = fit_perplexity_model(counts)
    scored = scores(trusted, model, "learned")
    for k in (0, 1):
        other = fit_perplexity_model(counts.where(F.col("half") != k))
        scored = scored.unionByName(scores(trusted.where(F.col("half") == k), other, "fresh"), allowMissingColumns=True)
    limits = materialize(language_limits(scored, quantile, slack), "perplexity-limits")
    pooled = limits.where("lang IS NULL").first()
    names = ("usual_learned", "usual_fresh", "least", "most")
    bounds = {c: F.coalesce(F.col(f"limit.{c}"), F.lit(pooled[c] if pooled else None).cast("double")) for c in names}
    own = broadcast_if_small(limits.where("lang IS NOT NULL").select(
        F.col("lang").alias("_lang"), F.struct(*names).alias("limit")))
    text = F.col("row.text")
    chars = F.char_length(text)
    kept = ((_deviation("log_perplexity", bounds["usual_learned"], chars) >= bounds["least"])
            & (_deviation("log_perplexity", bounds["usual_fresh"], chars) <= bounds["most"]))
    rows = documents.select(F.struct(*documents.columns).alias("row"))
    return (with_log_perplexity(rows, text, model, "log_perplexity")
            .join(own, F.col("row.lang") == F.col("_lang"), "left")
            .withColumn("keep", F.coalesce(kept, F.lit(False)))
            .select("row.*", "log_perplexity", "keep"))
