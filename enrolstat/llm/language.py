"""Language identification in two steps: the family, then the language in it.

Texts are described by how often they use each group of three bytes.  Linear
support vector machines tell the families apart, one against the rest; within
a family, one machine for each pair of languages decides and the language with
most votes wins.  Close languages are thus told apart by what differs between
them, not by what sets their family off from others.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrolstat.llm.texthash import byte_slices

UNKNOWN = "und"
FEATURES = 1 << 12

# ISO 639-1 codes of languages by family; a code that is not listed is a family
# of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nl nn no nb sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt uz",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "iranian": "fa ku ps tg",
    "dravidian": "kn ml ta te",
    "semitic": "am ar he mt",
    "austronesian": "id jv mg ms tl",
}


def family_of(language: str) -> str:
    base = language.lower().replace("_", "-").split("-")[0]
    return next((f for f, codes in FAMILIES.items() if base in codes.split()), language)


def _grams(texts: pa.Array):
    """First row, start of each row, and the feature of the three bytes that
    begin at each byte, of the texts in lower case; a last value marks none."""
    for row, data, rows in byte_slices(pc.utf8_lower(texts.cast(pa.large_string()))):
        code = np.full(len(data), FEATURES, np.int32)
        wide = data.astype(np.uint32)
        key = (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(2654435761)
        code[:-2] = key >> np.uint32(20)
        for end in rows[1:]:
            code[max(end - 2, 0):end] = FEATURES
        yield row, rows, code


def profiles(texts: pa.Array) -> np.ndarray:
    """Share of each feature in each text."""
    out = np.zeros((len(texts), FEATURES), np.float32)
    for row, rows, code in _grams(texts):
        for k in range(len(rows) - 1):
            counts = np.bincount(code[rows[k]:rows[k + 1]], minlength=FEATURES + 1)[:FEATURES]
            out[row + k] = counts / max(counts.sum(), 1)
    return out


def fit_svm(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights, the last one constant, of a linear support vector machine.

    Squared hinge loss with an equal share for either class, minimised by
    accelerated gradient steps.
    """
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    rate = 0.5 / (float(share @ np.einsum("ij,ij->i", x, x)) + penalty)
    for k in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (penalty * ahead - 2 * (share * slack * y) @ x)
        ahead, w = new + k / (k + 3) * (new - w), new
    return w


@dataclass
class LanguageModel:
    """Machines side by side: a column for each family, then for each pair."""
    languages: list[str]
    families: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray
    constants: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        margins = np.tile(self.constants, (len(texts), 1))
        for row, rows, code in _grams(texts):
            full = np.flatnonzero(np.diff(rows))
            if len(full):
                grams = np.maximum(np.diff(rows)[full] - 2, 1)
                sums = np.add.reduceat(self.weights[code], rows[full], axis=0, dtype=np.float64)
                margins[row + full] += sums / grams[:, None]
        of = np.array([self.families.index(family_of(name)) for name in self.languages])
        family = margins[:, :len(self.families)].argmax(1)
        sure = _logistic(margins[np.arange(len(texts)), family])
        votes = np.where(of == family[:, None], 0.0, -np.inf)
        least = np.full((len(texts), len(self.languages)), np.inf)
        for (a, b), margin in zip(self.pairs, margins[:, len(self.families):].T):
            votes[:, a] += (margin > 0) + 1e-3 * np.tanh(margin)
            votes[:, b] += (margin <= 0) - 1e-3 * np.tanh(margin)
            least[:, a] = np.minimum(least[:, a], margin)
            least[:, b] = np.minimum(least[:, b], -margin)
        best = votes.argmax(1)
        return ([self.languages[k] for k in best],
                sure * _logistic(least[np.arange(len(texts)), best]))


def _logistic(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-3 * np.clip(margin, -10, 10)))


def fit_language_model(labelled: DataFrame, per_language: int = 800) -> LanguageModel | None:
    """Learn from ``labelled`` (text, lang); rows without either are left out.

    The machines are fitted on the driver to a sample of about
    ``per_language`` texts of each language, chosen by a checksum of the text.
    None if no language has a text.
    """
    rows = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL AND text rlike '\\\\p{L}'")
    found = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not found:
        return None
    shares = F.create_map(*[F.lit(x) for name, n in found.items() for x in (name, min(1.0, per_language / n))])
    chosen = F.crc32("text") / float(1 << 32) < shares[F.col("lang")]

    def describe(batches):
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                yield pa.RecordBatch.from_arrays(
                    [part["lang"], pa.array([p.astype(np.float16).tobytes() for p in 256 * profiles(part["text"])],
                                            pa.binary())], ["lang", "profile"])

    sample = rows.where(chosen).mapInArrow(describe, "lang string, profile binary").toArrow()
    names = np.array(sample["lang"].to_pylist(), object)
    x = np.frombuffer(b"".join(sample["profile"].to_pylist()), np.float16).astype(np.float32).reshape(-1, FEATURES)
    order = np.lexsort((x[:, :64].sum(1), names))   # tasks finish in any order
    names, x = names[order], np.hstack([x[order], np.ones((len(names), 1), np.float32)])

    languages = sorted(set(names))
    families = sorted({family_of(name) for name in languages})
    group = np.array([family_of(name) for name in names])
    pairs = [(a, b) for a, b in combinations(range(len(languages)), 2)
             if family_of(languages[a]) == family_of(languages[b])]
    machines = [fit_svm(x, group == f) for f in families]
    for a, b in pairs:
        own = (names == languages[a]) | (names == languages[b])
        machines.append(fit_svm(x[own], names[own] == languages[a]))
    weights = np.array(machines).T
    return LanguageModel(languages, families, pairs,
                         np.vstack([256 * weights[:-1], np.zeros((1, weights.shape[1]))]).astype(np.float32),
                         weights[-1].astype(np.float64))


def predict_language(text: Column, model: LanguageModel | None) -> Column:
    """Struct of ``lang_pred`` and ``score`` (0 to 1) for each whole text.

    A text that is null or has no letter is ``und`` with score 0, as is any text
    if there is no model.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = model.predict(texts)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)],
                                          ["lang_pred", "score"])

    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(unknown)
