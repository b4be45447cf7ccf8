"""Language identification in two steps: the language family first, then the languages within it.

A family is predicted by logistic regression; closely related languages are told apart by one
linear support vector machine per pair. All models see the relative frequencies of hashed
groups of one to three bytes of the lower-cased text, so any script works.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ledgerlake.llm.texts import LOWER, byte_set, sums_by_row, text_chunks

FEATURES = 2048
# Texts per language that the models are fitted on, about.
SAMPLE_PER_LANGUAGE = 1500
# Each solver stops when a pass improves its objective by less than this share, or at the latest after MOST_PASSES.
TOLERANCE, MOST_PASSES = 1e-4, 200
UNDETERMINED = "und"
# ISO 639-1 codes of widespread languages by family; others are families of their own.
FAMILIES = {
    "germanic": "en de nl af sv da no nb nn is fy lb yi",
    "romance": "fr es it pt ro ca gl oc la",
    "slavic": "ru uk be pl cs sk bg mk sr hr bs sl",
    "indic": "hi bn ur mr gu pa ne si or as sa",
    "semitic": "ar he mt am ti",
    "turkic": "tr az kk ky uz tk tt",
    "uralic": "fi et hu",
    "dravidian": "ta te kn ml",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
# Digits, marks and white space all count as one blank.
_BLANK = byte_set((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def slots(data: np.ndarray) -> list[np.ndarray]:
    """The feature slots of the groups of one, two and three bytes that begin at each byte."""
    folded = np.where(_BLANK[data], np.uint8(32), LOWER[data]).astype(np.uint32)
    padded = np.concatenate([folded, np.full(2, 32, np.uint32)])
    n = len(data)
    two = padded[:n] << np.uint32(8) | padded[1:n + 1]
    three = two << np.uint32(8) | padded[2:n + 2]
    mix, shift = np.uint32(2654435761), np.uint32(32 - FEATURES.bit_length() + 1)
    return [((code + np.uint32(k << 24)) * mix) >> shift for k, code in enumerate((folded, two, three))]


def frequencies(docs: DataFrame) -> DataFrame:
    """``docs`` with the text replaced by the array ``frequencies``; meant for a bounded sample."""
    names = [c for c in docs.columns if c != "text"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, data, offsets in text_chunks(batch.column("text")):
                groups = slots(data)
                for a, b in zip(offsets[:-1], offsets[1:]):
                    total = sum(np.bincount(g[a:b], minlength=FEATURES) for g in groups)
                    found.append(total / max(1, 3 * (b - a)) * 100)
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in names] + [pa.array(found, pa.list_(pa.float64()))], [*names, "frequencies"])

    return docs.mapInArrow(count, docs.select(*names).schema.add("frequencies", ArrayType(DoubleType())))


class LanguageModel:
    """Weights of the family model and of one machine per pair of languages of a family."""

    def __init__(self, families: list[list[str]], family: np.ndarray, pairs: dict[tuple[str, str], np.ndarray]):
        self.families, self.family, self.pairs = families, family, pairs
        self.weights = np.vstack([family, *pairs.values()]).astype(np.float64)

    @classmethod
    def fit(cls, spark: SparkSession, labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
        """Learn from rows with ``text`` and ``lang``; those where either is null teach nothing.

        Fitted on about ``per_language`` rows of each language, taken by a hash of the text.
        """
        labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
        known = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
        groups: dict[str, list[str]] = {}
        for lang in sorted(known):
            groups.setdefault(FAMILY_OF.get(lang.split("-")[0].lower(), lang), []).append(lang)
        families = [groups[f] for f in sorted(groups)]
        constant = np.append(np.zeros(FEATURES), 0.0)
        if len(known) < 2:
            return cls(families, np.tile(constant, (len(families), 1)), {})
        share = F.create_map(*[F.lit(x) for lang, n in known.items() for x in (lang, min(1.0, per_language / n))])
        sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
        # All tasks read the table; the few rows that they find are then gathered for the solvers.
        sample = sample.repartition(8)
        number = F.create_map(*[F.lit(x) for k, f in enumerate(families) for lang in f for x in (lang, float(k))])
        rows = (frequencies(sample).select("lang", number[F.col("lang")].alias("label"), array_to_vector("frequencies").alias("features"))
                .coalesce(4).checkpoint())
        family = np.tile(constant, (len(families), 1))
        if len(families) > 1:
            fitted = LogisticRegression(maxIter=MOST_PASSES, tol=TOLERANCE, regParam=1e-3, family="multinomial").fit(rows)
            family = np.column_stack([fitted.coefficientMatrix.toArray(), fitted.interceptVector.toArray()])
        pairs = {}
        for languages in families:
            for a, b in combinations(languages, 2):
                two = rows.where(F.col("lang").isin(a, b)).withColumn("label", (F.col("lang") == a).cast("double"))
                machine = LinearSVC(maxIter=MOST_PASSES, tol=TOLERANCE, regParam=1e-3).fit(two)
                pairs[a, b] = np.append(machine.coefficients.toArray(), machine.intercept)
        return cls(families, family, pairs)

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and score of every text of a chunk."""
        groups, n = slots(data), np.maximum(1, 3 * np.diff(offsets))
        margins = np.stack([sums_by_row(sum(w[g] for g in groups), offsets) / n * 100 + w[-1] for w in self.weights])
        family = np.exp(margins[:len(self.families)] - margins[:len(self.families)].max(0))
        family /= family.sum(0)
        best = family.argmax(0)
        out, score = np.empty(len(n), object), family.max(0)
        machines = dict(zip(self.pairs, 1 / (1 + np.exp(-2 * np.clip(margins[len(self.families):], -50, 50)))))
        for k, languages in enumerate(self.families):
            votes = np.zeros((len(languages), len(n)))
            for (a, b), sure in machines.items():
                if a in languages:
                    votes[languages.index(a)] += sure
                    votes[languages.index(b)] += 1 - sure
            mine = best == k
            out[mine] = np.array(languages, object)[votes.argmax(0)][mine]
            score[mine] *= (votes.max(0) / max(1, len(languages) - 1) if len(languages) > 1 else np.ones(len(n)))[mine]
        return out, score


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (0 to 1), from the whole text alone.

    Texts that are null or hold no letter are ``und`` with score 0, and so is every text if the
    model has learned no language. Columns of these names are replaced.
    """
    names = [c for c in docs.columns if c not in ("lang_pred", "lang_score")]
    docs = docs.select(*names, F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lang_pred"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_chunks(batch.column("text")):
                part = batch.slice(at, len(offsets) - 1)
                found, score = model.predict(data, offsets) if model.families else (np.full(len(part), UNDETERMINED, object), np.zeros(len(part)))
                letters = part.column("lang_pred").to_numpy(zero_copy_only=False).astype(bool)
                found[~letters], score[~letters] = UNDETERMINED, 0.0
                yield pa.RecordBatch.from_arrays([part.column(c) for c in names] + [pa.array(found, pa.string()), pa.array(score)], [*names, "lang_pred", "lang_score"])

    return docs.mapInArrow(predict, docs.select(*names).schema.add("lang_pred", "string").add("lang_score", "double"))
