"""Identify a text's language: first its family, then the language within it.

A logistic model picks the language family; within a family, linear support
vector machines separate every two languages, and the language that wins most
of them is predicted.  Close relatives are thus told apart by models that see
nothing else.  Features are the hashed letter trigrams of the whole text.

The models are fitted on a bounded sample of labelled rows, about
``sample_per_language`` of each language, chosen by a hash of their ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Language families by ISO 639-1 code.  A language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca co es fr gl it la oc pt rm ro sc",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd gv kw",
    "uralic": "et fi hu se",
    "turkic": "az ba kk ky tk tr tt ug uz",
    "indo-aryan": "as bn gu hi mr ne or pa sa sd si ur",
    "iranian": "fa ku ps tg",
    "dravidian": "kn ml ta te",
    "semitic": "am ar he mt ti",
    "malayo-polynesian": "id jv mg ms mi su tl",
    "sinitic": "zh",
}
UNDETERMINED = "und"
FEATURE_BITS = 12
FEATURES = 1 << FEATURE_BITS
#: Letters hashed at a time, which bounds the memory that a long text takes.
CHUNK = 1 << 20
IS_LETTER = np.array([chr(c).isalpha() for c in range(1 << 16)])


def family_of(language: str) -> str:
    """The family of a language code; region suffixes as in ``pt-BR`` are ignored."""
    code = language.lower().replace("_", "-").split("-")[0]
    return next((f for f, codes in FAMILIES.items() if code in codes.split()), code)


def trigram_features(text: str | None) -> np.ndarray:
    """Square roots of hashed letter-trigram counts, scaled to length 1.

    Case is ignored and anything but letters is a word boundary; trigrams centred
    on a boundary don't count.  A text without letters gives zeros.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    counts = np.zeros(FEATURES)
    for start in range(0, len(codes), CHUNK):
        ends = int(start == 0), int(start + CHUNK >= len(codes))
        part = np.pad(codes[max(0, start - 1) : start + CHUNK + 1], ends)
        letters = IS_LETTER[np.minimum(part, 0xFFFF)] | (part > 0xFFFF)
        part = np.where(letters, part, 32).astype(np.uint32)
        mixed = part[:-2] * np.uint32(0x9E3779B1) + part[1:-1] * np.uint32(0x85EBCA6B) + part[2:] * np.uint32(0xC2B2AE35)
        mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        counts += np.bincount(mixed[letters[1:-1]] >> np.uint32(32 - FEATURE_BITS), minlength=FEATURES)
    roots = np.sqrt(counts)
    return (roots / max(1.0, np.sqrt(counts.sum()))).astype(np.float32)


@dataclass
class LanguageModel:
    """Fitted weights; small enough to travel with every task."""

    families: list[str]
    languages: dict[str, list[str]]
    family_weights: np.ndarray | None = None
    family_bias: np.ndarray | None = None
    pairs: list[tuple[str, str, np.ndarray, float]] = field(default_factory=list)

    def predict(self, features: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Language and score (0 to 1) for each row of ``features``."""
        rows = len(features)
        odds = np.ones((rows, 1))
        if self.family_weights is not None:
            odds = features @ self.family_weights.T + self.family_bias
            odds = np.exp(odds - odds.max(1, keepdims=True))
            odds /= odds.sum(1, keepdims=True)
        names, scores = np.empty(rows, object), odds.max(1)
        family = odds.argmax(1)
        for k, name in enumerate(self.families):
            own, members = np.flatnonzero(family == k), self.languages[name]
            if not len(own):
                continue
            wins, margins = np.zeros((len(own), len(members))), np.full((len(own), len(members)), np.inf)
            for a, b, weights, bias in self.pairs:
                if a in members:
                    margin = features[own] @ weights + bias
                    for language, value in ((a, -margin), (b, margin)):
                        i = members.index(language)
                        wins[:, i] += value > 0
                        margins[:, i] = np.minimum(margins[:, i], value)
            finite = np.where(np.isfinite(margins), margins, 0)
            best = (wins + 0.5 * np.tanh(finite)).argmax(1)
            names[own] = np.array(members, object)[best]
            least = margins[np.arange(len(own)), best]
            scores[own] *= 1 / (1 + np.exp(-4 * np.minimum(least, 100)))
        return list(names), scores


def fit(
    labelled: DataFrame, sample_per_language: int = 400, id_col: str = "doc_id",
    text_col: str = "text", lang_col: str = "lang",
) -> LanguageModel:
    """Fit on about ``sample_per_language`` whole texts of each label.

    Rows without a label or without a letter are ignored.  With fewer than two
    labels nothing needs fitting, and every text gets the only one.
    """
    usable = labelled.where(F.col(lang_col).isNotNull() & has_letter(F.col(text_col)))
    counts = {r[0]: r[1] for r in usable.groupBy(lang_col).count().collect()}
    languages: dict[str, list[str]] = {}
    for name in sorted(counts):
        languages.setdefault(family_of(name), []).append(name)
    model = LanguageModel(sorted(languages), languages)
    if len(counts) < 2:
        return model
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, sample_per_language / n)))
    chance = F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(1_000_000)) / 1_000_000

    @F.pandas_udf("array<float>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(trigram_features)

    family = F.create_map(*(F.lit(x) for k in counts for x in (k, float(model.families.index(family_of(k))))))
    sample = usable.where(chance < share[F.col(lang_col)]).select(
        F.col(lang_col).alias("language"), family[F.col(lang_col)].alias("family"),
        array_to_vector(features(F.col(text_col))).alias("features"),
    ).cache()
    if len(model.families) > 1:
        fitted = LogisticRegression(
            labelCol="family", family="multinomial", regParam=1e-4, maxIter=40, standardization=False
        ).fit(sample)
        model.family_weights = fitted.coefficientMatrix.toArray().astype(np.float32)
        model.family_bias = fitted.interceptVector.toArray()
    for members in languages.values():
        for a, b in combinations(members, 2):
            pair = sample.where(F.col("language").isin(a, b)).withColumn("label", (F.col("language") == b).cast("double"))
            svm = LinearSVC(regParam=1e-4, maxIter=40, standardization=False).fit(pair)
            model.pairs.append((a, b, svm.coefficients.toArray().astype(np.float32), svm.intercept))
    sample.unpersist()
    return model


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict(text: Column, model: LanguageModel) -> Column:
    """A struct ``(lang, score)`` for each text.

    Null texts, texts without a letter, and all texts where the model knows no
    language, are ``und`` with score 0.
    """

    @F.pandas_udf("lang string, score double")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [
                model.predict(np.stack([trigram_features(t) for t in texts[i : i + 256]]))
                for i in range(0, len(texts), 256)
            ]
            names = [n for part in parts for n in part[0]]
            yield pd.DataFrame({"lang": names, "score": np.concatenate([p[1] for p in parts] or [[]])})

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not model.families:
        return unknown
    return F.when(has_letter(text), of_batch(text)).otherwise(unknown)
