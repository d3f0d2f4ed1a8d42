"""Language identification: family first, then pairwise linear machines within the family."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.common import stored, utf8

#: Languages by family; any other language is a family of its own.
FAMILIES = {
    "en": "germanic", "de": "germanic", "nl": "germanic", "sv": "germanic", "da": "germanic", "no": "germanic",
    "fr": "romance", "es": "romance", "it": "romance", "pt": "romance", "ca": "romance", "ro": "romance",
    "ru": "slavic", "uk": "slavic", "pl": "slavic", "cs": "slavic", "sk": "slavic", "bg": "slavic",
}
UNKNOWN = "und"
#: Most documents of one language that a model learns from.
TRAINING_DOCS = 1000
FEATURES = 4096
#: Bytes that say nothing about the language become spaces; A-Z become a-z.
PLAIN = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()


def byte_features(raw: bytes) -> np.ndarray:
    """Frequencies of all pairs and triples of letters' bytes in a text, hashed, with length 1."""
    data = np.frombuffer(b" " + b" ".join(raw.translate(PLAIN).split()) + b" ", np.uint8).astype(np.uint32)
    pairs = data[:-1] << 8 | data[1:]
    triples = pairs[:-1] << 8 | data[2:]
    mixed = np.concatenate((pairs | 1 << 24, triples)) * np.uint32(2654435761) >> np.uint32(20)
    counts = np.bincount(mixed, minlength=FEATURES)
    roots = np.sqrt(counts)
    return roots / max(np.sqrt(counts.sum()), 1.0)


def has_letters(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


@dataclass(frozen=True)
class LanguageModel:
    """Linear machines between pairs of families and between pairs of languages in a family."""

    families: dict[str, list[str]]
    machines: dict[tuple[str, str], tuple[np.ndarray, float]]

    def vote(self, features: np.ndarray, names: list[str]) -> tuple[str, float]:
        """The name that wins most of its duels and how sure its closest duel was."""
        wins, least = dict.fromkeys(names, 0), dict.fromkeys(names, 1.0)
        margin = dict.fromkeys(names, 0.0)
        for pair in combinations(names, 2):
            weights, bias = self.machines[pair]
            value = float(features @ weights + bias)
            sure = 1 / (1 + np.exp(-2 * min(abs(value), 50)))
            winner, loser = pair if value > 0 else pair[::-1]
            wins[winner] += 1
            margin[winner] += abs(value)
            least[winner], least[loser] = min(least[winner], sure), min(least[loser], 1 - sure)
        best = max(names, key=lambda name: (wins[name], margin[name], name))
        return best, least[best]

    def predict(self, text: str | None) -> tuple[str, float]:
        if not has_letters(text) or not self.families:
            return UNKNOWN, 0.0
        features = byte_features(text.encode())
        family, sure = self.vote(features, sorted(self.families))
        language, surer = self.vote(features, self.families[family])
        return language, sure * surer


def train_languages(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", most_docs: int = TRAINING_DOCS
) -> LanguageModel:
    """Learn from about ``most_docs`` documents of each language, chosen by a hash of their id.

    Rows without a language or without letters teach nothing.  With no rows
    left the model knows no language; with one, it always answers that one.
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(doc_id).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text")
    )
    # One row per language, so the texts are filtered where they are read.
    counts = stored(known.groupBy("lang").count(), "language-counts")
    chosen = known.join(counts, "lang").where(F.pmod(F.xxhash64("id"), F.col("count")) < most_docs)

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [byte_features(raw) for raw in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["lang", "features"])

    sample = stored(chosen.select("lang", "text").mapInArrow(featured, "lang string, features array<double>"), "language-features")
    sample = sample.withColumn("features", array_to_vector("features")).persist()
    languages = sorted(row[0] for row in sample.select("lang").distinct().collect())
    families: dict[str, list[str]] = {}
    for language in languages:
        families.setdefault(FAMILIES.get(language, language), []).append(language)
    machines = {
        pair: _duel(sample, families[pair[0]], families[pair[1]]) for pair in combinations(sorted(families), 2)
    } | {pair: _duel(sample, [pair[0]], [pair[1]]) for members in families.values() for pair in combinations(members, 2)}
    sample.unpersist()
    return LanguageModel(families, machines)


def _duel(sample: DataFrame, ones: list[str], others: list[str]) -> tuple[np.ndarray, float]:
    rows = sample.where(F.col("lang").isin(ones + others)).withColumn("label", F.col("lang").isin(ones).cast("double"))
    model = LinearSVC(maxIter=15, regParam=0.001, standardization=False).fit(rows)
    return model.coefficients.toArray(), model.intercept


def language_of(text: Column, model: LanguageModel) -> Column:
    """Language and score of a whole text, as a struct of ``lang_pred`` and ``score`` (0 to 1).

    Null texts and texts without letters are ``und`` with score 0.  Only the text
    is looked at.  The model has a fixed size per pair of languages.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        found = [model.predict(t.as_py()) for t in texts]
        columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    return predicted(text)


def identified(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """A row per document: ``doc_id`` and, by :func:`language_of`, ``lang_pred`` and ``score``."""
    found = docs.select(F.col(doc_id).alias("doc_id"), language_of(F.col(text), model).alias("found"))
    return found.select("doc_id", "found.*")
