"""Toxicity by a classifier chain: each category's model also sees the earlier ones' probabilities."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.common import stored

#: Most labelled documents that a chain learns from.
TRAINING_DOCS = 12_000
#: Word stems that a chain looks at, and how many documents must hold each.
STEMS, STEM_DOCS = 400, 4
#: Letters of the stems taken from a word, beside the whole word.
STEM_LETTERS = (4, 5, 6)
FOLDS = 3
MAX_REMEMBERED = 500_000
LETTERS = re.compile(r"[^\W\d_]+")


def stems(token: str) -> set[str]:
    """The words in a token and their first letters; whole words end in a space."""
    found = set()
    for word in LETTERS.findall(token.lower()):
        found.add(word + " ")
        found.update(word[:n] for n in STEM_LETTERS if len(word) >= n)
    return found


@dataclass(frozen=True)
class ToxicityChain:
    """Linear models in the order of the chain; each has a weight per stem and earlier category."""

    categories: list[str]
    stems: dict[str, int]
    weights: list[tuple[np.ndarray, float]]

    def reader(self):
        """A function from a text to the category probabilities, which remembers tokens."""
        seen: dict[str, tuple[int, ...]] = {}
        weights = np.array([w[: len(self.stems)] for w, _ in self.weights]).T.copy()

        def hits(token: str) -> tuple[int, ...]:
            known = seen.get(token)
            if known is None:
                known = tuple(self.stems[s] for s in stems(token) if s in self.stems)
                if len(seen) < MAX_REMEMBERED:
                    seen[token] = known
            return known

        def read(text: str | None) -> list[float]:
            present = {hit for token in set((text or "").split()) for hit in hits(token)}
            base = weights[list(present)].sum(axis=0) if present else np.zeros(len(self.weights))
            found: list[float] = []
            for k, (all_weights, bias) in enumerate(self.weights):
                value = base[k] + bias + np.dot(all_weights[len(self.stems) :], found)
                found.append(float(1 / (1 + np.exp(-np.clip(value, -50, 50)))))
            return found

        return read


def train_chain(
    docs: DataFrame, labels: DataFrame, categories: list[str], doc_id: str = "doc_id", text: str = "text",
    most_docs: int = TRAINING_DOCS,
) -> ToxicityChain:
    """Learn a chain over the 0/1 columns ``categories`` of ``labels``, in that order.

    Up to about ``most_docs`` labelled documents are used, chosen by a hash of
    their id; rows with a null label or text teach nothing.  Stems that tell
    a category's documents from the others are the features.  Later models learn
    from out-of-fold probabilities of the earlier ones, which are as unsure as
    those that new documents will get.  A category with one value in the sample
    gets that value everywhere.
    """
    known = labels.select(F.col("doc_id").alias("id"), *(F.col(c).cast("double").alias(c) for c in categories)).dropna()
    part = min(1.0, most_docs / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < part * 1_000_000)
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("text is not null")
    sample = stored(texts.join(chosen, "id"), "toxicity-sample")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            marks = np.array([batch.column(c).to_numpy() for c in categories]).T
            for value, row in zip(batch.column("text"), marks):
                step = np.append(row, 1.0)
                for stem in {s for token in set(value.as_py().split()) for s in stems(token)}:
                    if stem in totals:
                        totals[stem] += step
                    else:
                        totals[stem] = step.copy()
        names = list(totals)
        figures = np.array([totals[n] for n in names]).reshape(-1, len(categories) + 1).T
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *map(pa.array, figures)], ["stem", *categories, "docs"])

    sizes = sample.agg(F.count("*").cast("double"), *(F.coalesce(F.sum(c), F.lit(0.0)) for c in categories)).first()
    counts = (
        sample.mapInArrow(counted, "stem string, " + "".join(f"`{c}` double, " for c in categories) + "docs double")
        .groupBy("stem").agg(*(F.sum(c).alias(c) for c in categories), F.sum("docs").alias("docs"))
        .where(F.col("docs") >= STEM_DOCS)
    )
    counts = stored(counts, "stem-counts")
    vocabulary: list[str] = []
    for category, positive in zip(categories, sizes[1:]):
        if 0 < positive < sizes[0]:
            rate = positive / sizes[0]
            surplus = (F.col(category) - F.col("docs") * rate) / F.sqrt(F.col("docs") * rate * (1 - rate))
            best = counts.orderBy(surplus.desc(), "stem").limit(STEMS // len(categories)).select("stem").collect()
            vocabulary += [row[0] for row in best]
    index = {stem: n for n, stem in enumerate(dict.fromkeys(vocabulary))}

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((batch.num_rows, len(index)))
            for n, value in enumerate(batch.column("text")):
                rows[n, [index[s] for t in set(value.as_py().split()) for s in stems(t) if s in index]] = 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(batch.column(c) for c in categories), pa.array(list(rows), pa.list_(pa.float64()))],
                ["id", *categories, "stems"],
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = sample.mapInArrow(marked, f"id {kind}, " + "".join(f"`{c}` double, " for c in categories) + "stems array<double>")
    rows = rows.withColumn("fold", F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(FOLDS))).withColumn("earlier", F.array().cast("array<double>"))
    models = []
    for k, category in enumerate(categories):
        rows = stored(rows, "toxicity-features")
        vectors = rows.withColumn("features", array_to_vector(F.concat("stems", "earlier"))).withColumn("label", F.col(category))
        models.append(_weights(_fitted(vectors), sizes[0], sizes[k + 1], len(index) + k))
        if k < len(categories) - 1:
            folds = (F.col("fold") == n for n in range(FOLDS))
            parts = [_with_chance(_fitted(vectors.where(~fold)), vectors.where(fold)).select(*rows.columns) for fold in folds]
            rows = reduce(DataFrame.union, parts)
    return ToxicityChain(list(categories), index, models)


def _fitted(vectors: DataFrame) -> LogisticRegressionModel | None:
    """A logistic regression in which both classes weigh the same, or None if there is one class only."""
    rate = vectors.agg(F.avg("label")).first()[0]
    if not rate or rate == 1:
        return None
    weight = F.when(F.col("label") == 1, 0.5 / rate).otherwise(0.5 / (1 - rate))
    model = LogisticRegression(maxIter=30, regParam=0.0001, standardization=False, weightCol="weight")
    return model.fit(vectors.withColumn("weight", weight))


def _weights(model: LogisticRegressionModel | None, docs: float, positive: float, size: int) -> tuple[np.ndarray, float]:
    if model is None:
        return np.zeros(size), 50.0 if docs and positive == docs else -50.0
    return model.coefficients.toArray(), model.intercept


def _with_chance(model: LogisticRegressionModel | None, rows: DataFrame) -> DataFrame:
    """``rows`` with the model's probability added to those of the earlier categories."""
    chance = F.col("label")
    if model is not None:
        rows, chance = model.transform(rows), vector_to_array("probability")[1]
    return rows.withColumn("earlier", F.array_append("earlier", chance))


def toxicity_of(text: Column, chain: ToxicityChain) -> Column:
    """The probability of each category for a whole text, as a struct with a field per category.

    Null and empty texts get what the models say of a text without any known stem.
    """

    readers = []  # filled in each Python worker, so that a task remembers its tokens

    @F.arrow_udf(", ".join(f"`{c}` double" for c in chain.categories))
    def scored(texts: pa.Array) -> pa.Array:
        if not readers:
            readers.append(chain.reader())
        found = np.array([readers[0](t.as_py()) for t in texts]).reshape(-1, len(chain.categories)).T
        return pa.StructArray.from_arrays([pa.array(f) for f in found], chain.categories)

    return scored(text)


def toxicity(docs: DataFrame, chain: ToxicityChain, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """A row per document: ``doc_id`` and, by :func:`toxicity_of`, a column per category."""
    found = docs.select(F.col(doc_id).alias("doc_id"), toxicity_of(F.col(text), chain).alias("found"))
    return found.select("doc_id", "found.*")
