"""Text quality by attention over passages, learned from labels of whole documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.common import slices_of_texts, stored

#: Words of a passage.
PASSAGE_WORDS = 48
#: Buckets for the byte triples of a passage, all numbers of its encoding, and numbers that describe it to the attention.
TRIPLES, ENCODED, HIDDEN = 512, 514, 16
#: Byte triples that every passage is taken to have beside its own, so that few words say little.
UNSEEN = 20
#: Most labelled documents that a model learns from, and most bytes of such a document; longer ones teach nothing.
TRAINING_DOCS, TRAINING_BYTES = 6_000, 100_000
EPOCHS, RATE, DECAY, DOCS_AT_ONCE = 40, 0.01, 1e-5, 128
SLICE_BYTES = 1 << 20
PASSAGES_AT_ONCE = 4096
PLACE_FACTORS = np.random.default_rng(1).integers(1, 1 << 32, 61, np.uint32)
ASCII_SPACES = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


def encoded_passages(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every passage of every text: the text's number and the passage's encoding.

    A passage is ``PASSAGE_WORDS`` consecutive words, the last one of a text may
    be shorter.  Its encoding is the square root of each bucket's share in its
    byte triples, the share of words that repeat the word before them, and its
    length.  Passages come in blocks, so that a long text needs little more
    memory than many short ones.  Texts of fewer than 3 bytes may have no passage.
    """
    for start, part in slices_of_texts(texts, SLICE_BYTES):
        sizes = [len(raw.as_py()) for raw in part.cast(pa.large_binary())]
        data = np.frombuffer(b"".join(raw.as_py() for raw in part.cast(pa.large_binary())), np.uint8)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        if len(data) < 3:
            continue
        # Words are counted within each text; a passage begins at every PASSAGE_WORDS-th one.
        space = ASCII_SPACES[data]
        first = np.ones(len(data), bool)
        first[1:] = owner[1:] != owner[:-1]
        begins = ~space & (first | np.concatenate(([True], space[:-1])))
        number = np.cumsum(begins)
        text_starts = np.flatnonzero(first)
        before = number[text_starts] - begins[text_starts]
        word = np.maximum(number - before[np.cumsum(first) - 1] - 1, 0)
        cut = first.copy()
        cut[1:] |= word[1:] // PASSAGE_WORDS != word[:-1] // PASSAGE_WORDS
        starts = np.append(np.flatnonzero(cut), len(data))
        words, repeats = _repeated_words(data, space, np.flatnonzero(begins), starts, number, owner)
        passage = np.cumsum(cut) - 1
        triple = (data[:-2].astype(np.uint32) << 16) | (data[1:-1].astype(np.uint32) << 8) | data[2:]
        bucket = (triple * np.uint32(2654435761)) >> np.uint32(32 - TRIPLES.bit_length() + 1)
        for low in range(0, len(starts) - 1, PASSAGES_AT_ONCE):
            high = min(low + PASSAGES_AT_ONCE, len(starts) - 1)
            here = slice(starts[low], min(starts[high], len(triple)))
            places = (passage[here] - low) * TRIPLES + bucket[here]
            counts = np.bincount(places, minlength=(high - low) * TRIPLES).reshape(high - low, TRIPLES).astype(np.float32)
            shares = np.sqrt(counts / (UNSEEN + counts.sum(axis=1, keepdims=True)))
            repeated = repeats[low:high] / np.maximum(1, words[low:high])
            length = words[low:high] / PASSAGE_WORDS
            yield start + owner[starts[low:high]], np.column_stack([shares, repeated, length]).astype(np.float32)


def _repeated_words(
    data: np.ndarray, space: np.ndarray, begins: np.ndarray, starts: np.ndarray, number: np.ndarray, owner: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The words of each passage, and how many of them equal the word before them in the text.

    ``begins`` are the first bytes of words, ``starts`` those of passages and
    ``number`` counts the words begun up to each byte.  Words are compared by a hash.
    """
    passages = len(starts) - 1
    if not len(begins):
        return np.zeros(passages), np.zeros(passages)
    place = np.arange(len(data)) - begins[np.maximum(number - 1, 0)]
    mixed = (data.astype(np.uint32) + 1) * PLACE_FACTORS[place % len(PLACE_FACTORS)]
    mixed[space] = 0
    hashes = np.add.reduceat(mixed, begins)
    texts = owner[begins]
    repeats = (hashes[1:] == hashes[:-1]) & (texts[1:] == texts[:-1])
    same = np.concatenate(([0, 0], np.cumsum(repeats)))
    borders = np.searchsorted(begins, starts)
    return np.diff(borders), np.diff(same[borders])


@dataclass(frozen=True)
class PassageModel:
    """Weights of the passage encoder, the gated attention and the linear score; or one score for all."""

    weights: dict[str, np.ndarray] | None
    constant: float = 0.5

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of a good text for each whole text."""
        if self.weights is None:
            return np.full(len(texts), self.constant)
        w = self.weights
        total, weighted = np.zeros(len(texts)), np.zeros((len(texts), HIDDEN))
        for owner, shares in encoded_passages(texts):
            hidden, _, _, attention = _attended(w, shares)
            # The attention is bounded by its weights, so the sums of a text can go on over several blocks.
            strength = np.exp(attention)
            np.add.at(total, owner, strength)
            np.add.at(weighted, owner, strength[:, None] * hidden)
        mean = weighted / np.where(total, total, 1)[:, None]
        return 1 / (1 + np.exp(-(mean @ w["score"] + w["bias"][0])))


def _attended(w: dict[str, np.ndarray], shares: np.ndarray) -> tuple[np.ndarray, ...]:
    """A passage's representation, the two halves of its gate, and its attention before normalising."""
    hidden = np.tanh(shares @ w["encode"] + w["shift"])
    content, gate = np.tanh(hidden @ w["content"]), 1 / (1 + np.exp(-(hidden @ w["gate"])))
    return hidden, content, gate, (content * gate) @ w["attend"]


def fitted(bags: list[np.ndarray], labels: np.ndarray) -> PassageModel:
    """Learn from the passages of each text and the text's 0/1 label, by gradient descent (Adam).

    Texts are taken in a fixed random order, so equal input gives an equal model.
    """
    if not len(labels) or labels.min() == labels.max():
        return PassageModel(None, float(labels[0]) if len(labels) else 0.5)
    rng = np.random.default_rng(7)
    shapes = {"encode": (ENCODED, HIDDEN), "shift": (HIDDEN,), "content": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN), "attend": (HIDDEN,), "score": (HIDDEN,), "bias": (1,)}
    w = {name: rng.normal(0, 0.3, shape) for name, shape in shapes.items()}
    moment, spread = ({name: np.zeros(shape) for name, shape in shapes.items()} for _ in range(2))
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(bags))
        for chosen in np.split(order, range(DOCS_AT_ONCE, len(order), DOCS_AT_ONCE)):
            step += 1
            slopes = _slopes(w, [bags[n] for n in chosen], labels[chosen])
            for name, slope in slopes.items():
                slope = slope + DECAY * w[name]
                moment[name] = 0.9 * moment[name] + 0.1 * slope
                spread[name] = 0.999 * spread[name] + 0.001 * slope**2
                size = np.sqrt(spread[name] / (1 - 0.999**step)) + 1e-8
                w[name] = w[name] - RATE * moment[name] / (1 - 0.9**step) / size
    return PassageModel(w)


def _slopes(w: dict[str, np.ndarray], bags: list[np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
    """The gradient of the mean log loss over some texts."""
    sizes = [len(b) for b in bags]
    starts = np.cumsum([0, *sizes[:-1]])
    owner = np.repeat(np.arange(len(bags)), sizes)
    shares = np.concatenate(bags)
    hidden, content, gate, attention = _attended(w, shares)
    strength = np.exp(attention)
    part = (strength / np.add.reduceat(strength, starts)[owner])[:, None]
    mean = np.add.reduceat(part * hidden, starts)
    error = (1 / (1 + np.exp(-(mean @ w["score"] + w["bias"][0]))) - labels) / len(labels)
    to_mean = error[:, None] * w["score"]
    to_attention = part[:, 0] * ((hidden - mean[owner]) * to_mean[owner]).sum(axis=1)
    to_gated = to_attention[:, None] * w["attend"]
    to_content = to_gated * gate * (1 - content**2)
    to_gate = to_gated * content * gate * (1 - gate)
    to_hidden = part * to_mean[owner] + to_content @ w["content"].T + to_gate @ w["gate"].T
    to_encode = to_hidden * (1 - hidden**2)
    return {
        "encode": shares.T @ to_encode, "shift": to_encode.sum(axis=0), "content": hidden.T @ to_content, "gate": hidden.T @ to_gate,
        "attend": (content * gate).T @ to_attention, "score": mean.T @ error, "bias": np.array([error.sum()]),
    }


def train_quality(
    docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id", text: str = "text", most_docs: int = TRAINING_DOCS
) -> PassageModel:
    """Learn to score texts from the 0/1 column ``label`` of ``labels``.

    Up to about ``most_docs`` labelled documents of 3 to ``TRAINING_BYTES`` bytes are used,
    chosen by a hash of their id.  Rows without a label or text teach nothing,
    repeated rows count each time.  One task encodes and fits this bounded
    sample, and only the model's weights reach the driver.  Without any label
    every text scores 0.5; with one kind of label, that label.
    """
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("double").alias("label")).dropna()
    part = min(1.0, most_docs / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < part * 1_000_000)
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where(F.octet_length(text).between(3, TRAINING_BYTES))
    sample = stored(texts.join(chosen, "id"), "quality-sample")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bags, found = [], []
        for batch in batches:
            owned: dict[int, list[np.ndarray]] = {}
            for owner, shares in encoded_passages(batch.column("text")):
                borders = np.flatnonzero(np.diff(owner)) + 1
                for n, rows in zip(owner[np.concatenate(([0], borders))], np.split(shares, borders)):
                    owned.setdefault(int(n), []).append(rows)
            bags += [np.concatenate(rows) for rows in owned.values()]
            found.append(batch.column("label").to_numpy()[list(owned)])
        model = fitted(bags, np.concatenate(found or [np.zeros(0)]))
        weights = model.weights or {"constant": np.array([model.constant])}
        yield pa.RecordBatch.from_arrays([pa.array(list(weights)), pa.array([v.ravel() for v in weights.values()], pa.list_(pa.float64())), pa.array([list(v.shape) for v in weights.values()], pa.list_(pa.int64()))], ["name", "value", "shape"])

    # Sorted, so that the same sample is always read in the same order.
    rows = sample.select("text", "label", "id").repartition(1).sortWithinPartitions("id", "text").mapInArrow(fit, "name string, value array<double>, shape array<long>")
    weights = {r.name: np.array(r.value).reshape(r["shape"]) for r in rows.collect()}
    if "constant" in weights:
        return PassageModel(None, float(weights["constant"][0]))
    return PassageModel(weights or None)


def quality_of(text: Column, model: PassageModel) -> Column:
    """The probability that a whole text is good.  Null and empty texts get the score of a text without passages."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return scored(text)
