"""A toxicity classifier on character n-grams, scaled by naive Bayes ratios.

A text's features are the different character n-grams in its lower-cased words
and across their edges, hashed to FEATURES places. From labelled texts, each
place gets the logarithm of how much more often it occurs in toxic than in other
texts. A logistic model is then fitted on features scaled by these ratios.

Fitting uses at most `sample` labelled texts, chosen by a hash of their key;
scoring uses every text as a whole. Texts are read and counted by Spark tasks;
only counters and the chosen features of sample texts reach the driver, and
their size doesn't depend on the table's.

A null or empty text has no features and gets the score of such texts. Rows
without a label (null) don't count for fitting. If all labels are toxic, every
score is about 1; if none is, about 0.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.memory import lean
from tidewater.llm.scratch import written

SIZES = (4, 5, 6)
BITS = 20
FEATURES = 1 << BITS
# Features that the logistic model sees: those that tell the classes apart best.
CHOSEN = 5_000
# At most so many labelled texts are used for fitting.
SAMPLE = 10_000
SAMPLE_TASKS = 16
GROUP_CHARACTERS = 2_000_000


def text_features(texts: list[str | None], keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) pairs, each once and in order; keep marks the features to return (all if None)."""
    padded = [f" {t.lower()} " if t else "" for t in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    codes[codes < 33] = 32
    ends = np.cumsum([len(t) for t in padded])
    hashed, found = codes.copy(), []
    for size in range(2, max(SIZES) + 1):
        if len(hashed) < 2:
            break
        hashed = hashed[:-1] * np.uint32(16777619) + codes[size - 1 :]
        if size in SIZES:
            feature = (hashed * np.uint32(2654435769)) >> np.uint32(32 - BITS)
            at = np.arange(len(feature)) if keep is None else np.flatnonzero(keep[feature])
            text = np.searchsorted(ends, at, side="right")
            inside = at + size <= ends[text]
            found.append((text[inside] << BITS) | feature[at[inside]])
    pairs = np.concatenate(found) if found else np.zeros(0, np.int64)
    pairs.sort()
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> BITS, pairs & (FEATURES - 1)


def text_slices(texts: pa.Array) -> Iterator[list[str | None]]:
    """Consecutive texts with about GROUP_CHARACTERS together, or one longer text."""
    group, size = [], 0
    for t in texts.to_pylist():
        group.append(t)
        size += len(t or "")
        if size >= GROUP_CHARACTERS:
            yield group
            group, size = [], 0
    if group:
        yield group


@dataclasses.dataclass
class ToxicityModel:
    """Weights by feature (ratio times fitted weight) and the score without features."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        text, feature = text_features(texts, self.weights != 0)
        total = np.bincount(text, self.weights[feature], minlength=len(texts)) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def log_count_ratios(toxic: np.ndarray, other: np.ndarray, n_toxic: int, n_other: int) -> np.ndarray:
    """Of each feature: the log of its share of toxic texts over its share of others, with one added text each."""
    return np.log((toxic + 1) / (n_toxic + 2)) - np.log((other + 1) / (n_other + 2))


def choose_features(toxic: np.ndarray, other: np.ndarray, n_toxic: int, n_other: int) -> np.ndarray:
    """The CHOSEN features whose counts deviate most from independence of the label."""
    total = toxic + other
    expected = total * (n_toxic / (n_toxic + n_other))
    deviation = np.where(total > 2, (toxic - expected) ** 2 / np.maximum(expected, 1e-9), 0)
    best = np.argsort(-deviation, kind="stable")[:CHOSEN]
    return np.sort(best[deviation[best] > 0])


def fit_logistic(text: np.ndarray, column: np.ndarray, value: np.ndarray, labels: np.ndarray, n_columns: int,
                 penalty: float = 3e-4, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model on sparse rows, by gradient steps with momentum and own step sizes."""
    weights = np.zeros(n_columns + 1)
    weights[-1] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    slope, square = np.zeros_like(weights), np.zeros_like(weights)
    for k in range(1, rounds + 1):
        total = np.bincount(text, weights[column] * value, minlength=len(labels)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - labels) / len(labels)
        gradient = np.append(np.bincount(column, error[text] * value, minlength=n_columns) + penalty * weights[:-1], error.sum())
        slope = 0.9 * slope + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        weights -= 0.02 * (slope / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
    return weights[:-1], float(weights[-1])


COUNTS_PER_BLOCK = 1 << 14


def count_features(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of toxic and other texts with each feature. texts: label (0 or 1) and text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, FEATURES), np.int32)
        for batch in batches:
            labels, first = batch.column(0).to_numpy(zero_copy_only=False), 0
            for group in text_slices(batch.column(1)):
                text, feature = text_features(group)
                for label in (0, 1):
                    counts[label] += np.bincount(feature[labels[first + text] == label], minlength=FEATURES).astype(np.int32)
                first += len(group)
        if counts.any():
            blocks = counts.reshape(2, -1, COUNTS_PER_BLOCK).transpose(1, 0, 2)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(blocks), dtype=np.int32)), pa.array([b.tobytes() for b in blocks])], names=["block", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, np.int32).astype(np.int64) for c in table["counts"].to_pylist())
        return table.slice(0, 1).set_column(1, "counts", pa.array([total.astype(np.int32).tobytes()]))

    schema = "block int, counts binary"
    counts = np.zeros((2, FEATURES), np.int64)
    for row in texts.mapInArrow(lean(count), schema).groupBy("block").applyInArrow(add, schema).collect():
        first = row["block"] * COUNTS_PER_BLOCK
        counts[:, first : first + COUNTS_PER_BLOCK] = np.frombuffer(row["counts"], np.int32).reshape(2, -1)
    return counts[1], counts[0]


def chosen_features(texts: DataFrame, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, place in chosen, labels of texts) of the sample's sparse rows."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep = np.zeros(FEATURES, bool)
        keep[chosen] = True
        for batch in batches:
            first = 0
            for group in text_slices(batch.column(1)):
                text, feature = text_features(group, keep)
                places = np.searchsorted(chosen, feature).astype(np.int32)
                bounds = np.searchsorted(text, np.arange(len(group) + 1)).astype(np.int32)
                labels = batch.column(0).slice(first, len(group))
                yield pa.RecordBatch.from_arrays([labels, pa.ListArray.from_arrays(bounds, places)], names=["label", "places"])
                first += len(group)

    rows = texts.mapInArrow(lean(find), "label int, places array<int>").toArrow().combine_chunks()
    places = rows["places"].combine_chunks()
    lengths = places.value_lengths().to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(rows)), lengths), places.flatten().to_numpy(), rows["label"].to_numpy()


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, key: str = "doc_id", text: str = "text",
                 label: str = "toxic", sample: int = SAMPLE) -> ToxicityModel:
    """Fit a model on about `sample` labelled texts at most; usable: a condition on the key of texts to learn from."""
    rows = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where("label IN (0, 1) AND key IS NOT NULL")
    if usable is not None:
        rows = rows.join(labels.where(usable).select(F.col(key).alias("key")).distinct(), "key", "left_semi")
    share = min(1.0, sample / max(rows.count(), 1))
    picked = rows.where(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < int(share * (1 << 30)))
    # The picked labels are few by the sample's bound, so texts stay where they are until they are picked.
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).join(F.broadcast(picked), "key").select("label", "text")
    texts = written(texts.repartition(SAMPLE_TASKS), "labelled-texts")
    sizes = {r["label"]: r["n"] for r in texts.groupBy("label").agg(F.count("*").alias("n")).collect()}
    n_toxic, n_other = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_other:
        return ToxicityModel(np.zeros(FEATURES), 30.0 if n_toxic else -30.0)
    toxic, other = count_features(texts)
    chosen = choose_features(toxic, other, n_toxic, n_other)
    ratios = log_count_ratios(toxic, other, n_toxic, n_other)[chosen]
    weights = np.zeros(FEATURES)
    row, column, known = chosen_features(texts, chosen)
    own, bias = fit_logistic(row, column, ratios[column], known, len(chosen))
    weights[chosen] = own * ratios
    return ToxicityModel(weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", output: str = "toxicity") -> DataFrame:
    """The rows with a score from 0 to 1 for the whole text; a column that has the output's name is replaced."""
    used = np.flatnonzero(model.weights)
    values, bias = model.weights[used], model.bias

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(FEATURES)
        weights[used] = values
        whole = ToxicityModel(weights, bias)
        for batch in batches:
            scores = [whole.scores(group) for group in text_slices(batch.column(len(kept)))]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array(np.concatenate([np.zeros(0), *scores]))], names=[*kept, output])

    kept = [c for c in docs.columns if c != output]
    rows = docs.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{text}`").cast("string").alias("scored text"))
    schema = docs.select(*(F.col(f"`{c}`") for c in kept), F.lit(0.0).alias(output)).schema
    return rows.mapInArrow(lean(score), schema)
