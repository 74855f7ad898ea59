"""A quality score for texts: a generalised additive model with pairwise terms.

Each feature of a text is put into a bin, and the score is the logistic function
of a sum of table entries, one for each feature's bin and one for each chosen
pair of features. So every score can be read off as contributions. The tables
are learned by boosting: round after round, each feature in turn gets a shallow
tree fitted to the current residuals and added to its table at a small rate.
Pairs that explain most of what is then left get tables in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecluster.llm.quality_rules import CAPITALS, PUNCTUATION, SYMBOLS, count_in, repeated_words
from ratecluster.llm.text import ids_and_bytes

FEATURES = [
    "log_words", "word_length", "capitals", "digits", "punctuation", "symbols", "exclamations", "beyond_ascii",
    "line_words", "dup_lines", "distinct_words", "repeated_words", "ending_words", "longest_word",
]


def features(text: bytes) -> tuple:
    """The values of FEATURES; shares are of word bytes, lines or words."""
    words = text.split()
    letters = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    size, n_words, n_lines = max(1, len(letters)), max(1, len(words)), max(1, len(lines))
    return (
        np.log1p(len(words)),
        len(letters) / n_words,
        count_in(letters, CAPITALS) / size,
        count_in(letters, b"0123456789") / size,
        count_in(letters, PUNCTUATION) / size,
        count_in(letters, SYMBOLS) / size,
        letters.count(b"!") / size,
        (len(letters) - len(letters.decode("ascii", "ignore"))) / size,
        len(words) / n_lines,
        (len(lines) - len(set(lines))) / n_lines,
        len(set(words)) / n_words,
        repeated_words(words) / n_words,
        (text.count(b". ") + text.count(b".\n")) / n_words,
        np.log1p(max(map(len, words), default=0)),
    )


def feature_table(texts: list[bytes]) -> np.ndarray:
    return np.array([features(text) for text in texts], float).reshape(-1, len(FEATURES))


def step_values(gradient: np.ndarray, weight: np.ndarray, leaves: int = 3, least: float = 5.0) -> np.ndarray:
    """A shallow regression tree over ordered bins: the value of each bin."""
    cuts = [0, len(gradient)]
    sums, weights = np.append(0, np.cumsum(gradient)), np.append(0, np.cumsum(weight))

    def worth(a: int, b) -> np.ndarray:
        return (sums[b] - sums[a]) ** 2 / (weights[b] - weights[a] + 1)

    for _ in range(leaves - 1):
        best = (1e-9, None)
        for a, b in zip(cuts, cuts[1:]):
            at = np.arange(a + 1, b)
            at = at[(weights[at] - weights[a] >= least) & (weights[b] - weights[at] >= least)]
            if len(at):
                gains = worth(a, at) + (sums[b] - sums[at]) ** 2 / (weights[b] - weights[at] + 1) - worth(a, b)
                best = max(best, (gains.max(), at[gains.argmax()]), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, int(best[1])])
    values = [(sums[b] - sums[a]) / (weights[b] - weights[a] + 1) for a, b in zip(cuts, cuts[1:])]
    return np.repeat(values, np.diff(cuts))


def corner_values(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree with one cut along each of two features: gain and cell values."""
    sums, weights = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    a, b = sums[:-1, :-1], weights[:-1, :-1]
    right, below = sums[:-1, -1:], sums[-1:, :-1]
    right_w, below_w = weights[:-1, -1:], weights[-1:, :-1]
    quarters = [
        (a, b), (right - a, right_w - b), (below - a, below_w - b),
        (sums[-1, -1] - right - below + a, weights[-1, -1] - right_w - below_w + b),
    ]
    gains = sum(s**2 / (w + 1) for s, w in quarters)
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    values = np.empty_like(gradient)
    parts = [(s, w) for s, w in quarters]
    for (s, w), rows, columns in zip(parts, (slice(i + 1), slice(i + 1), slice(i + 1, None), slice(i + 1, None)), (slice(j + 1), slice(j + 1, None)) * 2):
        values[rows, columns] = s[i, j] / (w[i, j] + 1)
    return float(gains[i, j] - sums[-1, -1] ** 2 / (weights[-1, -1] + 1)), values


@dataclass
class AdditiveModel:
    """Bin edges, a table for each feature, and tables for some pairs of features."""

    edges: list[np.ndarray]
    intercept: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    COARSE = 4

    def bins(self, table: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(edges, column, side="right") for edges, column in zip(self.edges, table.T)]

    def scores(self, table: np.ndarray) -> np.ndarray:
        """The chance of good quality, 0 to 1, of each row of features."""
        bins = self.bins(table)
        total = np.full(len(table), self.intercept)
        for found, values in zip(bins, self.tables):
            total += values[found]
        for (i, j), values in self.pairs.items():
            total += values[bins[i] // self.COARSE, bins[j] // self.COARSE]
        return 1 / (1 + np.exp(-total))


def fit(table: np.ndarray, good: np.ndarray, rounds: int = 150, rate: float = 0.1, pairs: int = 6, bins: int = 64) -> AdditiveModel:
    """Learn the tables from features and 0/1 marks. Without both marks, every
    text gets the share of good ones, pulled slightly towards a half."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in table.T] if len(table) else []
    edges = edges or [np.zeros(0)] * len(FEATURES)
    share = (good.sum() + 1) / (len(good) + 2)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges], {})
    if len(np.unique(good)) < 2:
        return model
    places = model.bins(table)
    total = np.full(len(table), model.intercept)

    def residuals() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return good - chance, chance * (1 - chance)

    for _ in range(rounds):
        for found, values in zip(places, model.tables):
            gradient, weight = (np.bincount(found, x, len(values)) for x in residuals())
            step = rate * np.clip(step_values(gradient, weight), -4, 4)
            values += step
            total += step[found]

    side = bins // model.COARSE + 1
    cells = {(i, j): places[i] // model.COARSE * side + places[j] // model.COARSE for i, j in combinations(range(len(places)), 2)}

    def corner(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        gradient, weight = (np.bincount(cells[pair], x, side * side).reshape(side, side) for x in residuals())
        return corner_values(gradient, weight)

    chosen = sorted(cells, key=lambda pair: -corner(pair)[0])[:pairs]
    model.pairs = {pair: np.zeros((side, side)) for pair in chosen}
    for _ in range(rounds // 3):
        for pair, values in model.pairs.items():
            step = rate * np.clip(corner(pair)[1], -4, 4)
            values += step
            total += step.ravel()[cells[pair]]
    return model


def train(docs: DataFrame, labels: DataFrame, usable: Column, most_rows: int = 20_000) -> AdditiveModel:
    """Fit on at most ``most_rows`` labelled documents, those with the smallest
    hash of their id. ``usable`` says which labels may be learned from, by
    ``doc_id``. Only features of the sample reach the driver."""
    marked = labels.select(labels["doc_id"].cast("long").alias("doc_id"), labels["quality"].cast("int").alias("quality"))
    marked = marked.where(usable & F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    sample = marked.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most_rows)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(feature_table(batch["text"]), columns=FEATURES).assign(quality=batch["quality"].array)

    # The sample has most_rows rows at most, so it can be sent to every executor.
    rows = ids_and_bytes(docs).join(F.broadcast(sample), "doc_id").select("text", "quality")
    found = rows.mapInPandas(run, ", ".join(f"{name} double" for name in FEATURES) + ", quality int").toPandas()
    return fit(found[FEATURES].to_numpy(float), found["quality"].to_numpy(float))


def score(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from a score of 0.5) of every
    document. Null texts are scored as empty ones."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = model.scores(feature_table(batch["text"]))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": found, "predicted": (found >= 0.5).astype(np.int32)})

    return ids_and_bytes(docs).mapInPandas(run, "doc_id long, score double, predicted int")
