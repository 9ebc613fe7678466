"""Toxicity scores from a subsequence string kernel.

The kernel of two strings counts the subsequences of four characters they share, also with gaps, so
an insult still resembles itself with characters put between its own.  A support vector machine is
trained on sentences in the space that a few hundred landmark words span (Nystroem's method).  Its
decision is a sum of kernels with landmarks, hence a weight for every subsequence: a text is scored
by looking weights up, however many landmarks there are.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import text_blocks

# At most this many toxic documents, twice as many others, train the classifier: of each, this many
# sentences with the most landmark words.
TRAINING_DOCUMENTS = 1500
TRAINING_SENTENCES = 4
LANDMARKS = 256
# A landmark is a word of at least this many toxic training texts.
LEAST_TEXTS = 3
# A subsequence may stretch over this many characters; each one skipped weakens it by GAP_WEIGHT.
SPAN = 6
GAP_WEIGHT = 0.6
# Cost of margin violations of the support vector machine.
COST = 0.1
# A text is judged by its worst words.
WORST_WORDS = 5

_GAPS = [(GAP_WEIGHT ** (c - 3), a, b, c) for a, b, c in combinations(range(1, SPAN), 3)]
_LEADS = bytes(range(0xC0, 0x100))


def _character_class(byte: int) -> int:
    """Separators are 0, letters 1 to 26 in either case, other ASCII 27, all else one of four classes."""
    if byte in b" \t\n\v\f\r":
        return 0
    letter = chr(byte).lower()
    return ord(letter) - 96 if "a" <= letter <= "z" else 27 if byte < 128 else 28 + byte % 4


_CLASSES = bytes(_character_class(b) for b in range(256))


def _classes(text: bytes) -> np.ndarray:
    return np.frombuffer(b"\0" + text.translate(_CLASSES, _LEADS) + bytes(SPAN), np.uint8)


def _subsequences(classes: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
    """Weight and code of the subsequence that starts at each character, for every way to leave gaps."""
    n = len(classes) - SPAN
    first, second, third = (classes.astype(np.int32) << s for s in (15, 10, 5))
    for weight, a, b, c in _GAPS:
        yield weight, first[:n] + second[a : a + n] + third[b : b + n] + classes[c : c + n]


@dataclass
class ToxicityModel:
    """``weights`` of all subsequences, and how the worst words' scores make a probability."""

    weights: np.ndarray
    calibration: np.ndarray

    def worst_words(self, texts: list[bytes]) -> np.ndarray:
        """Score of the worst word of each text, and the mean over its few worst ones."""
        parts = [_classes(t) for t in texts]
        classes = np.concatenate([*parts, np.zeros(SPAN, np.uint8)])
        total = np.zeros(len(classes) - SPAN, np.float32)
        for weight, codes in _subsequences(classes):
            total += np.float32(weight) * self.weights[codes]
        starts = np.flatnonzero(classes[:-SPAN] == 0)
        words = np.add.reduceat(total, starts)
        edges = np.searchsorted(starts, np.cumsum([0, *map(len, parts)]))
        return np.array([_worst(words[a:b]) for a, b in zip(edges, edges[1:])])

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return _logistic(self.worst_words(texts) @ self.calibration[:-1] + self.calibration[-1])


def _worst(words: np.ndarray) -> tuple[float, float]:
    top = np.partition(words, -WORST_WORDS)[-WORST_WORDS:]
    return top.max(), top.mean()


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _bare_words(text: bytes) -> list[bytes]:
    return [w.strip(b".,;:!?|#$%&*\"'()").lower() for w in text.split()]


def _landmarks(toxic: list[bytes], clean: list[bytes]) -> list[bytes]:
    """Words that many toxic texts hold and few clean ones."""

    def shares(texts):
        counts = Counter(w for t in texts for w in set(_bare_words(t)))
        return {w: n / len(texts) for w, n in counts.items() if w}

    bad, good = shares(toxic), shares(clean)
    telling = [w for w in bad if bad[w] * len(toxic) > LEAST_TEXTS - 0.5 and bad[w] > 3 * good.get(w, 0)]
    return sorted(telling, key=lambda w: (3 * good.get(w, 0) - bad[w], w))[:LANDMARKS]


def _support_vectors(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Linear machine with squared hinge loss and balanced classes, by Newton steps."""
    x = np.c_[x, np.ones(len(x))]
    size = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())) * len(y)
    w = np.zeros(x.shape[1])
    for _ in range(20):
        near = y * (x @ w) < 1
        weighted = 2 * COST * (x[near].T * size[near])
        w = np.linalg.solve(np.eye(len(w)) + weighted @ x[near], weighted @ y[near])
    return w[:-1]


def _calibrate(found: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression of the labels on the scores, slightly drawn to zero."""
    x, w = np.c_[found, np.ones(len(found))], np.zeros(3)
    for _ in range(50):
        p = _logistic(x @ w)
        gradient = x.T @ (p - y) + 0.01 * w
        w = w - np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + 0.01 * np.eye(3), gradient)
    return w


def _subsequence_weights(toxic: list[bytes], clean: list[bytes]) -> np.ndarray:
    """The trained machine's decision as a weight for every subsequence."""
    weights = np.zeros(1 << 20, np.float32)
    landmarks = _landmarks(toxic, clean)
    if not landmarks:
        return weights
    counts: dict[int, dict[int, float]] = defaultdict(lambda: defaultdict(float))
    for j, word in enumerate(landmarks):
        for weight, codes in _subsequences(_classes(word)):
            for code in codes.tolist():
                if sum(code >> shift & 31 > 0 for shift in (0, 5, 10, 15)) > 2:  # else mostly gaps between words
                    counts[code][j] += weight
    row, table = np.zeros(1 << 20, np.int32), np.zeros((len(counts) + 1, len(landmarks)), np.float32)
    for i, (code, found) in enumerate(counts.items(), 1):
        row[code] = i
        table[i, list(found)] = list(found.values())
    table /= np.sqrt((table**2).sum(axis=0))
    values, vectors = np.linalg.eigh((table.T @ table).astype(float))
    strong = values > 1e-3 * values.max()
    embedding = vectors[:, strong] / np.sqrt(values[strong])

    def kernels(sentence: bytes) -> np.ndarray:
        classes, total = _classes(sentence), np.zeros(len(landmarks), np.float32)
        for weight, codes in _subsequences(classes):
            rows = row[codes]
            total += np.float32(weight) * table[rows[rows > 0]].sum(axis=0)
        return total / np.sqrt(len(classes))

    telling, x, y = set(landmarks), [], []
    for label, texts in ((1.0, toxic), (-1.0, clean)):
        for text in texts:
            sentences = [s for s in re.split(rb"[.!?\n]", text) if s.strip()]
            sentences.sort(key=lambda s: -sum(w in telling for w in _bare_words(s)))
            for sentence in sentences[:TRAINING_SENTENCES]:
                x.append(kernels(sentence))
                y.append(label)
    if x:
        weights = (table @ (embedding @ _support_vectors(np.array(x) @ embedding, np.array(y)))).astype(np.float32)[row]
    return weights


def train(toxic: list[bytes], clean: list[bytes], toxic_share: float) -> ToxicityModel:
    """Fit a model to texts of both classes; ``toxic_share`` is how common toxic texts are.

    Every third text only calibrates the scores, which are too good on texts that the machine has
    seen.  Without three texts with words of each class every score is ``toxic_share``.
    """
    toxic, clean = ([t for t in texts if t.strip()] for texts in (toxic, clean))
    share = min(max(toxic_share, 1e-6), 1 - 1e-6)
    odds = np.log(share / (1 - share))
    if min(len(toxic), len(clean)) < 3:
        return ToxicityModel(np.zeros(1 << 20, np.float32), np.array([0.0, 0.0, odds]))
    kept = [[t for i, t in enumerate(texts) if i % 3] for texts in (toxic, clean)]
    model = ToxicityModel(_subsequence_weights(*kept), np.zeros(3))
    bad, good = (np.concatenate([model.worst_words(texts[i : i + 1]) for i in range(0, len(texts), 3)]) for texts in (toxic, clean))
    calibration = _calibrate(np.concatenate([bad, good]), np.r_[np.ones(len(bad)), np.zeros(len(good))])
    calibration[-1] += odds - np.log(len(bad) / len(good))  # the sample holds more toxic texts than the corpus
    return ToxicityModel(model.weights, calibration)


def train_on_labels(
    documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic"
) -> ToxicityModel:
    """Fit a model to a bounded sample of the labelled documents, chosen by a hash of their keys.

    A key labelled both ways counts as toxic; null keys and labels are left out.
    """
    labels = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(key).agg(F.max(label).alias("__label"))
    share = labels.agg(F.avg((F.col("__label") == 1).cast("double"))).first()[0] or 0.0
    texts = []
    for value in (1, 0):
        chosen = labels.where(F.col("__label") == value).orderBy(F.xxhash64(key), key).limit((2 - value) * TRAINING_DOCUMENTS)
        rows = documents.select(key, text).join(F.broadcast(chosen), key).orderBy(F.xxhash64(key), key, text).collect()
        texts.append([(r[text] or "").encode() for r in rows])
    return train(*texts, share)


def score_documents(documents: DataFrame, model: ToxicityModel, columns: list[str], text: str = "text") -> DataFrame:
    """The given columns of every document and its ``score``, the probability that it is toxic.

    Null and empty texts get the score of a text without any word.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in text_blocks(batches):
            scores = pa.array(shared.value.scores(texts).astype(float))
            yield pa.RecordBatch.from_arrays([block.column(0), scores], names=["row", "score"])

    rows = documents.select(F.struct(*columns).alias("row"), F.col(text).alias("text"))
    schema = rows.select("row", F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(run, schema).select("row.*", "score")


def held_out(key: Column) -> Column:
    """A quarter of all documents that no model is trained on."""
    return F.crc32(key.cast("string").cast("binary")) % 4 == 2
