"""Keep documents whose lines are mostly content, as a linear-chain CRF labels them.

Each line of a text gets a few features; Viterbi decoding of a conditional
random field with the states *boilerplate* and *content* labels the lines
together, so a doubtful line follows its neighbours. A document is kept when
enough of its words stand in content lines.

The field is trained on a bounded sample of documents labelled good or poor.
Those labels are for whole documents: every line of a good document starts as
content and every line of a poor one as boilerplate, and after each training
round the lines of poor documents are relabelled by the field itself, so a poor
document may hold good lines.

Defined results: a null text has no words and fails the base rules; repeated
rows get the same verdict; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.common import WORD

SYMBOLS = "#*$%&|<>"
_WORDS = re.compile(WORD)
_BARE = re.compile(r"(?<![^\s])[^\w\s]+(?![^\s])")
_NOTICE = re.compile(r"(?i)https?:|www\.|©|copyright|cookie|subscribe|log ?in|all rights")
N_FEATURES = 9


def line_features(line: str, words: list[str], repeated: bool) -> tuple[float, ...]:
    """Features of one line, each from 0 to 1, the first constant."""
    n, chars = len(words), len(line)
    symbols = sum(map(line.count, SYMBOLS))
    return (
        1.0,
        min(1.0, 8 * symbols / (chars + 1)),
        min(1.0, 3 * len(_BARE.findall(line)) / (n + 1)) if symbols else 0.0,
        1 - len(set(words)) / n if n > 9 else 0.0,
        float(line.rstrip()[-1:] in tuple(".!?:;\"'")) if n else 0.0,
        float(n < 4),
        min(1.0, max(0.0, (chars / n - 6) / 10)) if n else 0.0,
        float(repeated),
        float(chars < 400 and _NOTICE.search(line) is not None),
    )


def text_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Per line with a word: its features and its number of words."""
    rows, sizes, seen = [], [], set()
    for line in text.split("\n"):
        words = _WORDS.findall(line)
        if words:
            rows.append(line_features(line, words, line in seen))
            sizes.append(len(words))
            seen.add(line)
    return np.array(rows, dtype=float).reshape(-1, N_FEATURES), np.array(sizes, dtype=np.int64)


@dataclass(frozen=True)
class LineField:
    """Weights of the chain: per feature the score of content over boilerplate, and of each move between states."""

    emit: np.ndarray = field(default_factory=lambda: np.zeros(N_FEATURES))
    move: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The most probable labels of the lines of one text (1: content)."""
        scores = (features @ self.emit).tolist()
        (bb, bc), (cb, cc) = self.move.tolist()
        back, b, c = [], 0.0, scores[0] if scores else 0.0
        for s in scores[1:]:
            from_b, from_c = b + bc > c + cc, b + bb >= c + cb
            back.append((0 if from_c else 1, 0 if from_b else 1))
            b, c = (b + bb if from_c else c + cb), s + (b + bc if from_b else c + cc)
        labels, state = np.zeros(len(scores), dtype=np.int8), int(c >= b)
        for i in range(len(scores) - 1, -1, -1):
            labels[i] = state
            if i:
                state = back[i - 1][state]
        return labels


def _gradient(model: LineField, texts: list[np.ndarray], labels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Gradient of the mean log-likelihood per line; forward and backward over all texts at once.

    Texts come longest first, so those that still have a line ``t`` are a prefix.
    """
    lengths = np.array([len(x) for x in texts])
    steps, n = lengths.max(), len(texts)
    scores = np.zeros((steps, n, 2))
    for i, x in enumerate(texts):
        scores[: len(x), i, 1] = x @ model.emit
    alive = [(lengths > t).sum() for t in range(steps)]
    fore, rear = scores.copy(), np.zeros((steps, n, 2))
    for t in range(1, steps):
        k = alive[t]
        fore[t, :k] += np.logaddexp(fore[t - 1, :k, :1] + model.move[0], fore[t - 1, :k, 1:] + model.move[1])
    for t in range(steps - 2, -1, -1):
        k = alive[t + 1]
        ahead = (scores[t + 1, :k] + rear[t + 1, :k])[:, None, :] + model.move
        rear[t, :k] = np.logaddexp(ahead[:, :, 0], ahead[:, :, 1])
    total = np.logaddexp(*fore[lengths - 1, np.arange(n)].T)
    content = np.exp(fore[:, :, 1] + rear[:, :, 1] - total)
    emit, move, lines = np.zeros(N_FEATURES), np.zeros((2, 2)), lengths.sum()
    for i, (x, y) in enumerate(zip(texts, labels)):
        emit += (y - content[: len(x), i]) @ x
        np.add.at(move, (y[:-1], y[1:]), 1)
    for t in range(1, steps):
        k = alive[t]
        both = fore[t - 1, :k, :, None] + model.move + (scores[t, :k] + rear[t, :k])[:, None, :] - total[:k, None, None]
        move -= np.exp(both).sum(axis=0)
    return emit / lines, move / lines


def train_field(good: list[np.ndarray], poor: list[np.ndarray], rounds: int = 3, steps: int = 60) -> LineField:
    """Fit the field to the line features of good and poor texts (each non-empty)."""
    if not good or not poor:
        return LineField(emit=np.eye(1, N_FEATURES)[0])
    texts = sorted([(x, 1) for x in good] + [(x, 0) for x in poor], key=lambda p: -len(p[0]))
    labels = [np.full(len(x), y, dtype=np.int8) for x, y in texts]
    model = LineField()
    for _ in range(rounds):
        speed_e, speed_m = np.full(N_FEATURES, 1e-8), np.full((2, 2), 1e-8)
        emit, move = model.emit.copy(), model.move.copy()
        for _ in range(steps):
            ge, gm = _gradient(LineField(emit, move), [x for x, _ in texts], labels)
            ge, gm = ge - 1e-3 * emit, gm - 1e-3 * move
            speed_e, speed_m = speed_e + ge**2, speed_m + gm**2
            emit, move = emit + 0.5 * ge / np.sqrt(speed_e), move + 0.5 * gm / np.sqrt(speed_m)
        model = LineField(emit, move)
        for i, (x, y) in enumerate(texts):
            if not y:
                found = model.decode(x)
                labels[i] = found if not found.all() else labels[i]
    return model


def fit_line_field(docs: DataFrame, labels: DataFrame, per_class: int = 800, max_lines: int = 300) -> LineField:
    """Train on at most ``per_class`` good and as many poor documents of ``labels`` (doc_id, quality 1 or 0).

    The sample takes the documents with the smallest hash of their id, and of
    those the texts with up to ``max_lines`` lines, which bounds what reaches
    the driver.
    """

    @F.arrow_udf("array<array<double>>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(x or "")[0].tolist() for x in texts.to_pylist()], pa.list_(pa.list_(pa.float64())))

    order = F.xxhash64("doc_id")
    known = labels.where("doc_id is not null").select("doc_id", "quality")
    chosen = [known.where(F.col("quality") == q).orderBy(order, "doc_id").limit(per_class) for q in (1, 0)]
    lines = F.size(F.split(F.col("text"), "\n"))
    sample = (
        docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").where(lines <= max_lines)
        .orderBy(order, "doc_id").limit(2 * per_class).select("quality", features("text").alias("lines"))
    )
    found: dict[int, list[np.ndarray]] = {0: [], 1: []}
    for quality, rows in sample.collect():
        if rows:
            found[quality].append(np.array(rows))
    return train_field(found[1], found[0])


def repeated_words(words: list[str], window: int = 5) -> int:
    """Words that stand in a window of ``window`` words found twice or more, the first one included."""
    windows = list(zip(*(words[i:] for i in range(window))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    total, end = 0, 0
    for i, w in enumerate(windows):
        if counts[w] > 1:
            total += i + window - max(i, end)
            end = i + window
    return total


_VERDICT = pa.struct(
    [(c, pa.int64()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [("content_share", pa.float64()), ("content_lines", pa.list_(pa.int32()))]
)


def _describe(text: str, model: LineField) -> dict:
    words = _WORDS.findall(text)
    seen, copies, numbers, rows, sizes = set(), 0, [], [], []
    for number, line in enumerate(text.split("\n")):
        own = _WORDS.findall(line)
        if own:
            again = line in seen
            copies += again
            seen.add(line)
            numbers.append(number)
            rows.append(line_features(line, own, again))
            sizes.append(len(own))
    content = model.decode(np.array(rows).reshape(-1, N_FEATURES)).tolist()
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": copies, "n_repeat_words": repeated_words(words),
        "content_share": sum(n for n, c in zip(sizes, content) if c) / max(1, len(words)),
        "content_lines": [n for n, c in zip(numbers, content) if c],
    }


def line_quality(docs: DataFrame, model: LineField, min_content: float = 0.5) -> DataFrame:
    """Add text statistics, the share of words in content lines, the numbers of those lines and the verdict.

    ``base_failed``: fewer than 10 words, or over 20 % of them in repeated
    windows. ``kept``: the base rules hold and ``content_share`` is at least
    ``min_content``.
    """

    @F.arrow_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                 "content_share double, content_lines array<int>")
    def describe(texts: pa.Array) -> pa.Array:
        return pa.array([_describe(x or "", model) for x in texts.to_pylist()], _VERDICT)

    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    described = docs.withColumn("__verdict", describe("text"))
    return (
        described.withColumns({f.name: F.col(f"__verdict.{f.name}") for f in _VERDICT}).drop("__verdict")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("content_share") >= min_content))
    )
