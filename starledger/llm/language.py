"""Language of a text by a bidirectional gated recurrent network over its bytes.

The network reads each white-space-delimited word in both directions, from a
fresh state, and gives every byte position a probability for each language.  A
document's probability is the mean over all its positions.  Since a word's
positions depend on that word alone, each distinct word is read once per
process and its summed probabilities are looked up afterwards, which gives the
same figures as reading every occurrence.

Training is backpropagation through time in numpy, on the driver, over a
bounded sample of labelled rows.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.sampling import bounded_sample, held_out

UNKNOWN = "und"
HIDDEN = 12
# Longer words are read in pieces of at most this many bytes, each from a fresh state.
WORD_BYTES = 24
# Probabilities held at once while reading words, and kept for words already read.
READ_AT_ONCE = 800_000
CACHED = 5_000_000
SAMPLE_PER_LANGUAGE = 250
PIECES_PER_TEXT = 120


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _padded(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Words as rows of bytes, padded on the right, and the mask of real positions."""
    size = np.fromiter(map(len, words), np.int64, len(words))
    mask = np.arange(max(int(size.max(initial=0)), 1)) < size[:, None]
    grid = np.zeros(mask.shape, np.uint8)
    grid[mask] = np.frombuffer(b"".join(words), np.uint8)
    return grid, mask


def pieces(word: bytes) -> list[bytes]:
    """A UTF-8 word in pieces of at most ``WORD_BYTES`` bytes, cut between characters."""
    found, at = [], 0
    while len(word) - at > WORD_BYTES:
        end = at + WORD_BYTES
        while word[end] & 0xC0 == 0x80:
            end -= 1
        found.append(word[at:end])
        at = end
    return [*found, word[at:]]


@dataclass
class ByteReader:
    """One direction: update gate z, reset gate r and candidate n over a byte's input weights."""

    inputs: np.ndarray  # 256 x 3H
    gates: np.ndarray  # H x 2H
    candidate: np.ndarray  # H x H

    @classmethod
    def random(cls, rng: np.random.Generator, hidden: int) -> ByteReader:
        draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
        return cls(draw(256, 3 * hidden), draw(hidden, 2 * hidden), draw(hidden, hidden))

    def read(self, grid: np.ndarray, mask: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States at every position, in reading order; padding leaves the state unchanged."""
        hidden = self.candidate.shape[0]
        state = np.zeros((len(grid), hidden), np.float32)
        states = np.empty((*grid.shape, hidden), np.float32)
        for t in range(grid.shape[1]):
            x = self.inputs[grid[:, t]]
            zr = _sigmoid(x[:, : 2 * hidden] + state @ self.gates)
            z, r = zr[:, :hidden], zr[:, hidden:]
            n = np.tanh(x[:, 2 * hidden :] + (r * state) @ self.candidate)
            on = mask[:, t, None]
            if trace is not None:
                trace.append((state, z, r, n, on))
            state = np.where(on, state + z * (n - state), state)
            states[:, t] = state
        return states

    def backward(self, grid: np.ndarray, trace: list, slopes: np.ndarray) -> list[np.ndarray]:
        """Gradients of the three weights, given the loss's slope at every state."""
        hidden = self.candidate.shape[0]
        d_inputs, d_gates, d_candidate = map(np.zeros_like, (self.inputs, self.gates, self.candidate))
        carried = np.zeros_like(slopes[:, 0])
        for t in reversed(range(grid.shape[1])):
            state, z, r, n, on = trace[t]
            carried = carried + slopes[:, t]
            here = np.where(on, carried, 0)
            dn = here * z * (1 - n * n)
            dz = here * (n - state) * z * (1 - z)
            through = dn @ self.candidate.T
            dr = through * state * r * (1 - r)
            dzr = np.hstack([dz, dr])
            np.add.at(d_inputs, grid[:, t], np.hstack([dzr, dn]))
            d_gates += state.T @ dzr
            d_candidate += (r * state).T @ dn
            carried = np.where(on, here * (1 - z) + through * r + dzr @ self.gates.T, carried)
        return [d_inputs, d_gates, d_candidate]


@dataclass
class LanguageModel:
    """Two byte readers and a linear layer that labels each position."""

    languages: list[str]
    forward: ByteReader
    backward: ByteReader
    output: np.ndarray  # 2H x K
    bias: np.ndarray  # K
    name: str = field(default_factory=lambda: uuid.uuid4().hex)

    @classmethod
    def random(cls, languages: list[str], hidden: int = HIDDEN, seed: int = 0) -> LanguageModel:
        rng = np.random.default_rng(seed)
        readers = ByteReader.random(rng, hidden), ByteReader.random(rng, hidden)
        output = (rng.standard_normal((2 * hidden, len(languages))) * 0.3).astype(np.float32)
        return cls(languages, *readers, output, np.zeros(len(languages), np.float32))

    def positions(self, grid: np.ndarray, mask: np.ndarray, traces: tuple[list, list] | None = None):
        """Language probabilities at every byte position, and the states behind them."""
        ahead, back = traces or (None, None)
        states = np.concatenate(
            [self.forward.read(grid, mask, ahead), self.backward.read(grid[:, ::-1], mask[:, ::-1], back)[:, ::-1]], 2
        )
        scores = states @ self.output + self.bias
        odds = np.exp(scores - scores.max(2, keepdims=True))
        return odds / odds.sum(2, keepdims=True), states

    def gradients(self, words: list[bytes], labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean loss over all positions and its gradient for each weight, by backpropagation through time."""
        grid, mask = _padded(words)
        traces: tuple[list, list] = ([], [])
        chance, states = self.positions(grid, mask, traces)
        truth = np.take_along_axis(chance, labels[:, None, None], 2)[:, :, 0]
        loss = float(-np.log(truth[mask] + 1e-12).mean())
        slope = chance.copy()
        np.put_along_axis(slope, labels[:, None, None], (truth - 1)[:, :, None], 2)
        slope *= mask[:, :, None] / mask.sum()
        flat = slope.reshape(-1, slope.shape[2])
        d_output = states.reshape(len(flat), -1).T @ flat
        d_states = slope @ self.output.T
        h = self.forward.candidate.shape[0]
        ahead = self.forward.backward(grid, traces[0], d_states[:, :, :h])
        back = self.backward.backward(grid[:, ::-1], traces[1], d_states[:, ::-1, h:])
        return loss, [*ahead, *back, d_output, flat.sum(0)]

    def weights(self) -> list[np.ndarray]:
        readers = (w for r in (self.forward, self.backward) for w in (r.inputs, r.gates, r.candidate))
        return [*readers, self.output, self.bias]

    def word_sums(self, words: list[bytes]) -> np.ndarray:
        """For each word, the probabilities summed over its positions."""
        sums = np.zeros((len(words), len(self.languages)), np.float32)
        parts = sorted(((i, piece) for i, w in enumerate(words) for piece in pieces(w)), key=lambda p: len(p[1]))
        together = max(1, READ_AT_ONCE // (WORD_BYTES * len(self.languages)))
        for at in range(0, len(parts), together):
            part = parts[at : at + together]
            grid, mask = _padded([w for _, w in part])
            chance, _ = self.positions(grid, mask)
            np.add.at(sums, [i for i, _ in part], (chance * mask[:, :, None]).sum(1))
        return sums


def train(examples: list[tuple[str, str]], steps: int = 500, batch: int = 512, rate: float = 0.02, seed: int = 0):
    """A model fitted to (text, language) pairs by Adam; None without examples."""
    languages = sorted({language for _, language in examples})
    number = {language: k for k, language in enumerate(languages)}
    pairs = [(piece, number[lang]) for text, lang in examples for w in text.encode("utf-8").split() for piece in pieces(w)]
    if not pairs:
        return None
    model = LanguageModel.random(languages, seed=seed)
    rng = np.random.default_rng(seed)
    labels = np.array([label for _, label in pairs])
    groups = [np.flatnonzero(labels == k) for k in np.unique(labels)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in model.weights()]
    for step in range(1, steps + 1):
        chosen = np.concatenate([rng.choice(g, max(1, batch // len(groups))) for g in groups])
        _, slopes = model.gradients([pairs[i][0] for i in chosen], labels[chosen])
        for weight, slope, (mean, square) in zip(model.weights(), slopes, moments, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            scaled = mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
            weight -= rate * (1 - step / (steps + 1)) * scaled
    return model


def drawn_pieces(text: str, count: int, seed: int = 0) -> str:
    """At most ``count`` pieces of words from all over a text, joined by spaces; the same ones each time."""
    raw = text.encode("utf-8")
    found = [piece for word in raw.split() for piece in pieces(word)]
    if len(found) > count:
        chosen = np.random.default_rng([seed, zlib.crc32(raw)]).choice(len(found), count, replace=False)
        found = [found[i] for i in np.sort(chosen)]
    return b" ".join(found).decode("utf-8")


def fit_language_model(
    docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, per_text: int = PIECES_PER_TEXT, seed: int = 0
) -> LanguageModel | None:
    """Fit on at most ``per_language`` texts of each language, and ``per_text`` pieces from all over each.

    Rows kept out by ``held_out``, and rows without text or language, are never
    read for it.  None if no row is left.
    """
    usable = docs.where(~held_out(F.col("doc_id")) & F.col("text").isNotNull())
    rows = bounded_sample(usable.select("doc_id", "lang", "text"), "doc_id", "lang", per_language, seed)

    @F.pandas_udf("string")
    def drawn(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: drawn_pieces(text, per_text, seed))

    learned = rows.select("doc_id", "lang", drawn("text").alias("text")).orderBy("doc_id", "text")
    return train([(r["text"], r["lang"]) for r in learned.collect()], seed=seed)


# Words read so far by the model named first, kept between the batches and tasks of one Python process.
_known: dict[str, tuple[dict[bytes, int], list[np.ndarray]]] = {}


def _word_table(model: LanguageModel, texts: list[bytes]) -> tuple[dict[bytes, int], np.ndarray]:
    """Row numbers of all words in ``texts`` in a table of summed probabilities and byte counts."""
    if model.name not in _known or len(_known[model.name][0]) * (len(model.languages) + 1) > CACHED:
        _known.clear()
        _known[model.name] = ({}, [np.zeros((0, len(model.languages) + 1), np.float32)])
    rows, table = _known[model.name]
    fresh = list(set().union(*(t.split() for t in texts)).difference(rows))
    if fresh:
        lengths = np.fromiter(map(len, fresh), np.float32, len(fresh))
        table[0] = np.vstack([table[0], np.column_stack([model.word_sums(fresh), lengths])])
        rows.update(zip(fresh, range(len(rows), len(rows) + len(fresh)), strict=True))
    return rows, table[0]


def predict(model: LanguageModel, texts: list[str | None]) -> list[tuple[str, float]]:
    """(language, probability) of each text; ``und`` and 0 for a text without a letter."""
    found: list[tuple[str, float]] = []
    for at in range(0, len(texts), 512):
        part = [t if t and any(map(str.isalpha, t)) else "" for t in texts[at : at + 512]]
        raw = [t.encode("utf-8") for t in part]
        rows, table = _word_table(model, raw)
        for text in raw:
            words = text.split()
            if not words:
                found.append((UNKNOWN, 0.0))
                continue
            total = table[np.fromiter(map(rows.__getitem__, words), np.int64, len(words))].sum(0, dtype=np.float64)
            best = int(total[:-1].argmax())
            found.append((model.languages[best], float(min(1.0, total[best] / total[-1]))))
    return found


def language_of(text: Column, model: LanguageModel | None) -> Column:
    """``struct<lang_pred, score>`` of a text column.

    A null text, or one without letters, is ``und`` with score 0; so is every
    text if there was nothing to learn from.
    """
    if model is None:
        return F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))

    @F.pandas_udf("lang_pred string, score double")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(predict(model, texts.tolist()), columns=["lang_pred", "score"])

    return label(text)
