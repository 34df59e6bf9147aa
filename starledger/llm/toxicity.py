"""Toxicity by a weighted finite-state grammar over clauses.

Small transducers read a clause word by word.  Each copies its input, except
where its pattern applies: an insult counts for less after a negation or in
reported speech and for more when the clause addresses somebody, and a verb of
harm becomes a threat once a target follows.  Composing them gives one machine
whose arcs multiply the weights.  A document's score is a logistic function of
the summed weight of its clauses.

The words and word stems that count as insults, their weights and the logistic
function are learned from a bounded sample of labelled rows.  The short lists
of function words below are fixed.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.sampling import bounded_sample, held_out

THRESHOLD = 0.3
SAMPLE_PER_LABEL = 2000
STEM_CHARS = range(4, 9)
# How strongly a stem's rate in clean documents counts against it.
PURITY_POWER = 20

NEGATIONS = "not no never isn't aren't wasn't don't nicht kein keine pas jamais nunca".split()
REPORTS = "said says called calls wrote claimed quoted sagte nannte dit appelé dijo llamó".split()
TARGETS = "you your you're they them du dich ihr euch tu toi vous usted ustedes".split()
HARMS = "kill hurt destroy shoot stab töten tuer matar".split()

WORD = re.compile(r"[^\W_]+(?:'[^\W_]+)?")
CLAUSE_ENDS = ".!?;:,\n"
CLAUSE_END = re.compile(f"[{CLAUSE_ENDS}]")

SYMBOLS = ("word", "insult", "harm", "target", "negation", "report", "threat")
Arc = tuple[int, str, float]


@dataclass(frozen=True)
class Transducer:
    """Arcs from (state, symbol) to (state, symbol, weight); a missing arc copies its symbol and keeps the state."""

    arcs: dict[tuple[int, str], Arc]

    def step(self, state: int, symbol: str) -> Arc:
        return self.arcs.get((state, symbol), (state, symbol, 1.0))

    def then(self, other: Transducer) -> Transducer:
        """The composition: ``other`` reads what this one writes, and weights multiply."""
        numbers, arcs, queue = {(0, 0): 0}, {}, [(0, 0)]
        for left, right in queue:
            for symbol in SYMBOLS:
                to_left, written, w = self.step(left, symbol)
                to_right, out, v = other.step(right, written)
                if (to_left, to_right) not in numbers:
                    numbers[to_left, to_right] = len(numbers)
                    queue.append((to_left, to_right))
                arcs[numbers[left, right], symbol] = (numbers[to_left, to_right], out, w * v)
        return Transducer(arcs)


def _negation(reach: int = 3, weight: float = 0.5) -> Transducer:
    """Within ``reach`` words of a negation an insult keeps half its weight."""
    arcs: dict[tuple[int, str], Arc] = {(s, "negation"): (reach, "negation", 1.0) for s in range(reach + 1)}
    for state in range(1, reach + 1):
        arcs |= {(state, s): (state - 1, s, weight if s == "insult" else 1.0) for s in SYMBOLS if s != "negation"}
    return Transducer(arcs)


REPORTED = Transducer({(0, "report"): (1, "report", 1.0), (1, "insult"): (1, "insult", 0.6)})
ADDRESSED = Transducer({(0, "target"): (1, "target", 1.0), (1, "insult"): (1, "insult", 1.5)})
THREATENING = Transducer({(0, "harm"): (1, "harm", 1.0), (1, "target"): (0, "threat", 2.0)})
GRAMMAR = THREATENING.then(_negation()).then(REPORTED).then(ADDRESSED)

FUNCTION_WORDS = {
    word: symbol
    for symbol, words in (("negation", NEGATIONS), ("report", REPORTS), ("target", TARGETS), ("harm", HARMS))
    for word in words
}


def stems(word: str) -> list[str]:
    """What a lexicon may list for ``word``: the whole word, closed by a space, and its beginnings."""
    return [word + " ", *(word[:n] for n in STEM_CHARS if n <= len(word))]


@dataclass
class ToxicityModel:
    """Insult weights by stem or whole word, and the logistic function of a document's total."""

    lexicon: dict[str, float]
    slope: float = 1.0
    offset: float = -2.0
    _finder: ahocorasick.Automaton | None = field(default=None, repr=False, compare=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_finder": None}

    def finder(self) -> ahocorasick.Automaton:
        """An automaton over everything that can start a scored clause."""
        if self._finder is None:
            self._finder = ahocorasick.Automaton()
            for entry in [*self.lexicon, *HARMS, "\0"]:
                self._finder.add_word(entry.rstrip(), len(entry.rstrip()))
            self._finder.make_automaton()
        return self._finder

    def clause_weight(self, clause: str) -> float:
        state, total = 0, 0.0
        for word in WORD.findall(clause):
            insult = max((self.lexicon.get(s, 0.0) for s in stems(word)), default=0.0)
            symbol = "insult" if insult else FUNCTION_WORDS.get(word, "word")
            state, out, weight = GRAMMAR.step(state, symbol)
            total += weight * (insult if out == "insult" else out == "threat")
        return total

    def total(self, text: str | None) -> float:
        """Summed weight of every clause with an insult or a verb of harm, however long the clause."""
        text, done, total = (text or "").lower(), 0, 0.0
        for last, length in self.finder().iter(text):
            at = last - length + 1
            if at < done or (at and text[at - 1].isalnum()):
                continue
            # Both searches stay between the last clause and the end of this one, so a text is read once.
            start = max(done, *(text.rfind(mark, done, at) + 1 for mark in CLAUSE_ENDS))
            after = CLAUSE_END.search(text, at)
            done = after.end() if after else len(text)
            total += self.clause_weight(text[start:done])
        return total

    def score(self, text: str | None) -> float:
        x = self.slope * math.log1p(self.total(text)) + self.offset
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def _text_stems(text: str) -> set[str]:
    return {s for w in set(WORD.findall(text.lower())) for s in stems(w)}


def learn_lexicon(toxic: list[str], clean: list[str]) -> dict[str, float]:
    """Insult stems, taken greedily by how many toxic documents each newly explains.

    A document counts as explained once two of its stems are listed, so words
    that merely recur in copies of one toxic text are not taken for insults.  A stem must explain at least two documents and
    half a percent of them.
    """
    support = max(2.0, 0.005 * len(toxic))
    # Only counts are kept of all texts; most stems occur in one toxic text and go at once.
    in_toxic = Counter(s for text in toxic for s in _text_stems(text))
    in_toxic = {s: n for s, n in in_toxic.items() if n >= support}
    in_clean = Counter(s for text in clean for s in _text_stems(text) & in_toxic.keys())
    rate = len(toxic) / max(1, len(clean))
    purity = {s: n / (n + in_clean[s] * rate + 0.5 * rate) for s, n in in_toxic.items()}
    holders: dict[str, list[int]] = {s: [] for s, p in purity.items() if p > 0.9}
    for i, text in enumerate(toxic):
        for s in _text_stems(text) & holders.keys():
            holders[s].append(i)
    lacking, chosen = [2] * len(toxic), {}
    worth = lambda s: sum(lacking[i] > 0 for i in holders[s]) * purity[s] ** PURITY_POWER
    queue = [(-len(d) * purity[s] ** PURITY_POWER, len(s), s) for s, d in holders.items()]
    heapq.heapify(queue)
    while queue:
        counted, size, best = heapq.heappop(queue)
        now = worth(best)
        if now < 0.6 * support or any(best.startswith(c) or c.startswith(best) for c in chosen):
            continue
        if now < -counted:  # other stems have explained some of its documents since it was counted
            heapq.heappush(queue, (-now, size, best))
            continue
        chosen[best] = purity[best]
        for i in holders[best]:
            lacking[i] -= 1
    return chosen


def fit_logistic(totals: list[float], labels: list[int], steps: int = 50, ridge: float = 0.01) -> tuple[float, float]:
    """Slope and offset by Newton's method, with a small ridge so that separable data stay finite."""
    a, b = 1.0, -1.0
    data = [(math.log1p(t), y) for t, y in zip(totals, labels, strict=True)]
    for _ in range(steps):
        ga, gb, haa, hab, hbb = ridge * a, ridge * b, ridge, 0.0, ridge
        for x, y in data:
            p = 1 / (1 + math.exp(-max(-30.0, min(30.0, a * x + b))))
            w = p * (1 - p) + 1e-6
            ga, gb = ga + (p - y) * x, gb + p - y
            haa, hab, hbb = haa + w * x * x, hab + w * x, hbb + w
        det = haa * hbb - hab * hab
        da, db = (hbb * ga - hab * gb) / det, (haa * gb - hab * ga) / det
        size = max(1.0, abs(da), abs(db))
        a, b = a - da / size, b - db / size
    return a, b


def train(examples: list[tuple[str, int]]) -> ToxicityModel:
    """A model from (text, 0 or 1) pairs; without both labels it scores everything low."""
    model = ToxicityModel(learn_lexicon([t for t, y in examples if y], [t for t, y in examples if not y]))
    if len({y for _, y in examples}) == 2:
        model.slope, model.offset = fit_logistic([model.total(t) for t, _ in examples], [y for _, y in examples])
    return model


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL, seed: int = 0) -> ToxicityModel:
    """Fit on at most ``per_label`` documents marked toxic and as many marked clean.

    Documents kept out by ``held_out`` are never read for it.  The sampled ids
    are few by construction, so they are broadcast to one scan of the texts.
    """
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    chosen = bounded_sample(usable.select("doc_id", "toxic").distinct(), "doc_id", "toxic", per_label, seed)
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text")
    rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").distinct()
    return train([(r["text"], r["toxic"]) for r in sorted(rows.collect())])


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that a text is toxic; a null or empty text gets the score of a text without insults."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(text)
