"""Scoring abusive texts with a small weighted grammar.

A word alone says little: "not an idiot" and "they called it stupid" insult
nobody.  So a text is read by transducers, each a few states with weighted
steps.  The first turns words into symbols: insults with their weight,
threats, targets, negations, reporting verbs and ends of clauses.  Each of the
others rewrites what the one before hands on: a threat with a target becomes
an attack, an insult at a target grows, and what a negation or a reporting
verb governs shrinks.  They are composed into one machine, which reads a text
once from end to end.  The score follows from the weights of its sentences.
A text without any insult or threat needs no reading: its weights are nought.

Insults are learned: word beginnings that labelled abusive texts use far more
often than others.  The words of the other kinds are few and listed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsmart.llm.store import stored, table
from partsmart.llm.words import chunks

#: Labelled texts of each class that the grammar learns from at most.
TRAINING_TEXTS = 10_000

#: Lengths of the word beginnings that may become insults, and how many are kept.
STEMS = (4, 5, 6)
MOST_STEMS = 5_000

#: English, German, French and Spanish words of each transducer.
THREATS = frozenset("kill hurt destroy beat stab shoot töten umbringen schlagen tuer frapper matar golpear".split())
TARGETS = frozenset("you your yours he she they him her them du dich dir ihr euch sie tu te toi vous il elle ils tú ti usted ellos ella".split())
NEGATIONS = frozenset("not no never nobody isn't aren't nicht kein keine nie niemand ne pas jamais aucun nunca jamás ningún nadie".split())
REPORTS = frozenset("said says called quoted wrote claimed sagte nannte schrieb behauptete disait appelé écrit dijo llamó escribió".split())

WORD = regex.compile(r"[\p{L}\p{M}'’]+")
#: Words, ends of sentences, and pauses inside them.
TOKEN = regex.compile(r"[\p{L}\p{M}'’]+|[.!?;\n|]|[,:]")
STRETCH = regex.compile(r"(?s).{1,1000000}[\p{L}\p{M}'’]*")

#: Symbols that the transducers read and write.
OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, PAUSE, STOP, ATTACK = range(9)

#: Words that a negation governs after it, and in which a threat may name its target.
REACH = 4

ATTACK_WEIGHT = 1.0

#: Words whose symbol a task remembers.
KNOWN = 200_000

#: Word beginnings that one search looks for; Arrow searches for thousands at once far more slowly.
SOUGHT = 500


class Grammar(NamedTuple):
    """Weighted insults, and the weights of text features in a score."""

    insults: dict[str, float]
    weights: tuple[float, ...]


class Lexicon(dict):
    """The first transducer: the symbol and weight of each word or mark, none for words without meaning here."""

    def __init__(self, insults: dict[str, float]):
        self.insults = insults
        self.listed = {w: (symbol, 0.0) for symbol, words in ((REPORT, REPORTS), (NEGATION, NEGATIONS), (TARGET, TARGETS), (THREAT, THREATS)) for w in words}
        self.listed |= {c: (STOP, 0.0) for c in ".!?;\n|"} | {c: (PAUSE, 0.0) for c in ",:"}
        starts = sorted({regex.escape(w[: min(STEMS)]) for w in (*insults, *THREATS)})
        self.searches = [f"(?:^|[^a-z])(?:{'|'.join(starts[i : i + SOUGHT])})" for i in range(0, len(starts), SOUGHT)]

    def __missing__(self, word: str) -> tuple[int, float] | None:
        if len(self) > KNOWN:
            self.clear()
        stem = next((word[:n] for n in reversed(STEMS) if word[:n] in self.insults), None)
        self[word] = found = self.listed.get(word) or ((INSULT, self.insults[stem]) if stem else None)
        return found


# The steps of the other transducers: from a state and a symbol to the next state, the symbol handed on and its factor.


def threat_step(state: int, symbol: int) -> tuple[int, int, float]:
    """A target soon after a threat becomes an attack; a threat alone means nothing."""
    if symbol == THREAT:
        return REACH, OTHER, 1.0
    if symbol == TARGET and state:
        return 0, ATTACK, 1.0
    return 0 if symbol in (PAUSE, STOP) else max(state - 1, 0), symbol, 1.0


def target_step(state: int, symbol: int) -> tuple[int, int, float]:
    """An insult after a target in its sentence weighs a quarter more."""
    if symbol in (TARGET, ATTACK, STOP):
        return int(symbol != STOP), symbol, 1.0
    return state, symbol, 1.25 if symbol == INSULT and state else 1.0


def negation_step(state: int, symbol: int) -> tuple[int, int, float]:
    """An insult or attack soon after a negation in its clause loses most of its weight."""
    if symbol == NEGATION:
        return REACH, symbol, 1.0
    return 0 if symbol in (PAUSE, STOP) else max(state - 1, 0), symbol, 0.3 if symbol in (INSULT, ATTACK) and state else 1.0


def report_step(state: int, symbol: int) -> tuple[int, int, float]:
    """An insult or attack after a reporting verb in its sentence loses half its weight."""
    if symbol in (REPORT, STOP):
        return int(symbol == REPORT), symbol, 1.0
    return state, symbol, 0.5 if symbol in (INSULT, ATTACK) and state else 1.0


def compose(*steps: Callable[[int, int], tuple[int, int, float]]) -> list[list[tuple[int, int, float]]]:
    """One transducer that does what the given ones do in a row: for each state and symbol its step.  State 0 starts."""
    numbers, table = {(0,) * len(steps): 0}, []
    for states in (waiting := [(0,) * len(steps)]):
        row = []
        for symbol in range(ATTACK + 1):
            after, factor = [], 1.0
            for step, state in zip(steps, states):
                state, symbol, weight = step(state, symbol)
                after.append(state)
                factor *= weight
            if tuple(after) not in numbers:
                numbers[tuple(after)] = len(numbers)
                waiting.append(tuple(after))
            row.append((numbers[tuple(after)], symbol, factor))
        table.append(row)
    return table


MACHINE = compose(threat_step, target_step, negation_step, report_step)


def _drift(state: int) -> list[int]:
    """Where up to ``REACH`` words without meaning lead; more lead no further."""
    out = [state]
    for _ in range(REACH):
        out.append(MACHINE[out[-1]][OTHER][0])
    return out


DRIFT = [_drift(state) for state in range(len(MACHINE))]


def features(text: str, lexicon: Lexicon) -> tuple[float, float, float]:
    """Heaviest sentence, total weight and weight per hundred words of a whole text, on a logarithmic scale."""
    total = heaviest = weight = 0.0
    count = state = 0
    for stretch in STRETCH.finditer(text.lower()):
        last = -1
        tokens = TOKEN.findall(stretch.group())
        count += len(tokens)
        for i, found in enumerate(map(lexicon.__getitem__, tokens)):
            if found is None:
                continue
            state, symbol, factor = MACHINE[DRIFT[state][min(i - last - 1, REACH)]][found[0]]
            last = i
            if symbol == INSULT:
                weight += found[1] * factor
            elif symbol == ATTACK:
                weight += ATTACK_WEIGHT * factor
            elif symbol == STOP or symbol == PAUSE:
                count -= 1
                if symbol == STOP and weight:
                    total, heaviest, weight = total + weight, max(heaviest, weight), 0.0
        state = DRIFT[state][min(len(tokens) - last - 1, REACH)]
    total, heaviest = total + weight, max(heaviest, weight)
    return math.log1p(heaviest), math.log1p(total), math.log1p(100 * total / max(count, 20))


def weighty_texts(texts: pa.Array, lexicon: Lexicon) -> Iterator[str]:
    """Each text in lower case, or an empty one in its place if no word of it can weigh; both have the same features.

    Only insults and threats bring weight.  A search for the beginnings of
    these words is far cheaper than reading a text word by word.
    """
    for _, run in chunks(texts):
        run = [t.lower() for t in run]
        column = pa.array(run, pa.large_string())
        found = reduce(pc.or_, [pc.match_substring_regex(column, search) for search in lexicon.searches]).to_pylist()
        del column
        yield from (text if weighs else "" for text, weighs in zip(run, found))


def score(text: str, weights: Sequence[float], lexicon: Lexicon) -> float:
    """Between 0 and 1; texts without a match score the lowest."""
    z = weights[0] + sum(w * x for w, x in zip(weights[1:], features(text, lexicon)))
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def training_texts(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> DataFrame:
    """Distinct labelled texts ``(text, toxic)``, at most ``most`` of each class.

    Rows whose ``crc32(doc_id)`` leaves 1 when divided by 3 are held out.
    """
    usable = labels.where("toxic in (0, 1) and crc32(cast(doc_id as string)) % 3 != 1").select("doc_id", "toxic")
    picked = [usable.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id")).limit(most) for t in (0, 1)]
    chosen = F.broadcast(picked[0].unionByName(picked[1]))  # twice `most` ids
    return docs.select("doc_id", "text").join(chosen, "doc_id").where("text is not null").select("text", "toxic").dropDuplicates(["text"])


def learn_insults(texts: DataFrame) -> dict[str, float]:
    """Word beginnings that set abusive texts apart, with their weight.

    The weight is the lower end of the log odds ratio's range, so that
    beginnings seen in a few texts need to be far more lopsided.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stems, toxic = [], []
            for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                words = set(WORD.findall(text.lower()))
                found = {w[:n] for w in words for n in STEMS if len(w) >= n}
                stems += found
                toxic += [label] * len(found)
            yield pa.record_batch({"stem": pa.array(stems, pa.string()), "toxic": pa.array(toxic, pa.int32())})

    seen = texts.select("text", F.col("toxic").cast("int")).mapInArrow(run, "stem string, toxic int")
    counts = seen.groupBy("stem").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).where("bad > 2")
    total = texts.agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).first()
    bad, good = F.col("bad") + 0.5, F.col("good") + 0.5
    odds = F.log(bad / ((total["bad"] or 0) + 1.0)) - F.log(good / ((total["good"] or 0) + 1.0))
    weight = odds - 2 * F.sqrt(1 / bad + 1 / good)
    rows = counts.select("stem", weight.alias("weight")).where("weight > 1").orderBy(F.desc("weight"), "stem").limit(MOST_STEMS).collect()
    return {r["stem"]: r["weight"] for r in rows}


def _fit(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton's method with a small ridge; both classes count alike."""
    x = np.column_stack((np.ones(len(x)), x))
    share = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1)) * len(y)
    w = np.zeros(x.shape[1])
    ridge = np.diag([1e-3, *[0.1] * (x.shape[1] - 1)])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (share * (y - p)) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(w.tolist())


def learn(docs: DataFrame, labels: DataFrame) -> Grammar:
    """Learn a grammar from labelled texts; without labels of both classes it matches listed threats only."""
    texts = stored(training_texts(docs, labels), "toxicity-training")
    insults = learn_insults(texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(insults)
        for batch in batches:
            rows = [features(t, lexicon) for t in weighty_texts(batch["text"], lexicon)]
            columns = dict(zip("abc", (pa.array(c, pa.float64()) for c in zip(*rows)))) if rows else {c: pa.array([], pa.float64()) for c in "abc"}
            yield pa.record_batch({"toxic": batch["toxic"].cast(pa.int32())} | columns)

    found = texts.select(F.col("toxic").cast("int"), "text").mapInArrow(run, "toxic int, a double, b double, c double").collect()
    data = np.array(found, dtype=float).reshape(-1, 4)  # at most twice TRAINING_TEXTS rows
    if len(set(data[:, 0])) < 2:
        return Grammar(insults, (-3.0, 1.0, 1.0, 1.0))
    return Grammar(insults, _fit(data[:, 1:], data[:, 0]))


def score_texts(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """``(doc_id, score)`` of every whole text; a null text scores like an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(grammar.insults)
        for batch in batches:
            scores = [score(t, grammar.weights, lexicon) for t in weighty_texts(batch["text"], lexicon)]
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(scores, pa.float64())})

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def drop_toxic(docs: DataFrame, labels: DataFrame, above: float = 0.7) -> DataFrame:
    """The documents that score under ``above``; all columns stay, and rows with a null id."""
    bad = score_texts(docs, learn(docs, labels)).where(F.col("score") >= above).select("doc_id").distinct()
    return docs.join(bad, "doc_id", "left_anti").select(*docs.columns)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, with the rows that were held out from learning."""
    docs = table(spark, folder, "documents")
    scored = score_texts(docs, learn(docs, table(spark, folder, "labels")))
    return scored.select(
        "doc_id",
        (F.expr("crc32(cast(doc_id as string)) % 3") == 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )
