"""Toxicity scoring with a weighted grammar of clauses.

Words become symbols: insult, threat, target, negation, report.  Transducers for reported speech,
negation and target are composed into one machine that reads a clause and rewrites each insult or
threat by its setting.  A text's score follows from the weighted matches of all its clauses.  The
lexicon of insults and the weights are fitted to labelled texts.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundlake.llm.sampling import bounded_sample
from roundlake.llm.transducers import Transducer, compose
from roundlake.llm.words import shingle_sets, split_words, text_chunks

# Common insults that are not ordinary words of another of these languages (English, German, French, Spanish).
INSULTS = """
asshole bastard bitch clown cretin disgusting dumbass fool idiot imbecile loser moron pathetic scum stupid
trash vermin worthless
abschaum arschloch dummkopf idiotisch trottel vollidiot wichser
abruti connard crétin débile enfoiré imbécile ordure salaud
cabrón escoria estúpido gilipollas idiota imbécil
""".split()
THREATS = """
kill murder strangle stab shoot hurt destroy
töten umbringen erschießen
tuer étrangler égorger
matar matarte estrangular
""".split()
TARGETS = """
you your yourself he she they them him her
du dich dir ihr euch dein deine
tu toi vous ton votre
tú ti usted ustedes vosotros
""".split()
NEGATIONS = "not never no isn't aren't don't nicht kein keine nie pas jamais aucun nunca jamás".split()
REPORTS = "said says called wrote quoted claimed sagte schrieb nannte dit écrit appelé dijo escribió llamó".split()

ORDINARY = "word"
SYMBOLS = (ORDINARY, "insult", "threat", "target", "negation", "report")
MATCHES = ("insult", "aimed insult", "aimed threat", "hedged")

# Negation covers the next three words.
NEGATION = Transducer(
    {(s, "negation"): (3, "negation", 1.0) for s in range(4)}
    | {(s, kind): (s - 1, f"hedged {kind}", 1.0) for s in (1, 2, 3) for kind in ("insult", "threat")},
    {1: 0, 2: 1, 3: 2},
)
# Reported speech reaches to the end of the clause.
REPORTED = Transducer(
    {(0, "report"): (1, "report", 1.0)} | {(1, kind): (1, f"hedged {kind}", 1.0) for kind in ("insult", "threat")}, {}
)
# A target makes what follows it aimed; one right after an insult or threat is aimed at by that.
TARGET = Transducer(
    {(s, "target"): (1, "target", 1.0) for s in (0, 1)}
    | {(0, "insult"): (0, "insult", 1.0), (1, "insult"): (1, "aimed insult", 1.0), (1, "threat"): (1, "aimed threat", 1.0)}
    | {(0, "threat"): (2, "threat", 1.0), (2, "target"): (1, "aimed threat", 1.0)}
    | {(s, f"hedged {kind}"): (s, "hedged", 1.0) for s in (0, 1, 2) for kind in ("insult", "threat")},
    {2: 0},
)
CLAUSE = compose(compose(REPORTED, NEGATION, SYMBOLS), TARGET, SYMBOLS)

CLAUSE_END = re.compile(r"[.!?;:,\n]+")
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


@dataclass
class ToxicityModel:
    """Insult stems with their strengths (0 to 1), and the weight of each kind of match."""

    stems: dict[str, float] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=lambda: PRIOR.copy())


# Bias, then one weight for each kind of match, before any label is seen.
PRIOR = np.array([-3.5, 3.0, 4.5, 4.5, 0.5])


class ClauseReader:
    """Finds the weighted matches of the clause grammar in texts."""

    def __init__(self, stems: dict[str, float]):
        import ahocorasick

        self.words = {w: s for s, group in (("report", REPORTS), ("negation", NEGATIONS), ("target", TARGETS), ("threat", THREATS), ("insult", INSULTS)) for w in group}
        self.stems = stems
        self.stem_sizes = sorted({len(s) for s in stems}, reverse=True)
        self.triggers = ahocorasick.Automaton()
        for word in {*INSULTS, *THREATS, *stems}:
            self.triggers.add_word(word, len(word))
        self.triggers.make_automaton()

    def symbol(self, word: str) -> tuple[str, float]:
        known = self.words.get(word)
        if known:
            return known, 1.0
        for size in self.stem_sizes:
            if word[:size] in self.stems:
                return "insult", self.stems[word[:size]]
        return ORDINARY, 1.0

    def matches(self, text: str) -> np.ndarray:
        """Total weight of each kind of match."""
        found = np.zeros(len(MATCHES))
        text = text.lower()
        begins = [end - size + 1 for end, size in self.triggers.iter(text)]
        begins = [b for b in begins if b == 0 or not text[b - 1].isalpha()]
        if not begins:
            return found
        cuts = [0, *(m.end() for m in CLAUSE_END.finditer(text)), len(text)]
        for clause in sorted({min(bisect_right(cuts, b) - 1, len(cuts) - 2) for b in begins}):
            tagged = [self.symbol(word) for word in WORD.findall(text, cuts[clause], cuts[clause + 1])]
            for (kind, weight), (_, strength) in zip(CLAUSE.run(symbol for symbol, _ in tagged), tagged):
                if kind in MATCHES:
                    found[MATCHES.index(kind)] += weight * strength
        return found


def features(matches: np.ndarray) -> np.ndarray:
    """Inputs of the final score: a constant and the damped weight of each kind of match."""
    return np.column_stack([np.ones(len(matches)), np.log1p(matches)])


def toxic_scores(weights: np.ndarray, matches: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features(matches) @ weights, -30, 30)))


def fit_weights(matches: np.ndarray, toxic: np.ndarray, rounds: int = 25, trust: float = 0.3) -> np.ndarray:
    """Logistic weights by Newton's method, drawn towards ``PRIOR`` with strength ``trust``."""
    x, weights = features(matches), PRIOR.copy()
    for _ in range(rounds):
        p = toxic_scores(weights, matches)
        slope = x.T @ (toxic - p) - trust * (weights - PRIOR)
        curvature = (x * (p * (1 - p))[:, None]).T @ x + trust * np.eye(len(PRIOR))
        step = np.linalg.solve(curvature, slope)
        weights = weights + np.clip(step, -2, 2)
    return np.concatenate([weights[:1], np.maximum(weights[1:], 0)])


def learn_stems(sample: DataFrame, sizes: tuple[int, ...], min_evidence: float, most_stems: int) -> dict[str, float]:
    """Word beginnings that mark toxic texts, with the share of toxic texts among those that have them.

    Near copies would make any of their words look telling, so only one text counts of those that
    share their smallest run of five words.  Evidence is the log-likelihood ratio of a beginning's
    being more frequent in toxic texts.  Beginnings that clean texts have now and then need three times
    the evidence and count with less strength, so it takes several of them.  A word counts by its longest known beginning.
    """

    def beginnings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text_chunks(batch):
                smallest = [int(s[0]) >> 1 if len(s) else 0 for s in shingle_sets(split_words(part["text"]))]
                words = [set(WORD.findall(text.lower())) for text in part["text"]]
                found = [sorted({w[:k] for w in group for k in sizes if len(w) >= k}) for group in words]
                yield pd.DataFrame({"copy": smallest, "toxic": part["toxic"].to_numpy(), "stems": found})

    texts = sample.mapInPandas(beginnings, "copy long, toxic int, stems array<string>").groupBy("copy").agg(F.max(F.struct("toxic", "stems")).alias("t"))
    counted = texts.select("t.toxic", F.explode("t.stems").alias("stem")).groupBy("stem").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    totals = sample.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    toxic, clean = (totals[0] or 0), (totals[1] or 0)
    if not toxic or not clean:
        return {}
    share = toxic / (toxic + clean)
    at = F.col("t") / (F.col("t") + F.col("c"))
    evidence = 2 * (F.col("t") * F.log(at / share) + F.when(F.col("c") > 0, F.col("c") * F.log((1 - at) / (1 - share))).otherwise(0))
    telling = counted.where("t > 0").withColumn("evidence", evidence).where(
        F.col("evidence") >= F.when(at >= 0.9, min_evidence).when(at >= 0.35, 3 * min_evidence)
    )
    rows = telling.orderBy(F.desc("evidence"), F.length("stem"), "stem").limit(most_stems).collect()
    return {row["stem"]: row["t"] / (row["t"] + row["c"]) for row in rows}


def match_table(texts: DataFrame, stems: dict[str, float]) -> DataFrame:
    """``texts`` (doc_id, text and further columns) with ``matches`` in place of ``text``."""
    keep = [c for c in texts.columns if c != "text"]
    schema = ", ".join(f"{c} {texts.schema[c].dataType.simpleString()}" for c in keep) + ", matches array<double>"

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = ClauseReader(stems)
        for batch in batches:
            yield batch[keep].assign(matches=[reader.matches(t) if isinstance(t, str) else np.zeros(len(MATCHES)) for t in batch["text"]])

    return texts.mapInPandas(read, schema)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    most_documents: int = 20_000,
    stem_sizes: tuple[int, ...] = (4, 5, 6, 7, 8, 9),
    min_evidence: float = 20.0,
    most_stems: int = 2_000,
) -> ToxicityModel:
    """Fit the lexicon and weights to ``most_documents`` labelled texts at most.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).  Rows with
    NULLs are left out.  Without any usable label, the built-in lexicon and weights remain.

    The lexicon learns word beginnings of ``stem_sizes`` letters whose evidence reaches ``min_evidence``,
    the ``most_stems`` with the strongest evidence at most, so the fitted model has a fixed size.
    """
    chosen = bounded_sample(labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna(), "doc_id", most_documents)
    sample = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
    stems = learn_stems(sample, stem_sizes, min_evidence, most_stems)
    seen = match_table(sample, stems).groupBy("toxic", "matches").count().toPandas()
    if seen.empty:
        return ToxicityModel(stems)
    times = seen["count"].to_numpy()
    matches = np.repeat(np.stack(seen["matches"].to_list()), times, axis=0)
    return ToxicityModel(stems, fit_weights(matches, np.repeat(seen["toxic"].to_numpy(), times)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Toxicity of every whole text: the id, ``score`` (0 to 1) and ``matches``, the weight of each kind in MATCHES.

    NULL and empty texts have no matches and the lowest score.  Repeated rows get equal scores; an
    empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    weights = model.weights
    total = F.lit(float(weights[0]))
    for kind in range(len(MATCHES)):
        total = total + F.lit(float(weights[kind + 1])) * F.log1p(F.col("matches")[kind])
    scored = match_table(texts, model.stems).withColumn("score", 1 / (1 + F.exp(-total)))
    return scored.select(F.col("doc_id").alias(id_col), "score", "matches")
