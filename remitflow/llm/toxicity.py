"""Toxicity scoring with a weighted finite-state grammar.

Words fall into classes: insults, threats, targets, negations and reporting
verbs. One small transducer per kind of context reads a clause and scales
the weight of the insults and threats in it; composed, they are a single
transducer that scores the clause in one pass. A text is judged by its
matched clauses, through a logistic model fitted on labelled documents. The
labels also add insults that the word list lacks and weigh those it has.
"""

from __future__ import annotations

import re
from itertools import product

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.llm.documents import held_out, stretches, words_of
from remitflow.llm.line_quality import bind

CLAUSE_END = re.compile(rb"[.!?;:\n]+")
LEXICON = {
    "insult": """idiot idiots moron morons stupid scum trash loser losers clown pathetic worthless disgusting dumb
        imbecile fool filth vermin freak ugly bastard bitch asshole fuck fucking shit crétin imbécile connard salaud
        ordure abruti dummkopf arschloch abschaum trottel vollidiot idiota estúpido imbécil escoria gilipollas""",
    "threat": """kill murder hurt destroy stab shoot beat hang burn tuer frapper mourir töten umbringen
        schlagen matar golpear morir""",
    "target": "you your yours youre u they them these he she tu toi vous du dich dir ihr euch tú ti usted ustedes",
    "negation": "not never no nobody isnt arent dont pas jamais nicht kein keine nie nunca jamás",
    "report": "said says wrote writes claimed called quoted quote allegedly dit écrit sagte schrieb dijo escribió",
}
HITS = ("insult", "threat")
CLASSES = (*LEXICON, "other")
# Transducers as {(state, class): (next state, scale)}; anything else keeps
# the state and scales by 1. Negation reaches the next three words.
NEGATION = {(n, c): (3 if c == "negation" else max(n - 1, 0), 0.3 if n and c in HITS else 1.0)
            for n, c in product(range(4), CLASSES)}
REPORTED = {(0, "report"): (1, 1.0), **{(1, c): (1, 0.5) for c in HITS}}
TARGETED = {(0, "target"): (1, 1.0), **{(1, c): (1, 1.5) for c in HITS}}


def compose(first: dict, second: dict) -> dict:
    """One transducer that runs both side by side and multiplies their scales."""
    table, todo = {}, [(0, 0)]
    number = {(0, 0): 0}
    while todo:
        a, b = todo.pop()
        for c in CLASSES:
            next_a, scale_a = first.get((a, c), (a, 1.0))
            next_b, scale_b = second.get((b, c), (b, 1.0))
            if (next_a, next_b) not in number:
                number[next_a, next_b] = len(number)
                todo.append((next_a, next_b))
            table[number[a, b], c] = number[next_a, next_b], scale_a * scale_b
    return table


GRAMMAR = compose(compose(NEGATION, REPORTED), TARGETED)


def word_classes(learned: dict[bytes, float]) -> dict[bytes, tuple[str, float]]:
    """``{word: (class, weight)}``; what the labels say about an insult or threat overrides the list."""
    listed = {w.encode(): (c, 1.0) for c, words in LEXICON.items() for w in words.split()}
    return listed | {w: (listed[w][0] if w in listed else "insult", weight) for w, weight in learned.items()
                     if w not in listed or listed[w][0] in HITS}


def clause_score(words: list[bytes], classes: dict[bytes, tuple[str, float]]) -> float:
    """Weight of the insults and threats in a clause, scaled by their context."""
    state, total = 0, 0.0
    for word in words:
        kind, weight = classes.get(word, ("other", 0.0))
        state, scale = GRAMMAR[state, kind]
        if kind in HITS:
            total += scale * weight
    return total


def text_features(text: bytes | None, classes: dict[bytes, tuple[str, float]], hits: set[bytes]) -> list[float]:
    """``[log of the summed clause scores, strongest clause]`` of a whole text."""
    total = strongest = 0.0
    for part in stretches(text or b""):
        if hits.isdisjoint(words_of(part)):
            continue
        for clause in CLAUSE_END.split(part):
            words = words_of(clause)
            if not hits.isdisjoint(words):
                score = clause_score(words, classes)
                total, strongest = total + score, max(strongest, score)
    return [float(np.log1p(total)), strongest]


def features(docs: DataFrame, learned: dict[bytes, float]) -> Column:
    """Column ``array<double>`` of the features of ``text``."""
    classes = word_classes(learned)
    shared = docs.sparkSession.sparkContext.broadcast(
        (classes, {w for w, (c, weight) in classes.items() if c in HITS and weight > 0}))

    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t, *shared.value) for t in texts], dtype=object)

    return of(F.col("text").cast("binary"))


def learn_words(labelled: DataFrame, min_documents: int = 6, min_share: float = 0.6) -> dict[bytes, float]:
    """Weights of words by the labels: the share of toxic texts among those with the word.

    Words need ``min_documents`` texts. Listed words with a share under
    ``min_share`` lose their weight; others are not learned. Near copies of
    a text would make all its words look toxic, so of the texts with the same
    smallest shingle only one counts.
    """
    @F.pandas_udf("array<binary>")
    def distinct_words(texts: pd.Series) -> pd.Series:
        return pd.Series([list({w for part in stretches(t) for w in words_of(part)}) for t in texts], dtype=object)

    listed = [w.encode() for c in HITS for w in LEXICON[c].split()]
    words = F.split(F.lower(F.col("text").cast("string")), r"\s+")
    smallest = bind(words, lambda w: F.array_min(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - 5, F.lit(0))), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(5))))))
    counted = (labelled.withColumn("smallest", smallest).dropDuplicates(["smallest"]).select("toxic", F.explode(distinct_words("text")).alias("word"))
               .groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.avg("toxic").alias("share"))
               .filter((F.col("n") >= min_documents)
                       & ((F.col("share") >= min_share) | F.col("word").isin(listed))))
    return {bytes(r["word"]): r["share"] if r["share"] >= min_share else 0.0 for r in counted.collect()}


def score_toxicity(docs: DataFrame, labels: DataFrame, max_labels: int = 20_000) -> DataFrame:
    """``(doc_id, held_out, score, predicted)``, one row per row of ``docs``.

    Learns from at most ``max_labels`` labels of documents that are not held
    out, those with the smallest hashes of their ids. Labels that are NULL or
    contradict each other for one id are not used. Without both kinds of
    labels the word list and fixed weights decide. NULL and empty texts get
    the score of a text without any match.
    """
    sample = (labels.filter(~held_out() & F.col("toxic").isNotNull()).groupBy("doc_id")
              .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("_most"))
              .filter(F.col("toxic") == F.col("_most")).select("doc_id", F.col("toxic").cast("double").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels))
    # The broadcast side has at most max_labels rows of two numbers.
    labelled = (docs.select("doc_id", F.col("text").cast("binary").alias("text")).dropna()
                .join(F.broadcast(sample), "doc_id").select("text", "toxic").cache())
    learned = learn_words(labelled)
    intercept, weights = -3.0, [2.0, 1.0]
    if labelled.select("toxic").distinct().count() == 2:
        model = LogisticRegression(labelCol="toxic", regParam=0.001).fit(
            labelled.select("toxic", array_to_vector(features(labelled, learned)).alias("features")))
        intercept, weights = model.intercept, model.coefficients.toArray().tolist()
    labelled.unpersist()
    scored = docs.select("doc_id", held_out().alias("held_out"), features(docs, learned).alias("x"))
    logit = F.lit(intercept) + F.lit(weights[0]) * F.col("x")[0] + F.lit(weights[1]) * F.col("x")[1]
    return scored.select("doc_id", "held_out", (1 / (1 + F.exp(-logit))).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
