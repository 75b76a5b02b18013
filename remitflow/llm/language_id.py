"""Language identification with segmentation-marginalised unigram models.

Every language has a probability for each piece of one fixed public
vocabulary. The probability of a word is the sum over all ways to cut it
into pieces, computed by the forward algorithm; a text is the product of
its words. Piece probabilities are fitted by expectation maximisation on
word counts, so no single segmentation is ever chosen.
"""

from __future__ import annotations

import base64
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitflow.llm.documents import held_out, word_groups

UNKNOWN = "und"
LETTERS = re.compile(r"[^\W\d_]+")  # also matches numbers such as ½, which alone are no word
# Sums over segmentations are rescaled after this many bytes, which keeps them
# above the smallest double however long a run of letters is.
RESCALED_BYTES = 16
# Words are scored together while their padded texts hold at most this many bytes.
BATCH_BYTES = 400_000
HASH_BASE = 0x9E3779B97F4A7C15


def read_pieces(path: str) -> list[bytes]:
    """The byte strings of a rank file (one base64 piece and its rank per line)."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def letter_runs(word: bytes) -> list[str]:
    """The runs of letters in a word, each with a blank before it as its start."""
    return [f" {run}" for run in LETTERS.findall(word.decode(errors="ignore").lower()) if any(map(str.isalpha, run))]


def batches_by_length(words: list[bytes]) -> Iterator[np.ndarray]:
    """Places of all ``words``, those of like length together, in batches of bounded size."""
    order = np.array(sorted(range(len(words)), key=lambda i: len(words[i]), reverse=True), np.int64)
    start = 0
    while start < len(order):
        size = max(1, BATCH_BYTES // max(1, len(words[order[start]])))
        yield order[start:start + size]
        start += size


class Lattice:
    """Finds every vocabulary piece at every place of many words at once.

    ``codes`` are the sorted hashes of all pieces and of their beginnings;
    ``piece`` is the piece's number, or the number of pieces for a beginning
    that is no piece itself.
    """

    def __init__(self, pieces: list[bytes]):
        self.size = len(pieces)
        self.longest = max(map(len, pieces), default=1)
        codes: dict[int, int] = {}
        for number, piece in enumerate(pieces):
            code = 0
            for byte in piece:
                code = (code * HASH_BASE + byte + 1) % 2 ** 64
                codes.setdefault(code, self.size)
            codes[code] = number
        self.codes = np.array(sorted(codes), np.uint64)
        self.piece = np.array([codes[c] for c in self.codes.tolist()])

    def arcs(self, words: list[bytes]) -> Iterator[list[tuple[int, np.ndarray, np.ndarray]]]:
        """For each start: ``(end, words, pieces)`` of the pieces that lie there."""
        width = max(map(len, words), default=0)
        text = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(len(words), width)
        length = np.array([len(w) for w in words])
        for start in range(width):
            found = []
            rows = np.nonzero(length > start)[0]
            code = np.zeros(len(rows), np.uint64)
            for end in range(start + 1, width + 1):
                code = code * np.uint64(HASH_BASE) + text[rows, end - 1] + np.uint64(1)
                at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
                go_on = self.codes[at] == code
                rows, code, pieces = rows[go_on], code[go_on], self.piece[at[go_on]]
                whole = pieces < self.size
                found.append((end, rows[whole], pieces[whole]))
                inside = length[rows] > end
                rows, code = rows[inside], code[inside]
                if not len(rows):
                    break
            yield found

    def forward(self, words: list[bytes], arcs: Iterable, probability: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each beginning of each word, in each column of ``probability``.

        Returns ``(ahead, scale)``. The log probability of the first ``i`` bytes
        is ``log(ahead[i]) + scale[i // RESCALED_BYTES]``.
        """
        width = max(map(len, words), default=0)
        ahead = np.zeros((width + 1, len(words), probability.shape[1]))
        scale = np.zeros((width // RESCALED_BYTES + 1, *ahead.shape[1:]))
        ahead[0] = 1
        for start, ends in enumerate(arcs):
            for end, rows, pieces in ends:
                ahead[end][rows] += ahead[start][rows] * probability[pieces]
            block, rest = divmod(start + 1, RESCALED_BYTES)
            if rest == 0:
                pending = ahead[start + 1:start + 1 + self.longest]
                top = pending.max(axis=0)
                top[top == 0] = 1
                pending /= top
                scale[block] = scale[block - 1] + np.log(top)
        return ahead, scale

    def log_probability(self, words: list[bytes], probability: np.ndarray) -> np.ndarray:
        """Log probability of each word over all its segmentations, in each column of ``probability``."""
        out = np.zeros((len(words), probability.shape[1]))
        for places in batches_by_length(words):
            some = [words[i] for i in places]
            ahead, scale = self.forward(some, self.arcs(some), probability)
            length, row = np.array([len(w) for w in some]), np.arange(len(some))
            out[places] = np.log(np.maximum(ahead[length, row], 1e-300)) + scale[length // RESCALED_BYTES, row]
        return out

    def expected_counts(self, words: list[bytes], n: np.ndarray, probability: np.ndarray) -> np.ndarray:
        """How often each piece is used in ``n`` copies of each word, over all segmentations.

        Goes back from the end of each word. ``cuts`` is how often a piece ends
        at a place; it is shared among the pieces there by their part in the
        probability of the beginning up to that place.
        """
        counts = np.zeros(self.size)
        for places in batches_by_length(words):
            some = [words[i] for i in places]
            arcs = list(self.arcs(some))
            ahead, scale = self.forward(some, arcs, probability[:, None])
            log_ahead = np.log(np.maximum(ahead, 1e-300))[:, :, 0] + scale[np.arange(len(ahead)) // RESCALED_BYTES, :, 0]
            cuts = np.zeros_like(log_ahead)
            cuts[[len(w) for w in some], np.arange(len(some))] = n[places]
            for start in range(len(arcs) - 1, -1, -1):
                for end, rows, pieces in arcs[start]:
                    used = cuts[end][rows] * probability[pieces] * np.exp(log_ahead[start][rows] - log_ahead[end][rows])
                    cuts[start][rows] += used
                    counts += np.bincount(pieces, used, self.size)
        return counts


class PieceModel:
    """Piece probabilities of all languages, with the scores of words seen so far.

    The object is broadcast; each Python worker fills its own memo of word
    scores, which starts over when it holds ``memo_words`` words.
    """

    def __init__(self, languages: list[str], lattice: Lattice, probability: np.ndarray, memo_words: int = 500_000):
        self.languages = languages
        self.lattice = lattice
        self.probability = probability
        self.memo_words = memo_words
        self.rows: dict[bytes, int] = {}
        self.scores = np.zeros((0, len(languages) + 1))

    def log_probability(self, words: list[bytes]) -> np.ndarray:
        """Log probability per word and language; the last column counts runs of letters."""
        runs, owner = [], []
        for i, word in enumerate(words):
            for run in letter_runs(word):
                runs.append(run.encode())
                owner.append(i)
        out = np.zeros((len(words), len(self.languages) + 1))
        if runs:
            found = self.lattice.log_probability(runs, self.probability)
            np.add.at(out, owner, np.hstack([found, np.ones((len(runs), 1))]))
        return out

    def places(self, words: list[bytes]) -> np.ndarray:
        """Row of each word in ``scores``; -1 for words that the memo lacks."""
        return np.fromiter(map(self.rows.get, words, repeat(-1)), np.int64, len(words))

    def learn(self, words: set[bytes]) -> None:
        """Score new words."""
        new = sorted(words)
        self.scores = np.concatenate([self.scores, self.log_probability(new)])
        self.rows.update(zip(new, range(len(self.rows), len(self.scores)), strict=True))

    def predict(self, texts: list[bytes | None]) -> pd.DataFrame:
        """``(lang, score)`` per text: the most probable language and its posterior
        probability under equal priors."""
        totals = np.zeros((len(texts), len(self.languages) + 1))
        for group in word_groups(texts):
            if len(self.rows) > self.memo_words:
                self.rows, self.scores = {}, self.scores[:0]
            found = [self.places(words) for _, words in group]
            self.learn({words[j] for (_, words), rows in zip(group, found, strict=True)
                        for j in np.nonzero(rows < 0)[0].tolist()})
            for (i, words), rows in zip(group, found, strict=True):
                new = np.nonzero(rows < 0)[0]
                rows[new] = self.places([words[j] for j in new.tolist()])
                totals[i] += self.scores[rows].sum(axis=0)
        likelihood, known = totals[:, :-1], (totals[:, -1] > 0) & bool(self.languages)
        if not known.any():
            return pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0})
        best = likelihood.argmax(axis=1)
        share = 1 / np.exp(likelihood - likelihood.max(axis=1, keepdims=True)).sum(axis=1)
        return pd.DataFrame({"lang": np.where(known, np.array(self.languages, object)[best], UNKNOWN),
                             "score": np.where(known, share, 0.0)})


def _expected_counts(probability, lattice, longest_run):
    """Partial expected piece counts of ``(lang, word, n)`` rows, for one step of the fit."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = lattice.value.size
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                runs, n = [], []
                for word, count in zip(rows["word"], rows["n"], strict=True):
                    for run in letter_runs(word):
                        parts = [run[i:i + longest_run].encode() for i in range(0, len(run), longest_run)]
                        runs += parts
                        n += [count] * len(parts)
                counts = lattice.value.expected_counts(
                    runs, np.array(n, float), probability.value.get(lang, np.full(size, 1.0 / size)))
                used = np.nonzero(counts)[0]
                yield pd.DataFrame({"lang": lang, "piece": used, "n": counts[used]})
    return run


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            for group in word_groups(list(texts)):
                n = Counter(word for _, words in group for word in words)
                yield pd.DataFrame({"lang": lang, "word": list(n), "n": list(n.values())})


def fit(docs: DataFrame, vocabulary: str, documents_per_language: int = 300, rounds: int = 3,
        smoothing: float = 0.01, longest_run: int = 300) -> PieceModel:
    """Fit piece probabilities per language.

    Learns only from ``text`` and ``lang`` of documents that are not held out.
    The model is fitted on at most ``documents_per_language`` documents of
    each language, those with the smallest hashes of their ids, so the sample
    is the same however the table is split. Only for the fit, runs of more than
    ``longest_run`` letters are learned from in parts; predictions take them
    whole. Without any usable document the model knows no language and answers
    ``und``.
    """
    context = docs.sparkSession.sparkContext
    pieces = read_pieces(vocabulary)
    lattice = Lattice(pieces)
    usable = docs.filter(~held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = (usable.select("doc_id", "lang").withColumn("place", F.row_number().over(order))
              .filter(F.col("place") <= documents_per_language).select("doc_id", "lang").distinct())
    # The broadcast side has at most documents_per_language rows for each language.
    words = (usable.select("doc_id", "lang", F.col("text").cast("binary").alias("text"))
             .join(F.broadcast(sample), ["doc_id", "lang"], "left_semi").select("lang", "text")
             .mapInPandas(_count_words, "lang string, word binary, n long")
             .groupBy("lang", "word").agg(F.sum("n").alias("n")).cache())
    shared_lattice, probability = context.broadcast(lattice), {}
    for _ in range(rounds):
        counted = (words.mapInPandas(_expected_counts(context.broadcast(probability), shared_lattice, longest_run),
                                     "lang string, piece long, n double")
                   .groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas())
        probability = {}
        for lang, rows in counted.groupby("lang"):
            counts = np.full(len(pieces), smoothing)
            counts[rows["piece"]] += rows["n"]
            probability[lang] = counts / counts.sum()
    words.unpersist()
    languages = sorted(probability)
    columns = np.array([probability[lang] for lang in languages]).reshape(len(languages), len(pieces)).T
    return PieceModel(languages, lattice, columns)


def predict(docs: DataFrame, model: PieceModel) -> Column:
    """Column ``struct<lang, score>`` for the whole ``text`` of each row of ``docs``.

    NULL texts and texts without a letter give ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def language(texts: pd.Series) -> pd.DataFrame:
        return shared.value.predict(list(texts))

    return language(F.col("text").cast("binary"))


def identify(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score)``, one row per row of ``docs``."""
    found = docs.select("doc_id", held_out().alias("held_out"), predict(docs, fit(docs, vocabulary)).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))
