"""Language identification by unigram piece models summed over all segmentations.

Each language has its own probabilities for the pieces of a fixed public
vocabulary. The probability of a word is the sum over every way to cut it into
pieces, computed by the forward algorithm; expectation-maximisation over the
same sums learns the probabilities. A text is scored by the product over its
words.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.documents import read_documents, without

LETTERS = re.compile(r"[^\W\d_]+")
#: Documents per language that the piece probabilities are learned from, and the EM passes over their words.
SAMPLE_DOCS, EM_PASSES = 200, 2
#: Probability of a character that no piece covers.
UNSEEN = 1e-7
CACHED_WORDS = 600_000


def held_out(doc_id: Column) -> Column:
    """The quarter of documents that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


@lru_cache(maxsize=2)
def vocabulary(path: str) -> frozenset[str]:
    """The pieces of a SentencePiece model that hold letters; word starts are marked by ``▁``."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i).lower() for i in range(model.get_piece_size()))
    return frozenset(p for p in pieces if LETTERS.fullmatch(p.removeprefix("▁") or "a"))


def _cuts(word: str, pieces, longest: int) -> list[tuple[int, int, str]]:
    """Every (start, end, piece) inside ``word``; single characters are always allowed."""
    n = len(word)
    return [(i, j, word[i:j]) for i in range(n) for j in range(i + 1, min(n, i + longest) + 1)
            if j == i + 1 or word[i:j] in pieces]


def learn_pieces(words: list[str], counts: list[int], pieces: frozenset[str], passes: int) -> dict[str, float]:
    """Piece probabilities of one language by EM over all segmentations of its words."""
    longest = max(map(len, pieces), default=1)
    lattice = [(len(w), _cuts(w, pieces, longest), c) for w, c in zip(words, counts)]
    weight: dict[str, float] = {}
    for _, cuts, c in lattice:
        for i, j, piece in cuts:
            weight[piece] = weight.get(piece, 0.0) + c * (j - i)
    for _ in range(passes):
        total = sum(weight.values()) or 1.0
        prob = {piece: w / total for piece, w in weight.items()}
        weight = {}
        for n, cuts, c in lattice:
            forward, backward = [1.0] + [0.0] * n, [0.0] * n + [1.0]
            for i, j, piece in cuts:
                forward[j] += forward[i] * prob.get(piece, UNSEEN)
            for i, j, piece in reversed(cuts):
                backward[i] += backward[j] * prob.get(piece, UNSEEN)
            if forward[n] > 0:
                for i, j, piece in cuts:
                    share = c * forward[i] * prob.get(piece, UNSEEN) * backward[j] / forward[n]
                    if share > 1e-9:
                        weight[piece] = weight.get(piece, 0.0) + share
    total = sum(weight.values()) + 0.1 * len(pieces)
    return {piece: (w + 0.1) / total for piece, w in weight.items()}


@dataclass(frozen=True)
class LanguageModel:
    """``probs`` maps a piece to its probability in each of ``languages``."""

    languages: tuple[str, ...]
    probs: dict[str, tuple[float, ...]]

    @cached_property
    def scorer(self) -> WordScorer:
        """One per process, so that tasks share the words scored so far."""
        return WordScorer(self)


def fit_language_model(docs: DataFrame, vocabulary_path: str, sample_docs: int = SAMPLE_DOCS,
                       passes: int = EM_PASSES) -> LanguageModel:
    """Learn piece probabilities from labelled documents outside the held-out quarter.

    About ``sample_docs`` documents per language are read, drawn by a hash of
    ``doc_id``. Rows without text or language are ignored.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel((), {})
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language-sample")), F.lit(1_000_000)) / 1_000_000
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_docs / n))])
    words = (labelled.where(draw < share[F.col("lang")])
             .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}{1,40})"), F.lit(1))).alias("word"))
             .groupBy("lang", "word").agg(F.count("*").alias("n")))

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        probs = learn_pieces(["▁" + w for w in rows["word"]], rows["n"].tolist(), vocabulary(vocabulary_path), passes)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "piece": list(probs), "prob": list(probs.values())})

    learned = words.groupBy("lang").applyInPandas(learn, "lang string, piece string, prob double").toPandas()
    table = learned.pivot_table(index="piece", columns="lang", values="prob", fill_value=UNSEEN)
    return LanguageModel(tuple(table.columns), dict(zip(table.index, map(tuple, table.to_numpy().tolist()))))


class WordScorer:
    """Log probability of words in every language, remembered for words seen before."""

    def __init__(self, model: LanguageModel):
        self.probs, self.n = model.probs, len(model.languages)
        self.longest = max(map(len, model.probs), default=1)
        self.starts = {p[:k] for p in model.probs for k in range(1, len(p) + 1)}
        self.unseen = (UNSEEN,) * self.n
        self.known: dict[str, int] = {}
        self.scores = np.zeros((CACHED_WORDS + 1, self.n))

    def forward(self, word: str) -> list[float]:
        """Log of the sum over all segmentations, per language.

        Sums are rescaled on the way so that long words don't vanish; a language
        more than 1e-300 behind the best one within a single word stays there.
        """
        text = "▁" + word
        n, longest, get, starts, langs = len(text), self.longest, self.probs.get, self.starts, range(self.n)
        reach: list = [None] * (n + 1)
        reach[0], shift = [1.0] * self.n, 0.0
        for i in range(n):
            here = reach[i]
            reach[i] = None
            if max(here) < 1e-100:
                # Only the next ``longest`` positions can hold sums that build on this one.
                for j in range(i + 1, min(n, i + longest) + 1):
                    if reach[j]:
                        reach[j] = [x * 1e100 for x in reach[j]]
                here, shift = [x * 1e100 for x in here], shift + 230.25850929940458
            for j in range(i + 1, min(n, i + longest) + 1):
                piece = text[i:j]
                if piece not in starts and j > i + 1:
                    break
                p = get(piece) or (self.unseen if j == i + 1 else None)
                if p:
                    to = reach[j]
                    if to is None:
                        reach[j] = [here[k] * p[k] for k in langs]
                    else:
                        for k in langs:
                            to[k] += here[k] * p[k]
        return [float(np.log(max(x, 1e-300))) - shift for x in reach[n]]

    def total(self, words: list[str]) -> np.ndarray:
        rows, known, sums = [], self.known, np.zeros(self.n)
        for word in words:
            row = known.get(word)
            if row is None:
                if len(known) >= CACHED_WORDS:
                    sums += self.scores[rows].sum(axis=0)
                    rows.clear()
                    known.clear()
                row = known[word] = len(known)
                self.scores[row] = self.forward(word)
            rows.append(row)
        return sums + self.scores[rows].sum(axis=0)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``tag`` (hash of the text), ``lang_pred`` and ``score`` (its probability given the whole text).

    Texts that are null or have no letter are ``und`` with score 0, and so is
    every text when the model knows no language. Only ``text`` decides.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        scorer = model.scorer
        for batch in batches:
            langs, scores = [], []
            for text in batch.column("text"):
                words = LETTERS.findall((text.as_py() or "").lower()) if model.languages else []
                if not words:
                    langs.append("und")
                    scores.append(0.0)
                    continue
                total = scorer.total(words)
                best = int(total.argmax())
                langs.append(model.languages[best])
                scores.append(float(1 / np.exp(total - total[best]).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("tag"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "tag", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.hash("text").alias("tag")).mapInArrow(
        predict, "doc_id bigint, tag int, lang_pred string, score double")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def keep_identified(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """The rows of ``docs`` in which some language is recognised, all columns unchanged.

    Without labelled rows to learn from, no language can be told apart; then
    every text that has a letter is kept.
    """
    model = fit_language_model(docs, vocabulary_path or default_vocabulary())
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return without(docs, identify_languages(docs, model).where(F.col("lang_pred") == "und"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, with a mark on those that training never saw."""
    docs = read_documents(spark, base_dir)
    found = identify_languages(docs, fit_language_model(docs, default_vocabulary()))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
