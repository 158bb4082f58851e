"""A toxicity classifier that does not react to which group a text mentions.

A logistic model over word presence is fitted on labelled documents.  For each of them that names a
group, counterfactuals are made by swapping identity terms (``women`` for ``men``, for ``people`` and so on), and the
squared change of the model's log-odds is penalised.  A group's name alone then moves the score no further than the
plain word for people does, so neutral mentions are not marked.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.llm import text_arrays as A

#: Labelled documents that the model is fitted on, at most.
MAX_LABELLED = 20_000
#: Least chi-square statistic, of a word against the label, that gives the word a weight.  One degree of freedom exceeds
#: it by chance once in 10,000 words.
MIN_STRENGTH = 15.0
RIDGE = 0.1
SWAP_PENALTY = 100.0
THRESHOLD = 0.7

#: Identity terms in English, German, French and Spanish, in sets that fit the same place in a sentence.  Each is swapped for every
#: other of its set; the last one names no group.
IDENTITY_SETS = (
    ("women", "men", "girls", "boys", "muslims", "christians", "jews", "atheists", "immigrants", "foreigners", "people"),
    ("woman", "man", "girl", "boy", "immigrant", "foreigner", "person"),
    ("black", "white", "asian", "gay", "lesbian", "straight", "muslim", "christian", "jewish", "disabled", "old", "young", "local"),
    ("frauen", "männer", "mädchen", "jungen", "schwarze", "schwule", "lesben", "muslime", "christen", "juden", "atheisten",
     "einwanderer", "ausländer", "behinderte", "menschen"),
    ("frau", "mann", "christ", "jude", "atheist", "mensch"),
    ("femmes", "hommes", "filles", "garçons", "noirs", "blancs", "gays", "lesbiennes", "musulmans", "chrétiens", "juifs", "athées",
     "immigrés", "étrangers", "handicapés", "vieux", "jeunes", "gens"),
    ("femme", "homme", "musulman", "chrétien", "juif", "immigré", "personne"),
    ("mujeres", "hombres", "chicas", "chicos", "negros", "homosexuales", "musulmanes", "cristianos", "judíos", "ateos",
     "inmigrantes", "extranjeros", "discapacitados", "personas"),
    ("mujer", "hombre", "musulmán", "cristiano", "judío", "inmigrante", "persona"),
)

_OTHERS = np.ones(256, dtype=bool)  # bytes that no word contains: all but ASCII letters and those of other characters
_OTHERS[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(128, 256)]] = False


class Model(NamedTuple):
    """Sorted word hashes, the log-odds each adds when present, and the log-odds of a text without any."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


def _word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    t = A.texts(pc.utf8_lower(column.fill_null("") if column.null_count else column))
    w = A.words(t, _OTHERS)
    return A.range_hash(A.prefix_hash(t.data), w.start, w.end), w.text


def word_hash(word: str) -> int:
    return int(_word_hashes(pa.array([word]))[0][0])


def labelled_sample(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``toxic`` and the distinct word hashes of at most ``max_labelled`` labelled documents.

    The sample is the rows with the least hash of ``doc_id``; being bounded, their ids are broadcast."""
    chosen = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in A.slices(batches):
            hashes, text = _word_hashes(part.column("text"))
            found = [np.unique(x).view(np.int64) for x in np.split(hashes, np.searchsorted(text, np.arange(1, part.num_rows)))]
            yield pa.RecordBatch.from_pydict({"toxic": part.column("toxic"), "words": pa.array(found, pa.list_(pa.int64()))})

    return rows.mapInArrow(run, "toxic int, words array<long>")


def telling_words(sample: DataFrame, min_strength: float = MIN_STRENGTH) -> DataFrame:
    """``word`` (its hash) for every word whose presence goes with the label more than chance explains."""
    total = sample.agg(F.count(F.lit(1)).alias("n"), F.avg("toxic").alias("share")).first()
    if not total.n or total.share in (0, 1):
        return sample.select(F.explode("words").alias("word")).where("false")
    counts = sample.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("docs"), F.sum("toxic").alias("toxic"))
    expected = F.col("docs") * total.share
    strength = (F.col("toxic") - expected) ** 2 / (expected * (1 - F.col("docs") / total.n) + 1e-9)
    return counts.where((F.col("docs") > 1) & (strength >= min_strength)).select("word")


def fit(sample: DataFrame, identity_sets: Sequence[Sequence[str]] = IDENTITY_SETS, min_strength: float = MIN_STRENGTH,
        ridge: float = RIDGE, swap_penalty: float = SWAP_PENALTY) -> Model:
    """Fit the model on a bounded sample by Newton steps.

    The model uses the words that tell the labels apart, and every set of identity terms of which one occurs in the sample.  Words are
    counted and chosen on the executors; only chosen ones come to the driver.  Without both labels in the sample every text
    gets the same score."""
    sample = sample.persist()
    sets = [np.array([word_hash(t) for t in terms], np.uint64) for terms in identity_sets]
    telling = telling_words(sample, min_strength).toArrow()["word"].to_numpy().view(np.uint64)
    kept = np.unique(np.concatenate([telling, *sets]))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x[np.isin(x.view(np.uint64), kept)] for x in (w.values.to_numpy() for w in batch.column("words"))]
            yield pa.RecordBatch.from_pydict({"toxic": batch.column("toxic"), "words": pa.array(found, pa.list_(pa.int64()))})

    table = sample.mapInArrow(keep, sample.schema).toArrow()
    sample.unpersist()
    y = table["toxic"].to_numpy().astype(np.float64)
    n = len(y)
    if not n or y.min() == y.max():
        return Model(np.zeros(0, np.uint64), np.zeros(0), float(np.log((y.sum() + 0.5) / (n - y.sum() + 0.5))))
    row = np.repeat(np.arange(n), pc.list_value_length(table["words"]).to_numpy())
    words = pc.list_flatten(table["words"]).to_numpy().view(np.uint64)
    sets = [terms for terms in sets if np.isin(terms, words).any()]
    identity = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]))
    used = np.union1d(telling, identity)
    held = swap_penalty * _swap_changes(words, row, sets, identity)
    inside = np.isin(words, used)
    return Model(used, *_minimise(row[inside], np.searchsorted(used, words[inside]), y, len(used), ridge, held, np.searchsorted(used, identity)))


def _swap_changes(words: np.ndarray, row: np.ndarray, sets: Sequence[np.ndarray], identity: np.ndarray) -> np.ndarray:
    """A matrix ``m`` such that ``w @ m @ w`` is the sum, over all counterfactuals, of the squared change of the log-odds under
    weights ``w`` of the identity terms."""
    named = np.isin(words, identity)
    text, row = np.unique(row[named], return_inverse=True)
    words = words[named]

    def present(terms: np.ndarray) -> np.ndarray:
        out = np.zeros((len(text), len(identity)))
        out[row, np.searchsorted(identity, terms)] = 1
        return out

    total = np.zeros((len(identity), len(identity)))
    for turn in range(1, max(map(len, sets), default=0)):
        swapped = words.copy()
        for terms in sets:
            for term, other in zip(terms, np.roll(terms, -turn), strict=True):
                swapped[words == term] = other
        change = present(words) - present(swapped)
        total += change.T @ change
    return total


def _minimise(row: np.ndarray, word: np.ndarray, y: np.ndarray, n_words: int, ridge: float, held: np.ndarray,
              held_at: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of the penalised logistic model, by Newton steps that conjugate gradients solve.

    Only the places of words are kept, never a matrix of texts by words, so memory follows the number of words in the texts."""

    def odds(beta: np.ndarray) -> np.ndarray:
        return np.bincount(row, beta[word], len(y)) + beta[-1]

    def gather(per_text: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(word, per_text[row], n_words), per_text.sum())

    def penalty(beta: np.ndarray) -> np.ndarray:
        out = np.append(ridge * beta[:-1], 1e-6 * beta[-1])
        out[held_at] += held @ beta[held_at]
        return out

    beta = np.zeros(n_words + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(odds(beta), -30, 30)))
        spread = p * (1 - p) + 1e-6
        scale = gather(spread) + np.append(np.full(n_words, ridge), 1e-6)
        scale[held_at] += np.diag(held)
        left = gather(p - y) + penalty(beta)
        step, near = np.zeros(n_words + 1), left / scale
        way, size = near, left @ near
        goal = 1e-16 * size
        for _ in range(500):
            if size <= goal:
                break
            curved = gather(spread * odds(way)) + penalty(way)
            length = size / (way @ curved)
            step, left = step + length * way, left - length * curved
            near = left / scale
            size, before = left @ near, size
            way = near + size / before * way
        beta -= step * min(1.0, 4 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return beta[:-1], float(beta[-1])


def score(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` for every document.

    Whole texts count; a null or empty text, like one without any of the model's words, gets the base score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in A.slices(batches):
            n, odds = part.num_rows, np.zeros(part.num_rows)
            hashes, text = _word_hashes(part.column("text"))
            if len(model.words):
                at = np.minimum(np.searchsorted(model.words, hashes), len(model.words) - 1)
                hit = model.words[at] == hashes
                pairs = np.unique(text[hit] * len(model.words) + at[hit])
                odds = np.bincount(pairs // len(model.words), model.weights[pairs % len(model.words)], n)
            p = 1 / (1 + np.exp(-np.clip(odds + model.bias, -30, 30)))
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "score": p, "predicted": (p >= threshold).astype(np.int32)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double, predicted int")
