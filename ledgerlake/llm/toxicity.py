"""Toxicity scores from a small convolutional text classifier trained in numpy.

A word's embedding is the mean of hashed rows for the word and for its
beginnings, so that inflected forms share what is learned. Filters of several
widths slide over the words; each keeps its strongest response in the text, and
a logistic layer turns those into a score. Training and scoring run in tasks.
In each round of training every task continues from the same weights with its
own share of the labelled documents, and the mean of what they learned starts
the next round; only weights, which have a fixed size, reach the driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.membership import among
from ledgerlake.llm.words import split_words
from ledgerlake.sources.storage import stored, temporary_tables

BUCKETS = 1 << 16  # hashed embedding rows; the last one stands for the gap between texts
SIZE = 16  # of an embedding
WIDTHS = (1, 2, 3)
FILTERS = 8  # of each width
# Beginnings of a word that have embeddings of their own, in characters.
STEMS = (3, 4, 5)
EDGES = ".,;:!?\"'()[]{}<>*#$%&|-_"
# Training passes over the labelled texts as often as it takes for so many steps of so many texts in each task.
STEPS, BATCH, RATE = 1200, 32, 0.05
# Times that tasks bring together what they learned, and labelled texts for each task, about.
ROUNDS, TEXTS_A_TASK = 3, 12_000
# Share of words hidden at each step, so that a text is not known by a single word; spread of the first embeddings.
HIDDEN, SPREAD = 0.3, 0.02
# Bytes of text that are split into words together, about: to score them, and to learn from them.
BYTES_AT_ONCE, BYTES_TO_LEARN = 1_000_000, 16_000_000
# Weights travel as whole multiples of one part in so many, so that their sums do not depend on the order of tasks.
PARTS_OF_ONE = 1 << 30
# Thresholds are multiples of one part in so many.
SCORE_STEPS = 10_000
# Labelled ids are marked by their hashes among so many places for each, and so many at most.
PLACES_A_LABEL, MOST_PLACES = 16, 1 << 27
# A language needs so many labelled toxic documents for a threshold of its own.
LEAST_FOR_THRESHOLD = 20


@dataclass
class Classifier:
    """Weights, and the score from which a text counts as toxic: overall and by language."""

    embeddings: np.ndarray
    filters: list[np.ndarray]  # by width: width x SIZE x FILTERS
    biases: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray  # one number
    threshold: float = 0.5
    thresholds: dict[str, float] | None = None


def _classifier(numbers: np.ndarray) -> Classifier:
    """A classifier whose weights are views of ``numbers``: rows of SIZE, the embeddings first."""
    shapes = [*((w, SIZE, FILTERS) for w in WIDTHS), *((FILTERS,) for _ in WIDTHS), (FILTERS * len(WIDTHS),), (1,)]
    ends = np.cumsum([int(np.prod(s)) for s in shapes])
    views = [part.reshape(s) for part, s in zip(np.split(numbers[BUCKETS:].reshape(-1), ends), shapes)]
    n = len(WIDTHS)
    return Classifier(numbers[:BUCKETS], views[:n], views[n : 2 * n], views[-2], views[-1])


def new_weights(share: float, seed: int = 0) -> np.ndarray:
    """Weights to start from, where ``share`` of the labelled texts is toxic."""
    rng = np.random.default_rng(seed)
    others = sum(WIDTHS) * SIZE * FILTERS + 2 * FILTERS * len(WIDTHS) + 1
    numbers = np.zeros((BUCKETS + -(-others // SIZE), SIZE), np.float32)
    model = _classifier(numbers)
    model.embeddings[:-1] = rng.normal(0, SPREAD, (BUCKETS - 1, SIZE))
    for array in (*model.filters, model.weights):
        array[:] = rng.normal(0, 0.3, array.shape)
    model.bias[:] = np.log((share + 1e-3) / (1 - share + 1e-3))
    return numbers


def word_features(words: pa.Array) -> np.ndarray:
    """Embedding rows of each word: one for the word, one for each beginning."""
    plain = pc.utf8_trim(pc.utf8_lower(words), EDGES)
    hashed = lambda texts, first=0: np.fromiter((zlib.crc32(t, first) % (BUCKETS - 1) for t in texts.cast(pa.large_binary()).to_pylist()), np.int64, len(texts))
    rows = [hashed(plain)]
    for n in STEMS:  # many words begin alike
        stems = pc.utf8_slice_codeunits(plain, 0, n).dictionary_encode()
        rows.append(hashed(stems.dictionary, zlib.crc32(str(n).encode()))[stems.indices.to_numpy(zero_copy_only=False)])
    return np.stack(rows, axis=1)


def _with_gaps(codes: np.ndarray, bounds: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Word codes with gaps after each text, so that no filter reaches into the next, and each text's start."""
    space = max(WIDTHS)
    counts = np.diff(bounds)
    starts = bounds[:-1] + space * np.arange(len(counts))
    out = np.full(len(codes) + space * len(counts) + space, gap, np.int64)
    out[np.arange(len(codes)) + space * np.repeat(np.arange(len(counts)), counts)] = codes
    return out, starts


def _strongest(model: Classifier, vectors: np.ndarray, codes: np.ndarray, starts: np.ndarray, where: bool = False):
    """Strongest response of each filter in each text; with ``where``, also its position."""
    length = len(codes) - max(WIDTHS)
    found, places = [], []
    for width, filters, bias in zip(WIDTHS, model.filters, model.biases):
        response = (vectors @ filters[0])[codes[:length]]
        for k in range(1, width):
            response += (vectors @ filters[k])[codes[k : k + length]]
        best = np.maximum.reduceat(response, starts, axis=0)
        found.append(np.maximum(best + bias, 0))
        if where:
            ends = np.append(starts[1:], length)
            places.append(np.stack([response[a:b].argmax(axis=0) + a for a, b in zip(starts, ends)]))
    return np.concatenate(found, axis=1), places


def _slices(texts: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    """Bounds of runs of texts with about ``size`` bytes each."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    edges = (np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // size)) + 1).tolist()
    return ((a, b) for a, b in zip([0, *edges], [*edges, len(texts)]) if a < b)


def score_texts(model: Classifier, texts: pa.Array) -> np.ndarray:
    """Probability that each text is toxic; a null or empty text is scored as one without words."""
    scores = [np.zeros(0)]
    for first, last in _slices(texts, BYTES_AT_ONCE):
        words = split_words(texts.slice(first, last - first))
        vectors = np.zeros((len(words.distinct) + 1, SIZE), np.float32)
        vectors[:-1] = model.embeddings[word_features(words.distinct)].mean(axis=1)
        codes, starts = _with_gaps(words.codes, words.bounds, len(words.distinct))
        scores.append(1 / (1 + np.exp(-(_strongest(model, vectors, codes, starts)[0] @ model.weights + model.bias))))
    return np.concatenate(scores)


def train(numbers: np.ndarray, squares: np.ndarray, texts: pa.Array, toxic: np.ndarray, weigh: np.ndarray, passes: int, rng: np.random.Generator) -> None:
    """Improve the weights in ``numbers`` by Adagrad on the log loss, in ``passes`` over the texts.

    ``squares`` holds each weight's sum of squared gradients so far. Only the
    strongest positions pass a gradient on. Each text counts as much as ``weigh`` says.
    """
    model, seen = _classifier(numbers), _classifier(squares)
    words = split_words(texts)
    features = np.vstack([word_features(words.distinct), np.full((1, 1 + len(STEMS)), BUCKETS - 1)])
    gap = len(features) - 1

    def step(array: np.ndarray, total: np.ndarray, gradient: np.ndarray) -> None:
        total += gradient**2
        array -= RATE * gradient / np.sqrt(total)

    for _ in range(passes):
        order = rng.permutation(len(texts))
        for at in np.array_split(order, -(-len(order) // BATCH)):
            own = np.concatenate([words.codes[words.bounds[i] : words.bounds[i + 1]] for i in at])
            own[rng.random(len(own)) < HIDDEN] = gap
            counts = (words.bounds[1:] - words.bounds[:-1])[at]
            used, local = np.unique(np.append(own, gap), return_inverse=True)  # the gap's code is the largest
            vectors = model.embeddings[features[used]].mean(axis=1)
            codes, starts = _with_gaps(local[:-1], np.concatenate([[0], np.cumsum(counts)]), len(used) - 1)
            pooled, places = _strongest(model, vectors, codes, starts, where=True)
            error = (1 / (1 + np.exp(-(pooled @ model.weights + model.bias))) - toxic[at]).astype(np.float32) * weigh[at] / len(at)
            back = error[:, None] * model.weights * (pooled > 0)
            by_word = np.zeros_like(vectors)
            for w, (width, place) in enumerate(zip(WIDTHS, places)):
                part = back[:, w * FILTERS : (w + 1) * FILTERS]
                slope = np.zeros_like(model.filters[w])
                for k in range(width):
                    hit = codes[place + k]
                    slope[k] = np.einsum("tf,tfe->ef", part, vectors[hit])
                    np.add.at(by_word, hit, part[:, :, None] * model.filters[w][k].T)
                step(model.filters[w], seen.filters[w], slope)
                step(model.biases[w], seen.biases[w], part.sum(axis=0))
            step(model.weights, seen.weights, pooled.T @ error)
            step(model.bias, seen.bias, error.sum())
            touched = np.flatnonzero(by_word.any(axis=1))
            rows, to = np.unique(features[used[touched]], return_inverse=True)
            gradient = np.zeros((len(rows), SIZE), np.float32)
            np.add.at(gradient, to.reshape(-1), np.repeat(by_word[touched] / (1 + len(STEMS)), 1 + len(STEMS), axis=0))
            gradient[rows == BUCKETS - 1] = 0
            seen.embeddings[rows] += gradient**2
            model.embeddings[rows] -= RATE * gradient / np.sqrt(seen.embeddings[rows])


def _train_round(labelled: DataFrame, numbers: np.ndarray, squares: np.ndarray, passes: int, seed: int) -> None:
    """Let every task learn from its share of ``labelled``; leave the means over the tasks that changed a row of weights."""
    start = labelled.sparkSession.sparkContext.broadcast((numbers, squares))  # of fixed size
    names = [f"n{i}" for i in range(2 * SIZE)]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, own_squares = (a.copy() for a in start.value)
        rng = np.random.default_rng(seed)
        for batch in batches:
            toxic, weigh = (batch[c].to_numpy(zero_copy_only=False).astype(np.float32) for c in ("toxic", "weight"))
            for a, b in _slices(batch["text"], BYTES_TO_LEARN):
                train(own, own_squares, batch["text"].slice(a, b - a), toxic[a:b], weigh[a:b], passes, rng)
        changed = np.flatnonzero((own_squares != start.value[1]).any(axis=1))
        values = np.rint(np.hstack([own[changed], own_squares[changed]]).astype(float) * PARTS_OF_ONE).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(changed), *(pa.array(v) for v in values.T)], names=["place", *names])

    learned = labelled.select("text", "toxic", "weight").mapInArrow(learn, ", ".join(f"{c} long" for c in ("place", *names)))
    means = learned.groupBy("place").agg(*((F.sum(c) / F.count(c) / PARTS_OF_ONE).cast("float").alias(c) for c in names)).toArrow()
    places, values = means["place"].to_numpy(), np.stack([means[c].to_numpy() for c in names], axis=1)
    numbers[places], squares[places] = values[:, :SIZE], values[:, SIZE:]
    start.unpersist()


def best_threshold(scores: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> float:
    """The score from which to call a text toxic for the highest F1, from the number of texts, and of toxic ones, at each score."""
    order = np.argsort(-scores)
    f1 = 2 * np.cumsum(toxic[order]) / (np.cumsum(texts[order]) + max(1, toxic.sum()))
    return float(scores[order[int(f1.argmax())]])


def _set_thresholds(model: Classifier, held: DataFrame) -> None:
    """Take thresholds, overall and by language, from the toxicity of labelled texts that the classifier has not seen."""
    step = F.floor(F.col("toxicity") * SCORE_STEPS).alias("step")
    hit = F.col("toxic") * F.col("weight")
    by_score = held.groupBy("lang", step).agg(F.sum("weight").alias("texts"), F.sum(hit).alias("hits"), F.sum("toxic").alias("toxic")).toPandas()

    def best(rows: pd.DataFrame) -> float:
        sums = rows.groupby("step")[["hits", "texts"]].sum()
        return best_threshold(sums.index.to_numpy() / SCORE_STEPS, sums["hits"].to_numpy(), sums["texts"].to_numpy())

    if by_score["toxic"].sum():
        model.threshold = best(by_score)
        model.thresholds = {lang: best(rows) for lang, rows in by_score.groupby("lang") if lang and rows["toxic"].sum() >= LEAST_FOR_THRESHOLD}


def maybe_labelled(docs: DataFrame, labels: DataFrame, n_labels: int) -> DataFrame:
    """``docs`` less nearly all rows whose doc_id has no label, so that few texts are shuffled in vain.

    Ids are told apart by hashes that may meet, so a join by id must follow.
    """
    place = hash_fold(F.col("doc_id"), min(PLACES_A_LABEL * n_labels, MOST_PLACES))
    return among(docs, place, labels.select(place))


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, per_class: int | None = None) -> Classifier:
    """Train on all labelled documents, or on at most ``per_class`` toxic and as many clean ones.

    Needs doc_id, text and lang of ``docs``, and doc_id and toxic of ``labels``;
    rows without a label, id or text take no part. With ``per_class`` each
    document weighs as many as it stands for, so scores and thresholds fit the
    classes' shares among all labels. A fifth of the documents is kept from
    training and calibrates the thresholds by language. Without labels the
    classifier calls everything clean.
    """
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    total = sum(counts.values())
    if not total:
        return _classifier(new_weights(0.05))
    used = {x: min(n, per_class or n) for x, n in counts.items()}
    if per_class:
        order = F.xxhash64("doc_id", F.lit("sample"))
        known = known.where("toxic = 1").orderBy(order, "doc_id").limit(per_class).union(known.where("toxic = 0").orderBy(order, "doc_id").limit(per_class))
    weight = F.when(F.col("toxic") == 1, counts.get(1, 0) / used.get(1, 1)).otherwise(counts.get(0, 0) / used.get(0, 1)) * (sum(used.values()) / total)
    numbers = new_weights(counts.get(1, 0) / total)
    squares = np.full_like(numbers, 1e-3)
    tasks = -(-sum(used.values()) // TEXTS_A_TASK)
    passes = max(1, round(STEPS * BATCH * tasks / (ROUNDS * sum(used.values()))))
    # Rows merge in the order of the hash, so that no task learns them in the order of their ids.
    id_hash = F.crc32(F.col("doc_id").cast("string"))
    known = known.select("doc_id", "toxic", weight.alias("weight"))
    held = hash_fold(F.col("doc_id"), 5) == 4
    with temporary_tables(docs.sparkSession):
        texts = maybe_labelled(docs.select("doc_id", "text", "lang").where("text IS NOT NULL"), known, sum(used.values()))
        dealt, marks = (rows.where(~held).withColumn("id_hash", id_hash).repartition(tasks, "id_hash", "doc_id") for rows in (texts, known))
        labelled = stored(dealt.join(marks, ["id_hash", "doc_id"]), "labelled-texts")
        for i in range(ROUNDS):
            _train_round(labelled, numbers, squares, passes, i)
        model = _classifier(numbers)
        _set_thresholds(model, toxicity_scores(texts.where(held), model).select("doc_id", "lang", "toxicity").join(known, "doc_id"))
    return model


def toxicity_scores(docs: DataFrame, model: Classifier) -> DataFrame:
    """``docs`` with toxicity (0 to 1) and is_toxic, by the threshold of the row's lang.

    Every row is scored on its whole text alone; a null text counts as empty. A
    language without a threshold of its own, or none, takes the overall one.
    Columns with the names of the new ones are replaced.
    """
    columns = [c for c in docs.columns if c.lower() not in ("toxicity", "is_toxic")]
    handed = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score_texts(handed.value, batch["text"]).astype(float))], names=[*batch.schema.names, "toxicity"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*columns).schema)
    scored = docs.select(*columns).mapInArrow(score, f"{schema}, toxicity double")
    own = F.lit(model.threshold)
    for lang, threshold in (model.thresholds or {}).items():
        own = F.when(F.col("lang") == lang, threshold).otherwise(own)
    return scored.withColumn("is_toxic", F.col("toxicity") >= own)


def hash_fold(doc_id: Column, folds: int) -> Column:
    """A fold from 0 on for each document: the crc32 of its id as text."""
    return F.crc32(doc_id.cast("string")) % folds
