"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of the character n-grams (one to three characters)
inside words, hashed to a fixed number of columns.  Document frequencies come
from all training documents; the regression is trained on the driver with the
follow-the-regularised-leader rule and an elastic-net penalty, on a bounded
sample of them; a temperature fitted on a part of that sample that the
regression has not seen makes the probabilities honest.

A text's score is a sum over its words, so each distinct word of a batch is
broken into n-grams once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm import words
from pitchside.llm.folds import fold
from pitchside.sources.tables import read_table

COLUMNS = 1 << 15
LONGEST = 3
# Documents that train the regression, over all languages.
SAMPLE_ROWS = 4_000
UNKNOWN = "und"

# Texts whose n-grams are marked at once, and the size of a feature that is in every word.
ROWS = 128
SCALE = 100.0


def word_ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of lower-cased words with their borders, and the word each belongs to."""
    text = np.frombuffer((" " + " ".join(t.decode("utf-8", "replace").lower() for t in texts) + " ").encode("utf-32-le"), np.uint32).astype(np.uint64)
    space = text == 0x20
    owner = np.cumsum(space) - 1
    columns, owners = [], []
    for n in range(1, LONGEST + 1):
        count = len(text) - n + 1
        value = np.full(count, n, np.uint64)
        inside = np.ones(count, bool)
        for k in range(n):
            value = words.mix(value + text[k:k + count])
            if 0 < k < n - 1 or n == 1:
                inside &= ~space[k:k + count]
        if n == 2:
            inside &= ~(space[:count] & space[1:])
        columns.append((value[inside] % np.uint64(COLUMNS)).astype(np.int64))
        owners.append(owner[:count][inside])
    return np.concatenate(columns), np.concatenate(owners)


@dataclass
class _Batch:
    """The distinct words of some texts: their n-grams, and how often each text has each word."""

    columns: np.ndarray
    word: np.ndarray
    size: int
    rows: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Batch:
        found = words.find_words(texts)
        coded = pa.array(found.hashes()).dictionary_encode()
        codes, size = np.asarray(coded.indices).astype(np.int64), len(coded.dictionary)
        example = np.zeros(size, np.int64)
        example[codes] = np.arange(len(codes))
        columns, word = word_ngrams(found.bytes_at(example)) if size else (np.zeros(0, np.int64),) * 2
        return cls(columns, word, size, found.owners(), codes)


def _document_frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, documents = np.zeros(COLUMNS, np.int64), 0
    for batch in batches:
        documents += len(batch)
        for piece in words.slices(batch):
            found = _Batch.of(piece.column("text"))
            order = np.argsort(found.word, kind="stable")
            columns = found.columns[order]
            count = np.bincount(found.word, minlength=found.size)
            first = np.cumsum(count) - count
            # Each text's distinct words, then the columns of all of them, some texts at a time.
            pairs = np.unique(found.rows * max(found.size, 1) + found.codes)
            for row in range(0, len(piece), ROWS):
                part = pairs[slice(*np.searchsorted(pairs, [row * found.size, (row + ROWS) * found.size]))]
                owner, code = np.divmod(part, max(found.size, 1))
                many = count[code]
                place = np.repeat(first[code] - (np.cumsum(many) - many), many) + np.arange(int(many.sum()))
                seen = np.zeros((ROWS, COLUMNS), bool)
                seen[np.repeat(owner - row, many), columns[place]] = True
                total += seen.sum(axis=0)
    yield pa.record_batch([pa.array(np.arange(-1, COLUMNS)), pa.array(np.concatenate([[documents], total]))], names=["column", "n"])


def inverse_frequency(docs: DataFrame) -> np.ndarray:
    """The smoothed inverse document frequency of each column over all of ``docs``."""
    counts = np.zeros(COLUMNS + 1)
    rows = docs.select("text").mapInArrow(_document_frequency, "column long, n long").groupBy("column").agg(F.sum("n").alias("n"))
    for column, n in rows.collect():
        counts[column + 1] = n
    return np.log((1 + counts[0]) / (1 + counts[1:])) + 1


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The share of each n-gram column in a text, as sparse rows."""
    for batch in batches:
        for piece in words.slices(batch, limit=1 << 18):
            used, shares = [], []
            for text in range(len(piece)):
                found = _Batch.of(piece.column("text").slice(text, 1))
                weight = np.bincount(found.codes, minlength=found.size)
                total = np.bincount(found.columns, weight[found.word], COLUMNS)
                some = np.flatnonzero(total)
                used.append(some.astype("<u2").tobytes())
                shares.append((total[some] / max(total.sum(), 1)).astype("<f4").tobytes())
            yield pa.record_batch([piece.column("lang"), pa.array(used, pa.binary()), pa.array(shares, pa.binary())],
                                  names=["lang", "columns", "shares"])


def _softmax(values: np.ndarray) -> np.ndarray:
    values = np.exp(values - values.max(axis=-1, keepdims=True))
    return values / values.sum(axis=-1, keepdims=True)


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, steps: int = 16_000, rate: float = 0.5,
                      smoothing: float = 1.0, lasso: float = 0.02, ridge: float = 0.02) -> np.ndarray:
    """Weights (column, class) of a multinomial logistic regression, from sparse rows (columns, values, class).

    Rows are passed over until ``steps`` updates are made.  Each coordinate has
    its own step size.  ``lasso`` keeps a weight at zero
    until its gradients add up, ``ridge`` holds the others small.
    """
    lead, squares = np.zeros((COLUMNS, classes)), np.zeros((COLUMNS, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= lasso, 0, (np.sign(z) * lasso - z) / ((smoothing + np.sqrt(n)) / rate + ridge))

    order = np.random.default_rng(0)
    for _ in range(-(-steps // max(len(rows), 1))):
        for k in order.permutation(len(rows)):
            columns, values, label = rows[k]
            z, n = lead[columns], squares[columns]
            now = weights(z, n)
            error = _softmax(values @ now)
            error[label] -= 1
            gradient = np.outer(values, error)
            more = n + gradient**2
            lead[columns] = z + gradient - (np.sqrt(more) - np.sqrt(n)) / rate * now
            squares[columns] = more
    return weights(lead, squares)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores that makes the labels likeliest."""
    if not len(labels):
        return 1.0
    options = np.geomspace(0.05, 20, 121)
    loss = [-np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in options]
    return float(options[int(np.argmin(loss))])


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability."""
        letters = np.asarray(pc.match_substring_regex(texts.cast(pa.string()).fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False), bool)
        found = _Batch.of(texts)
        by_word = np.stack([np.bincount(found.word, w, found.size) for w in self.weights[found.columns].T], axis=1) if found.size else np.zeros((0, len(self.languages)))
        length = np.bincount(found.rows, np.bincount(found.word, minlength=found.size)[found.codes], len(texts))
        scores = np.stack([np.bincount(found.rows, s[found.codes], len(texts)) for s in by_word.T], axis=1) / np.maximum(length, 1)[:, None]
        chance = _softmax(scores)
        best = chance.argmax(axis=1)
        names = [self.languages[b] if known else UNKNOWN for b, known in zip(best.tolist(), letters)]
        return names, np.where(letters, chance.max(axis=1), 0.0)


def train_language_model(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """Learn from ``docs`` (doc_id, text, lang); None if no row has both a text with words and a language.

    All rows count towards the document frequencies.  About ``sample_rows`` of
    them, the same number for each language, train the regression; every fifth
    of these is kept for the temperature.
    """
    docs = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    sizes = docs.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(sample_rows // 10).collect()
    if not sizes:
        return None
    each = sample_rows / len(sizes)
    shares = F.create_map(*[x for lang, n in sizes for x in (F.lit(lang), F.lit(min(1.0, each / n)))])
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
    sample = docs.where(place < F.coalesce(shares[F.col("lang")], F.lit(0.0))).limit(2 * sample_rows)
    languages = sorted(lang for lang, _ in sizes)
    rarity = inverse_frequency(docs)
    table = sample.mapInArrow(_features, "lang string, columns binary, shares binary").toArrow()
    rows = []
    for lang, columns, shares in zip(*(table.column(c).to_pylist() for c in ("lang", "columns", "shares"))):
        columns = np.frombuffer(columns, "<u2").astype(np.int64)
        rows.append((columns, np.frombuffer(shares, "<f4") * rarity[columns] * SCALE, languages.index(lang)))
    kept = rows[::5] if len(rows) >= 50 else []
    weights = follow_the_leader([r for i, r in enumerate(rows) if not kept or i % 5], len(languages))
    scores = np.array([values @ weights[columns] for columns, values, _ in kept]).reshape(-1, len(languages))
    temperature = fit_temperature(scores, np.array([label for *_, label in kept], np.int64))
    return LanguageModel(languages, weights * rarity[:, None] * SCALE / temperature)


def _predict(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in words.slices(batch):
            names, scores = model.value.predict(piece.column("text"))
            yield piece.append_column("lang_pred", pa.array(names, pa.string())).append_column("score", pa.array(scores))


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with lang_pred and score (its probability), from ``text`` alone.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text without a model.  Existing columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = docs.withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0)}).schema
    return docs.mapInArrow(partial(_predict, model=shared), fields)


def run_language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned without the third of the documents that is held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_language_model(docs.where(fold(3) != 1))
    return identify_language(docs.select("doc_id", "text"), model).select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")
