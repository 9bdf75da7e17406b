"""A convolutional text classifier for toxicity, trained in numpy within Spark's tasks.

Words are embedded by hash: a word is the sum of the rows of two hashes and of
the hash of its first letters, so two words rarely share all of them. Filters
over one, two and three words run over the whole text, the strongest response
of each is kept, and a weighted sum of those gives the score. The score at
which a text counts as toxic is calibrated for each language, which is told
from the text's own function words.

Every labelled document is learnt from. Words are counted over all of them, then
each task trains a copy of the network on its share of the texts, and the copies
are averaged. Only arrays of the model's size reach Spark's driver.
"""

from __future__ import annotations

import copy
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.llm.tables import few, prepare_workers, save_table


BITS = 18
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 6
PREFIX_LETTERS = 6
#: Bytes of labelled text that one copy of the network is trained on.
SHARE_BYTES = 16 * 2**20
#: Numbers of a model that tasks hand over in one row.
PIECE = 2**16
#: Steps of a logit in which calibration documents are counted.
LOGIT_STEPS = 100
#: One learning document in this many calibrates the thresholds instead.
CALIBRATE = 4
#: Calibration documents of each class that a language needs for a threshold of its own.
LEAST = 15
EPOCHS = 4
RATE = 0.05

_WORD = re.compile(r"\w+")
#: Frequent function words that the other languages don't have.
FUNCTION_WORDS = {
    "en": "the of and to is that for with was are this be from",
    "fr": "le les des et est une dans pour du qui sur au",
    "de": "der die das und ist nicht ein den mit von im zu",
    "es": "el los las del una por con para como y se lo",
}
LANGUAGES = ("", *FUNCTION_WORDS)


class WordRows(dict):
    """Each word's three embedding rows and its language, packed into one number."""

    def __init__(self, limit: int = 150_000):
        super().__init__()
        self.limit = limit
        self.language = {w: i for i, lang in enumerate(LANGUAGES) if lang for w in FUNCTION_WORDS[lang].split()}

    def __missing__(self, word: str) -> int:
        h = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))
        start = xxhash.xxh64_intdigest(word[:PREFIX_LETTERS].encode("utf-8", "surrogatepass"), 1)
        mask = 2**BITS - 1
        value = self[word] = (h & mask) | (h >> 40 & mask) << BITS | (start & mask) << 2 * BITS | self.language.get(word, 0) << 3 * BITS
        return value

    def read(self, text: str | None) -> tuple[np.ndarray, int]:
        """(words x 3) embedding rows of a text, and the number of its language in LANGUAGES."""
        if len(self) > self.limit:
            self.clear()
        words = _WORD.findall(text.lower()) if text else []
        packed = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        rows = np.stack([packed >> k * BITS & (2**BITS - 1) for k in range(3)], axis=1).astype(np.int32)
        votes = np.bincount(packed >> 3 * BITS, minlength=len(LANGUAGES))
        votes[0] = 0
        return rows, int(votes.argmax())


@dataclass
class ToxicityModel:
    """Weights of the network; ``thresholds`` has a logit for each language."""

    rows: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    weights: np.ndarray
    offset: float = 0.0
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(LANGUAGES)))

    def respond(self, rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """Strongest response of each filter, where it was, and the embedded words."""
        pad = max(0, max(WIDTHS) - len(rows))
        words = np.concatenate([self.rows[rows].sum(axis=1), np.zeros((pad, DIMENSIONS), np.float32)])
        pooled, places = [], []
        for width, f, b in zip(WIDTHS, self.filters, self.biases):
            n = len(words) - width + 1
            r = words[:n] @ f[0]
            for k in range(1, width):
                r += words[k:k + n] @ f[k]
            at = r.argmax(axis=0)
            places.append(at)
            pooled.append(np.maximum(r[at, np.arange(FILTERS)] + b, 0))
        return np.concatenate(pooled), places, words

    def logit(self, rows: np.ndarray) -> float:
        return float(self.respond(rows)[0] @ self.weights + self.offset)

    def numbers(self) -> np.ndarray:
        """All weights in one array, embeddings first."""
        return np.concatenate([part.ravel() for part in (self.rows, *self.filters, *self.biases, self.weights)] + [[self.offset]])

    def with_numbers(self, numbers: np.ndarray) -> ToxicityModel:
        """A network of this one's shape with other weights."""
        shapes = [part.shape for part in (self.rows, *self.filters, *self.biases, self.weights)]
        ends = np.cumsum([int(np.prod(shape)) for shape in shapes])
        parts = [part.reshape(shape).astype(np.float32) for part, shape in zip(np.split(numbers, ends), shapes)]
        n = len(WIDTHS)
        return ToxicityModel(parts[0], parts[1:n + 1], parts[n + 1:2 * n + 1], parts[-1], float(numbers[-1]))

    def score(self, text: str | None, words: WordRows) -> float:
        """0 to 1; 0.5 is the threshold of the text's language."""
        rows, language = words.read(text)
        return float(1 / (1 + np.exp(-np.clip(self.logit(rows) - self.thresholds[language], -30, 30))))


def untrained(seen: np.ndarray, docs: np.ndarray, seed: int = 11) -> ToxicityModel:
    """A network whose embeddings tell how much more often their words occur in toxic documents.

    ``seen`` counts the clean and the toxic documents of each embedding row, ``docs`` those in all.
    """
    rng = np.random.default_rng(seed)
    clean, toxic = np.log(seen + 0.3) - np.log(np.maximum(docs, 1))[:, None]
    start = np.where(seen.sum(axis=0) > 0, toxic - clean, 0)
    rows = rng.normal(0, 0.01, (2**BITS, DIMENSIONS)).astype(np.float32)
    rows[:, 0] = start / 3
    filters = [rng.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[:, 0, :] = np.abs(f[:, 0, :]) + 0.5 / len(f)
    return ToxicityModel(rows, filters, [np.full(FILTERS, -0.5, np.float32) for _ in WIDTHS],
                         np.full(len(WIDTHS) * FILTERS, 0.2, np.float32), -1.0)


def count_rows(read: Iterable[np.ndarray], toxic: Iterable[int]) -> np.ndarray:
    """How many clean and how many toxic documents have each embedding row."""
    seen = np.zeros((2, 2**BITS), np.float32)
    for rows, k in zip(read, toxic):
        seen[k, np.unique(rows)] += 1
    return seen


def fit(model: ToxicityModel, read: Sequence[np.ndarray], toxic: Sequence[int], seed: int = 11) -> None:
    """Train the network on documents given as embedding rows."""
    rng = np.random.default_rng(seed)
    past = {"rows": np.full(2**BITS, 0.1, np.float32), "filters": [np.full_like(f, 0.1) for f in model.filters],
            "biases": [np.full(FILTERS, 0.1, np.float32) for _ in WIDTHS], "weights": np.full(len(model.weights), 0.1, np.float32)}

    def move(value: np.ndarray, history: np.ndarray, slope: np.ndarray) -> None:
        history += slope * slope
        value -= RATE * slope / np.sqrt(history)

    for _ in range(EPOCHS):
        for i in rng.permutation(len(read)):
            pooled, places, embedded = model.respond(read[i])
            error = 1 / (1 + np.exp(-np.clip(float(pooled @ model.weights) + model.offset, -30, 30))) - toxic[i]
            if abs(error) < 0.02:
                continue
            back = (error * model.weights * (pooled > 0)).reshape(len(WIDTHS), FILTERS)
            move(model.weights, past["weights"], error * pooled)
            model.offset -= RATE * error * 0.3
            for k, width in enumerate(WIDTHS):
                window = places[k][None, :] + np.arange(width)[:, None]
                to_words = model.filters[k].transpose(0, 2, 1) * back[k][None, :, None]
                move(model.filters[k], past["filters"][k], (embedded[window] * back[k][None, :, None]).transpose(0, 2, 1))
                move(model.biases[k], past["biases"][k], back[k])
                real = window < len(read[i])
                touched, slopes = read[i][window[real]], to_words[real]
                past["rows"][touched] += (slopes**2).mean(axis=1)[:, None]
                np.subtract.at(model.rows, touched, RATE * slopes[:, None, :] / np.sqrt(past["rows"][touched])[:, :, None])


def train(texts: Sequence[str | None], toxic: Sequence[int], seed: int = 11) -> ToxicityModel:
    """Fit one network to labelled texts in memory and calibrate its thresholds; whole texts are used.

    With only one class every score leans to that class.
    """
    words = WordRows()
    read = [words.read(t) for t in texts]
    toxic = np.asarray(toxic, np.int64)
    order = np.random.default_rng(seed).permutation(len(read))
    held = np.zeros(len(read), bool)
    held[order[::CALIBRATE]] = len(read) >= 4 * CALIBRATE
    learnt = order[~held[order]]
    rows = [read[i][0] for i in learnt]
    model = untrained(count_rows(rows, toxic[learnt]), np.bincount(toxic[learnt], minlength=2), seed)
    fit(model, rows, toxic[learnt], seed)
    check = np.flatnonzero(held) if held.any() else learnt
    calibrate(model, np.array([model.logit(read[i][0]) for i in check]), toxic[check], np.array([read[i][1] for i in check], np.int64))
    return model


def calibrate(model: ToxicityModel, logits: np.ndarray, toxic: np.ndarray, languages: np.ndarray, docs: np.ndarray | None = None) -> None:
    """Set each language's threshold where fewest calibration documents are judged wrongly, clean ones weighing double.

    ``docs`` tells how many documents each entry stands for, by default one. A
    language with few documents of either class takes the threshold of all together.
    """
    docs = np.ones(len(logits), np.int64) if docs is None else docs
    bad, good = docs * (toxic == 1), docs * (toxic == 0)

    def cut(at: np.ndarray) -> float:
        s, place = np.unique(logits[at], return_inverse=True)
        below = lambda n: np.concatenate([[0], np.cumsum(np.bincount(place, n[at], len(s)))])
        wrong = below(bad) + 2 * (good[at].sum() - below(good))
        best = np.flatnonzero(wrong == wrong.min())
        k = int(best[len(best) // 2])
        return float(s[0] - 1 if k == 0 else s[-1] + 1 if k == len(s) else (s[k - 1] + s[k]) / 2)

    if not (bad.sum() and good.sum()):
        return
    model.thresholds[:] = cut(np.arange(len(logits)))
    for language in range(1, len(LANGUAGES)):
        at = np.flatnonzero(languages == language)
        if min(good[at].sum(), bad[at].sum()) >= LEAST:
            model.thresholds[language] = cut(at)


def _pieces(numbers: np.ndarray) -> pd.DataFrame:
    """An array as rows of a few numbers each, with the task that gives them."""
    starts = range(0, len(numbers), PIECE)
    return pd.DataFrame({"piece": range(len(starts)), "task": TaskContext.get().partitionId(),
                         "numbers": [numbers[i:i + PIECE].astype(np.float32).tobytes() for i in starts]})


def _sum_of_tasks(docs: DataFrame, run: Callable[[Iterator[pd.DataFrame]], np.ndarray]) -> np.ndarray:
    """The sum of the arrays that ``run`` makes of each partition; Spark adds them up piece by piece, always in the same order."""
    def give(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield _pieces(run(batches))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {}
        for batch in batches:
            for piece, numbers in zip(batch["piece"], batch["numbers"]):
                sums[piece] = sums.get(piece, 0) + np.frombuffer(numbers, np.float32).astype(np.float64)
        yield pd.DataFrame({"piece": list(sums), "numbers": [n.tobytes() for n in sums.values()]})

    given = docs.mapInPandas(give, "piece int, task int, numbers binary")
    sums = given.repartition("piece").sortWithinPartitions("piece", "task").mapInPandas(add_up, "piece int, numbers binary")
    return np.concatenate([np.frombuffer(row["numbers"]) for row in sorted(sums.collect(), key=lambda row: row["piece"])])


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic") -> ToxicityModel:
    """Train on all labelled documents, and calibrate on those of them that a hash of their ids sets aside."""
    spark = docs.sparkSession
    prepare_workers(spark)
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_toxic")).dropDuplicates(["_id"])
    found = save_table(spark, docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("text")).join(few(known), "_id")
                       .withColumn("_held", F.pmod(F.xxhash64("_id"), F.lit(CALIBRATE)) == 0), "labelled")
    classes = found.groupBy("_held", "_toxic").agg(F.count(F.lit(1)).alias("docs"), F.sum(F.octet_length("text")).alias("bytes")).toPandas()
    if classes.empty:
        return train([], [])
    # Very few documents both train and calibrate.
    apart = classes["docs"].sum() >= 4 * CALIBRATE and classes["_held"].nunique() == 2
    texts, check = (found.where(~F.col("_held")), found.where("_held")) if apart else (found, found)
    learnt = classes[~classes["_held"]] if apart else classes
    per_class = np.bincount(learnt["_toxic"], learnt["docs"], 2)
    shares = int(learnt["bytes"].fillna(0).sum() // SHARE_BYTES) + 1

    def count(batches: Iterator[pd.DataFrame]) -> np.ndarray:
        words, seen = WordRows(), np.zeros((2, 2**BITS), np.float32)
        for batch in batches:
            seen += count_rows((words.read(t)[0] for t in batch["text"]), batch["_toxic"])
        return seen.ravel()

    start = untrained(_sum_of_tasks(texts, count).reshape(2, -1), per_class)
    shared = spark.sparkContext.broadcast(start)

    def fit_share(batches: Iterator[pd.DataFrame]) -> np.ndarray:
        """What training changes, which embedding rows it changes, and a one for each copy that was trained."""
        words, read, toxic = WordRows(), [], []
        for batch in batches:
            read += [words.read(t)[0] for t in batch["text"]]
            toxic += batch["_toxic"].tolist()
        model = copy.deepcopy(shared.value)
        fit(model, read, toxic)
        change = model.numbers() - shared.value.numbers()
        return np.concatenate([change, (change[:model.rows.size].reshape(model.rows.shape) != 0).any(axis=1), [len(read) > 0]])

    total = _sum_of_tasks(texts.repartition(shares, "_id", "text").sortWithinPartitions("_id", "text"), fit_share)
    change, changed, copies = np.split(total, [-2**BITS - 1, -1])
    # A word that few copies met keeps what those learnt about it.
    change[:start.rows.size] /= np.repeat(np.maximum(changed, 1), DIMENSIONS)
    change[start.rows.size:] /= copies
    model = start.with_numbers(start.numbers() + change)
    trained = spark.sparkContext.broadcast(model)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordRows()
        for batch in batches:
            read = [words.read(t) for t in batch["text"]]
            yield pd.DataFrame({"step": [round(trained.value.logit(rows) * LOGIT_STEPS) for rows, _ in read], "toxic": batch["_toxic"],
                                "language": [language for _, language in read]})

    judged = check.select("text", "_toxic").mapInPandas(judge, "step long, toxic int, language int")
    steps = judged.groupBy("step", "toxic", "language").count().toPandas()
    calibrate(model, steps["step"].to_numpy() / LOGIT_STEPS, steps["toxic"].to_numpy(), steps["language"].to_numpy(), steps["count"].to_numpy())
    return model


def score_toxicity(spark: SparkSession, docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                   score_col: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``score_col`` from 0 to 1, from 0.5 on toxic; replaces a column of that name.

    Scores depend on the text alone. A null or empty text is scored as a text without words.
    """
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(model)  # as large for any input

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = WordRows()
        for texts in batches:
            yield pd.Series([shared.value.score(t, words) for t in texts], dtype="float64")

    return docs.withColumn(score_col, score(F.col(text_col).cast("string")))
