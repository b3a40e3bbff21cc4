"""Log-probabilities of texts under a hashed maximum-entropy model.

The next word's class is predicted by a softmax over hashed features: the word
before and the word before that alone (a skip).  Weights are trained by gradient
steps in every task and averaged between rounds.  The pair before is a feature
of its own for every different pair: as a token has one pair, its best weights
follow from the classes counted after it, with the softmax as prior.  These
counts are a table that grows with the corpus and is joined, never sent whole.
Within its class a word has its share of the class's training count.  Common
words are classed by the words that precede them; all rarer words form one
class, the end of a text another.  Classed words, classes and hashed rows grow
with the different words.  All training texts take part in counts and training.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.staged import staged
from quarry.llm.words import strings, text_slices, word_table
from quarry.sources.tables import read_table

END = 1                # stands for a text's end among word hashes
LISTED = 1 << 17       # words whose counts every task knows, or all classed words if more
CONTEXTS = 64          # preceding words that tell classes apart
PRIOR = 5.0            # tokens that the softmax counts for beside those seen after a pair
STEP = 1024            # tokens per gradient step
BLOCK = 1024           # rows of weights summed together
ROUNDS = 2


@dataclass
class Vocabulary:
    """Hashes of the listed words in ascending order with counts and classes; totals over all words."""
    hashes: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    tokens: int
    different: int

    @property
    def groups(self) -> int:
        """Classes of classed words, besides the end (0) and all rarer words (1)."""
        return max(48, 3 * self.different.bit_length())

    @property
    def buckets(self) -> int:
        """Rows of weights per kind of hashed feature."""
        return max(1 << 13, 1 << (self.different // 64).bit_length())

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's place in the list, or -1."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)

    def class_totals(self) -> np.ndarray:
        """Training tokens per class; those not listed belong to the rare class."""
        totals = np.bincount(self.classes, self.counts, minlength=self.groups + 2)
        totals[1] += self.tokens - self.counts.sum()
        return totals


def text_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of some texts, each text followed by its end, and the number of tokens per text."""
    table = word_table(pc.ascii_lower(pc.fill_null(texts, "")))
    words = np.array([xxhash.xxh3_64_intdigest(w) for w in strings(table.uniques)], np.uint64)[table.codes]
    return np.insert(words, np.cumsum(table.counts), np.uint64(END)), table.counts + 1


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in text_slices(batch["text"]):
            words, counts = np.unique(text_tokens(run)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def _before(tokens: np.ndarray, lengths: np.ndarray, back: int) -> np.ndarray:
    """The token so many places before each; 0 in front of the text."""
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return np.where(place >= back, np.concatenate([np.zeros(back, np.uint64), tokens[:-back]])[:len(tokens)], np.uint64(0))


def _pairs(tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the two tokens before each."""
    one, two = _before(tokens, lengths, 1), _before(tokens, lengths, 2)
    return (one ^ (two >> np.uint64(7))) * np.uint64(0x9E3779B97F4A7C15) + two


def _features(tokens: np.ndarray, lengths: np.ndarray, buckets: int) -> np.ndarray:
    """Two rows of the weight table per token."""
    return np.stack([(_before(tokens, lengths, back) * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(24)).astype(np.int64) % buckets
                     + (back - 1) * buckets for back in (1, 2)])


def _class_chances(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    logits = weights[-1] + weights[features[0]] + weights[features[1]]
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    return logits / logits.sum(axis=1, keepdims=True)


def _classes_of(vocabulary: Vocabulary, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = vocabulary.find(tokens)
    return at, np.where(at >= 0, vocabulary.classes[at], 1)


def _context_counts(vocabulary: Vocabulary, classed: np.ndarray, contexts: np.ndarray):
    """How often each word to be classed follows each of the commonest words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, context = np.full(len(vocabulary.hashes) + 1, -1), np.full(len(vocabulary.hashes) + 1, -1)
        number[classed], context[contexts] = np.arange(len(classed)), np.arange(len(contexts))
        for batch in batches:
            for run in text_slices(batch["text"]):
                tokens, lengths = text_tokens(run)
                word, before = vocabulary.find(tokens), vocabulary.find(_before(tokens, lengths, 1))
                word, before = number[word], context[before]
                both = (word >= 0) & (before >= 0)
                cells, n = np.unique(word[both] * CONTEXTS + before[both], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(n)], ["cell", "n"])
    return count


def _cluster(profiles: np.ndarray, groups: int, rounds: int = 15) -> np.ndarray:
    """k-means over normalised rows, the first centres being spread over the rows."""
    rows = np.sqrt(profiles / np.maximum(profiles.sum(axis=1, keepdims=True), 1))
    centres = rows[np.linspace(0, len(rows) - 1, min(groups, len(rows))).astype(int)]
    for _ in range(rounds):
        nearest = (rows @ centres.T - 0.5 * (centres ** 2).sum(axis=1)).argmax(axis=1)
        for k in range(len(centres)):
            if (nearest == k).any():
                centres[k] = rows[nearest == k].mean(axis=0)
    return nearest


def fit_vocabulary(texts: DataFrame, counts: DataFrame) -> Vocabulary:
    """List the commonest words and class them by what precedes them."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    n_classed = max(1 << 14, total.v // 8)
    sizes, room, least = counts.groupBy("n").count().orderBy(F.desc("n")), max(LISTED, n_classed), 1
    for row in sizes.toLocalIterator():  # counts above which the words still fit the list
        room -= row["count"]
        if room < 0:
            break
        least = row.n
    listed = counts.where(F.col("n") >= (least if total.v else 1)).toArrow()
    hashes = np.append(listed["word"].to_numpy().view(np.uint64), np.uint64(END) if not total.v else np.zeros(0, np.uint64))
    amounts = np.append(listed["n"].to_numpy(), np.zeros(len(hashes) - len(listed), np.int64))
    order = np.argsort(hashes)
    vocabulary = Vocabulary(hashes[order], amounts[order], np.ones(len(hashes), np.int64), total.n, total.v)
    common = np.argsort(-vocabulary.counts, kind="stable")
    classed = common[vocabulary.hashes[common] != END][:n_classed]
    if len(classed):
        cells = (texts.mapInArrow(_context_counts(vocabulary, classed, common[:CONTEXTS]), "cell long, n long")
                 .groupBy("cell").agg(F.sum("n").alias("n")).toArrow())
        profiles = np.zeros(len(classed) * CONTEXTS, np.float32)
        profiles[cells["cell"].to_numpy()] = cells["n"].to_numpy()
        vocabulary.classes[classed] = 2 + _cluster(profiles.reshape(-1, CONTEXTS), vocabulary.groups)
    vocabulary.classes[vocabulary.hashes == END] = 0
    return vocabulary


def _train_part(vocabulary: Vocabulary, start: np.ndarray):
    """Gradient steps over a task's texts; gives the change of each weight row times the tokens that changed it."""
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, squares, seen = start.copy(), np.full(len(start), 1e-2, np.float32), np.zeros(len(start), np.float32)

        def move(row: np.ndarray, change: np.ndarray, times: np.ndarray | int) -> None:
            squares[row] += np.einsum("ij,ij->i", change, change) / change.shape[1]
            weights[row] -= change * (0.3 / np.sqrt(squares[row]))[:, None]
            seen[row] += times

        for batch in batches:
            for run in text_slices(batch["text"]):
                tokens, lengths = text_tokens(run)
                features, classes = _features(tokens, lengths, vocabulary.buckets), _classes_of(vocabulary, tokens)[1]
                for i in range(0, len(tokens), STEP):
                    part, wanted = features[:, i:i + STEP], classes[i:i + STEP]
                    slope = _class_chances(weights, part)
                    slope[np.arange(len(wanted)), wanted] -= 1
                    for rows in part:
                        row, own, times = np.unique(rows, return_inverse=True, return_counts=True)
                        cells = (own[:, None] * slope.shape[1] + np.arange(slope.shape[1])).ravel()
                        move(row, np.bincount(cells, slope.ravel(), len(row) * slope.shape[1]).reshape(len(row), -1), times)
                    move(np.array([len(weights) - 1]), slope.sum(axis=0, keepdims=True), len(wanted))
        for block in range(0, len(start), BLOCK):
            part = slice(block, block + BLOCK)
            if seen[part].any():
                yield _packed(block, (weights[part] - start[part]) * seen[part, None], seen[part])
    return train


def _packed(block: int, change: np.ndarray, seen: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([block]), *(pa.array([x.astype(np.float32).tobytes()], pa.binary()) for x in (change, seen))],
                                      ["block", "change", "seen"])


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for block, *parts in zip(batch["block"].to_pylist(), batch["change"], batch["seen"], strict=True):
            change, seen = (np.frombuffer(x.as_buffer(), np.float32) for x in parts)
            if block in sums:
                sums[block][0][:] += change
                sums[block][1][:] += seen
            else:
                sums[block] = change.copy(), seen.copy()
    for block, (change, seen) in sums.items():
        yield _packed(block, change, seen)


def fit_weights(texts: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> np.ndarray:
    """Train the class model: every round visits all texts and averages the tasks' changes row by row.

    Changes are summed by blocks of rows, each block in one of many tasks.
    """
    totals = vocabulary.class_totals()
    weights = np.zeros((2 * vocabulary.buckets + 1, len(totals)), np.float32)
    weights[-1] = np.log((totals + 0.5) / (vocabulary.tokens + 0.5 * len(totals)))
    kind = "block long, change binary, seen binary"
    for _ in range(rounds):
        changes = texts.mapInArrow(_train_part(vocabulary, weights), kind)
        weights = weights.copy()
        for row in changes.repartition("block").mapInArrow(_summed, kind).toLocalIterator():
            seen = np.frombuffer(row.seen, np.float32)
            weights[row.block:row.block + len(seen)] += np.frombuffer(row.change, np.float32).reshape(len(seen), -1) / np.maximum(seen, 1)[:, None]
    return weights


def _pair_counts(vocabulary: Vocabulary):
    """How often each class follows each pair of tokens."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in text_slices(batch["text"]):
                tokens, lengths = text_tokens(run)
                pairs, classes = _pairs(tokens, lengths), _classes_of(vocabulary, tokens)[1]
                order = np.lexsort((classes, pairs))
                pairs, classes = pairs[order], classes[order]
                first = np.flatnonzero(np.append(True, (pairs[1:] != pairs[:-1]) | (classes[1:] != classes[:-1])))
                yield pa.RecordBatch.from_arrays([pa.array(pairs[first].view(np.int64)), pa.array(classes[first].astype(np.int16)),
                                                  pa.array(np.diff(np.append(first, len(pairs))))], ["pair", "class", "n"])
    return count


def count_pairs(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Every pair of the texts with the counts of the classes after it."""
    cells = texts.mapInArrow(_pair_counts(vocabulary), "pair long, class short, n long").groupBy("pair", "class").agg(F.sum("n").alias("n"))
    return cells.groupBy("pair").agg(F.sum("n").alias("seen"), F.map_from_entries(F.collect_list(F.struct("class", "n"))).alias("after"))


SCORED = "n_tokens long, n_listed long, base double, model double, rare array<long>, places array<struct<pair: long, class: short, chance: float>>"


def text_scorer(vocabulary: Vocabulary, weights: np.ndarray, spark: SparkSession):
    """A column function: log10 sums over a text without what must be looked up.

    ``rare`` holds the unlisted words, ``places`` each token's pair before, class and the softmax's chance of it.
    """
    sent = spark.sparkContext.broadcast((vocabulary, weights))

    @F.arrow_udf(SCORED)
    def score(texts: pa.Array) -> pa.Array:
        vocabulary, weights = sent.value
        totals = vocabulary.class_totals()
        rare_types = vocabulary.different - int((vocabulary.classes != 1).sum())
        room = np.where(np.arange(len(totals)) == 1, totals + 0.5 * (rare_types + 1), np.maximum(totals, 1))
        out = []
        for run in text_slices(texts):
            tokens, lengths = text_tokens(run)
            at, classes = _classes_of(vocabulary, tokens)
            features = _features(tokens, lengths, vocabulary.buckets)
            chance = np.concatenate([_class_chances(weights, features[:, i:i + STEP])[np.arange(len(classes[i:i + STEP])), classes[i:i + STEP]]
                                     for i in range(0, len(tokens), STEP)])
            count = np.where(at >= 0, vocabulary.counts[at], 0)
            smoothed = np.where(at >= 0, np.log10(count + 0.5), 0)
            share = np.where(classes == 1, smoothed, np.log10(np.maximum(count, 1))) - np.log10(room[classes])
            rows = np.repeat(np.arange(len(run)), lengths)
            total = lambda values: np.bincount(rows, values, minlength=len(run))
            base = total(smoothed) - lengths * math.log10(vocabulary.tokens + 0.5 * (vocabulary.different + 1))
            missing = total(at < 0).astype(np.int64)
            ends = np.concatenate([[0], np.cumsum(missing)]).astype(np.int32)
            rare = pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens[at < 0].view(np.int64)))
            places = pa.StructArray.from_arrays([pa.array(_pairs(tokens, lengths).view(np.int64)), pa.array(classes.astype(np.int16)),
                                                 pa.array(np.maximum(chance, 1e-30).astype(np.float32))], ["pair", "class", "chance"])
            places = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), places)
            out.append(pa.StructArray.from_arrays(
                [pa.array(lengths.astype(np.int64)), pa.array(total((at >= 0) & (count > 0)).astype(np.int64)), pa.array(base),
                 pa.array(total(share)), rare, places], ["n_tokens", "n_listed", "base", "model", "rare", "places"]))
        return pa.concat_arrays(out)
    return score


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Learn from ``training`` and add log10 probabilities to ``doc_id`` and ``text`` of documents.

    A null or empty text is an end alone.  ``base_score`` is that of single-word counts.
    """
    texts = training.select("text")
    counts = staged(texts.mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    vocabulary = fit_vocabulary(texts, counts)
    weights = fit_weights(texts, vocabulary)
    scored = staged(docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                                text_scorer(vocabulary, weights, docs.sparkSession)("text").alias("s")).select("doc_id", "row", "s.*"), "scores")
    # Counts of words too rare for the list are met here, where each is one row of many.
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row")
            .agg(F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_score")))
    n = F.coalesce(F.try_element_at("after", "class"), F.lit(0))
    chance = (n + PRIOR * F.col("chance")) / (F.coalesce("seen", F.lit(0)) + PRIOR)
    context = (scored.select("row", F.explode("places").alias("p")).select("row", "p.*").join(count_pairs(texts, vocabulary), "pair", "left")
               .groupBy("row").agg(F.sum(F.log10(chance)).alias("context")))
    zero = F.lit(0)
    return scored.drop("rare", "places").join(rare, "row", "left").join(context, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_listed") + F.coalesce("n_rare", zero)).alias("n_known"), F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_score", zero)).alias("base_score"), (F.col("model") + F.col("context") + F.coalesce("rare_score", zero)).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model of those whose id's checksum does not leave 1 when divided by 5."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = lambda column: F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % 5 == 1, F.lit(False))
    scored = score_documents(docs, docs.where(~held_out("doc_id")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
