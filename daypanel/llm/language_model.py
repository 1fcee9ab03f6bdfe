"""Text scores by logistic context mixing: running text over frequent words, spelling for all others.

A text is coded word after word, each bit of a word's code predicted from the words before it
(``running_text``). A word that is too rare for a code of its own is coded as such, and then
drawn from the rarer words by a mixture of its share of the training tokens and of what a bit
model gives its spelling. Contexts of that model begin at the word's start, so a rare word's
spelling is scored once per corpus. Both steps adapt to the document: the more often it has used
a word, the likelier the word becomes (a Pólya urn).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypanel.llm.running_text import RARE, STEPS, Symbols, TextModel, fit_text, map_step
from daypanel.llm.task_sums import summed_over_tasks
from daypanel.llm.text import sliced, utf8
from daypanel.session import run_folder

ORDERS = 6  # contexts of 0 to 5 preceding bytes
SLOT_BITS = 18
SLOTS = ORDERS << SLOT_BITS
GATES = 32  # bit of the byte, and how often the three-byte context was seen
LEARNING_RATE = 0.5
WORDS_PER_STEP = 2_000
WORDS_AT_ONCE = 20_000
#: A document's own words so far count against this many from the model: the higher, the slower it adapts.
CONCENTRATION = 1500
SPACE = 32  # ends every word

#: A word has a code of its own if it makes up this share of the training tokens, which bounds their number.
FREQUENT_SHARE = 2.0**-17
FREQUENT_BYTES = 64  # longer words never have one
DOCS_PER_BLOCK = 2048

LISTED = "struct<id:long,held:boolean,n:long,known:long,base:double,size:long,score:double>"
INDEX = f"block long, word string, docs array<short>, counts array<int>, listed array<{LISTED}>"


@dataclass
class BitModel:
    """Bit counts by hashed context, mixing weights by gate, and the correcting map's counts."""

    zeros: np.ndarray
    ones: np.ndarray
    weights: np.ndarray
    seen: np.ndarray  # by gate and step: bits, and those that were 1

    @classmethod
    def new(cls) -> BitModel:
        tables = np.zeros(SLOTS, np.float32), np.zeros(SLOTS, np.float32)
        return cls(*tables, np.full((GATES, ORDERS), 0.3, np.float32), np.zeros((2, GATES * STEPS), np.float32))

    def flat(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in (self.zeros, self.ones, self.weights, self.seen)])

    @classmethod
    def of(cls, flat: np.ndarray) -> BitModel:
        zeros, ones, weights, seen = np.split(flat, np.cumsum([SLOTS, SLOTS, GATES * ORDERS]))
        return cls(zeros, ones, weights.reshape(GATES, ORDERS), seen.reshape(2, -1))

    def predict(self, slots: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each predictor's log odds of a 1, the gates, and the mixed log odds."""
        ones, zeros = self.ones[slots], self.zeros[slots]
        odds = np.log((ones + np.float32(0.4)) / (zeros + np.float32(0.4)))
        known = np.minimum(np.log2(ones[3] + zeros[3] + 1).astype(np.int64) // 3, 3)
        gates = bit * 4 + known
        return odds, gates, np.clip(np.einsum("kn,nk->n", odds, self.weights[gates]), -12, 12)

    def corrected(self, mixed: np.ndarray, gates: np.ndarray) -> np.ndarray:
        """Probability of a 1: the mixed one averaged with how often such predictions came true."""
        p = 1 / (1 + np.exp(-mixed))
        at = gates * STEPS + map_step(mixed)
        true = (self.seen[1][at] + 8 * p) / (self.seen[0][at] + 8)
        return np.clip((p + true) / 2, 1e-6, 1 - 1e-6)

    def learn(self, words: list[bytes]) -> None:
        """Predicts every bit of the words, then moves weights, map and counts towards what came."""
        for bit, slots, ones, _ in bit_planes(words):
            odds, gates, mixed = self.predict(slots, bit)
            error = ones - 1 / (1 + np.exp(-mixed))
            times = np.maximum(np.bincount(gates, minlength=GATES), 1)
            for k in range(ORDERS):
                step = np.bincount(gates, error * odds[k], GATES) / times
                self.weights[:, k] += (LEARNING_RATE * step).astype(np.float32)
            at = gates * STEPS + map_step(mixed)
            self.seen[0] += np.bincount(at, minlength=GATES * STEPS).astype(np.float32)
            self.seen[1] += np.bincount(at, ones, GATES * STEPS).astype(np.float32)
            one = ones > 0
            for k in range(ORDERS):
                np.add.at(self.ones, slots[k][one], np.float32(1))
                np.add.at(self.zeros, slots[k][~one], np.float32(1))

    def log10(self, words: list[bytes]) -> np.ndarray:
        """The log10 probability of each word's bytes and its end."""
        total = np.zeros(len(words))
        for bit, slots, ones, of in bit_planes(words):
            _, gates, mixed = self.predict(slots, bit)
            p = self.corrected(mixed, gates)
            total += np.bincount(of, np.log10(np.where(ones > 0, p, 1 - p)), len(words))
        return total


def bit_planes(words: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each bit of a byte, over all bytes: table slots by order, the bits, and their words."""
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8).astype(np.uint64)
    ends = data == SPACE
    of = np.cumsum(ends) - ends
    context, inside, contexts = np.zeros(len(data), np.uint64), np.ones(len(data), bool), []
    for order in range(ORDERS):
        if order:
            before = np.concatenate([np.full(order, SPACE, np.uint64), data[:-order]])[: len(data)]
            inside &= before != SPACE
            context = context * np.uint64(0x100000001B3) + np.where(inside, before, np.uint64(0)) + np.uint64(1)
        contexts.append(context)
    for bit in range(8):
        node = (data >> np.uint64(8 - bit)) | np.uint64(1 << bit)
        slots = np.empty((ORDERS, len(data)), np.int64)
        for k, context in enumerate(contexts):
            hashed = (context * np.uint64(256) + node) * np.uint64(0x9E3779B97F4A7C15)
            slots[k] = (hashed >> np.uint64(64 - SLOT_BITS)).astype(np.int64) + (k << SLOT_BITS)
        yield bit, slots, ((data >> np.uint64(7 - bit)) & np.uint64(1)).astype(np.float32), of


def word_counts(rows: DataFrame) -> DataFrame:
    """Every word of ``rows`` (held, text) with its uses in texts not held out; the empty word is a document's end."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in sliced(batch)):
            train = ~part.column(0).to_numpy(zero_copy_only=False)
            split = pc.ascii_split_whitespace(pc.ascii_lower(part.column(1).fill_null("")))
            words, of = split.flatten(), pc.list_parent_indices(split)
            full = pc.greater(pc.binary_length(words), 0)
            words = pa.concat_arrays([words.filter(full), pa.array([""] * len(train), words.type)]).dictionary_encode()
            uses = np.concatenate([train[of.filter(full).to_numpy()], train])
            counts = np.bincount(words.indices.to_numpy(), uses, len(words.dictionary)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([words.dictionary, pa.array(counts)], ["word", "c"])

    return rows.select("held", "text").mapInArrow(count, "word string, c long").groupBy("word").agg(F.sum("c").alias("c"))


@dataclass
class Reader:
    """What a task needs to score running text: the code, the model, and the base score of each symbol."""

    code: Symbols
    model: TextModel
    base: np.ndarray
    known: np.ndarray

    def block(self, number: int, ids: pa.Array, held: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        """The rarer words of a block of documents with the documents using them, then a list of its documents."""
        n = len(texts)
        symbols, docs, rarer = self.code.read(texts)
        starts = np.searchsorted(docs, np.arange(n))
        p = CONCENTRATION * self.model.probabilities(self.code, symbols) + earlier_uses(symbols, docs)
        score = np.log10(p / (CONCENTRATION + np.arange(len(docs)) - starts[docs]))
        total = lambda values: np.bincount(docs, values, n)
        size = pc.add(pc.binary_length(texts).fill_null(0), 1)
        listed = [
            ids,
            held,
            np.bincount(docs, minlength=n),
            total(self.known[symbols]).astype(np.int64),
            total(self.base[symbols]),
            size.cast(pa.int64()),
            total(score),
        ]
        words = rarer.dictionary_encode()
        pairs = words.indices.to_numpy().astype(np.int64) * n + docs[symbols == RARE]
        pairs, counts = np.unique(pairs, return_counts=True)
        n_words = len(words.dictionary)
        ends = np.concatenate([[0], np.cumsum(np.bincount(pairs // n, minlength=n_words))]).astype(np.int32)
        kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.float64()]
        fields = [pa.field(name, kind) for name, kind in zip(("id", "held", "n", "known", "base", "size", "score"), kinds)]
        listed = pa.StructArray.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in listed], fields=fields)
        names = ["block", "word", "docs", "counts", "listed"]
        columns = [
            pa.array(np.full(n_words, number)),
            words.dictionary,
            pa.ListArray.from_arrays(ends, (pairs % n).astype(np.int16)),
            pa.ListArray.from_arrays(ends, counts.astype(np.int32)),
            pa.nulls(n_words, pa.list_(listed.type)),
        ]
        yield pa.RecordBatch.from_arrays(columns, names)
        last = [pa.array([number]), *(pa.nulls(1, c.type) for c in columns[1:4]), pa.ListArray.from_arrays([0, n], listed)]
        yield pa.RecordBatch.from_arrays(last, names)


def earlier_uses(symbols: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """How often each symbol has come before in its document."""
    keys = docs * (symbols.max(initial=0) + 1) + symbols
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    found = np.empty(len(keys), np.int64)
    found[order] = np.arange(len(keys)) - np.searchsorted(ranked, ranked)
    return found


def fit(words: DataFrame) -> BitModel:
    """The model learnt from all words: each task runs through its own, then counts add up and weights average."""

    def learn(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        model, tasks = BitModel.new(), 0
        for batch in batches:
            for part in sliced(batch, WORDS_PER_STEP):
                model.learn(utf8(part.column(0)))
                tasks = 1
        return np.concatenate([model.flat() * np.float32(tasks), np.array([tasks], np.float32)])

    total = summed_over_tasks(words.select("word"), learn, len(BitModel.new().flat()) + 1, np.float32)
    if not total[-1]:
        return BitModel.new()
    model = BitModel.of(total[:-1])
    model.weights = np.round(model.weights / total[-1], 4)
    return model


def log_gamma(z: Column) -> Column:
    """The natural logarithm of the gamma function for z > 0: Stirling's series six places up."""
    up = z + 6
    series = (up - 0.5) * F.log(up) - up + 0.5 * math.log(2 * math.pi) + 1 / (12 * up) - 1 / (360 * up * up * up)
    return series - F.log(z * (z + 1) * (z + 2)) - F.log((z + 3) * (z + 4) * (z + 5))


def score_texts(docs: DataFrame, held_out: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document with its log10 probability under word counts and under the mixed model.

    ``held_out`` is an SQL condition; the other documents are learnt from. Tokens are runs of
    anything but ASCII white space, with ASCII letters in lower case, and one end per document.
    Returns ``key``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-0.1 word counts), ``score`` (the model) and
    ``bits_per_byte`` (of the text and its end). A null text is empty: one end token. Repeated and null keys keep a row
    each; a null condition means learnt from. Other columns are not returned.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "language_model")
    rows = docs.select(
        F.col(key).cast("long").alias("id"), F.coalesce(F.expr(held_out), F.lit(False)).alias("held"), F.col(text).alias("text")
    )
    word_counts(rows).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    n, v, once, ends = words.where("c > 0").agg(
        F.sum("c"), F.count("*"), F.count_if(F.col("c") == 1), F.sum(F.when(F.col("word") == "", F.col("c")))
    ).first()
    n, ends = n or 0, ends or 0
    base = lambda c: (c + 0.1) / (n + 0.1 * (v + 1))

    own_code = (F.col("c") > 0) & (F.col("c") >= n * FREQUENT_SHARE) & (F.octet_length("word") <= FREQUENT_BYTES)
    frequent = words.where(own_code & (F.col("word") != "")).orderBy(F.desc("c"), "word").collect()
    counts = [r["c"] for r in frequent]
    rarer = n - ends - sum(counts)
    code = Symbols.of([r["word"] for r in frequent], counts, ends, rarer)
    by_symbol = np.array([ends, 0, *counts])
    bases, known = np.log10(base(by_symbol)), (by_symbol > 0).astype(np.int64)
    bases[RARE] = 0  # counted word by word below
    reader = spark.sparkContext.broadcast(Reader(code, fit_text(rows.where("not held").select("text"), code), bases, known))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 24
        for k, batch in enumerate(b for whole in batches for b in sliced(whole, DOCS_PER_BLOCK)):
            yield from reader.value.block(first + k, *batch.columns)

    rows.mapInArrow(blocks, INDEX).write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")

    spelt = (once + 1) / (n + 1)  # share of the spelling model: the chance of a new word
    any_rare = math.log10((1 - spelt) * rarer / max(n, 1) + spelt)
    speller = spark.sparkContext.broadcast(fit(words.where("c > 0")))

    def log10(word: pa.Array, c: pa.Array) -> pa.Array:
        spelling, share = np.zeros(len(word)), c.to_numpy() / max(n, 1)
        texts = utf8(word)
        for k in range(0, len(texts), WORDS_AT_ONCE):
            spelling[k : k + WORDS_AT_ONCE] = speller.value.log10(texts[k : k + WORDS_AT_ONCE])
        mixed = np.log10((1 - spelt) * share + spelt * 10.0 ** np.maximum(spelling, -290))
        return pa.array(np.where((share == 0) | (spelt == 1), np.log10(spelt) + spelling, mixed) - any_rare)

    scored = words.where(~own_code & (F.col("word") != "")).select(
        "word",
        (F.col("c") > 0).cast("int").alias("known"),
        F.log10(base(F.col("c"))).alias("base"),
        F.arrow_udf(log10, "double")("word", "c").alias("model"),
    )
    uses = index.where("word is not null").select("word", "block", "docs", "counts").join(scored, "word")
    uses = uses.select("block", "known", "base", "model", F.inline(F.arrays_zip("docs", "counts")))
    weight = F.lit(CONCENTRATION) * F.pow(F.lit(10.0), "model")
    again = F.when(F.col("counts") > 1, log_gamma(weight + F.col("counts")) - log_gamma(weight + 1)).otherwise(0.0)
    drawn = F.col("model") * math.log(10) + math.log(CONCENTRATION) + again
    total = lambda c: F.sum(F.col(c) * F.col("counts")).alias(f"rare_{c}")
    sums = uses.groupBy("block", "docs").agg(F.sum("counts").alias("rare"), total("known"), total("base"), F.sum(drawn).alias("drawn"))
    ways = log_gamma(F.col("rare") + F.lit(float(CONCENTRATION))) - log_gamma(F.lit(float(CONCENTRATION)))
    sums = sums.withColumn("rare_score", (F.col("drawn") - ways) / math.log(10))
    listed = index.where("word is null").select("block", F.posexplode("listed").alias("docs", "doc"))
    both = lambda c: F.col(f"doc.{c}") + F.coalesce(f"rare_{c}", F.lit(0))
    return listed.withColumn("docs", F.col("docs").cast("short")).join(sums, ["block", "docs"], "left").select(
        F.col("doc.id").alias(key),
        F.col("doc.held").alias("held_out"),
        F.col("doc.n").alias("n_tokens"),
        both("known").cast("long").alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        both("base").alias("base_score"),
        both("score").alias("score"),
        (-both("score") / F.lit(math.log10(2)) / F.col("doc.size")).alias("bits_per_byte"),
    )
