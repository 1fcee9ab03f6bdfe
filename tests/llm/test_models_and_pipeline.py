"""Models on held-out texts, pseudonyms by value, and the pipeline's stages from end to end."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import corpus_pipeline
import numpy as np
import pyarrow as pa

from daypanel.llm.language_model import BitModel, score_texts
from daypanel.llm.pseudonyms import pseudonymise
from daypanel.llm.quality_model import score_quality, train
from daypanel.llm.running_text import END, FIRST, Symbols, TextModel, contexts_of
from tests.llm.helpers import documents, odd_documents, prose



def test_base_scores_follow_word_counts(spark):
    texts = [prose(k, 50 + k, 60) for k in range(30)] + ["The  THE\nnew", None, ""]
    rows = {r.doc_id: r for r in score_texts(documents(spark, texts), "doc_id % 10 = 0 or doc_id >= 30").collect()}
    tokens = [[*(t or "").lower().split(), ""] for t in texts]
    held = [k % 10 == 0 or k >= 30 for k in range(len(texts))]
    counts = Counter(t for of, h in zip(tokens, held) if not h for t in of)
    n, v = sum(counts.values()), len(counts)
    for k, of in enumerate(tokens):
        r = rows[k]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held[k], len(of), n)
        assert r.n_known == sum(counts[t] > 0 for t in of)
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in of))
        assert r.score < 0


def test_model_prefers_text_like_the_corpus(spark):
    r = random.Random(8)
    shuffled = lambda t: " ".join("".join(r.sample(w, len(w))) for w in t.split())
    spoken = lambda k: " ".join(random.Random(k).choice(["walking", "talking", "walked", "talker", "singing"]) for _ in range(80))
    texts = [spoken(k) for k in range(40)] + [spoken(99), shuffled(spoken(99))]
    rows = {x.doc_id: x for x in score_texts(documents(spark, texts), "doc_id >= 40").collect()}
    assert rows[40].bits_per_byte < 0.5 * rows[41].bits_per_byte


def test_word_order_counts_and_repeats_help(spark):
    r = random.Random(4)
    after = {w: r.sample(range(60), 3) for w in range(60)}  # every word has three that may follow it

    def spoken(seed: int) -> list[str]:
        r, said = random.Random(seed), [seed % 60]
        while len(said) < 120:
            said.append(r.choice(after[said[-1]]))
        return [f"w{w}" for w in said]

    plain = [spoken(k) for k in range(1000, 1010)]
    mixed = [r.sample(words, len(words)) for words in plain]
    texts = [" ".join(words) for words in [spoken(k) for k in range(200)] + plain + mixed]
    texts += [" ".join(f"new{k}" for k in range(30)), "new1 " * 30]
    rows = {x.doc_id: x for x in score_texts(documents(spark, texts), "doc_id >= 200").collect()}
    for k in range(200, 210):
        assert rows[k].score > 0.8 * rows[k].base_score and rows[k].score > 0.8 * rows[k + 10].score
        assert math.isclose(rows[k].base_score, rows[k + 10].base_score)
    assert rows[221].score > rows[220].score


def test_symbol_probabilities_add_up():
    texts = pa.array(["a b a c", "b a b", "c c a b"] * 20)
    code = Symbols.of(["a", "b", "c"], [5, 4, 3], 3, 0)
    model = TextModel.new()
    symbols, docs, rarer = code.read(texts)
    assert len(rarer) == 0 and list(symbols[:5]) == [FIRST, FIRST + 1, FIRST, FIRST + 2, END] and docs[5] == 1
    model.learn(code, symbols, contexts_of(symbols))
    model = TextModel.of(model.flat())
    for before in ([], [FIRST], [FIRST, FIRST + 1]):
        total = sum(model.probabilities(code, np.array([*before, k]))[-1] for k in range(5))
        assert math.isclose(total, 1, rel_tol=1e-3)


def test_spelling_probabilities_add_up():
    model = BitModel.new()
    model.learn([b"ab", b"ba", b"abc"] * 50)
    first = [bytes([c]) for c in range(256) if c != 32]
    # Every first byte together with everything that may follow it, and the empty word, make one.
    starts = model.log10([b""])[0]
    bits = {c: model.log10([c + b"x"])[0] - conditional for c, conditional in zip(first, follow(model, first, b"x"))}
    assert math.isclose(10**starts + sum(10**b for b in bits.values()), 1, rel_tol=1e-3)


def follow(model: BitModel, before: list[bytes], last: bytes) -> list[float]:
    """log10 probability of ``last`` and the end after each beginning, bit by bit."""
    from daypanel.llm.language_model import bit_planes

    total = []
    for start in before:
        p = 0.0
        for bit, slots, ones, _ in bit_planes([start + last]):
            _, gates, mixed = model.predict(slots, bit)
            one = model.corrected(mixed, gates)
            p += float(np.log10(np.where(ones > 0, one, 1 - one))[len(start) :].sum())
        total.append(p)
    return total


def test_network_tells_held_out_junk_from_prose(spark):
    junk = lambda k: " ".join(w + "###" for w in prose(k, 80).split())
    texts = [junk(k) if k % 3 == 0 else prose(k, 80) for k in range(240)] + [None, ""]
    docs = documents(spark, texts)
    labels = docs.where("doc_id < 160").selectExpr("doc_id", "cast(doc_id % 3 > 0 as int) as quality")
    rows = score_quality(docs, train(docs, labels)).where("doc_id >= 160").collect()
    assert all(0 <= r.score <= 1 for r in rows)
    assert sum((r.score >= 0.5) == (r.doc_id % 3 > 0) for r in rows if r.text) >= 76


def test_pseudonyms_keep_formats_and_link_equal_values(spark):
    # Made-up personal data.
    card = "4984250489669609"
    texts = [
        f"card {card}, again 4984 2504 8966 9609; not 4984250489669608",
        "call +1 (988) 555-2312 or 743-555-1234; ip 55.63.178.142, é a.b@mail.example.com.",
        "born 2024-02-29 = 29.02.2024, not 2023-02-30, version 4.0.1",
        f"{card} 12/31/1999",
        None,
        "nothing private",
    ]
    got = [r.text for r in pseudonymise(documents(spark, texts), "key").orderBy("doc_id").collect()]
    hidden = got[0].split()[1].strip(",")
    assert hidden != card and len(hidden) == 16 and got[3].startswith(hidden)
    assert got[0].split("again ")[1].split(";")[0].replace(" ", "") == hidden
    assert got[0].endswith("not 4984250489669608")
    digits = [int(d) for d in hidden[::-1]]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    assert "988" not in got[1] and "55.63" not in got[1] and "a.b@" not in got[1] and got[1].startswith("call +1 (")
    iso, german = got[2].split()[1], got[2].split()[3].strip(",")
    assert "-".join(german.split(".")[::-1]) == iso != "2024-02-29"
    assert got[2].endswith("not 2023-02-30, version 4.0.1") and got[4] is None and got[5] == texts[5]


def test_telephone_and_card_numbers_of_any_grouping_are_replaced(spark):
    # Made-up personal data.
    numbers = [
        "+49 30 901820", "+33 6 12 34 56 78", "+34 612 345 678", "+44 20 7946 0958", "+44 (0)20 7946 0958",
        "+4930901820", "+353.1.496.0123", "555 123 4567", "(555) 123 4567", "3782 822463 10005", "+1 (555) 123-4567",
    ]
    got = [r.text for r in pseudonymise(documents(spark, [f"call {n}, now" for n in numbers]), "key").orderBy("doc_id").collect()]
    shape = lambda t: re.sub("[0-9]", "0", t)
    digits = [re.sub("[^0-9]", "", t) for t in got]
    for number, text in zip(numbers, got):
        assert number not in text and shape(text) == shape(f"call {number}, now")
    assert [d[:2] for d in digits[:5]] == ["49", "33", "34", "44", "44"] and digits[6].startswith("353")
    assert digits[0] == digits[5] and digits[7] == digits[8] == digits[10][1:]


def test_pseudonyms_are_one_to_one(spark):
    docs = spark.range(2000).selectExpr("id as doc_id", "concat('555-01-', lpad(cast(id as string), 4, '0')) as text")
    assert pseudonymise(docs, "k").select("text").distinct().count() == 2000


def test_pipeline_keeps_clean_documents_and_the_input_columns(spark, tmp_path):
    item = prose(9000, 30)
    texts = [prose(k, 120) for k in range(20)] + [prose(3, 120), f"{prose(50, 90)} {item}", "a | b | c", None]
    docs = documents(spark, texts).selectExpr("*", "'own' as kept", "1 as n_hit")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == list(range(20))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r.doc_id for r in packed.selectExpr("explode(pieces.doc_id) doc_id").collect()) == list(range(20))


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(1, 1), (5, 0), (None, 1), (6, None)], "doc_id long, quality int")
    for table in (docs, docs.limit(0)):
        n = table.count()
        assert score_texts(table, "doc_id = 5").count() == n
        assert pseudonymise(table, "k").count() == n
        assert score_quality(table, train(table, labels)).where("score between 0 and 1").count() == n
        left = table
        for _, stage in corpus_pipeline.STAGES:
            left = stage(spark, left, "") if stage is not corpus_pipeline.keep_uncontaminated else left
            left.count()


def test_endless_domains_are_read_without_overflow(spark):
    texts = ["a@" + "b." * 100_000, "write to x.y@mail.example.org-", "a@b." + "c" * 50_000]
    rows = {r.doc_id: r.text for r in pseudonymise(documents(spark, texts), "made-up key").collect()}
    assert rows[0] == texts[0] and "x.y@mail" not in rows[1] and rows[1].endswith("-")
