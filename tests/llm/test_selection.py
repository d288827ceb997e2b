"""Language, personal data, repetition, mixing, sharding and vector search."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from eventlens.llm import language, mixing, personal_data, repetition, sharding, vector_search
from eventlens.sources.tables import read_table


def test_held_out_languages_are_recognised(spark, sf001):
    found = language.document_languages(spark, sf001).join(read_table(spark, sf001, "documents").select("doc_id", "lang"), "doc_id")
    right, n, low, high = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*"), F.min("score"), F.max("score")).first()
    assert right > 0.98 and n > 200 and 0 <= low <= high <= 1


def test_languages_of_odd_texts(spark, none):
    model = language.LanguageModel(["xx"], np.ones((1, language.SLOTS)) / 64, np.ones(language.SLOTS), 0.0)
    names, scores, rejected = model.predict([None, "", "123 !", "text"])
    assert names == ["und", "und", "und", "xx"] and scores[:3] == [0, 0, 0] and rejected == [True, True, True, False]
    assert language.fit_languages(none).predict(["text"])[0] == ["und"]
    assert language.known_language(spark, none, "").columns == none.columns


def _plain_spans(text: str) -> list[tuple]:
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    out = []
    for kind, pattern in patterns.items():
        for m in re.finditer(pattern, text):
            n = len(re.sub("[^0-9]", "", m[0]))
            luhn = kind == "card" and 12 <= n <= 19 and personal_data.luhn(re.sub("[^0-9]", "", m[0]))
            if kind == "email" or luhn or kind == "phone" and 9 <= n <= 15 or kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")):
                out.append((*m.span(), kind))
    return sorted(out, key=lambda s: (s[0], personal_data.KINDS.index(s[2])))


def test_exact_spans_equal_plain_patterns():
    r = random.Random(5)
    # Made-up addresses and numbers in no real use.
    parts = ["a@b.c", "@", ".", "a", "1", "23", "+", "-", " ", "255.1.0.9", "4111111111111111", "é", "(", "x.y", " +1 223 555-5938", "%", "000"]
    for _ in range(20_000):
        text = "".join(r.choice(parts) for _ in range(r.randint(0, 10)))
        assert personal_data.exact_spans(text) == _plain_spans(text), text


def test_long_addresses_are_whole():
    # Made-up addresses around the length of one look back.
    for n in (255, 256, 257, 300, 600):
        text = "hello " + "a" * n + "@b.cc"
        assert personal_data.exact_spans(text) == _plain_spans(text) == [(6, 6 + n + 5, "email")]


def test_time_for_many_numbers_grows_with_the_text():
    trees, thresholds = personal_data.judge()
    text = "phone (223) 555-5938, mail a@b.cc; " * 8000
    exact, spans = personal_data.personal_spans(text, trees, thresholds)
    assert len(exact) == 8000 and len(spans) == 16000 and all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))


def test_trees_find_other_formats_and_spare_plain_numbers():
    trees, thresholds = personal_data.judge()
    table, labels = personal_data._table(personal_data.written_examples(3000, seed=77))
    passed = trees.probability(table) >= np.array([thresholds[personal_data.KINDS[k]] for k in table[:, 0]])
    assert passed[labels == 1].mean() > 0.95 and passed[labels == 0].mean() < 0.01
    exact, spans = personal_data.personal_spans("please call (223) 555-5938 today", trees, thresholds)
    assert not exact and spans == [(12, 26, "phone")]
    assert personal_data.redact("please call (223) 555-5938 today", spans) == "please call <phone> today"


def test_personal_data_of_odd_texts(docs, rows, none):
    found = personal_data.find_personal_data(docs)
    assert found.count() == len(rows) and found.where("redacted is null").count() == 0
    assert personal_data.find_personal_data(none).count() == 0


def test_repetition_counts():
    text = "a b c d e\nx  a b c d e\ny é#\n \ny é#"
    n_words, chars, symbols, dup_lines, repeated, _, shares = repetition.measure(text.encode())
    assert (n_words, chars, symbols, dup_lines, repeated) == (15, 17, 2, 1, 10)
    assert shares[1] == 5 / 17
    assert repetition.measure(b"")[:5] == (0, 0, 0, 0, 0)


def test_own_limits_reject_what_the_base_rule_passes(spark):
    r = random.Random(2)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(6))
    once, twice = [word() for _ in range(180)], [word() for _ in range(10)]
    # A tenth of the words stand in a repeated passage, which the base rule just allows.
    rows = [(1, " ".join(twice + once[:90] + twice)), (2, " ".join(once))]
    found = {r.doc_id: (r.base_failed, r.kept) for r in repetition.repetition_rules(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (False, False), 2: (False, True)}


def test_repetition_verdicts(docs, rows, none):
    found = {r.doc_id: r for r in repetition.repetition_rules(docs).collect()}
    ids = {r[1]: r[0] for r in rows if r[0] is not None}
    assert not found[ids[""]].kept and found[ids[""]].base_failed and found[60].kept
    assert repetition.repetition_rules(none).count() == 0


def test_targets_are_shared_out_by_weight(spark):
    sizes = {"a": 100, "b": 1000, "c": 1000, "d": 10, None: 400}
    found = {r.source: r.target for r in mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    weights, left, want = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2])), 1.5 * sum(sizes.values()), {}
    while over := [s for s in weights if s not in want and left * weights[s] / sum(w for t, w in weights.items() if t not in want) > 2 * sizes[s]]:
        share = left / sum(w for t, w in weights.items() if t not in want)
        over = [s for s in over if share * weights[s] > 2 * sizes[s]]
        want |= {s: 2.0 * sizes[s] for s in over}
        left -= sum(want[s] for s in over)
    want |= {s: left * weights[s] / sum(w for t, w in weights.items() if t not in want) for s in weights if s not in want}
    assert {k: round(v, 6) for k, v in found.items()} == {k: round(v, 6) for k, v in want.items()}


def test_mix_meets_each_target(spark, docs, none):
    found = mixing.mix(docs.withColumn("size", F.lit("x")), mixing.word_count()).cache()
    by_source = found.groupBy("source").agg(F.sum("taken"), F.first("target"), F.max(F.col("taken") - 2 * F.col("size")), F.sum("size"), F.first("source_size"))
    for _, taken, target, most, size, source_size in by_source.collect():
        assert abs(taken - target) <= 3 and most <= 0 and size == source_size
    again = mixing.mix(docs.repartition(5), mixing.word_count())
    assert Counter(again.select("doc_id", "taken").collect()) == Counter(found.select("doc_id", "taken").collect())
    assert mixing.mix(none, mixing.word_count()).count() == 0
    assert mixing.mixed_documents(spark, none, "").columns == none.columns


def test_shards_are_even_and_numbered(docs, rows, none, spark):
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 97).cast("int")).alias("text"), F.lit("en").alias("lang"), F.lit("hot").alias("source"))
    found = sharding.shard(many.withColumn("shard", F.lit(1))).groupBy("shard").agg(F.sum("size").alias("b"), F.count("*").alias("n"), F.max("slot").alias("last"), F.countDistinct("slot").alias("slots")).toPandas()
    assert len(found) == 40 and found.b.max() < 1.05 * found.b.mean() and found.b.min() > 0.95 * found.b.mean()
    assert (found["last"] + 1 == found.n).all() and (found.slots == found.n).all()
    assert sharding.shard(docs).count() == len(rows)
    assert sharding.shard(none).count() == 0


def test_shards_follow_each_dimension_of_metadata(spark):
    row = F.col("id")
    # Four sources whose names begin alike, two languages and texts of like length.
    many = spark.range(1600).select(
        row.alias("doc_id"), F.repeat(F.lit("x"), (50 + row % 3).cast("int")).alias("text"),
        F.element_at(F.array(F.lit("en"), F.lit("fr")), (row % 2 + 1).cast("int")).alias("lang"), F.concat(F.lit("web-"), F.floor(row / 400)).alias("source"),
    )
    clashing = many.withColumns({c: F.lit("own") for c in ("length", "content", "tie", "language", "range", "row", "id", "within")})
    found = sharding.shard(clashing, shards=8)
    assert found.columns == [*clashing.columns, "size", "text_crc32", "shard", "slot"]
    assert found.where("tie <> 'own' or length <> 'own' or id <> 'own'").count() == 0
    kinds = found.groupBy("shard").agg(F.countDistinct("source").alias("sources"), F.countDistinct("lang").alias("langs"), F.countDistinct("size").alias("sizes"), F.sum("size").alias("bytes")).toPandas()
    # Cuts alternate between the dimensions, so no shard spans all of them.
    assert len(kinds) == 8 and (kinds.sources * kinds.langs * kinds.sizes).max() < 4 * 2 * 3 and kinds.sources.max() < 4
    assert kinds.bytes.max() < 1.05 * kinds.bytes.mean()


def test_language_sample_depends_on_texts_alone(sf001, spark):
    docs = read_table(spark, sf001, "documents").limit(300).select("text", "lang", F.col("doc_id"))
    one, other = language.fit_languages(docs, per_language=20), language.fit_languages(docs.withColumn("doc_id", F.col("doc_id") + 7), per_language=20)
    assert one.languages == other.languages and np.array_equal(one.centroids, other.centroids)


def test_search_equals_all_inner_products(spark):
    r = random.Random(3)
    rows = [(i, [r.choice([0.0, 0.0, r.uniform(-1, 1)]) for _ in range(8)]) for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(300, 340)] + [(400, None), (401, [1.0, None]), (402, [float("nan")]), (403, [1.0]), (None, [1.0])]
    vectors = vector_search.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = vector_search.search(vectors.where("vec_id % 20 = 0"), vectors, block_rows=64)
    whole = {i: [int(np.floor(np.float32(x).astype(float) * 64)) for x in v] for i, v in rows if i is not None and v and all(x is not None and np.isfinite(x) for x in v)}
    want = set()
    for q in whole:
        if q % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:20])}
    assert {tuple(x) for x in found.collect()} == want
    assert vector_search.search(vectors.limit(0), vectors).count() == 0
