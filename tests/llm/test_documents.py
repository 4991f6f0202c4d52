"""Operations on documents against brute-force versions, on made-up rows with odd cases."""

from __future__ import annotations

import re
import time

import numpy as np
import pytest

from marquee.llm.contamination import find_benchmark_passages, judge_contamination
from marquee.llm.lines import remove_shared_lines
from marquee.llm.mixture import capped_targets, mix_sources, sainte_lague
from marquee.llm.perplexity import keep_by_quality_rules
from marquee.llm.private import document_personal_data, find_personal_data
from marquee.llm.quality import document_quality, isotonic, score_quality

DOCS = "doc_id long, text string, lang string, source string"


def words(n, seed):
    return " ".join(f"w{k}" for k in np.random.default_rng(seed).integers(0, 5000, n))


def test_personal_data_places(spark):
    # Invented addresses and numbers; the card and account numbers are published test values.
    text = "é😀 a@b.com_x@y.zz 1.2.3.4.5.6.7.8 999.1.1.1, 4111 1111 1111 1111, +1 (222) 333-4444, IBAN GB82 WEST 1234 5698 7654 32"
    rows = [(1, text), (2, None), (3, ""), (4, "x" * 200_000), (5, "1" * 200_000)]
    found = {r.doc_id: r.personal_data for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    spans = [(s.kind, text[s.start : s.end]) for s in found[1]]
    assert spans == [
        ("email", "a@b.com"), ("email", "_x@y.zz"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (222) 333-4444"), ("iban", "GB82 WEST 1234 5698 7654 32"),
    ]
    assert not any(found[i] for i in (2, 3, 4, 5))


def test_personal_data_counts_each_kind(spark, scratch_dir):
    # Invented addresses and numbers; the card number is a published test value.
    rows = [(1, "+1 (222) 333-4444 a@b.com c@d.org 1.2.3.4"), (2, "4111 1111 1111 1111"), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = document_personal_data(spark, scratch_dir).select("doc_id", "n_email", "n_ip", "n_card", "n_phone").collect()
    assert sorted(map(tuple, found)) == [(1, 2, 1, 0, 1), (2, 0, 0, 1, 0), (3, 0, 0, 0, 0)]


def base_spans(text: str) -> list[tuple[int, str, int]]:
    """Start, kind and end of each base kind's valid matches, found by Python's own regular expressions."""
    luhn = lambda d: sum(sum(divmod(2 * int(c), 10)) if i % 2 else int(c) for i, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    found = [(m.start(), i, k, m.end()) for i, (k, (p, valid)) in enumerate(kinds.items()) for m in re.finditer(p, text) if valid(m[0])]
    return [(start, kind, end) for start, _, kind, end in sorted(found)]


def test_personal_data_equals_brute_force(spark):
    pick = np.random.default_rng(4)
    parts = ["a@b.c", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "4111111111111112", "+1 (222) 333-4444", " ", "é", "x", ".", "7", "@", "+", "-"]
    texts = ["".join(pick.choice(parts, pick.integers(1, 40))) for _ in range(300)] + ["1.2.3.4 a@b.c " * 30_000]  # made up
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    began = time.monotonic()
    for r in find_personal_data(docs).collect():
        assert [(s.start, s.kind, s.end) for s in r.personal_data if s.order < 4] == base_spans(texts[r.doc_id])
    assert time.monotonic() - began < 120  # 60,000 matches in one text


def test_calibration_keeps_the_order_of_scores():
    _, curve = isotonic(np.arange(4.0), np.array([0.0, 1, 0, 900]), np.array([1.0, 1000, 2, 1000]))
    assert (np.diff(curve) > 0).all() and 0 < curve[0] and curve[-1] < 1


def test_shared_lines_stay_once(spark):
    rows = [(i, f"Shared line\nown {i}\n  \nPair", "en", f"s{i}" if i < 10 else None) for i in range(12)]
    rows += [(20, None, None, None), (21, "", "en", "s1"), (None, "Shared line", "en", "s2")]
    out = {r.doc_id: (r.text, r.lines_removed) for r in remove_shared_lines(spark.createDataFrame(rows, DOCS), least_sites=11).collect()}
    assert out[0] == (rows[0][1], 0)
    assert out[5] == ("own 5\n  ", 2)
    assert out[20] == (None, 0) and out[21] == ("", 0) and out[None] == ("Shared line", 0)
    untouched = remove_shared_lines(spark.createDataFrame(rows, DOCS), least_sites=12)
    assert untouched.agg({"lines_removed": "sum"}).first()[0] == 0


def test_highest_quotients():
    assert sainte_lague(np.array([53.0, 24.0, 23.0]), 7).tolist() == [3, 2, 2]
    assert capped_targets(np.array([10.0, 100.0, 100.0]), np.array([3.0, 1.0, 2.0]), 3).tolist() == [30, 60, 120]


def test_mix_meets_targets(spark):
    rows = [(i, words(i % 90, i), "en", "abc"[i % 7 % 3] if i % 11 else None) for i in range(3000)] + [(3000, None, None, "z")]
    out = mix_sources(spark.createDataFrame(rows, DOCS), block_words=16, shard_words=5000).toPandas()
    assert len(out) == len(rows) and (out.taken <= 3 * out["size"]).all()
    for _, own in out.groupby("source", dropna=False):
        assert abs(own.taken.sum() - own.target.iloc[0]) <= 16 * 30
    assert out.target.groupby(out.source.fillna("~")).first().sum() == pytest.approx(out["size"].sum())


def test_benchmark_passages_equal_brute_force(spark):
    items = [(1, words(30, 1)), (2, "Tiny Item"), (3, None), (4, "?!"), (5, words(13, 5)), (6, words(30, 1))]
    texts = [f"{words(40, 9)} {words(30, 1)[20:]} tiny, item", words(13, 5).upper(), "tiny", None, "", words(3000, 3), "tiny item tiny item"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall("[a-z0-9]+", (t or "").lower())
    for block in (5_000_000, 40):
        found = {r.doc_id: r for r in find_benchmark_passages(docs, benchmark, block_chars=block).collect()}
        for i, text in enumerate(texts):
            own, hit, held = split(text), set(), set()
            for item, t in items:
                phrase = split(t)
                for k in range(max(len(phrase) - 13, 0) + 1 if phrase else 0):
                    window = phrase[k : k + 13]
                    for at in range(len(own) - len(window) + 1):
                        if own[at : at + len(window)] == window:
                            hit.update(range(at, at + len(window)))
                            held.add(str(item))
            assert found[i].n_words == len(own) and found[i]["items"] == sorted(held)
            assert {k for s in found[i].spans for k in range(s.start, s.end)} == hit
    assert judge_contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0
    repeated = docs.unionAll(docs).unionAll(spark.createDataFrame([(None, "tiny item"), (None, words(13, 5)), (0, "tiny item")], docs.schema))
    one, many = (sorted(map(str, find_benchmark_passages(repeated, benchmark, block_chars=n).collect())) for n in (5_000_000, 40))
    assert len(one) == 2 * len(texts) + 3 and one == many


def test_quality_rules(spark):
    rows = [(i, words(80, i), "en" if i % 3 else None, "s") for i in range(200)]
    rows += [(300, "a b c d e " * 9, "en", "s"), (301, None, None, None), (302, "# one\n# one\n\n \ntwo * é", "en", "s")]
    out = {r.doc_id: r for r in keep_by_quality_rules(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(out) == len(rows) and sum(r.kept for r in out.values()) >= 198
    assert out[300].n_repeat_words == 45 and out[300].base_failed
    assert out[301].n_words == 0 and out[301].base_failed
    assert (out[302].n_words, out[302].word_chars, out[302].n_symbols, out[302].n_dup_lines) == (7, 13, 3, 1)


def test_held_out_quality(spark, data_root):
    scored = document_quality(spark, f"{data_root}/sf0.01").toPandas()
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").toPandas()
    held = scored[scored.held_out].merge(labels, on="doc_id")
    assert (held.predicted == held.quality).mean() > 0.95
    none = spark.createDataFrame([], "doc_id long, quality int")
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a")], "doc_id long, text string")
    assert {r.score for r in score_quality(docs, none).collect()} == {0.5}


@pytest.mark.parametrize("operation", [remove_shared_lines, mix_sources, keep_by_quality_rules, find_personal_data])
def test_empty_table(spark, operation):
    assert operation(spark.createDataFrame([], DOCS)).collect() == []
