"""Quality rules against a plain version, and the language model on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from marquee.llm.perplexity import count_grams, keep_by_quality_rules, measure_documents

DOCS = "doc_id long, text string, lang string, source string"
SYLLABLES = "ста но про во ко ри ми ла те де ка ны ло ве".split()


def sentence(rng: random.Random, n: int) -> str:
    """Made-up words of Russian syllables."""
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


def plain_measures(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    count = Counter(runs)
    again = {i + k for i, run in enumerate(runs) if count[run] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if line.strip("\x20\t\n\x0b\x0c\r")]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)


def test_measures_equal_plain_version(spark):
    rng = random.Random(5)
    parts = ["a", "b", "é", "#1", " ", "字|", " ", "  ", "\n", "\r\n", "\t", "a b a b a b"]
    texts = [None, "", " \n ", *(" ".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(300))]
    rows = [(i, t, None, None) for i, t in enumerate(texts)]
    for r in measure_documents(spark.createDataFrame(rows, DOCS)).collect():
        found = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert found == plain_measures(texts[r.doc_id]), texts[r.doc_id]
        assert (r.bits is None) == (len(texts[r.doc_id] or "") < 4)


def test_garbled_cyrillic_goes_and_clean_stays(spark):
    rng = random.Random(7)
    rows = [(i, sentence(rng, 150), "ru", "s") for i in range(300)]
    letters = [chr(c) for c in range(0x430, 0x450)] + [" "] * 5
    rows += [(1000 + i, "".join(rng.choices(letters, k=900)), "ru", "s") for i in range(5)]
    rows += [(2000, rows[0][1].encode().decode("cp1251", "replace"), "ru", "s")]
    kept = {r.doc_id: r.kept for r in keep_by_quality_rules(spark.createDataFrame(rows, DOCS)).collect()}
    assert not any(kept[k] for k in (1000, 1001, 1002, 1003, 1004, 2000))
    assert sum(kept.values()) >= 298


def test_model_in_shards_gives_equal_bits_and_grows(spark):
    rng = random.Random(9)
    rows = [(i, sentence(rng, 40), "ru", "s") for i in range(100)] + [(None, None, None, None), (None, "xyz", None, None), (7, "字字字字", None, None)]
    docs = spark.createDataFrame(rows * 2, DOCS)
    whole = measure_documents(docs).collect()
    shards = measure_documents(docs, most_broadcast=0, shard_chars=5_000).collect()
    assert Counter(map(tuple, whole)) == Counter(map(tuple, shards))
    assert count_grams(docs.limit(20)).count() < count_grams(docs).count()
