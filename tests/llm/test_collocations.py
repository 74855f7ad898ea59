import random
import re
from collections import Counter

import pytest

from ratecluster.llm import collocations
from ratecluster.llm.collocations import frequent_phrases, score_phrases


def count_all(rows, longest):
    """Every phrase of every piece, counted one by one."""
    counts = Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            counts[lang or "und", "", 0] += len(words)
            for size in range(1, longest + 1):
                for start in range(len(words) - size + 1):
                    counts[lang or "und", " ".join(words[start : start + size]), size] += 1
    return counts


def best(counts, least, most):
    """Scores and ranks by the definition, comparing every phrase with all longer ones."""
    phrases = {key: n for key, n in counts.items() if key[2] > 1 and n >= least}
    found = []
    for (lang, phrase, size), a in phrases.items():
        words, n = phrase.split(" "), counts[lang, "", 0]
        inside = any(l == lang and s > size and m >= a and f" {phrase} " in f" {p} " for (l, p, s), m in phrases.items())
        if not inside:
            cuts = []
            for k in range(1, size):
                left, right = counts[lang, " ".join(words[:k]), k], counts[lang, " ".join(words[k:]), size - k]
                cuts.append((1000 * a * n // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            found.append((lang, -score, -a, phrase.encode(), left, right, n))
    ranks, rows = Counter(), set()
    for lang, score, a, phrase, left, right, n in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= most:
            rows.add((lang, ranks[lang], phrase.decode(), -a, left, right, n, -score))
    return rows


def made_up_rows():
    chance = random.Random(5)
    words = ["new", "york", "is", "a", "big", "city", "Ünder", "x\x1cy", "日本", "it's", "#", "No", "."]
    texts = [" ".join(chance.choices(words, range(len(words), 0, -1), k=chance.randrange(40))) for _ in range(120)]
    texts += ["New York is a big city\tof the world, of the\nworld"] * 60 + ["a a a a a a a"] * 9 + [None, "", " \t", "...", "end"]
    return [(chance.choice(["en", "en", "fr", None]), text) for text in texts]


@pytest.mark.parametrize("shards, slots, block", [(1, 1 << 16, 1 << 22), (3, 1 << 16, 50), (2, 64, 7)])
def test_same_as_counting_every_phrase(spark, monkeypatch, shards, slots, block):
    # A small filter takes rare phrases for frequent ones; short blocks cut texts between words.
    monkeypatch.setattr(collocations, "BLOCK", block)
    rows = made_up_rows()
    docs = spark.createDataFrame([(lang, text, 1, "n") for lang, text in rows], "lang string, text string, shard int, phrase string")
    found = frequent_phrases(docs, 20, 5, shards, slots)
    counts = count_all(rows, 5)
    expected = {(*key, n) for key, n in counts.items() if n >= 20 or not key[2]}
    assert {tuple(row) for row in found.collect()} == expected
    assert len(expected) > 50
    assert {tuple(row) for row in score_phrases(found, 12).collect()} == best(counts, 20, 12)


def test_scores_are_exact_beyond_64_bits(spark):
    n, a, left, right = 10**13 + 7, 10**11 + 3, 10**11 + 9, 10**12 + 1
    rows = [("en", "", 0, n), ("en", "a b", 2, a), ("en", "a", 1, left), ("en", "b", 1, right)]
    found = score_phrases(spark.createDataFrame(rows, "lang string, phrase string, size int, n long"), 5).first()
    assert found.score == 1000 * a * n // (left * right)


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
