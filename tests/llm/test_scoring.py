import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ratecluster.llm import language_id, quality_classifier, quality_rules
from ratecluster.llm.decontamination import ItemIndex, contaminated, halves, remove_contaminated

ODD = [None, "", " \n\t", "word", "é " * 30, "ab " * 9000]


def test_counts_match_their_definitions():
    rng = random.Random(4)
    for _ in range(150):
        text = "".join(rng.choices(["a", "b", "é", "#", "|", " ", " ", "\n", "\t"], k=rng.randint(0, 120)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if line.strip()]
        wanted = (len(words), sum(map(len, words)), len(re.findall("[#|]", text)), len(lines) - len(set(lines)), len(repeated))
        assert quality_rules.measures(text.encode())[:5] == wanted


def test_rules_keep_usual_texts_and_drop_odd_ones(spark, make_docs):
    rng = random.Random(6)
    usual = [" ".join(rng.choices("one two three four five six seven eight".split(), k=12)) + f" {i}." for i in range(60)]
    docs = make_docs([*usual, *ODD, "LOUD WORDS!! " + " ".join(f"W{i}!!" for i in range(40))])
    kept = {row.doc_id: row.kept for row in quality_rules.judge(docs).collect()}
    assert len(kept) == docs.count() and sum(kept.values()) >= 55
    assert not any(kept[number] for number in range(60, len(kept)))
    good = quality_rules.keep_good(docs)
    assert good.columns == docs.columns and {row.doc_id for row in good.collect()} == {i for i, ok in kept.items() if ok}
    assert quality_rules.judge(docs.limit(0)).count() == 0


def test_junk_does_not_lift_the_limits_that_reject_it(spark):
    rng = random.Random(12)  # made-up texts: junk shouts or is full of symbols
    words = "river stone cloud window garden letter music winter".split()

    def texts(junk_share):
        for number in range(400):
            text = " ".join(rng.choice(words) + str(rng.randint(0, 999)) for _ in range(rng.randint(20, 60)))
            junk = text.upper() if number % 2 else text.replace(" ", " #|$ ")
            yield junk if number < 400 * junk_share else text.capitalize() + "."

    shares = {"clean": 0.0, "mixed": 0.4, "spam": 0.9, "tidy": 0.05, "neat": 0.0}
    rows = [(text, source) for source, share in shares.items() for text in texts(share)]
    docs = spark.createDataFrame([(i, text, "en", source) for i, (text, source) in enumerate(rows)], "doc_id long, text string, lang string, source string")
    kept = {row.doc_id: row.kept for row in quality_rules.judge(docs).collect()}
    for place, share in enumerate(shares.values()):
        assert [kept[400 * place + number] for number in range(400)] == [number >= 400 * share for number in range(400)]


def test_clean_sources_of_different_style_need_different_limits(spark):
    rng = random.Random(8)  # made-up texts: each source has its own usual number of marks
    words = "river stone cloud window garden letter music winter".split()

    def text(least, most):
        marks = rng.uniform(least, most)
        return " ".join(rng.choice(words) + str(rng.randint(0, 999)) + ("," if rng.random() < marks else "") * rng.randint(1, 2) for _ in range(300))

    usual = {"prose": (0.05, 0.1), "code": (0.5, 1.0)}
    rows = [(text(*style), source) for source, style in usual.items() for _ in range(300)]
    # As many marks as are usual in code, but in prose.
    rows += [(text(0.85, 1.0), "prose") for _ in range(20)]
    docs = spark.createDataFrame([(i, text, "en", source) for i, (text, source) in enumerate(rows)], "doc_id long, text string, lang string, source string")
    found = {row.doc_id: row for row in quality_rules.judge(docs).collect()}
    assert [found[i].kept for i in range(620)] == [True] * 600 + [False] * 20
    assert max(found[i].punctuation_share for i in range(600)) > min(found[i].punctuation_share for i in range(600, 620))


def test_limits_move_smoothly_as_a_source_grows(spark):
    names = list(quality_rules.SHARES)
    sizes = {"prose": 1500, **{f"tables{n}": n for n in (5, 50, 100, 199, 200, 201)}}
    rows = [("en", source, 0.12 if source != "prose" else 0.03, 0.02, 0.0) for source, size in sizes.items() for _ in range(size)]
    found = spark.createDataFrame(rows, f"lang string, source string, {', '.join(f'{name} double' for name in names)}")
    most = {row.of_source: row.most_punctuation_share for row in quality_rules.limits(found).collect()}
    limits = [most[source] for source in sizes]
    assert limits == sorted(limits) and most["tables201"] - most["tables199"] < 0.001
    assert most["tables50"] > 0.12  # a small source's own clean style passes


def test_classifier_on_held_out_texts(spark, make_docs):
    rng = random.Random(7)  # made-up texts: bad ones shout
    words = "river stone cloud window garden letter music winter".split()
    texts = [" ".join(rng.choices(words, k=rng.randint(8, 60))) for _ in range(300)]
    texts = [text.upper() + "!!!" if number % 3 == 0 else text + "." for number, text in enumerate(texts)]
    docs = make_docs([*texts, *ODD])
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(300)], "doc_id long, quality int, toxic int")
    model = quality_classifier.train(docs, labels, F.col("doc_id") < 200)
    found = {row.doc_id: row for row in quality_classifier.score(docs, model).collect()}
    assert len(found) == len(texts) + len(ODD) and all(0 <= row.score <= 1 for row in found.values())
    assert np.mean([found[i].predicted == (i % 3 > 0) for i in range(200, 300)]) > 0.97
    unlearned = quality_classifier.train(docs, labels.limit(0), F.lit(True))
    assert {row.score for row in quality_classifier.score(docs, unlearned).collect()} == {0.5}


def test_languages_on_held_out_texts(spark, make_docs):
    rng = random.Random(9)  # made-up languages with their own syllables
    kinds = {"xa": ["ka", "to", "mi", "ru"], "xb": ["sch", "ein", "ung", "ö"], "xc": ["pre", "los", "ción", "ta"]}
    rows = []
    for number in range(240):
        lang = sorted(kinds)[number % 3]
        text = " ".join("".join(rng.choices(kinds[lang], k=rng.randint(1, 4))) for _ in range(20))
        rows.append((number, text, lang))
    docs = spark.createDataFrame([*rows, (900, None, "xa"), (901, "12 !", "xa"), (902, "kato", None)], "doc_id long, text string, lang string")
    trees = language_id.train(docs, F.col("doc_id") < 150)
    found = {row.doc_id: row for row in language_id.identify(docs, trees).collect()}
    assert all(found[number].lang_pred == lang for number, _, lang in rows)
    assert found[900].lang_pred == found[901].lang_pred == "und" and found[902].lang_pred == "xa"
    assert language_id.identify(docs, language_id.train(docs.limit(0), F.lit(True))).where("lang_pred != 'und'").count() == 0


def counted(texts):
    grams = Counter()
    for lang, text in texts:
        data = language_id.folded(text.encode())
        grams.update((lang, int.from_bytes(data[i : i + 4], "big")) for i in range(len(data) - 3))
    return pd.DataFrame([(lang, gram, n) for (lang, gram), n in grams.items()], columns=["lang", "gram", "n"])


def plain_chance(grams, kinds, context, byte):
    """Chance of a byte after a context, straight from its definition."""
    if context is None:
        return 1 / kinds
    shorter = context[1:] if context else None
    after = Counter()
    for gram, n in grams.items():
        if gram[3 - len(context) : 3] == context:
            after[gram[3]] += n
    total = after.total() + len(after)
    if byte in after:
        return after[byte] / total
    below = plain_chance(grams, kinds, shorter, byte)
    if not after:
        return below
    return len(after) / total * below / (1 - sum(plain_chance(grams, kinds, shorter, other) for other in after))


def test_code_lengths_match_their_definition():
    texts = [("x", "abracadabra abacus, a cab"), ("y", "ubrucudubru ubucus. bub")]
    trees = language_id.grow(counted(texts), least=1)
    size = len(trees.nodes)
    for node in range(len(trees.entries)):
        bits = np.array([trees.bits_of(np.array([node]), np.array([symbol])) for symbol in range(size)])
        assert np.exp2(-bits).sum(axis=0) == pytest.approx(1, abs=1e-6)
    for number, (lang, _) in enumerate(texts):
        grams = {int(row.gram).to_bytes(4, "big"): row.n for row in counted(texts).itertuples() if row.lang == lang}
        for text in (b"abra", b"dub cab", b"zz. a"):
            data = bytes(byte if trees.symbols[byte] else 0 for byte in language_id.folded(text))
            wanted = -sum(np.log2(plain_chance(grams, size, data[i : i + 3], data[i + 3])) for i in range(len(data) - 3))
            assert trees.code_lengths(text)[number] == pytest.approx(wanted, rel=1e-5)


def test_trees_of_many_languages_stay_small():
    rng = random.Random(2)  # made-up languages, ten in each of ten scripts
    starts = [0x61, 0x3B1, 0x430, 0x5D0, 0x627, 0x905, 0xE01, 0x10D0, 0x3042, 0xAC00]
    texts = []
    for number in range(100):
        letters = [chr(starts[number % 10] + i) for i in rng.sample(range(26), 18)]
        texts.append((f"l{number:02}", " ".join("".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(2500))))
    trees = language_id.grow(counted(texts))
    assert sum(x.nbytes for x in vars(trees).values() if isinstance(x, np.ndarray)) < 200e6
    assert all(trees.predict(text[:300].encode())[0] == lang for lang, text in texts)


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.8])
def test_search_finds_all_items_above_the_threshold(threshold):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(50)]
    items = [(i, " ".join(rng.choices(words, [1 / (n + 1) for n in range(50)], k=rng.randint(1, 12))), None) for i in range(250)]
    index = ItemIndex(items, threshold)
    for _ in range(15):
        asked = rng.sample(sorted(index.numbers.values()), rng.randint(1, 20))
        scores = np.zeros(len(index.ids))
        for word in asked:
            scores[index.postings[word].items] += index.postings[word].weights
        assert sorted(item for item, _ in index.search(np.array(asked))) == np.flatnonzero(scores >= threshold - 1e-9).tolist()


def test_documents_with_benchmark_items(spark, make_docs):
    rng = random.Random(1)
    text = lambda n: " ".join(f"t{rng.randint(0, 500)}" for _ in range(n))
    pairs = [(text(rng.randint(6, 30)), text(rng.randint(5, 9))) for _ in range(40)]
    items = spark.createDataFrame([*[(i, q, a) for i, (q, a) in enumerate(pairs)], (99, None, ""), (None, "", None)], "item_id long, question string, answer string")
    texts = [*ODD, *[f"{text(rng.randint(0, 200))} {q.upper()}. {a}! {text(50)}" for q, a in pairs], *[text(300) for _ in range(20)], pairs[0][0]]
    docs = make_docs(texts)
    found = {(row.doc_id, row.item_id) for row in contaminated(docs, items).collect()}
    assert found == {(len(ODD) + i, i) for i in range(40)}
    assert {(row.doc_id, row.item_id) for row in contaminated(docs, items, items_per_index=15).collect()} == found
    assert remove_contaminated(docs, items).count() == len(texts) - 40
    assert contaminated(docs, items.limit(0)).count() == contaminated(docs.limit(0), items).count() == 0


def test_short_questions_and_answers_are_found(spark, make_docs):
    pairs = [
        ("Which city on the river Seine is the capital of France?", "Paris"), ("What is six times seven?", "42"),
        ("Who wrote the novel about the white whale and its captain?", "Herman Melville of Manhattan"), ("Largest planet?", "Jupiter"),
    ]
    items = spark.createDataFrame([(i, q, a) for i, (q, a) in enumerate(pairs)], "item_id long, question string, answer string")
    filler = " ".join(f"t{i}" for i in range(90))
    texts = [f"{filler} {q} {a}. {filler}" for q, a in pairs] + [f"{filler} {q} {filler}" for q, _ in pairs]
    texts += [pairs[2][0] + " Melville Herman Manhattan of", " ".join(pairs[3])]
    found = {(row.doc_id, row.item_id, row.question_overlap, row.answer_overlap) for row in contaminated(make_docs(texts), items).collect()}
    assert found == {(0, 0, 1.0, 1.0), (1, 1, 1.0, 1.0), (2, 2, 1.0, 1.0), (3, 3, 1.0, 1.0), (9, 3, 1.0, 1.0)}

    whole = spark.createDataFrame([(0, "seven short words make up this item")], "item_id long, text string")
    question, answer = halves(F.col("text"))
    short = whole.select("item_id", question.alias("question"), answer.alias("answer"))
    texts = [f"{filler} Seven short words make up this item. {filler}", f"{filler} seven words {filler}"]
    assert [row.doc_id for row in contaminated(make_docs(texts), short).collect()] == [0]


def test_scores_do_not_depend_on_the_number_of_indexes(spark, make_docs):
    rng = random.Random(14)
    words = [f"w{i}" for i in range(400)]
    text = lambda n: " ".join(rng.choices(words, [1 / (i + 1) for i in range(400)], k=n))
    pairs = [(text(rng.randint(8, 40)), text(rng.randint(6, 20))) for _ in range(60)]
    items = spark.createDataFrame([(i, q, a) for i, (q, a) in enumerate(pairs)], "item_id long, question string, answer string")
    part = lambda text: " ".join(text.split()[: rng.randint(5, 40)])
    docs = make_docs([f"{text(60)} {part(q)} {part(a)} {text(60)}" for q, a in pairs])
    one, many = (
        {(row.doc_id, row.item_id): (row.score, row.question_overlap, row.answer_overlap) for row in contaminated(docs, items, items_per_index=size).collect()}
        for size in (60, 7)
    )
    assert len(one) > 20 and one.keys() == many.keys()
    assert all(many[key] == pytest.approx(one[key]) for key in one)
