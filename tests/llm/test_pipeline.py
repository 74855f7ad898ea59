import random
import zlib

import pytest

import corpus_pipeline
from ratecluster.llm import decontamination
from ratecluster.llm.decontamination import ItemIndex

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, rest string, digest string, doc string, length int, item_id long"


def words(seed, n):
    """Made-up words, each with its own letters."""
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("abcdefghijklmnop", k=6)) for _ in range(n))


@pytest.fixture
def tables(spark, tmp_path, tokenizer_path, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", tokenizer_path.rpartition("/")[0])

    def write(texts):
        rows = [(number, text, "en", None, len(text or ""), "x", "y", "z", 1, 2) for number, text in texts]
        spark.createDataFrame(rows, COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
        items = spark.createDataFrame([(1, words("item", 40)), (2, None)], "item_id long, text string")
        items.write.parquet(str(tmp_path / "benchmark.parquet"))
        return str(tmp_path)

    return write


def test_all_stages(spark, tables):
    passage = words("passage", 60)
    texts = {number: words(number, 80) for number in range(30)}
    texts |= {30: texts[3], 31: f"{words(31, 30)} {passage}", 32: f"{words(32, 30)} {passage}", 33: f"{words(33, 30)} {words('item', 40)} {words(34, 30)}", 35: None, 36: ""}
    folder = tables([*texts.items(), (5, texts[5]), (None, words("no id", 70))])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == [column.split()[0] for column in COLUMNS.split(", ")]
        kept[name] = {row.doc_id: row.text for row in docs.collect()}
    assert not {35, 36} & kept["quality rules"].keys() and {3, 31, 32, 33} <= kept["quality rules"].keys()
    assert 3 in kept["near duplicates"] and 30 not in kept["near duplicates"]
    assert kept["repeated passages"][31] == texts[31] and kept["repeated passages"][32].split() == words(32, 30).split()
    assert kept["repeated passages"].keys() - kept["benchmark decontamination"].keys() == {33}
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {row.doc_id for row in packed} == kept["benchmark decontamination"].keys()


def test_no_documents(spark, tables):
    assert corpus_pipeline.run(spark, tables([])).count() == 0


def test_long_texts_are_searched_in_parts(monkeypatch):
    items = [(number, words(number, 12), words(-number, 12)) for number in range(1, 60)]
    chance = random.Random(zlib.crc32(b"long"))
    parts = [" ".join(items[chance.randrange(59)][1:]) if chance.random() < 0.2 else words(1000 + number, 17) for number in range(400)]
    index, text = ItemIndex(items, 0.5), " ".join(parts).encode()
    monkeypatch.setattr(decontamination, "SECTIONS", 10**9)
    whole = index.matches(text, 0.5)
    assert len(whole) > 20
    for sections in (1, 3, 64):
        monkeypatch.setattr(decontamination, "SECTIONS", sections)
        assert index.matches(text, 0.5) == whole
