"""MinHash near-duplicates, compared with all pairs of small made-up texts."""

import random
import re

import numpy as np
import pytest

from dugout.llm import minhash
from dugout.llm.minhash import link_sets, similar_documents

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, key string, component_id long, set_id string"


def made_up_texts() -> dict:
    """Invented prose, copies changed in more and more words, and odd texts."""
    rng = random.Random(3)
    prose = lambda n: " ".join(rng.choice("ab cde Éf g hij klm no p qr st uv wxy z".split()) + str(rng.randrange(60)) for _ in range(n))
    texts = []
    for length in (6, 40, 150):
        original = prose(length).split(" ")
        for changed in (0, 0, 1, 1, 2, 3, 4, 5, 6, 8, 10, 14):
            copy = list(original)
            for k in rng.sample(range(length), min(changed, length)):
                copy[k] = prose(1)
            texts.append(" ".join(copy))
    texts += [prose(30) for _ in range(10)] + [None, "", " \n", "one", "ONE", "two", "a b", "a b a b a b", "A\tb", prose(5000)]
    rng.shuffle(texts)
    return dict(enumerate(texts, start=50))


def expected(texts: dict, shingle: int, percent: int) -> dict:
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[i] = {tuple(words[k : k + shingle]) for k in range(max(len(words) - shingle + 1, 1))} if words else set()
    label = {i: i for i in sets}
    similar = lambda a, b: a and b and 100 * len(a & b) >= percent * len(a | b)
    while True:
        new = {i: min([label[i], *(label[j] for j in sets if similar(sets[i], sets[j]))]) for i in sets}
        if new == label:
            return {i: (len(sets[i]), label[i], i == label[i]) for i in sets}
        label = new


@pytest.mark.parametrize("shingle, percent, cell", [(2, 80, None), (5, 80, 3), (2, 60, 5)])
def test_classes_equal_all_pairs(spark, monkeypatch, shingle, percent, cell):
    if cell:  # families are compared in many cells
        monkeypatch.setattr(minhash, "CELL_SETS", cell)
    texts = made_up_texts()
    documents = spark.createDataFrame([(i, t, "k", 1, None) for i, t in texts.items()], SCHEMA).repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in similar_documents(documents, shingle, percent).collect()}
    assert got == expected(texts, shingle, percent)


def test_odd_rows(spark):
    rows = [(None, "x y z", "", 0, ""), (7, "x y z", "", 0, ""), (7, "x y z", "", 0, ""), (None, "q r s", "", 0, ""), (9, None, "", 0, "")]
    got = sorted((tuple(r) for r in similar_documents(spark.createDataFrame(rows, SCHEMA), 2).collect()), key=str)
    assert got == sorted([(None, 2, 7, False), (7, 2, 7, True), (7, 2, 7, True), (None, 2, None, False), (9, 0, 9, True)], key=str)
    assert similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_links_join_sets_in_steps():
    sets = [np.arange(0, 100), np.arange(300, 310), np.arange(8, 108), np.arange(16, 116), np.arange(500, 503)]
    offsets = np.cumsum([0, *map(len, sets)])
    assert link_sets(np.concatenate(sets).astype(np.uint64), offsets, 80).tolist() == [0, 1, 0, 0, 4]
