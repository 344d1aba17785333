"""Ranked search, compared with its SQL and with plain sums."""

import random

import duckdb
import numpy as np
import pandas as pd

from dugout.llm import ranking
from dugout.llm.ranking import RANKED_DOCUMENTS_SQL, SharedSums, rank_documents


def made_up_tables():
    """Invented words with copies, repeated terms, nulls and empty texts."""
    rng = random.Random(11)
    words = [f"w{n}" for n in range(60)] + ["The", "the", "of", "é", "Éa", "9", "x-y", "a b"]
    prose = lambda n: " ".join(rng.choice(words) if rng.random() < 0.6 else rng.choice(["the", "of"]) for _ in range(n))
    texts = [prose(rng.choice([1, 5, 50, 400])) for _ in range(80)]
    texts += [texts[3]] * 30 + [None, "", " -- ", "the " * 3000, prose(20000)]
    items = [prose(n) for n in (1, 3, 8, 20, 40)] * 3 + [prose(12) + " " + prose(4) for _ in range(8)] + [None, "", "?!", "unheard", "w1 w1 w1 w2 w2"]
    documents = pd.DataFrame({"doc_id": range(len(texts)), "text": texts})
    return documents, pd.DataFrame({"item_id": [f"i{n}" for n in range(len(items))], "text": items})


def test_ranks_equal_sql(spark, monkeypatch):
    documents, benchmark = made_up_tables()
    con = duckdb.connect()
    con.register("documents", documents)
    con.register("benchmark", benchmark)
    expected = sorted(con.sql(RANKED_DOCUMENTS_SQL).fetchall())
    docs = spark.createDataFrame([(i, t, 0, "s") for i, t in documents.itertuples(index=False)], "doc_id long, text string, rank int, query string")
    items = spark.createDataFrame([(i, t, 1) for i, t in benchmark.itertuples(index=False)], "item_id string, text string, doc_id int")
    ranked = rank_documents(docs.repartition(5), items)
    assert sorted(map(tuple, ranked.collect())) == expected
    monkeypatch.setattr(ranking, "QUERY_CHARS", 700)  # several blocks of queries
    monkeypatch.setattr(ranking, "SUMS_AT_ONCE", 300)
    assert sorted(map(tuple, rank_documents(docs, items).collect())) == expected


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (4, "a b"), (4, "a b"), (5, None), (6, "c c c")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a"), ("x", "a"), ("x", None)], "item_id string, text string")
    got = rank_documents(docs, items).collect()
    assert sorted((str(r.item_id), r["rank"], r.doc_id) for r in got) == [("None", 1, 4), ("None", 2, 4), ("None", 3, None), ("x", 1, 4), ("x", 2, 4), ("x", 3, None)]
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0


def test_shared_sums_equal_plain_sums_with_fewer_additions():
    rng = np.random.default_rng(2)
    queries = [np.concatenate((np.arange(12), rng.integers(12, 90, rng.integers(1, 9)), [3])) for _ in range(37)]
    query, term = np.repeat(np.arange(37), [len(q) for q in queries]), np.concatenate(queries)
    sums = SharedSums(query, term, 37)
    weight = rng.integers(0, 1000, (90, 6))
    document, asked = (a.ravel() for a in np.meshgrid(np.arange(6), np.arange(90)))
    got = sums.scores(document, asked, weight.ravel(), 6)
    assert (got == np.array([weight[q].sum(axis=0) for q in queries])).all()
    assert sum(len(parts) - len(begins) for _, parts, begins in sums.steps) < len(term) / 3
