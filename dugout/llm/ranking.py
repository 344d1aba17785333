"""Ranked lexical search for many queries at once, which computes once what queries have in common.

Sets of terms that several queries share are found first. A document's weight for
such a set is one partial sum, and the queries' scores are put together from
partial sums along a graph in which no sum is computed twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.llm import words as W
from dugout.session import scratch_path

QUERY_CHARS = 1 << 20
"""Queries are handled in blocks of about this many characters, which bounds what each task is sent."""
SUMS_AT_ONCE = 1 << 22
NO_ID = np.iinfo(np.int64).max

_TERM = np.array([c >= 0x80 or chr(c).isalnum() for c in range(256)])

RANKED_DOCUMENTS_SQL = r"""
WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM documents),
asked AS (
  SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark),
sizes AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
corpus AS (SELECT count(*) AS docs, sum(n)::BIGINT AS length FROM sizes),
counts AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
weights AS (
  SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM counts, corpus GROUP BY term, docs),
scores AS (
  SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * docs) // length))))::BIGINT AS score
  FROM asked JOIN counts USING (term) JOIN weights USING (term) JOIN sizes USING (doc_id), corpus
  GROUP BY item_id, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""


def _term_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of every term: letters, digits and all characters beyond ASCII, A-Z in lower case."""
    text, starts, ends = W.runs(_TERM[data], offsets)
    return text, W.span_hashes(W.LOWER[data], starts, ends)


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the row before it."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return new


class SharedSums:
    """How the scores of a block of queries are put together from partial sums.

    Terms used by exactly the same queries form one leaf. The queries are then
    halved again and again: inside a half, sums used by the same queries are
    added up, once for all of them, until each query has one sum left. Similar
    queries are neighbours, so that they stay together for long.
    """

    def __init__(self, query: np.ndarray, term: np.ndarray, n_queries: int):
        """(query number, term number) of every term of every query, repeats included."""
        used = np.bincount(term)
        order = np.lexsort((term, -used[term], query))
        bounds = np.searchsorted(query[order], np.arange(n_queries + 1))
        ranked = np.split(term[order], bounds[1:-1])
        place = np.empty(n_queries, np.int64)
        place[sorted(range(n_queries), key=lambda q: ranked[q][:16].tolist())] = np.arange(n_queries)
        at = place[query]
        # The second use of a term in a query is an element of its own.
        order = np.lexsort((term, at))
        at, term = at[order], term[order]
        begins = np.flatnonzero(_changes(at, term))
        nth = np.arange(len(at)) - np.repeat(begins, np.diff(np.append(begins, len(at))))
        pairs, element = np.unique(np.stack((term, nth)), axis=1, return_inverse=True)
        element = element.ravel()
        name = np.random.default_rng(5).integers(0, 1 << 63, n_queries).astype(np.uint64)
        users = np.zeros(pairs.shape[1], np.uint64)
        np.add.at(users, element, name[at])
        leaves, leaf = np.unique(users, return_inverse=True)
        self.term, self.leaf = pairs[0], leaf
        self.n = len(leaves)
        self.steps: list[tuple[int, np.ndarray, np.ndarray]] = []
        at, node = np.unique(np.stack((at, leaf[element])), axis=1)
        bits = max(n_queries - 1, 0).bit_length()
        for level in range(1, bits + 1):
            at, node = self._halve(at, node, at >> (bits - level), name)
        self.query = np.full(n_queries, -1)
        self.query[np.argsort(place)[at]] = node

    def _halve(self, at: np.ndarray, node: np.ndarray, half: np.ndarray, name: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((node, half))
        at, node, half = at[order], node[order], half[order]
        new = _changes(half, node)
        own = np.cumsum(new) - 1
        begins = np.flatnonzero(new)
        users = np.add.reduceat(name[at], begins) if len(at) else name[:0]
        by_users = np.lexsort((users, half[begins]))
        first = _changes(half[begins][by_users], users[by_users])
        group = np.cumsum(first) - 1
        several = np.bincount(group)[group] > 1 if len(group) else first
        sums = first & several
        target = np.where(several, self.n + np.cumsum(sums) - 1, node[begins][by_users])
        if sums.any():
            self.steps.append((self.n, node[begins][by_users][several], np.flatnonzero(sums[several])))
            self.n += int(sums.sum())
        joined = np.empty(len(begins), np.int64)
        joined[by_users] = target
        at, node = np.unique(np.stack((at, joined[own])), axis=1)
        return at, node

    def scores(self, document: np.ndarray, term: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
        """Scores of n documents for every query, from the weight of each term in each document."""
        sums = np.zeros((self.n + 1, n), np.int64)  # the last row stays zero, for queries without terms
        begin, end = np.searchsorted(self.term, term), np.searchsorted(self.term, term, "right")
        uses = end - begin
        element = np.repeat(begin - (np.cumsum(uses) - uses), uses) + np.arange(uses.sum())
        np.add.at(sums.reshape(-1), self.leaf[element] * n + np.repeat(document, uses), np.repeat(weight, uses))
        for start, parts, begins in self.steps:
            sums[start : start + len(begins)] = np.add.reduceat(sums[parts], begins, axis=0)
        return sums[self.query]


class _Best:
    """The best documents of each query so far; equal scores go to the smaller id."""

    def __init__(self, n_queries: int, top: int):
        self.top, self.floor = top, np.ones(n_queries, np.int64)
        self.query = self.doc = self.score = np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        query, column = np.nonzero(scores >= self.floor[:, None])
        query, doc = np.concatenate((self.query, query)), np.concatenate((self.doc, ids[column]))
        score = np.concatenate((self.score, scores[query[len(self.query) :], column]))
        order = np.lexsort((doc, -score, query))
        query, doc, score = query[order], doc[order], score[order]
        begins = np.flatnonzero(_changes(query))
        rank = np.arange(len(query)) - np.repeat(begins, np.diff(np.append(begins, len(query))))
        keep = rank < self.top
        self.query, self.doc, self.score = query[keep], doc[keep], score[keep]
        full = rank == self.top - 1
        self.floor[query[full]] = score[full]


def _postings(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document: its number of terms, and which terms of the vocabulary it holds how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in W.text_blocks(batches):
            text, hashes = _term_hashes(data, offsets)
            n = np.bincount(text, minlength=len(rows))
            place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            asked = vocabulary[place] == hashes
            both, tf = np.unique(text[asked] * len(vocabulary) + place[asked], return_counts=True)
            lists = pa.array(np.searchsorted(both, np.arange(len(rows) + 1) * len(vocabulary)).astype(np.int32))
            terms, counts = (pa.ListArray.from_arrays(lists, pa.array(v.astype(np.int32))) for v in (both % len(vocabulary), tf))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(n), terms, counts], ["doc_id", "n", "terms", "tf"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n long, terms array<int>, tf array<int>")


def _score(sums: SharedSums, weights: np.ndarray, n_docs: int, length: int, top: int):
    at_once = max(SUMS_AT_ONCE // (sums.n + 1), 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(sums.query), top)
        for whole in batches:
            for start in range(0, len(whole), at_once):
                rows = whole.slice(start, at_once)
                n, ids = rows.column("n").to_numpy(), rows.column("doc_id").fill_null(NO_ID).to_numpy()
                document = np.repeat(np.arange(len(rows)), rows.column("terms").value_lengths().to_numpy())
                term, tf = (rows.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "tf"))
                m = 75 + 25 * n * n_docs // length
                best.add(sums.scores(document, term, weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * m[document])), len(rows)), ids)
        yield pa.RecordBatch.from_arrays(
            [pa.array(best.query), pa.array(best.doc, mask=best.doc == NO_ID), pa.array(best.score)], ["query", "doc_id", "score"]
        )

    return run


def _block_terms(items: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """(row number, hash) of every term of the items."""
    parts, seen = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))], 0
    for rows, data, offsets in W.text_blocks(iter(items.to_batches())):
        text, hashes = _term_hashes(data, offsets)
        parts.append((text + seen, hashes))
        seen += len(rows)
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def _rank_block(documents: DataFrame, items: pa.Table, query: np.ndarray, hashes: np.ndarray, top: int) -> DataFrame:
    spark = documents.sparkSession
    vocabulary, term = np.unique(hashes, return_inverse=True)
    path = scratch_path(spark, "postings")
    _postings(documents, vocabulary).write.parquet(path)
    postings = spark.read.parquet(path)
    total = postings.where("n > 0").agg(F.count("*").alias("docs"), F.sum("n").alias("length")).first()
    df = np.zeros(len(vocabulary), np.int64)
    for row in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        df[row["term"]] = row["count"]
    weights = np.floor(1000 * np.log((2 * total.docs + 2) / (2 * df + 1))).astype(np.int64)
    sums = SharedSums(query, term, len(items))
    found = postings.where("size(terms) > 0").mapInArrow(_score(sums, weights, total.docs, total.length or 1, top), "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    names = spark.createDataFrame(pa.table({"query": np.arange(len(items)), "item_id": items.column("item_id")}))
    return ranked.join(names, "query").select("item_id", "rank", "doc_id", "score")


def rank_documents(documents: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the `top` best documents for each item, best first.

    documents: doc_id, text; items: item_id, text; other columns are ignored.
    Rare terms and short documents weigh more, and repeated terms count again.
    Equal scores rank by doc_id, null ids last. Items without a term that occurs in a
    document, null and empty ones among them, have no rows. Repeated rows are
    ranked each on their own.
    """
    spark = documents.sparkSession
    asked = items.select("item_id", "text").where("text is not null")
    chars = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // QUERY_CHARS + 1
    out = spark.createDataFrame([], asked.select("item_id").schema.add("rank", "integer").add("doc_id", "long").add("score", "long"))
    for block in range(blocks):
        mine = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        query, hashes = _block_terms(mine)
        if len(hashes):
            out = out.unionByName(_rank_block(documents, mine, query, hashes, top))
    return out
