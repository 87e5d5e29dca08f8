"""Ranked search for many queries at once, over all documents.

Queries often share terms.  Sets of terms that several queries share are mined
first and form a graph: each node adds two earlier nodes, and a query adds a
few nodes.  A document's score for a node is worked out once and serves every
query above it.  Documents are cut into terms once; what they have in common
with the queries is stored, gives the corpus statistics and is then scored.

Queries are a stated set: they go to all tasks, in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightwatch.llm.terms import LETTERS_AND_DIGITS, count_by_row, cut_terms
from nightwatch.llm.words import slices
from nightwatch.session import store

TOP_DOCUMENTS = 20
BLOCK_BYTES = 8 << 20
# Node scores that a task holds at once.
MAX_CELLS = 4_000_000
NO_ID = np.iinfo(np.int64).max

MATCHES = "doc_id long, length long, terms array<int>, counts array<int>"


class SharedQueries:
    """A block of queries as a graph of shared term sets.

    Nodes are numbered terms first, then level by level; ``levels`` holds the
    two nodes that each node of a level adds.  ``parts`` are the nodes that
    each query adds, from ``starts`` on.
    """

    def __init__(self, texts: pa.Array):
        terms = cut_terms(texts, LETTERS_AND_DIGITS)
        self.vocabulary = terms.vocabulary
        spread = np.bincount(count_by_row(terms)[1], minlength=len(self.vocabulary))
        # Terms that many queries hold stand side by side.
        order = np.lexsort((terms.code, -spread[terms.code], terms.row))
        bounds = np.searchsorted(terms.row, np.arange(len(texts) + 1)).tolist()
        codes = terms.code[order].tolist()
        queries = [codes[a:b] for a, b in zip(bounds, bounds[1:])]
        self.nodes = len(self.vocabulary)
        self.levels: list[np.ndarray] = []
        while shared := self._shared_pairs(queries):
            numbers = {pair: self.nodes + k for k, pair in enumerate(shared)}
            queries = [self._joined(q, numbers) for q in queries]
            self.levels.append(np.array(shared))
            self.nodes += len(shared)
        self.query = np.array([k for k, q in enumerate(queries) if q], np.int64)
        self.parts = np.array([n for q in queries for n in q], np.int64)
        self.starts = np.cumsum([0] + [len(q) for q in queries if q])[:-1]

    @staticmethod
    def _joined(query: list[int], numbers: dict[tuple[int, int], int]) -> list[int]:
        """A query with its shared pairs replaced by their nodes, from left to right."""
        out, k = [], 0
        while k < len(query):
            node = numbers.get(tuple(query[k:k + 2]))
            out.append(query[k] if node is None else node)
            k += 1 if node is None else 2
        return out

    @staticmethod
    def _shared_pairs(queries: list[list[int]]) -> list[tuple[int, int]]:
        """Neighbouring nodes that occur together more than once."""
        seen = Counter(pair for q in queries for pair in zip(q, q[1:]))
        return sorted(pair for pair, times in seen.items() if times > 1)

    def scores(self, terms: np.ndarray, doc: np.ndarray, impact: np.ndarray, docs: int) -> np.ndarray:
        """Score of each document (column) for each query that has terms (row)."""
        nodes = np.zeros((self.nodes, docs), np.int64)
        nodes[terms, doc] = impact
        low = len(self.vocabulary)
        for level in self.levels:
            nodes[low:low + len(level)] = nodes[level[:, 0]] + nodes[level[:, 1]]
            low += len(level)
        return np.add.reduceat(nodes[self.parts], self.starts, axis=0)


def _matcher(sent):
    def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Terms that each document shares with the queries, and its length in terms."""
        for batch in slices(batches, "text"):
            terms = cut_terms(batch.column("text"), LETTERS_AND_DIGITS)
            lengths = np.bincount(terms.row, minlength=batch.num_rows)
            row, code, n = count_by_row(terms)
            known = pc.index_in(terms.vocabulary, value_set=sent.value.vocabulary).fill_null(-1).to_numpy()[code]
            row, known, n = row[known >= 0], known[known >= 0], n[known >= 0]
            ends = pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(v.astype(np.int32))) for v in (known, n)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths), *lists],
                                             names=["doc_id", "length", "terms", "counts"])
    return match


class _Best:
    """The highest-scoring documents of each query so far; equal scores by id, those without one last."""

    def __init__(self, queries: int, top: int):
        self.top, self.least = top, np.ones(queries, np.int64)
        self.query = self.score = self.doc = np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        query, at = np.nonzero(scores >= self.least[:, None])
        query, score, doc = (np.concatenate(p) for p in ((self.query, query), (self.score, scores[query, at]), (self.doc, ids[at])))
        order = np.lexsort((doc, -score, query))
        query, score, doc = query[order], score[order], doc[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = place < self.top
        self.query, self.score, self.doc = query[kept], score[kept], doc[kept]
        full = place == self.top - 1
        self.least[query[full]] = score[full]


def _ranker(sent, weights, documents: int, total: int, top: int):
    def rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = sent.value
        best = _Best(len(queries.query), top)
        step = max(1, MAX_CELLS // (queries.nodes + len(queries.parts)))
        for whole in batches:
            for low in range(0, whole.num_rows, step):
                batch = whole.slice(low, step)
                terms, counts = (batch.column(c) for c in ("terms", "counts"))
                doc = np.repeat(np.arange(batch.num_rows), pc.list_value_length(terms).to_numpy())
                term, tf = (v.flatten().to_numpy().astype(np.int64) for v in (terms, counts))
                size = 75 + 25 * batch.column("length").to_numpy() * documents // total
                impact = weights.value[term] * (1_000_000_000 * tf // (1000 * tf + 12 * size[doc]))
                best.add(queries.scores(term, doc, impact, batch.num_rows), batch.column("doc_id").fill_null(NO_ID).to_numpy())
        ids = pa.array(best.doc, mask=best.doc == NO_ID)
        yield pa.RecordBatch.from_arrays([pa.array(queries.query[best.query]), ids, pa.array(best.score)],
                                         names=["query", "doc_id", "score"])
    return rank


def _search_block(docs: DataFrame, texts: list[str], top: int) -> DataFrame:
    """``query`` (its place in ``texts``), ``rank``, ``doc_id`` and ``score`` of the best documents."""
    spark = docs.sparkSession
    queries = SharedQueries(pa.array(texts, pa.string()))
    sent = spark.sparkContext.broadcast(queries)
    matches = store(docs.mapInArrow(_matcher(sent), MATCHES), "matches")
    documents, total = matches.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = np.zeros(len(queries.vocabulary), np.int64)
    # One row per term of the queries.
    for term, n in matches.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*")).collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    if not total or not len(queries.query):
        return spark.createDataFrame([], "query long, rank int, doc_id long, score long")
    found = matches.where(F.size("terms") > 0) \
        .mapInArrow(_ranker(sent, spark.sparkContext.broadcast(weights), documents, total, top), "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search(docs: DataFrame, items: DataFrame, top: int = TOP_DOCUMENTS) -> DataFrame:
    """The ``top`` documents for each item by BM25-like scores in whole numbers.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``.  Returns ``item_id``, ``rank``, ``doc_id`` and ``score``; only
    scores above zero count, equal ones are ordered by id.  Null texts have
    no terms.  A repeated item counts once; items that share an id but not
    their text are searched and ranked apart.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = items.select("item_id", F.col("text").cast("string").alias("text")).where("text is not null").distinct()
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    out = None
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).orderBy("item_id", "text").collect()
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
        found = _search_block(docs, [r.text for r in rows], top).join(F.broadcast(names), "query") \
            .select("item_id", "rank", "doc_id", "score")
        out = found if out is None else out.unionByName(found)
    return out


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that resemble each benchmark item most."""
    return search(*(spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "benchmark")))


BENCHMARK_SEARCH_SQL = r"""
WITH texts AS (SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id, text FROM benchmark),
terms AS (SELECT doc_id, item_id, unnest(regexp_extract_all(
              translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
              '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts),
tf AS (SELECT doc_id, term, count(*) AS tf FROM terms WHERE doc_id IS NOT NULL GROUP BY ALL),
sizes AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM tf GROUP BY ALL),
corpus AS (SELECT count(*) AS docs, sum(n)::BIGINT AS total FROM sizes),
weights AS (SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM tf, corpus GROUP BY term, docs),
impacts AS (SELECT doc_id, term, w * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * n * docs // total))) AS impact
            FROM tf JOIN sizes USING (doc_id) JOIN weights USING (term), corpus),
scores AS (SELECT q.item_id, i.doc_id, sum(impact)::BIGINT AS score
           FROM terms q JOIN impacts i USING (term) WHERE q.item_id IS NOT NULL GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20"""
