"""How far the sources of each language differ in the words they use.

Terms are counted per source under 64-bit digests: counts and digests are
shuffled, the terms themselves are not.  Only for terms that are frequent
enough to be kept is the text fetched from the stored counts.  Its smallest
and largest spelling per digest show whether different terms share a digest;
such terms are counted again by their text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightwatch.llm.terms import LETTERS, count_by_row, cut_terms
from nightwatch.llm.words import slices
from nightwatch.operators.joins import broadcast_if_small
from nightwatch.session import store

MIN_DOCUMENTS = 30
TOP_TERMS = 50
# Added to every count, so that no term has probability zero.
SMOOTHING = 5
SCALE = 1_000_000_000
# Distinct terms a task holds before it passes their counts on.
MERGE_ROWS = 400_000
# Sources times terms that are compared at once.
BLOCK_CELLS = 2_000_000

COUNTS = "lang string, source string, term string, n long, documents long"
_KEYS = ["lang", "source", "term"]


def _slice_counts(batch: pa.RecordBatch) -> pa.Table:
    terms = cut_terms(batch.column("text"), LETTERS)
    row, code, n = count_by_row(terms)
    langs, sources = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
    group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
    order = np.lexsort((code, group[row]))
    group, code, n = group[row][order], code[order], n[order]
    first = np.flatnonzero((np.diff(group, prepend=-1) != 0) | (np.diff(code, prepend=-1) != 0))
    sums = np.add.reduceat(n, first) if len(first) else n
    return pa.table({"lang": langs.dictionary.take(pa.array(group[first] // max(len(sources.dictionary), 1))),
                     "source": sources.dictionary.take(pa.array(group[first] % max(len(sources.dictionary), 1))),
                     "term": terms.vocabulary.take(pa.array(code[first])).cast(pa.string()), "n": sums,
                     "documents": np.diff(np.append(first, len(group)))})


def _merged(parts: list[pa.Table]) -> pa.Table:
    table = pa.concat_tables(parts).group_by(_KEYS).aggregate([("n", "sum"), ("documents", "sum")])
    return table.select([*_KEYS, "n_sum", "documents_sum"]).rename_columns([*_KEYS, "n", "documents"])


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term per language and source."""
    parts, rows = [], 0
    for batch in slices(batches, "text"):
        parts.append(_slice_counts(batch))
        rows += parts[-1].num_rows
        if rows > 2 * MERGE_ROWS:
            parts = [_merged(parts)]
            rows = parts[0].num_rows
            if rows > MERGE_ROWS:
                yield from parts[0].to_batches(max_chunksize=100_000)
                parts, rows = [], 0
    if parts:
        yield from _merged(parts).to_batches(max_chunksize=100_000)


def _kept_counts(counts: DataFrame, min_documents: int) -> tuple[DataFrame, DataFrame]:
    """Counts per source of the terms kept, and the texts of their digests.

    ``spelling`` is empty unless terms of the language share the digest.
    """
    term = ["lang", "digest"]
    frequent = store(counts.groupBy(term).agg(F.sum("documents").alias("documents"))
                     .where(F.col("documents") >= min_documents).select(term), "frequent")
    texts = store(counts.select(*term, "term").join(broadcast_if_small(frequent), term, "left_semi")
                  .groupBy(term).agg(F.min("term").alias("low"), F.max("term").alias("high")), "terms")
    alone, shared = (broadcast_if_small(texts.where(c).select(term)) for c in ("low = high", "low < high"))
    kept = counts.select("lang", "source", "digest", "n").join(alone, term, "left_semi") \
        .groupBy("lang", "source", "digest").agg(F.sum("n").alias("n")).withColumn("spelling", F.lit(""))
    if not shared.isEmpty():
        split = counts.join(shared, term, "left_semi").groupBy("lang", "source", "digest", F.col("term").alias("spelling")) \
            .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
        everywhere = F.sum("documents").over(Window.partitionBy("lang", "digest", "spelling"))
        kept = kept.unionByName(split.withColumn("documents", everywhere).where(F.col("documents") >= min_documents)
                                .drop("documents"))
    # One row per source and term.
    return kept.withColumn("lang_n", F.sum("n").over(Window.partitionBy("lang", "digest", "spelling"))), texts


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed probability of a term in whole billionths, plus one; exact at any size."""
    part = (count + SMOOTHING).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return 1 + F.call_function("div", part, (total + SMOOTHING * terms).cast("decimal(20,0)"))


def _pair_distances(table: pa.Table) -> pa.Table:
    """Sum of absolute differences between all sources over a block of terms.

    A row without term gives what a source has for terms it lacks.
    """
    lacking = table.filter(pc.is_null(table["digest"])).sort_by("source")
    rows = table.filter(pc.is_valid(table["digest"]))
    sources = lacking["source"].combine_chunks()
    digests, spellings = (rows[c].combine_chunks().dictionary_encode() for c in ("digest", "spelling"))
    keys = digests.indices.to_numpy().astype(np.int64) * max(len(spellings.dictionary), 1) + spellings.indices.to_numpy()
    terms, at = np.unique(keys, return_inverse=True)
    shares = np.repeat(lacking["share"].to_numpy()[:, None], len(terms), axis=1)
    shares[pc.index_in(rows["source"].combine_chunks(), value_set=sources).to_numpy(), at] = rows["share"].to_numpy()
    count = len(sources)
    sums = np.concatenate([np.abs(shares - s).sum(axis=1) for s in shares]) if count else np.zeros(0, np.int64)
    one, other = np.repeat(np.arange(count), count), np.tile(np.arange(count), count)
    apart = one != other
    return pa.table({"lang": pa.repeat(table["lang"][0], int(apart.sum())), "source": sources.take(pa.array(one[apart])),
                     "item": sources.take(pa.array(other[apart])), "value": sums[apart]})


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS,
                  digest: Callable[[str], Column] = F.xxhash64) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source.

    ``docs`` needs ``text``, ``lang`` and ``source``; nulls count as empty.
    Only terms in at least ``min_documents`` documents of a language count.
    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:
    part ``pair`` compares the source with every other one, part ``term``
    lists the ``top`` terms that it uses more often than its language does.
    """
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = store(rows.mapInArrow(_count_terms, COUNTS).withColumn("digest", digest("term")), "term-counts")
    kept, texts = _kept_counts(counts, min_documents)
    kept = store(kept, "kept-terms")
    per_lang = kept.groupBy("lang", "digest", "spelling").agg(F.sum("n").alias("n")) \
        .groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    sizes = rows.select("lang", "source").distinct() \
        .join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left") \
        .join(per_lang, "lang", "left").fillna(0)
    blocks = F.expr(f"1 + terms * count(*) over (partition by lang) div {BLOCK_CELLS}")
    sizes = store(sizes.withColumn("blocks", blocks), "source-sizes")

    known = kept.join(broadcast_if_small(sizes), ["lang", "source"]) \
        .withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms")))
    columns = ["lang", "block", "source", "digest", "spelling", "share"]
    lacking = sizes.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))) \
        .withColumn("share", F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)) \
        .withColumn("digest", F.lit(None).cast("long")).withColumn("spelling", F.lit(""))
    cells = known.withColumn("block", F.pmod(F.xxhash64("digest", "spelling"), F.col("blocks"))).select(columns) \
        .unionByName(lacking.select(columns))
    pairs = cells.groupBy("lang", "block").applyInArrow(_pair_distances, "lang string, source string, item string, value long") \
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    group = Window.partitionBy("lang", "source")
    more = known.withColumn("value", F.col("share") - _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))) \
        .where("value > 0").withColumn("place", F.rank().over(group.orderBy(F.desc("value")))).where(F.col("place") <= top)
    marking = more.join(texts, ["lang", "digest"]) \
        .withColumn("item", F.when(F.col("spelling") != "", F.col("spelling")).otherwise(F.col("low")))
    in_order = F.row_number().over(group.orderBy(F.desc("value"), "item"))
    out = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).withColumn("rank", in_order).select(out).unionByName(
        marking.withColumn("part", F.lit("term")).withColumn("rank", in_order).where(F.col("rank") <= top).select(out))


def source_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the sources of each language differ, and by which terms."""
    return audit_sources(spark.read.parquet(f"{source_dir}/documents.parquet"))


SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (SELECT coalesce(lang, '') AS lang, coalesce(source, '') AS source, doc_id,
                  translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents),
w AS (SELECT lang, source, doc_id, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM d),
kept AS (SELECT lang, term, count(*) AS c FROM w GROUP BY ALL HAVING count(DISTINCT doc_id) >= 30),
counts AS (SELECT lang, source, term, count(*) AS c FROM w SEMI JOIN kept USING (lang, term) GROUP BY ALL),
sources AS (SELECT DISTINCT lang, source FROM d),
full_counts AS (SELECT s.lang, s.source, k.term, coalesce(n.c, 0) AS c, k.c AS lang_c
                FROM sources s JOIN kept k USING (lang) LEFT JOIN counts n USING (lang, source, term)),
p AS (SELECT lang, source, term, c,
             1 + 1000000000::HUGEINT * (c + 5) // (sum(c) OVER g + 5 * count(*) OVER g) AS p,
             1 + 1000000000::HUGEINT * (lang_c + 5) // (sum(lang_c) OVER g + 5 * count(*) OVER g) AS q
      FROM full_counts WINDOW g AS (PARTITION BY lang, source)),
far AS (SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
        FROM p a JOIN p b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
parts AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0)::BIGINT AS value
          FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
          LEFT JOIN far f ON f.lang = a.lang AND f.source = a.source AND f.item = b.source
          UNION ALL SELECT lang, source, 'term', term, (p - q)::BIGINT FROM p WHERE c > 0 AND p > q)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 50"""
