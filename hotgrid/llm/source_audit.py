"""How far the sources of each language diverge in the terms they use.

Terms are counted per language and source by sorting pointers within slices of
the texts (see ``term_sort``); Spark adds up the slices' counts.  Sources are
then compared by a chi-squared-like distance of smoothed integer shares, so the
result doesn't depend on the order in which anything is added.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotgrid.llm.batches import text_slices
from hotgrid.llm.term_sort import count_terms
from hotgrid.operators.joins import bounded_broadcast
from hotgrid.session import read_table, workspace

# Shares are whole parts of this number.
SCALE = 1_000_000_000
# Bytes of text whose terms are sorted together.
SORTED_BYTES = 16 << 20
# Sources compared with all others, and terms about that many, in one group, and shares held in memory there at a time.
SOURCE_BLOCK = 256
TERM_BUCKET = 1 << 16
CELLS = 1 << 20


def source_terms(texts: DataFrame) -> DataFrame:
    """Count every term of texts (lang, source, text).

    Returns per lang and term the occurrences ``lang_n``, the texts ``docs``
    that hold it and ``uses``, its occurrences by source.
    """
    def count(batches):
        for batch in text_slices(batches, "text", SORTED_BYTES):
            keys = [batch.column(name).dictionary_encode() for name in ("lang", "source")]
            width = len(keys[1].dictionary)
            groups = keys[0].indices.to_numpy().astype(np.int64) * width + keys[1].indices.to_numpy()
            group, terms, n, docs = count_terms(batch.column("text"), groups)
            lang, source = keys[0].dictionary.take(pa.array(group // width)), keys[1].dictionary.take(pa.array(group % width))
            yield pa.RecordBatch.from_arrays([lang, source, terms, pa.array(n), pa.array(docs)], ["lang", "source", "term", "n", "docs"])

    counted = texts.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    # One shuffle serves both groupings.
    by_source = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return by_source.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"),
                                                 F.collect_list(F.struct("source", "n")).alias("uses"))


def _share(n: str, total: str) -> Column:
    """1 + floor(SCALE * (n + 2) / (total + 2 * terms)), exact for counts of any size; null without terms."""
    return F.expr(f"1 + cast({SCALE} as decimal(10,0)) * cast({n} + 2 as decimal(20,0)) div nullif(cast({total} + 2 * terms as decimal(20,0)), 0)")


def _compare(terms: pa.Table, sources: pa.Table) -> pa.Table:
    """Distances, over the given terms, between a block of sources and all sources of a language.

    ``terms`` has a row (term, place of the source, share) per term that a
    source uses; a source's other terms have the share ``unused``.
    """
    names, unused = sources["source"].combine_chunks(), sources["unused"].fill_null(0).to_numpy()
    block, bucket = sources["block"][0].as_py(), sources["bucket"][0].as_py()
    own = np.arange(block * SOURCE_BLOCK, min((block + 1) * SOURCE_BLOCK, len(names)))
    sums = np.zeros((len(own), len(names)), np.int64)
    if terms.num_rows:
        codes = terms["term"].combine_chunks().dictionary_encode().indices.to_numpy()
        order = np.argsort(codes, kind="stable")
        codes, place, share = codes[order], terms["place"].to_numpy()[order], terms["share"].to_numpy()[order]
        at_once = max(1, CELLS // len(names))
        for start in range(0, int(codes[-1]) + 1, at_once):
            rows = slice(*np.searchsorted(codes, [start, start + at_once]))
            p = np.repeat(unused[:, None], min(at_once, int(codes[-1]) + 1 - start), axis=1)
            p[place[rows], codes[rows] - start] = share[rows]
            for i, source in enumerate(own):
                sums[i] += ((p - p[source]) ** 2 // (p + p[source])).sum(axis=1)
    elif bucket:  # the first bucket reports every pair, the others only what they add
        own = own[:0]
    one, other = np.repeat(own, len(names)), np.tile(np.arange(len(names)), len(own))
    pairs = one != other
    lang = pa.array([sources["lang"][0].as_py()] * int(pairs.sum()), pa.string())
    return pa.table({"lang": lang, "source": names.take(pa.array(one[pairs])), "item": names.take(pa.array(other[pairs])),
                     "value": sums[:len(own)].ravel()[pairs]})


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10, lang_col: str = "lang",
                      source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Compare the sources of every language with each other and with the language as a whole.

    Each language keeps the terms that at least ``min_docs`` of its texts hold.
    With shares p and q, smoothed and scaled to whole numbers, a term adds
    floor((p - q)^2 / (p + q)) to the distance of two sources.

    Returns lang, source, part, item, value and rank (from 1, by value and then
    item).  Part "pair" has the distance to each other source of the language;
    part "term" has the ``top`` terms that the source uses more than the
    language does.  Null texts, languages and sources count as empty strings;
    every row counts as a text, repeated ones too.  Sources without kept terms
    have distances as well, which are 0 where a language keeps no term at all.
    """
    workspace(docs.sparkSession)
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    kept = source_terms(texts).where(F.col("docs") >= min_docs).drop("docs").checkpoint()
    used = kept.select("lang", "term", "lang_n", F.inline("uses"))

    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = (texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
               .fillna(0, ["total", "terms", "lang_total"]).withColumn("place", place).withColumn("unused", _share("0", "total")).checkpoint())

    shares = used.join(bounded_broadcast(sources), ["lang", "source"]).select(
        "lang", "source", "term", "place", _share("n", "total").alias("share"), _share("lang_n", "lang_total").alias("lang_share"))
    difference = F.expr("(share - lang_share) * (share - lang_share) div (share + lang_share)")
    by_term = shares.where("share > lang_share").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                                        difference.alias("value"))

    # Terms are dealt over buckets, and each bucket meets every block of its language's sources.
    blocks = sources.groupBy("lang").agg(F.floor((F.count("*") - 1) / SOURCE_BLOCK).alias("last"),
                                         F.floor(F.max("terms") / TERM_BUCKET).alias("last_bucket"))
    each_block = F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("block")
    dealt = shares.join(bounded_broadcast(blocks), "lang").select(
        "lang", F.pmod(F.xxhash64("term"), F.col("last_bucket") + 1).alias("bucket"), each_block, "term", "place", "share")
    met = (sources.join(bounded_broadcast(blocks), "lang").select(*[F.col(c).alias(c) for c in ("lang", "source", "place", "unused")], "last_bucket", each_block)
           .withColumn("bucket", F.explode(F.sequence(F.lit(0).cast("long"), "last_bucket"))))

    def compare(terms: pa.Table, sources: pa.Table) -> pa.Table:
        return _compare(terms, sources.sort_by("place"))

    key = ["lang", "bucket", "block"]
    by_source = (dealt.groupBy(*key).cogroup(met.groupBy(*key)).applyInArrow(compare, "lang string, source string, item string, value long")
                 .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
                 .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).cast("int")
    best = by_term.withColumn("rank", rank).where(F.col("rank") <= top)
    return by_source.withColumn("rank", rank).unionByName(best)


def document_source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """Divergence of the sources of all documents."""
    return source_divergence(read_table(spark, tables, "documents"))
