"""Compare the vocabularies of all sources of a language with each other and with the language as a whole.

The comparison of every two sources over every term is a cube. It is cut into cells of (block of sources, block of
sources, block of terms). Each cell gets copies of the two slices of the term table that it needs and sums the
divergence of its pairs over its terms; the sums of the cells along the term axis give the divergence of a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickback.llm.storage import stored
from clickback.llm.textblocks import text_blocks

#: Sources and terms in one block; they bound what a cell holds in memory.
SOURCE_BLOCK, TERM_BLOCK = 32, 8192
#: Shares of a vocabulary are whole numbers out of this, plus one.
SCALE = 1_000_000_000

_is_letter = np.zeros(256, bool)
_is_letter[65:91] = _is_letter[97:123] = _is_letter[128:] = True


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, count and documents: how often and in how many texts each term occurs.

    A term is a stretch of letters: A to Z, taken as a to z, and all characters beyond ASCII.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in text_blocks(batches):
            start, end = block.spans(_is_letter[block.data])
            if not len(start):
                continue
            row = np.searchsorted(block.bounds, start, side="right") - 1
            terms, first, term = np.unique(block.hashes_of(start, end, block.lower_data), return_index=True, return_inverse=True)
            langs, sources = (part.column(name).dictionary_encode() for name in ("lang", "source"))
            group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
            of_row, times = np.unique(row * len(terms) + term, return_counts=True)
            keys = group[of_row // len(terms)] * len(terms) + of_row % len(terms)
            order = np.argsort(keys, kind="stable")
            new = np.flatnonzero(np.diff(keys[order], prepend=-1))
            keys = keys[order[new]]
            data = block.lower_data
            words = pa.array([data[a:b].tobytes() for a, b in zip(start[first].tolist(), end[first].tolist(), strict=True)], pa.binary())
            group = keys // len(terms)
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(group // len(sources.dictionary))),
                 sources.dictionary.take(pa.array(group % len(sources.dictionary))),
                 pc.cast(words, pa.string()).take(pa.array(keys % len(terms))),
                 pa.array(np.add.reduceat(times[order], new)), pa.array(np.diff(new, append=len(order)))],
                names=["lang", "source", "term", "count", "documents"])

    found = docs.mapInArrow(count, "lang string, source string, term string, count long, documents long")
    return found.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Share of a term in a vocabulary, smoothed so that absent terms have one too; exact for any count."""
    whole = (count + 2).cast("decimal(27,0)") * F.lit(SCALE)
    return F.call_function("div", whole, (total + 2 * terms).cast("decimal(27,0)")) + 1


def _divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _cell_sums(cell: pa.Table) -> pa.Table:
    """Divergence of each pair of sources of a cell, summed over the terms that any of them holds there."""
    rows = cell.combine_chunks()
    sources, terms = (rows.column(name).combine_chunks().dictionary_encode() for name in ("source", "term"))
    source = sources.indices.to_numpy()
    p, absent = rows.column("p").to_numpy(), rows.column("absent").to_numpy()
    shares = np.empty((len(sources.dictionary), len(terms.dictionary)), np.int64)
    shares[source] = absent[:, None]
    held = np.flatnonzero(rows.column("term").is_valid().to_numpy())
    shares[source[held], terms.indices.drop_null().to_numpy()] = p[held]
    block = np.empty(len(shares), np.int64)
    block[source] = rows.column("block").to_numpy()
    low, high = rows.column("low")[0].as_py(), rows.column("high")[0].as_py()
    left, right, sums = [], [], []
    for i in np.flatnonzero(block == low).tolist():
        others = np.flatnonzero(block == high)
        others = others[others > i] if low == high else others
        difference = shares[others] - shares[i]
        sums.append((difference * difference // (shares[others] + shares[i])).sum(axis=1))
        left.append(np.full(len(others), i))
        right.append(others)
    left, right, sums = (np.concatenate([np.empty(0, np.int64), *part]) for part in (left, right, sums))
    lang = rows.column("lang")[0].as_py()
    return pa.table({"lang": pa.array([lang] * len(left), pa.string()), "source": sources.dictionary.take(pa.array(left)),
                     "item": sources.dictionary.take(pa.array(right)), "sum": pa.array(sums),
                     "terms": pa.array(np.full(len(left), len(terms.dictionary)), pa.int64())})


def _pair_divergence(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, source, item (another source of the language) and value, both ways round."""
    term_blocks = F.greatest(F.lit(1), F.ceil(F.col("lang_terms") / TERM_BLOCK))
    source_blocks = F.ceil(F.col("lang_sources") / SOURCE_BLOCK)
    names = ["lang", "source", "absent", "lang_sources"]
    held = kept.select(*names, "term", "p", F.pmod(F.xxhash64("term"), term_blocks).alias("term_block"))
    # every source takes part in each of its cells, whether it holds terms there or not
    present = groups.select(*names, F.lit(None).cast("string").alias("term"), F.lit(None).cast("long").alias("p"),
                            F.explode(F.sequence(F.lit(0).cast("long"), term_blocks - 1)).alias("term_block"))
    slices = held.unionByName(present).withColumn("block", F.pmod(F.xxhash64("source"), source_blocks))
    copies = slices.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), source_blocks - 1)))
    cells = copies.select("lang", "source", "term", "p", "absent", "block", "term_block",
                          F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    sums = cells.groupBy("lang", "low", "high", "term_block").applyInArrow(
        _cell_sums, "lang string, source string, item string, sum long, terms long")
    pairs = sums.groupBy("lang", F.least("source", "item").alias("source"), F.greatest("source", "item").alias("item")).agg(
        F.sum("sum").alias("sum"), F.sum("terms").alias("terms"))
    both = pairs.unionAll(pairs.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "sum", "terms"))
    own = groups.select("lang", "source", "absent", "lang_terms")
    others = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("item_absent"))
    nowhere = (F.col("lang_terms") - F.col("terms")) * _divergence(F.col("absent"), F.col("item_absent"))
    return both.join(own, ["lang", "source"]).join(others, ["lang", "item"]).select(
        "lang", "source", "item", (F.col("sum") + nowhere).alias("value"))


def divergence_audit(docs: DataFrame, least_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """lang, source, part, item, value and rank: how far each source's vocabulary is from others of its language.

    Part `pair` ranks the other sources of the language by divergence. Part `term` ranks the `top_terms` terms that set
    the source apart from the whole language by being more frequent. Only terms in at least `least_documents` documents
    of a language count. Null languages, sources and texts count as empty strings; a source without terms takes part
    with the shares of an unseen vocabulary. Repeated rows count each time. All numbers are whole, so results are exact.
    """
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    counts = stored(term_counts(docs))
    terms = stored(counts.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"), F.sum("documents").alias("documents"))
                   .filter(F.col("documents") >= least_documents).drop("documents"))
    held = stored(counts.drop("documents").join(terms, ["lang", "term"]))
    groups = docs.groupBy("lang", "source").agg(F.count("*").alias("rows"))
    totals = held.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    langs = terms.groupBy("lang").agg(F.sum("lang_count").alias("lang_total"), F.count("*").alias("lang_terms"))
    groups = stored(groups.join(totals, ["lang", "source"], "left").join(langs, ["lang"], "left").na.fill(0).drop("rows"))
    groups = groups.join(groups.groupBy("lang").agg(F.count("*").alias("lang_sources")), "lang")
    unseen = F.when(F.col("lang_terms") > 0, _share(F.lit(0), F.col("total"), F.col("lang_terms"))).otherwise(1)
    groups = stored(groups.withColumn("absent", unseen))
    kept = held.join(groups, ["lang", "source"]).withColumn("p", _share(F.col("count"), F.col("total"), F.col("lang_terms")))
    q = _share(F.col("lang_count"), F.col("lang_total"), F.col("lang_terms"))
    apart = kept.withColumn("q", q).filter("p > q").select("lang", "source", F.col("term").alias("item"), _divergence(F.col("p"), F.col("q")).alias("value"))
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _pair_divergence(kept, groups).withColumn("rank", F.row_number().over(ranked))
    apart = apart.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= top_terms)
    names = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(*names).unionAll(apart.withColumn("part", F.lit("term")).select(*names))
