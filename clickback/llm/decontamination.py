"""Find benchmark passages in training documents, tolerating changed, added and missing words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickback.llm.storage import stored

#: Word positions that count, in windows of SPAN words. A changed word breaks only the windows whose mask counts it.
MASKS = ((0, 1, 3, 4, 7, 8), (0, 2, 3, 5, 6, 8))
SPAN = 9
#: For passages of fewer words, which must recur word for word.
SHORT_MASKS = ((0, 1, 2),)
SHORT_SPAN = 3
#: Share of a passage's words that must recur.
MIN_SHARE = 0.6
#: So many words recurring together count as a leak however long the passage is.
LONG_STRETCH = 30
#: Most words added or missing between two parts of one copy of a passage.
MAX_SHIFT = 20
#: Most seed rows (about 40 bytes each) of a benchmark that are sent to every executor.
BROADCAST_SEEDS = 500_000


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text, without case and punctuation."""
    words = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _seeds(rows: DataFrame, keep: list[str], masks: tuple[tuple[int, ...], ...]) -> DataFrame:
    """One row per document, window and mask: hash of the words that the mask counts, and where the window starts."""
    span = max(map(max, masks)) + 1

    def seed(words: Column, at: Column, number: int) -> Column:
        return F.xxhash64(F.lit(number), *[F.get(words, at + place) for place in masks[number]])

    windows = F.when(F.size("_words") >= span, F.sequence(F.lit(0), F.size("_words") - span))
    hashes = F.transform(windows, lambda at: F.array(*[seed(F.col("_words"), at, n) for n in range(len(masks))]))
    placed = rows.select(*keep, F.posexplode(hashes).alias("_at", "_both"))
    return placed.select(*keep, "_at", F.posexplode("_both").alias("_mask", "_seed"))


def _recurring_words(docs: DataFrame, items: DataFrame, keys: list[str], masks: tuple[tuple[int, ...], ...]) -> DataFrame:
    """Words of passages found in documents: keys, item_id, item_words, doc_word and _word, the place in the passage.

    Windows of both sides meet on the hash of the words a mask counts. doc_word is where the passage would start in
    the document if no word before this one were added or missing.
    """
    wanted = stored(_seeds(items, ["item_id", "item_words"], masks).withColumnRenamed("_at", "_item_at")).distinct()
    if wanted.count() <= BROADCAST_SEEDS:
        wanted = F.broadcast(wanted)
    hits = _seeds(docs, keys, masks).join(wanted, ["_seed", "_mask"])
    counted = F.element_at(F.array(*[F.array(*map(F.lit, mask)) for mask in masks]), F.col("_mask") + 1)
    places = hits.withColumn("doc_word", F.col("_at") - F.col("_item_at")).select(
        *keys, "item_id", "item_words", "doc_word", F.explode(counted).alias("_place"), "_item_at")
    return places.select(*keys, "item_id", "item_words", "doc_word", (F.col("_item_at") + F.col("_place")).alias("_word")).distinct()


def _copies(words: DataFrame, keys: list[str]) -> DataFrame:
    """Copies of passages put together from words whose doc_word differs little, with matched_words.

    A word of the document counts once, also if the passage has it in several places, and the other way round.
    """
    item = [*keys, "item_id", "item_words"]

    def numbered(value: Column, most: int, window) -> Column:
        """Number of the run of values without a step over `most`."""
        return F.sum(F.when(value - F.lag(value).over(window) > most, 1).otherwise(0)).over(window)

    words = words.withColumn("_at", F.col("doc_word") + F.col("_word"))
    words = words.withColumn("_copy", numbered(F.col("doc_word"), MAX_SHIFT, Window.partitionBy(*item).orderBy("doc_word")))
    words = words.withColumn("_stretch", numbered(F.col("_at"), SPAN, Window.partitionBy(*item, "_copy").orderBy("_at")))
    stretches = words.groupBy(*item, "_copy", "_stretch").agg(
        F.collect_set("_word").alias("_places"), F.count_distinct("_at").alias("_doc_words"),
        F.min(F.struct("_word", "doc_word")).alias("_first"))
    copies = stretches.groupBy(*item, "_copy").agg(
        F.least(F.size(F.array_distinct(F.flatten(F.collect_list("_places")))), F.sum("_doc_words")).alias("matched_words"),
        F.max(F.least(F.size("_places"), F.col("_doc_words"))).alias("_longest"), F.min("_first")["doc_word"].alias("doc_word"))
    enough = (F.col("matched_words") >= F.lit(MIN_SHARE) * F.col("item_words")) | (F.col("_longest") >= LONG_STRETCH)
    return copies.filter(enough).select(*item, "doc_word", "matched_words")


def contaminated(docs: DataFrame, benchmark: DataFrame, keys: list[str]) -> DataFrame:
    """Benchmark passages found in documents: keys, item_id, matched_words, item_words and doc_word, where it starts.

    A passage is found if MIN_SHARE of its words recur in order, up to MAX_SHIFT words added or missing between them,
    or LONG_STRETCH words together. Words recur in windows of SPAN words, some of which may be changed. Passages with
    fewer words than that must recur word for word; those with fewer than SHORT_SPAN words (null and empty ones too)
    are never found, since any text may hold them by chance. Each document and passage gives one row, for the best
    copy; if the start of the passage is missing, doc_word is where it would be. `keys` identify a document: rows
    that share them count as one, and null is a value like others.
    """
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("_words")).withColumn("item_words", F.size("_words"))
    texts = docs.select(*keys, word_hashes(F.col("text")).alias("_words"))
    found = _copies(_recurring_words(texts, items.filter(F.col("item_words") >= SPAN), keys, MASKS), keys)
    short = items.filter(F.col("item_words").between(SHORT_SPAN, SPAN - 1))
    if not short.isEmpty():
        copies = _recurring_words(texts, short, keys, SHORT_MASKS).groupBy(*keys, "item_id", "item_words", "doc_word")
        found = found.unionByName(copies.agg(F.count("*").alias("matched_words")).filter("matched_words = item_words"))
    best = Window.partitionBy(*keys, "item_id").orderBy(F.desc("matched_words"), "doc_word")
    found = found.withColumn("_rank", F.row_number().over(best)).filter("_rank = 1")
    return found.select(*keys, "item_id", "matched_words", "item_words", "doc_word")


def without_contaminated(docs: DataFrame, benchmark: DataFrame, least_words: int = SPAN) -> DataFrame:
    """The documents in which no benchmark passage is found; same columns, whole rows, repeated rows included.

    Passages of fewer than `least_words` words are phrases that any text may hold, and drop nothing.
    """
    long = benchmark.filter(F.size(word_hashes(F.col("text"))) >= least_words)
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_digest"), "text")
    found = contaminated(keyed.select("_id", "_digest", "text"), long, ["_id", "_digest"]).select(
        F.col("_id").alias("_found_id"), F.col("_digest").alias("_found_digest")).distinct()
    same = keyed["_id"].eqNullSafe(F.col("_found_id")) & (keyed["_digest"] == F.col("_found_digest"))
    return keyed.join(found, same, "left_anti").select("row.*")
