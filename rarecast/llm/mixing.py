"""A training mix in which each source has its target share.

The words of a source follow one another and are cut into blocks of fixed
length. A source's target gives its number of slots in the mix. Each slot falls
into an output shard at random, which draws every shard's counts per source
from a multinomial distribution while the totals stay exact. A source's slots go
through pseudorandom permutations of its block numbers, a new one for each pass,
so no block is used again before all have been. Slots and blocks then meet by
block number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarecast.llm.columns import WORD, let
from rarecast.llm.scratch import checkpointed

BLOCK_WORDS = 64
SHARD_SLOTS = 1 << 16
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
#: Words of a source that are put in order together.
LANE_WORDS = 1 << 19
ROUNDS = 8
CHUNK = 1 << 14


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """How many words each source gives to a mix as large as all sources together.

    ``sizes`` has source and source_size. Sources in code point order, null
    last, take the weights in turn. A target stops at ``most_repeats`` times the
    source's size, and the others share the excess by weight. The common rate
    per weight is the largest one found when sources are capped one by one,
    those with the least room for their weight first.
    """
    cycle = F.array(*map(F.lit, weights))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    room = sizes.withColumn("weight", F.get(cycle, (place - 1) % len(weights))).withColumn("cap", F.col("source_size") * most_repeats)
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    every = Window.partitionBy()
    before = F.coalesce(F.sum("cap").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rate = (F.sum("source_size").over(every) - before) / F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    rated = room.withColumn("rate", rate).withColumn("rate", F.max("rate").over(every))
    return rated.select("source", "source_size", F.least(F.col("cap").cast("double"), F.col("rate") * F.col("weight")).alias("target"))


def permuted(index: Column, size: Column, *key: Column) -> Column:
    """Where a pseudorandom permutation of 0 to size - 1 puts an index; the key picks the permutation.

    In each round an index may swap places with its mirror image around a random
    point. Both have the same larger end, whose hash decides for both of them.
    """

    def swap(x: Column, turn: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(*key, turn), size) - x, size)
        return F.when(F.xxhash64(*key, turn, F.greatest(x, mirror)) % 2 == 0, mirror).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index, swap)


def plan_mix(docs: DataFrame, block_words: int = BLOCK_WORDS, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> tuple[DataFrame, DataFrame]:
    """Each source's target, and the parts of documents that make up the mix.

    ``docs`` has doc_id, source and size, in words. The first result has source,
    source_size and target; the second shard, source, slot, doc_id, first_word
    (from 0) and n_words, one row for each part of a document in a slot's block.
    No part occurs more than ``most_repeats`` times. The same table always gives
    the same mix.

    Documents without words, or with a null doc_id, are in no block. The last
    block of a source may be shorter than the others.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    targets = source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_repeats)
    targets = checkpointed(targets.withColumn("number", F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))))
    slots = _slots(targets.where("source_size > 0"), block_words)
    parts = _parts(docs.where("size > 0"), targets, block_words)
    return targets.select("source", "source_size", "target"), slots.join(parts.hint("merge"), ["number", "block"]).select("shard", "source", "slot", "doc_id", "first_word", "n_words")


def _slots(targets: DataFrame, block_words: int) -> DataFrame:
    """Every slot of the mix, with its shard and the number of the block that fills it.

    The chunks of slots are a small table that unfolds into a large one, so they are dealt to a fixed number of tasks.
    """
    n_blocks = F.ceil(F.col("source_size") / block_words)
    sized = targets.withColumn("n_blocks", n_blocks).withColumn("n_slots", F.round(F.col("target") * F.col("n_blocks") / F.col("source_size")).cast("bigint"))
    sized = sized.where("n_slots > 0").withColumn("n_shards", F.expr(f"sum(n_slots) over () div {SHARD_SLOTS} + 1"))
    chunks = sized.select("number", "n_blocks", "n_slots", "n_shards", F.explode(F.expr(f"sequence(0L, (n_slots - 1) div {CHUNK})")).alias("chunk"))
    slot = F.explode(F.expr(f"sequence(chunk * {CHUNK}, least(n_slots, (chunk + 1) * {CHUNK}) - 1)"))
    n_tasks = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = chunks.repartition(n_tasks, "number", "chunk").select("number", "n_blocks", "n_shards", slot.alias("slot"))
    block = permuted(F.col("slot") % F.col("n_blocks"), F.col("n_blocks"), F.col("number"), F.expr("slot div n_blocks"))
    return slots.select("number", "slot", F.pmod(F.xxhash64(F.lit("shard"), "number", "slot"), "n_shards").alias("shard"), block.alias("block"))


def _parts(docs: DataFrame, targets: DataFrame, block_words: int) -> DataFrame:
    """The parts of documents in each block. Documents are put in order lane by lane, so no task orders a whole source."""
    known = targets.select("number", "source_size", F.col("source").alias("of"))
    docs = docs.join(known, F.col("source").eqNullSafe(F.col("of")))
    docs = docs.withColumn("lane", F.pmod(F.xxhash64("doc_id"), F.expr(f"source_size div {LANE_WORDS} + 1")))
    lanes = docs.groupBy("number", "lane").agg(F.sum("size").alias("words"))
    lanes = lanes.select("number", "lane", (F.sum("words").over(Window.partitionBy("number").orderBy("lane")) - F.col("words")).alias("lane_start"))
    in_lane = Window.partitionBy("number", "lane").orderBy(F.xxhash64("doc_id", F.lit("order")), "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = docs.withColumn("before", F.sum("size").over(in_lane) - F.col("size")).join(lanes, ["number", "lane"])
    placed = placed.withColumn("start", F.col("lane_start") + F.col("before"))
    placed = placed.withColumn("block", F.explode(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})")))
    first = F.greatest(F.col("block") * block_words, "start")
    n_words = F.least((F.col("block") + 1) * block_words, F.col("start") + F.col("size")) - first
    return placed.select("number", "block", "source", "doc_id", (first - F.col("start")).alias("first_word"), n_words.alias("n_words"))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def mix_documents(docs: DataFrame) -> DataFrame:
    """The documents as the mix takes them, with all their columns.

    A document's first row has the parts of its text that are taken at least
    once, the second those taken at least twice, and so on; a document that the
    mix leaves out has no row. Parts keep their order and the white space after
    their words. n_chars, if there, is brought up to date. Rows that share a
    doc_id each get the parts drawn for all of them.
    """
    _, parts = plan_mix(checkpointed(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))))
    used = parts.groupBy("doc_id", "first_word", "n_words").agg(F.count("*").alias("times"))
    part = F.struct(F.col("first_word").cast("int").alias("first"), F.col("n_words").cast("int").alias("n"), "times")
    used = used.groupBy("doc_id").agg(F.array_sort(F.collect_list(part)).alias("taken"), F.max("times").alias("most"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    mixed = rows.join(used, F.col("row.doc_id") == F.col("doc_id")).withColumn("repeat", F.explode(F.expr("sequence(1L, most)")))
    words = F.regexp_extract_all("row.text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    taken = F.filter("taken", lambda p: p["times"] >= F.col("repeat"))
    text = let(words, lambda w: F.array_join(F.flatten(F.transform(taken, lambda p: F.slice(w, p["first"] + 1, p["n"]))), ""))
    mixed = mixed.select("row", text.alias("text"))
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("bigint")}
    return mixed.select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))
