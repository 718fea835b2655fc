"""Jobs over the tables of one folder, each returning one row per document, query or conversation."""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecast.llm import (
    byte_pairs,
    chat,
    exact_search,
    hash_ring,
    language_id,
    masked_lm,
    mixing,
    ranked_search,
    secret_scan,
    simhash,
    spelling,
    suffix_dedup,
)
from rarecast.llm.scratch import checkpointed
from rarecast.session import scratch_path

HELD_OUT_FOLD = 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, and digests of their token ids and of the bytes these decode to."""
    encoded = byte_pairs.encode_text(table(spark, data_dir, "documents").select("doc_id", "text"))
    decoded = byte_pairs.decode_tokens(encoded.select("doc_id", "token_ids"))
    return decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


CHAT_DIGEST_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def _chat_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True))
    out = []
    for conv_id, turns in itertools.groupby(rows, key=lambda row: row[0]):
        n_turns = loss_chars = formatted_chars = 0
        all_text, loss_text = hashlib.sha256(), hashlib.sha256()
        for _, formatted, start, end in turns:
            for role, text in chat.read_turns(formatted):
                n_turns += 1
                all_text.update(f"{role}\n{text}\n".encode())
            if start is not None:
                learned = chat.unescape(formatted[start:end])
                loss_chars += len(learned)
                loss_text.update(learned.encode())
            formatted_chars += len(formatted)
        out.append((conv_id, n_turns, all_text.hexdigest(), loss_chars, loss_text.hexdigest(), formatted_chars))
    if out:
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        names = [field.split()[0] for field in CHAT_DIGEST_SCHEMA.split(", ")]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)


def chat_digests(events: DataFrame) -> DataFrame:
    """Per conversation of an event log: digests of its turns and of the text under the loss mask, read back from the formatted text."""
    turns = chat.format_chats(events).select("conv_id", "formatted", "loss_start", "loss_end")
    return turns.mapInArrow(_chat_digests, CHAT_DIGEST_SCHEMA)


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 10, every: int = 100) -> DataFrame:
    """The k best partners by inner product for every hundredth vector, among all others, on a grid of 1/1024."""
    vectors = table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    grid = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = vectors.where(F.col("embedding").isNotNull() & finite).select("id", grid.alias("vector"))
    return exact_search.top_k(vectors.where(F.col("id") % every == 0), vectors, k)


def near_duplicate_documents(spark: SparkSession, data_dir: str, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    groups = simhash.near_duplicates(simhash.add_fingerprint(docs, shingle_words=shingle_words), radius)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that has not seen a quarter of them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = language_id.in_fold("doc_id", HELD_OUT_FOLD)
    model = language_id.fit_languages(docs.where(~held_out))
    found = language_id.add_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which every source has its target share."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    docs = checkpointed(docs)
    targets, parts = mixing.plan_mix(docs)
    taken = parts.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    targets = targets.withColumnRenamed("source", "of")
    mixed = docs.join(targets, F.col("source").eqNullSafe(F.col("of"))).join(taken, "doc_id", "left")
    return mixed.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def scan_documents_for_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known kinds, a digest of their places, and the places of all."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = secret_scan.fit_randomness(secret_scan.labelled_samples(docs))
    found = secret_scan.find_secrets(docs, model).select("doc_id", "secrets")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"] != secret_scan.RANDOM)
    return found.select("doc_id", *map(count, ("assign", "access", "hex")), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a masked language model, trained on the corpus, predicts each document: in all and per token."""
    path = scratch_path(spark, "token-ids")
    byte_pairs.encode_text(table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "token_ids").write.parquet(path)
    encoded = spark.read.parquet(path)
    scored = masked_lm.add_score(encoded, masked_lm.fit_network(encoded, byte_pairs.vocabulary_size()))
    per_token = F.try_divide("lm.log_likelihood", "lm.n_tokens")
    return scored.select("doc_id", "lm.n_tokens", "lm.log_likelihood", per_token.alias("mean_log_likelihood"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document occurs earlier in the corpus, and a digest of what is left."""
    rest = suffix_dedup.remove_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document; all shards get the same number of documents, give or take one."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, data_dir, "documents")
    docs = docs.select("doc_id", (F.octet_length(text) + F.lit(8)).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = hash_ring.assign_shards(docs, ["doc_id"], shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "ring.shard", "ring.slot", F.lit(None).cast("int").alias("grown_shard"))


def word_variants(runs: DataFrame, shortest: int = 6, least: int = 5) -> DataFrame:
    """The more usual spelling of every word that occurs at least so often, from a table with one row per occurrence."""
    counts = runs.where(F.char_length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
    return spelling.group_variants(counts.where(F.col("n") >= least))


def rank_documents(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k best documents for every benchmark item, by the terms they share."""
    return ranked_search.rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), k)
