"""The corpus pipeline: from raw documents to token ids.

Each stage takes the documents that the one before returned and applies one of
the text operators to all of them. ``run`` writes every stage's result as
Parquet to the cluster's shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarecast.llm import byte_pairs, language_id, mixing, secret_scan, simhash
from rarecast.session import scratch_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the language found in the text in place of the given one; texts that are null or have no letter go.

    If no document has a language to learn from, all others stay, with none.
    """
    found = language_id.add_language(docs.where(F.col("text").rlike(r"\p{L}")), language_id.fit_languages(docs))
    return found.withColumn("lang", F.nullif("language.lang", F.lit(language_id.UNDETERMINED))).select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies: 3-word shingles, 2 differing bits at most.

    Of several rows with its id, one stays. Rows without an id belong to no group and all stay.
    """
    groups = simhash.near_duplicates(simhash.add_fingerprint(docs.select("doc_id", "text"), shingle_words=3), radius=2)
    first = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    order = Window.partitionBy("doc_id").orderBy(F.xxhash64(*COLUMNS))
    kept = docs.join(first, "doc_id", "left_semi").withColumn("copy", F.row_number().over(order)).where("copy = 1")
    return kept.select(COLUMNS).union(docs.where("doc_id is null").select(COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by a mark; all documents stay."""
    model = secret_scan.fit_randomness(secret_scan.labelled_samples(docs))
    text = secret_scan.redact(F.col("text"), F.col("secrets"))
    cleaned = secret_scan.find_secrets(docs, model).withColumn("text", text)
    return cleaned.withColumn("n_chars", F.char_length("text").cast("bigint")).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's target share of words; a document may come in part, or more than once."""
    return mixing.mix_documents(docs).select(COLUMNS)


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the texts by their token ids."""
    encoded = byte_pairs.encode_text(docs)
    return encoded.select("doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"), "token_ids")


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("secret redaction", redact_secrets),
    ("source mixing", mix_sources),
    ("token encoding", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
