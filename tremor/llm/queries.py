"""The corpus operators over the tables of one folder; each function takes ``(spark, sf_dir)``."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.llm import (bpe, centroids, chat, exact_dedup, fingerprints, infill, language_id, mixing, near_dedup, pii,
                        quality, suffix_tree, toxicity)
from tremor.llm.common import id_remainder, read_table, stored


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return mixing.words_taken(read_table(spark, sf_dir, "documents"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of equal texts, each with the document that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, sf_dir, "documents"))


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their token ids and of the decoded bytes."""
    return bpe.round_trip_digests(read_table(spark, sf_dir, "documents"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spans of personal data in all documents."""
    return pii.find_personal_data(read_table(spark, sf_dir, "documents"))


#: Chain of text categories over the ``labels`` table: junk first, as toxic texts are rarely junk.
TOXICITY_CATEGORIES = {"junk": "quality = 0", "toxic": "toxic = 1"}


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = id_remainder("doc_id", 4) == 2
    network = language_id.fit(docs.where(~held_out))
    return language_id.identify_languages(docs, network).withColumn("held_out", held_out)


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its category probabilities and whether it is toxic."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    chain = toxicity.fit(docs, read_table(spark, sf_dir, "labels"), TOXICITY_CATEGORIES)
    scored = toxicity.score_documents(docs, chain, list(TOXICITY_CATEGORIES))
    p = [F.element_at(toxicity.PROBABILITIES, k + 1).alias(f"p_{name}") for k, name in enumerate(TOXICITY_CATEGORIES)]
    return scored.select("doc_id", *p, (F.element_at(toxicity.PROBABILITIES, -1) >= toxicity.THRESHOLD).alias("toxic"))


def conversation_report(conversations: DataFrame) -> DataFrame:
    """Conversations formatted with turn marks, as digests of what is read back from them."""
    formatted = chat.format_conversations(chat.reply_chains(conversations))
    return chat.conversation_digests(formatted).withColumnRenamed("tree", "conv_id")


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model and word-frequency scores of all documents; a tenth of them is held out from training."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = id_remainder("doc_id", 10) == 0
    scored = suffix_tree.score_documents(docs.withColumn("training", ~held_out), "training")
    return scored.withColumn("held_out", held_out)


def text_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited versions, with their likeness."""
    return fingerprints.fingerprint_edits(read_table(spark, sf_dir, "documents"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, sf_dir, "documents"))


def infilled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill-in-the-middle versions of all documents, as digests of the output and of the text read back from it."""
    made = infill.fill_in_middle(read_table(spark, sf_dir, "documents"))
    restored = infill.restored_text(F.col("output"), F.col("form"))
    return made.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


#: Score from which a document counts as good.
GOOD_SCORE = 0.7


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document; a quarter of them is held out from training."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = id_remainder("doc_id", 4) == 2
    model = quality.fit(docs.where(~held_out), read_table(spark, sf_dir, "labels").where("quality = 1"))
    return quality.score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of every embedding, with the sums of squared distances and a digest of the centroid."""
    assigned, centres = centroids.cluster_vectors(read_table(spark, sf_dir, "embeddings"))
    assigned = stored(assigned, "vector-clusters")
    sums = assigned.groupBy("cluster").agg(F.sum("distance")).collect()  # one row per centroid
    total = sum(inertia for _, inertia in sums)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    known = spark.createDataFrame([(c, inertia, total, digests[c]) for c, inertia in sums],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(known), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
