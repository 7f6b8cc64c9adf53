"""Queries that run each corpus operator on a full table, replacing large outputs with hashes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, crc32, length, lit, sha2

from credlens.execution.scratch import new_scratch_folder
from credlens.llm import (
    cross_entropy,
    embedding_dedup,
    html_extraction,
    jaccard_join,
    line_dedup,
    mixing,
    packing,
    token_files,
    toxicity,
)
from credlens.llm.tables import read_table
from credlens.llm.tokenizing import TextEncoder

SOURCE_WEIGHTS = (5, 2, 1)
HOLDOUT_MODULUS = 5

# Broadcast up to this many ids (8 MB) to avoid shuffling the document text.
_MAX_BROADCAST_IDS = 2**20


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines found in ten or more documents; return line counts and a text hash per document."""
    documents_df = read_table(spark, folder, "documents").select("doc_id", "text")
    text_hash = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    return line_dedup.drop_frequent_lines(documents_df).select(
        "doc_id", "n_lines", "n_dropped", text_hash
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    score = toxicity_model(spark, folder).score().alias("score")
    return (
        read_table(spark, folder, "documents")
        .select("doc_id", _is_held_out().alias("held_out"), score)
        .withColumn("predicted", (col("score") >= toxicity.THRESHOLD).cast("int"))
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    output_folder = new_scratch_folder(spark, "token-corpus")
    token_files.write_token_files(
        read_table(spark, folder, "documents"), output_folder, TextEncoder(spark)
    )
    tokens_df = token_files.read_token_files(spark, output_folder)
    return tokens_df.select("doc_id", "start", "n_tokens", _ids_crc32())


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = html_extraction.with_main_text(read_table(spark, folder, "pages"))
    return pages_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents at a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return jaccard_join.cluster_by_jaccard(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score documents by cross-entropy difference: those labelled high quality vs. the full corpus."""
    labels_df = read_table(spark, folder, "labels")
    high_quality_df = (
        labels_df.filter("quality = 1")
        .select("doc_id", lit(True).alias("good"))
        .distinct()
    )
    if labels_df.count() <= _MAX_BROADCAST_IDS:
        high_quality_df = broadcast(high_quality_df)
    documents_df = read_table(spark, folder, "documents").select("doc_id", "text")
    flagged_df = documents_df.join(high_quality_df, "doc_id", "left")
    return cross_entropy.cross_entropy_difference(flagged_df, in_target=col("good"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's links and cluster at a cosine similarity threshold of 0.9."""
    return embedding_dedup.embedding_classes(read_table(spark, folder, "embeddings"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return sequence_layout(read_table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the data mix."""
    return weighted_mix(read_table(spark, folder, "documents")).taken_words()


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the folder's labels, holding out 20% for evaluation."""
    train_labels_df = read_table(spark, folder, "labels").filter(~_is_held_out())
    return toxicity.fit_toxicity(
        read_table(spark, folder, "documents"), train_labels_df
    )


def sequence_layout(documents_df: DataFrame) -> DataFrame:
    """Pack the documents into sequences of 1,024 tokens, with a checksum of each piece's token ids."""
    pieces_df = packing.tokenize_and_split(
        documents_df, TextEncoder(documents_df.sparkSession)
    )
    checksums_df = pieces_df.select("doc_id", "piece", "start", "length", _ids_crc32())
    return packing.pack(checksums_df, order=("doc_id", "piece", "ids_crc32"))


def weighted_mix(documents_df: DataFrame) -> mixing.MixPlan:
    """Plan a data mix the size of the corpus, with source weights cycling through 5, 2, 1."""
    sizes_df = mixing.compute_document_sizes(documents_df)
    weights = mixing.assign_cyclic_weights(sizes_df, SOURCE_WEIGHTS)
    return mixing.plan_mix(sizes_df, mixing.compute_source_targets(sizes_df, weights))


def _is_held_out() -> Column:
    """Return a predicate that selects 20% of doc ids by hash and is false for null ids."""
    return (crc32(col("doc_id").cast("string")) % HOLDOUT_MODULUS).eqNullSafe(0)


def _ids_crc32() -> Column:
    return crc32("ids").alias("ids_crc32")
