"""Five-stage ``credlens.llm`` pipeline from raw documents to packed training sequences.

Each stage takes the session, the previous stage's output and the corpus table directory. All but
the last preserve the input columns. Handling of null, empty and duplicate rows is defined by the
underlying operator, and empty input always produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from credlens.execution.scratch import materialize
from credlens.llm import jaccard_join, line_dedup, queries, toxicity
from credlens.llm.tables import read_table


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model fitted on the training labels in ``sf_dir``."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that appear in ten or more documents. Documents left empty are retained."""
    nested_df = docs.select(
        "doc_id", "text", struct("*").dropFields("text").alias("others")
    )
    deduped_df = line_dedup.drop_frequent_lines(nested_df).select("others.*", "text")
    return _align_to_input_schema(docs, deduped_df)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, truncate or drop documents to meet each source's target word count."""
    return _align_to_input_schema(docs, queries.weighted_mix(docs).documents(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row, including duplicates, into 1,024-token sequences."""
    return queries.sequence_layout(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_shared_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _align_to_input_schema(docs: DataFrame, transformed_df: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` and project ``transformed_df`` onto the columns of ``docs``."""
    with_length_df = transformed_df.withColumn("n_chars", length("text").cast("long"))
    return with_length_df.select(
        *("`" + name.replace("`", "``") + "`" for name in docs.columns)
    )
