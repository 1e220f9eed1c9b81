"""Pipeline stages that apply an operator's decisions to a DataFrame of documents.

Stages preserve all input columns, regardless of name. Rows with the same doc_id and text are
duplicates of one document, represented by the first row when ordered by the remaining columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    explode,
    lit,
    sequence,
    struct,
    to_json,
)

from panelcast.llm.exact_duplicates import find_exact_duplicate_groups
from panelcast.llm.near_duplicates import find_near_duplicate_groups
from panelcast.llm.queries import (
    build_training_mixture,
    fit_and_score_quality,
    pack_documents,
)
from panelcast.llm.texts import text_hash


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and empty texts."""
    return replicate_documents(
        docs, fit_and_score_quality(spark, docs, data_dir), count_if("keep")
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace and treating null as empty."""
    return replicate_documents(
        docs, find_exact_duplicate_groups(docs), count_if("kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest doc_id."""
    return replicate_documents(
        docs, find_near_duplicate_groups(docs), bool_or("kept").cast("long")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents to match the training mixture. Copies keep the original doc_id."""
    return replicate_documents(
        docs, build_training_mixture(docs).documents, F.sum("copies")
    )


def pack_into_sequences(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Pack all rows into training sequences and return the position of each chunk."""
    return pack_documents(docs)


def replicate_documents(
    docs: DataFrame, decisions: DataFrame, num_copies: Column
) -> DataFrame:
    """Emit each document ``num_copies`` times, an aggregate over its rows in ``decisions``.

    Texts are shuffled once, after map-side deduplication.
    """

    def join_key(hash_col: Column) -> Column:
        # Key types must match exactly, or the join would add a cast and shuffle the texts again.
        return (
            struct("doc_id", hash_col).cast("struct<id: long, text: long>").alias("key")
        )

    copy_counts = decisions.groupBy(join_key(col("text_hash"))).agg(
        num_copies.alias("n")
    )
    keyed_df = docs.select(join_key(text_hash()), struct("*").alias("row"))
    sort_cols = [
        f"`{name.replace('`', '``')}`" for name in docs.columns if name != "text"
    ]
    sort_key = to_json(struct(*[f"row.{name}" for name in sort_cols]))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(sort_key))
    return (
        keyed_df.withColumn("repeat", row_number)
        .where("repeat = 1")
        .join(copy_counts.where("n > 0"), "key")
        .select("row", explode(sequence(lit(1), "n")))
        .select("row.*")
    )
