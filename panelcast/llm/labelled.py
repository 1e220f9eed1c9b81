"""Size-bounded training samples, selected by hash so that reruns are reproducible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, broadcast, col, xxhash64

from panelcast.llm.texts import text_or_empty


def sample_by_lowest_hash(
    df: DataFrame, sample_hash: Column, min_rows: int
) -> DataFrame:
    """Return the rows with the lowest 64-bit ``sample_hash``: ``min_rows`` plus a safety margin.

    A plain top-k would make every task send k rows to a single partition. This filters on a
    threshold instead, estimated in one pass over the hashes.
    """
    target_count = 3 * min_rows // 2 + 100
    distinct_count = df.select(approx_count_distinct(sample_hash)).first()[0]
    return (
        df
        if distinct_count <= target_count
        else df.where(sample_hash < 2**64 * target_count // distinct_count - 2**63)
    )


def sample_labels(labels_df: DataFrame, key: str, max_keys: int) -> DataFrame:
    """Return ``key`` and ``label`` for a sample of at most ``max_keys`` keys.

    Null keys and labels other than 0 and 1 are ignored. A key that has both labels gets 1.
    """
    label = col("label").try_cast("int")
    sample_hash = xxhash64(key)
    valid_df = labels_df.where(col(key).isNotNull() & label.isin(0, 1))
    deduplicated_df = (
        sample_by_lowest_hash(valid_df, sample_hash, max_keys)
        .groupBy(key)
        .agg(F.max(label).alias("label"))
    )
    return deduplicated_df.orderBy(sample_hash, key).limit(max_keys)


def sample_labelled_texts(
    docs_df: DataFrame, labels_df: DataFrame, max_docs: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` rows for at most ``max_docs`` labelled documents.

    The sampled labels are broadcast to avoid shuffling the texts.
    """
    sample_df = broadcast(sample_labels(labels_df, "doc_id", max_docs))
    return docs_df.select("doc_id", text_or_empty()).join(sample_df, "doc_id")
