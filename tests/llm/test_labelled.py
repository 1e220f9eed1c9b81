"""Test that samples are bounded in size and match the result of a full sort by hash."""

from pyspark.sql.functions import xxhash64

from panelcast.llm.labelled import sample_by_lowest_hash, sample_labels


def test_hash_prefilter_does_not_change_sample(spark):
    labels_df = spark.range(50_000).selectExpr("id AS doc_id", "int(id % 2) AS label")
    hash_col = xxhash64("doc_id")
    assert 1000 < sample_by_lowest_hash(labels_df, hash_col, 1000).count() < 2500
    duplicated_df = labels_df.union(labels_df).repartition(7)
    assert sample_labels(duplicated_df, "doc_id", 1000).collect() == labels_df.orderBy(
        hash_col
    ).take(1000)
