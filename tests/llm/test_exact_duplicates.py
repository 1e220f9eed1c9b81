"""Test that the cuckoo filter has no false negatives and the index groups exact duplicates."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelcast.llm import queries, queries_sql
from panelcast.llm.cuckoo import CuckooFilter
from panelcast.llm.exact_duplicates import (
    DedupBucket,
    Entry,
    TextIndex,
    find_exact_duplicate_groups,
)
from tests.llm.corpora import documents, count_rows, count_sql_rows


def make_entry(doc_id: int) -> Entry:
    content = str(doc_id).encode()
    return Entry(hashlib.sha256(content).digest(), content, doc_id, len(content), 1)


def test_duplicate_groups_match_reference_sql(spark, corpus_dir):
    expected = count_sql_rows(corpus_dir, "documents", queries_sql.EXACT_DUPLICATES_SQL)
    assert count_rows(queries.exact_duplicates(spark, corpus_dir)) == expected


def test_filter_resizes_on_overflow():
    bucket = DedupBucket()
    for doc_id in range(5000):
        bucket.insert(make_entry(doc_id))
    restored = CuckooFilter.from_bytes(bucket.filter.to_bytes())
    assert restored.nests == 2048
    assert all(make_entry(doc_id).digest in restored for doc_id in range(5000))
    assert (
        sum(make_entry(doc_id).digest in restored for doc_id in range(5000, 25_000))
        < 10
    )


@given(st.lists(st.tuples(st.booleans(), st.integers(0, 150))))
def test_bucket_has_set_semantics(operations):
    bucket, expected_digests = DedupBucket(), set()
    for is_insert, doc_id in [*((True, doc_id) for doc_id in range(60)), *operations]:
        (bucket.insert if is_insert else bucket.delete)(make_entry(doc_id))
        (expected_digests.add if is_insert else expected_digests.discard)(
            make_entry(doc_id).digest
        )
    assert set(bucket.entries) == expected_digests
    assert all(digest in bucket.filter for digest in expected_digests)
    assert sum(map(bool, bucket.filter.slots)) == len(expected_digests)


def test_false_positive_does_not_merge_or_delete_entries():
    bucket, entry = DedupBucket(), make_entry(1)
    false_positive = make_entry(2)._replace(digest=entry.digest[:12] + bytes(20))
    bucket.insert(entry)
    assert false_positive.digest in bucket.filter
    bucket.delete(false_positive)
    bucket.insert(false_positive)
    assert list(bucket.entries.values()) == [entry, false_positive]
    with pytest.raises(ValueError, match="share the digest"):
        bucket.insert(entry._replace(content=b"forged"))


def test_saved_index_supports_inserts_and_deletes(spark, out_dir):
    texts = [f"text {i}" for i in range(400)]
    index = (
        TextIndex.empty(spark, 3)
        .insert(documents(spark, texts[:100]))
        .save(f"{out_dir}/1")
    )
    index = index.insert(documents(spark, texts)).delete(
        documents(spark, ["text7", "unknown"])
    )
    index = index.save(f"{out_dir}/2")
    assert count_rows(index.entries.select("group_size")) == {(2,): 99, (1,): 300}
    query_df = documents(spark, ["t e x t 5", "text 7", "text 399", "new", None])
    assert sorted(index.look_up(query_df).collect()) == [
        (0, True, 5),
        (1, False, None),
        (2, True, 399),
        (3, False, None),
        (4, False, None),
    ]


def test_handles_skewed_duplicate_group(spark, tight_limits):
    texts = [f"text {i}" if i % 3 else "copy" for i in range(1500)] + ["co py"]
    groups_df = find_exact_duplicate_groups(documents(spark, texts)).where(
        "group_size > 1"
    )
    assert count_rows(groups_df.select("keep_id", "group_size", "kept")) == {
        (1500, 501, True): 1,
        (1500, 501, False): 500,
    }
