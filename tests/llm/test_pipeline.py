"""Tests that each corpus pipeline stage applies its operator to the previous stage's output."""

from collections import Counter

import corpus_pipeline
from panelcast.session import stage
from panelcast.sources.tables import read_table_by_name
from tests.llm.corpora import count_rows
from tests.llm.test_near_duplicates import close_groups, compute_reference_simhash


def content(row) -> bytes:
    return b"".join(row.text.encode().split())


def words(rows) -> int:
    return sum(len(row.text.encode().split()) for row in rows)


def test_pipeline_applies_every_stage(spark, corpus_dir):
    stage_dfs = [read_table_by_name(spark, corpus_dir, "documents")]
    for _, transform in corpus_pipeline.STAGES:
        stage_dfs.append(stage(transform(spark, stage_dfs[-1], corpus_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, exact_deduped, near_deduped, mixed, chunks = (
        df.collect() for df in stage_dfs
    )

    assert (
        Counter(near_deduped)
        <= Counter(exact_deduped)
        <= Counter(filtered)
        <= Counter(raw)
    )
    assert len(filtered) >= 0.7 * len(raw)
    assert not any(row.text.startswith("spam spam") for row in filtered)
    assert sorted(map(content, exact_deduped)) == sorted(set(map(content, filtered)))
    clusters = close_groups(
        {compute_reference_simhash(row.text) for row in exact_deduped}, 3
    )
    retained_hashes = {compute_reference_simhash(row.text) for row in near_deduped}
    assert len(near_deduped) == len(clusters) and all(
        cluster & retained_hashes for cluster in clusters
    )
    assert Counter(mixed) <= Counter(near_deduped * 2)
    longest_by_source = {
        row.source: row for row in sorted(near_deduped, key=lambda row: words([row]))
    }
    assert (
        abs(words(mixed) - 1.5 * words(near_deduped))
        <= words(longest_by_source.values()) / 2
    )
    first_chunk_counts = Counter(row.doc_id for row in chunks if row.piece == 0)
    assert first_chunk_counts == Counter(row.doc_id for row in mixed)
    if corpus_dir.endswith("sf0.001"):
        assert count_rows(corpus_pipeline.run(spark, corpus_dir)) == count_rows(
            stage_dfs[-1]
        )
