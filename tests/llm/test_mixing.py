"""Test that the min-cost flow is optimal and the sampled documents closely approximate it."""

import random
from collections import Counter
from fractions import Fraction
from itertools import cycle, product

import pytest
from pyspark.sql.functions import array, col, lit

from panelcast.llm import queries
from panelcast.llm.flow import solve_min_cost_flow
from panelcast.llm.mixing import mix_sources
from panelcast.llm.quotas import allocate_quotas
from panelcast.session import create_local_table
from tests.llm.corpora import count_rows, read_rows


def compute_reference_targets(sizes: Counter) -> dict:
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([3, 1, 2]))
    )
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        remaining_budget = Fraction(3, 2) * sizes.total() - sum(capped.values())
        targets = {
            name: remaining_budget * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 2 * sizes[name]
            for name in uncapped
            if targets[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_excess_quota_is_redistributed_by_weight(spark):
    rows = [("a", 3, 10), ("b", 1, 99), ("c", 2, 99), ("d", 0, 99)]
    sources_df = create_local_table(
        spark, rows, "source string, weight double, most long"
    )
    quotas_df = allocate_quotas(sources_df, 100, col("most")).select("source", "target")
    assert dict(quotas_df.collect()) == dict(a=10, b=30, c=60, d=0)


@pytest.mark.parametrize("seed", range(12))
def test_solver_finds_min_cost_max_flow(seed):
    rng = random.Random(seed)
    sizes = {pattern: rng.randint(1, 3) for pattern in [("a", "b"), ("b", "c"), ("a",)]}
    quotas = {source: rng.randint(0, 5) for source in "abc"}
    arcs = [(pattern, source) for pattern in sizes for source in pattern]

    def score_flow(arc_flows) -> tuple[int, int]:
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, arc_flows):
            outflow[pattern] += amount
            inflow[source] += amount
        if any(outflow[p] > 2 * sizes[p] for p in sizes) or not inflow <= Counter(
            quotas
        ):
            return -1, 0
        return sum(arc_flows), -sum(
            outflow[p] + 2 * max(0, outflow[p] - sizes[p]) for p in sizes
        )

    flows = solve_min_cost_flow(sizes, quotas, max_passes=2)
    best_score = max(map(score_flow, product(range(6), repeat=len(arcs))))
    assert (
        score_flow([flows[pattern][source] for pattern, source in arcs]) == best_score
    )


def test_each_source_is_within_one_document_of_target(spark, corpus_dir):
    input_rows = read_rows(corpus_dir, "documents", "doc_id", "text", "source")
    rows = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in input_rows
    ]
    sizes = Counter()
    for _, size, source in rows:
        sizes[source] += size
    targets = compute_reference_targets(sizes)

    mix_rows = queries.source_mix(spark, corpus_dir).collect()
    expected = [
        (doc_id, size, sizes[name], float(targets[name])) for doc_id, size, name in rows
    ]
    assert Counter(row[:4] for row in mix_rows) == Counter(expected)
    assert all(row.taken in (0, row.size, 2 * row.size) for row in mix_rows)
    for name, target in targets.items():
        source_rows = [
            row
            for row in mix_rows
            if (row.source_size, row.target) == (sizes[name], float(target))
        ]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )


def test_overlapping_sources_meet_quotas_without_oversampling(spark):
    memberships = [["news", "web"]] * 100 + [["news"]] * 100 + [None, []]
    rows = [
        (doc_id, "word " * 10, sources) for doc_id, sources in enumerate(memberships)
    ]
    docs_df = create_local_table(
        spark, rows, "doc_id long, text string, tags array<string>"
    )

    def count_assignments(df, seed):
        mixture = mix_sources(
            df, col("tags"), dict(news=1, web=1), 200 / 202, seed=seed
        )
        return count_rows(
            mixture.documents.selectExpr("doc_id div 100", "explode(charged_to)")
        )

    assert count_assignments(docs_df, 0) == {(0, "web"): 100, (1, "news"): 100}


def test_many_components_are_solved_independently_without_broadcast(
    spark, tight_limits
):
    components = [[[f"a{n}", f"b{n}"], [f"a{n}"]] for n in range(400)]
    memberships = [
        *(sources for component in components for sources in component),
        *[["hot"]] * 400,
    ]
    rows = [
        (doc_id, "two words", sources) for doc_id, sources in enumerate(memberships)
    ]
    docs_df = create_local_table(
        spark, rows, "doc_id long, text string, tags array<string>"
    )
    weights = {source: 1 for sources in memberships for source in sources} | {
        "hot": 400
    }

    mixture = mix_sources(docs_df, col("tags"), weights, max_patterns=2)
    assignments = dict(mixture.documents.select("doc_id", "charged_to").collect())
    assert assignments == {
        doc_id: sources[-1:] for doc_id, sources in enumerate(memberships)
    }
    flow_by_source = dict(mixture.quotas.select("source", "routed").collect())
    assert flow_by_source == {source: 2 * weight for source, weight in weights.items()}


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs_df = spark.range(200).selectExpr("id AS doc_id", "'a b' AS text")

    def sample_doc_ids(df, seed):
        mixture = mix_sources(df, array(lit("all")), dict(all=1), 0.5, seed=seed)
        return {row.doc_id for row in mixture.documents.where("copies = 1").collect()}

    baseline_ids = sample_doc_ids(docs_df, 0)
    assert len(baseline_ids) == 100
    assert (
        baseline_ids
        == sample_doc_ids(docs_df.repartition(5), 0)
        != sample_doc_ids(docs_df, 1)
    )
