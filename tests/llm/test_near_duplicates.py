"""Tests for near-duplicate detection against a brute-force all-pairs reference."""

import re
from itertools import combinations
from random import Random

import pytest

from growthflow.llm import queries, set_join
from growthflow.llm.components import connected_components
from growthflow.llm.lsh_forest import Forest
from growthflow.llm.minhash import fingerprint
from growthflow.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from growthflow.operators import joins
from tests.llm.corpus import make_docs, mutate_text, edge_case_rows, prose, run_sql
from tests.support.comparisons import assert_same_table
from tests.support.rows import make_df, sort_rows, collect_sorted_rows


def make_shingles(text, size):
    words = re.findall(rb"\S+", (text or "").encode().lower())
    return {
        tuple(words[n : n + size])
        for n in range(max(1, len(words) - size + 1))
        if words
    }


def is_similar(left, right):
    return bool(left) and 100 * len(left & right) >= 80 * len(left | right)


def reference_components(edges):
    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(node, ()) for node in edge))
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force(rows, shingle_size):
    shingle_sets = [
        (doc_id, make_shingles(text, shingle_size)) for doc_id, text in rows
    ]
    sets_with_id = [entry for entry in shingle_sets if entry[0] is not None]
    edges = [
        (a, b) for (a, x), (b, y) in combinations(sets_with_id, 2) if is_similar(x, y)
    ]
    component_ids = reference_components(edges)
    return sort_rows(
        (i, len(s), component_ids.get(i, i), component_ids.get(i, i) == i)
        for i, s in shingle_sets
    )


def numbered_words(numbers):
    return " ".join(f"w{n}" for n in numbers)


@pytest.mark.parametrize(
    ("size", "forest"),
    [(2, Forest()), (5, Forest(leaf_size=2, max_sorted=16))],
    ids=["2", "5"],
)
def test_groups_match_brute_force(size, forest):
    dense_cluster = [
        mutate_text(prose("crowd", 200), n, n % (32 // size)) for n in range(300)
    ]
    boilerplate = [f"{prose('licence', 40)} {prose(n, n % 15)}" for n in range(120)]
    chain = [numbered_words(range(start, start + 100)) for start in range(0, 200, 8)]
    texts = [
        *dense_cluster,
        *boilerplate,
        *chain,
        *map(prose, range(40)),
        "Word",
        "wORD\n",
        "É",
        "é",
        "",
    ]
    Random(1).shuffle(texts)
    rows = [
        *enumerate(texts),
        *edge_case_rows(),
        (900, prose("other")),
        (901, prose("no id")),
    ]
    actual = find_near_duplicates(make_docs(rows), size, forest=forest)
    assert collect_sorted_rows(actual) == brute_force(rows, size)


def test_keeps_one_row_per_group_with_inclusive_threshold():
    at_threshold = [(1, numbered_words(range(80))), (2, numbered_words(range(100)))]
    below_threshold = [
        (3, numbered_words(range(200, 279))),
        (4, numbered_words(range(200, 300))),
    ]
    docs = make_docs([*at_threshold, *below_threshold, *edge_case_rows()])
    expected = {*at_threshold[:1], *below_threshold, *edge_case_rows()} - {
        (-30, max(prose("one"), prose("other")))
    }
    deduplicated = drop_near_duplicates(docs, shingle_words=1)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated) == collect_sorted_rows(make_docs(expected))


def test_empty_input_returns_no_rows():
    assert collect_sorted_rows(drop_near_duplicates(make_docs([]))) == []


def test_sample_groups_match_reference_sql(spark, folders):
    expected = run_sql(
        folders["sample"], queries.get_reference_sql("near_duplicate_groups")
    )
    assert_same_table(
        queries.near_duplicate_groups(spark, folders["sample"]).toArrow(), expected
    )


def test_minhash_collision_rate_matches_jaccard_similarity():
    starts = [1000 * pair + shift for pair in range(60) for shift in (0, 10)]
    texts = [numbered_words(range(start, start + 90)) for start in starts]
    signatures_df = make_docs(enumerate(texts)).select(
        "doc_id", fingerprint("text", 1, 160)["signature"]
    )
    signatures = [signature for _, signature in collect_sorted_rows(signatures_df)]
    left = b"".join(signatures[::2])
    right = b"".join(signatures[1::2])
    for width in (1, 5):
        collisions = [
            left[n : n + width] == right[n : n + width]
            for n in range(0, len(left), width)
        ]
        assert sum(collisions) / len(collisions) == pytest.approx(0.8**width, abs=0.03)
    assert Forest().miss_probability(0.8) < 4e-6


def test_dense_region_uses_deeper_search_instead_of_all_pairs():
    forest = Forest(trees=1, min_depth=1, leaf_size=3)
    paths = [b"\0\0", b"\0\1", b"\0\2", b"\1\0", b"\1\1", b"\2\0"]
    rows = [(n, 10, b"r" + path + bytes(5)) for n, path in enumerate(paths)]
    signatures = make_df("doc_id bigint, n_shingles bigint, signature binary", rows)
    pairs = collect_sorted_rows(
        forest.neighbours(forest.regions(signatures)), "first", "second"
    )
    assert pairs == [(0, 1), (0, 2), (1, 2), (2, 3), (3, 4), (4, 5)]


def test_exact_similarity_join_connects_all_similar_groups(spark):
    rng = Random(5)
    group_by_doc = {n: rng.randrange(300) if n % 9 else 0 for n in range(400)}
    shingle_sets = {
        n: set(rng.sample(range(16), rng.randint(1, 12))) for n in group_by_doc
    }
    rows = [(n, group_by_doc[n], list(shingle_sets[n])) for n in shingle_sets]
    shingles_df = spark.createDataFrame(
        rows, "doc_id long, group long, shingles array<long>"
    )
    edges = collect_sorted_rows(set_join.find_cross_group_edges(shingles_df, 80))

    def compute_group_components(pairs):
        return reference_components(
            g for p in pairs if len(g := set(map(group_by_doc.get, p))) > 1
        )

    similar_pairs = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    assert {tuple(sorted(pair)) for pair in edges} <= set(similar_pairs)
    assert compute_group_components(edges) == compute_group_components(similar_pairs)


def test_dense_cluster_near_threshold_avoids_all_pairs_comparison(monkeypatch):
    pair_counts = []
    original_confirm = set_join.confirm

    def confirm_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirm(pairs, *args)

    monkeypatch.setattr(set_join, "confirm", confirm_spy)
    rows = [(n, mutate_text(prose("crowd", 150), n, n % 13)) for n in range(1000)]
    assert collect_sorted_rows(find_near_duplicates(make_docs(rows), 2)) == brute_force(
        rows, 2
    )
    assert 0 < sum(pair_counts) < 2 * len(rows)


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, 0])
def test_connected_components_on_path_star_and_random_graphs(
    monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rng = Random(2)
    edges = (
        [(n, n + 1) for n in range(12)]
        + [(299, n) for n in range(100, 299)]
        + [(50, 50)]
    )
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)] * 2
    actual = connected_components(make_df("a bigint, b bigint", [*edges, (None, 5)]))
    assert collect_sorted_rows(actual) == sorted(
        p for p in reference_components(edges).items() if p[0] != p[1]
    )
