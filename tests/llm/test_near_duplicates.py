import itertools
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from flagpost.llm import crowds, plans
from flagpost.llm.crowds import find_remaining_edges
from flagpost.llm.minhash import LSHForest, Similarity
from flagpost.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from flagpost.operators.graph import min_reachable_nodes
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    documents,
    lowercase_ascii,
    generate_text,
    split_words,
)


def get_shingles(text, width):
    words = split_words(lowercase_ascii(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_duplicates_brute_force(rows, width, threshold_pct):
    shingle_sets = [
        {hash(shingle) for shingle in get_shingles(text, width)} for _, text, _ in rows
    ]
    labels = list(range(len(rows)))
    for (a, first), (b, second) in itertools.combinations(enumerate(shingle_sets), 2):
        min_size, max_size = sorted([len(first), len(second)])
        is_candidate = (
            labels[a] != labels[b] and 100 * min_size >= threshold_pct * max_size > 0
        )
        if is_candidate and 100 * len(first & second) >= threshold_pct * len(
            first | second
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    ids_by_label = defaultdict(list)
    for label, (doc_id, _, _) in zip(labels, rows):
        ids_by_label[label] += [] if doc_id is None else [doc_id]
    return [
        (row[0], len(shingles), min(ids_by_label[label], default=None))
        for row, shingles, label in zip(rows, shingle_sets, labels)
    ]


def edited(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def generate_near_duplicate_texts():
    """Generate near-threshold variants with and without their original, an edit chain, and texts sharing a passage."""
    with_original = [
        generate_text(1, 140),
        *(edited(generate_text(1, 140), 1 + seed % 5, seed) for seed in range(200)),
    ]
    without_original = [
        edited(generate_text(2, 140), 2, seed) for seed in range(200, 350)
    ]
    edit_chain = list(
        itertools.accumulate(
            range(400, 440),
            lambda text, seed: edited(text, 3, seed),
            initial=generate_text(3, 140),
        )
    )
    with_shared_passage = [
        f"{generate_text(4, 150)} {generate_text(seed, seed % 60)}"
        for seed in range(500, 680)
    ]
    return (
        with_original
        + without_original
        + edit_chain
        + with_shared_passage
        + [generate_text(5, 30)] * 50
    )


def test_dense_clusters_near_threshold_match_brute_force(spark):
    rows = [
        (doc_id, text, "a")
        for doc_id, text in enumerate(generate_near_duplicate_texts())
    ]
    result_df = near_duplicate_classes(documents(spark, rows), Similarity(3, 0.85))
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        find_duplicates_brute_force(rows, 3, 85)
    )


def test_tiled_comparison_with_small_blocks_finds_all_components(spark):
    texts = generate_near_duplicate_texts()[::3]
    similarity = Similarity(3, 0.85)
    shingles, offsets = similarity.shingle_sets(pa.array(texts))
    shingle_sets = [
        part.tolist() for part in np.split(shingles.view(np.int64), offsets[1:-1])
    ]
    schema = "node long, component long, size long, shingles array<long>"
    members_df = spark.createDataFrame(
        [
            (n, n, len(shingle_set), shingle_set)
            for n, shingle_set in enumerate(shingle_sets)
        ],
        schema,
    )
    edges = np.array(
        find_remaining_edges(members_df, similarity, block_shingles=2048).collect()
    )
    expected = find_duplicates_brute_force(
        [(doc_id, text, "a") for doc_id, text in enumerate(texts)], 3, 85
    )
    assert min_reachable_nodes(len(texts), *edges.T).tolist() == [
        canonical_id for _, _, canonical_id in expected
    ]


def test_shared_phrase_does_not_merge_unrelated_candidate_groups(spark, monkeypatch):
    def tiles_spy(members_df, block_shingles):
        group_sizes.extend(
            row["count"] for row in members_df.groupBy("crowd").count().collect()
        )
        return original_tiles(members_df, block_shingles)

    def generate_group(group_id):
        text = " ".join(f"group{group_id}word{position}" for position in range(200))
        with_shared_phrase = [
            f"{text} phrase{phrase_id} of three"
            for phrase_id in (group_id, group_id + 1)
        ]
        return with_shared_phrase + [
            edited(text, 1, 100 * group_id + seed) for seed in range(14)
        ]

    group_sizes, original_tiles = [], crowds._tiles
    monkeypatch.setattr(crowds, "_tiles", tiles_spy)
    rows = [
        (doc_id, text, "a")
        for doc_id, text in enumerate(itertools.chain(*map(generate_group, range(8))))
    ]
    assert to_sorted_tuples(
        near_duplicate_classes(documents(spark, rows), Similarity(3, 0.85))
    ) == to_sorted_tuples(find_duplicates_brute_force(rows, 3, 85))
    assert max(group_sizes, default=0) <= 16


def test_intersection_counts_include_rare_and_frequent_shingles():
    rng = random.Random(1)
    shingle_sets = [
        {*rng.sample(range(20), 10), *rng.sample(range(20, 2000), 30)}
        for _ in range(300)
    ]
    intersection_counts = crowds._count_common_shingles(
        pa.array(map(sorted, shingle_sets))
    )
    assert all(
        intersection_counts[a, b] == len(shingle_sets[a] & shingle_sets[b])
        for a, b in itertools.permutations(range(300), 2)
    )


def test_lsh_forest_uses_longer_prefix_in_dense_regions():
    sparse = [[0, 1, 1, 1], [0, 1, 2, 2], [0, 1, 3, 3]]
    dense = [[0, 2, 1, 1], [0, 2, 1, 2], [0, 2, 2, 1], [0, 2, 2, 2]]
    keys = np.array([[0, 0, 0, 0], *sparse, *dense, [0, 3, 0, 0], [1, 3, 0, 0]])
    pairs = set(
        zip(
            *(
                part.tolist()
                for part in LSHForest(depth=3, leaf=3).neighbours(keys, least_depth=1)
            )
        )
    )
    boundary_pairs = {(0, 0, True), (9, 9, True)}
    assert (
        pairs
        == {(1, 2, False), (1, 3, False), (2, 3, False), (4, 5, True), (6, 7, True)}
        | boundary_pairs
    )


def test_minhash_match_rate_approximates_jaccard_similarity():
    texts = [generate_text(1, 400), edited(generate_text(1, 400), 30, 0)]
    forest = LSHForest(trees=200)
    first, second = forest.signatures(*Similarity(3).shingle_sets(pa.array(texts)))[
        :, :, 1:
    ]
    a, b = (get_shingles(text, 3) for text in texts)
    assert (first == second).mean() == pytest.approx(len(a & b) / len(a | b), abs=0.04)


def test_edge_case_rows_and_inclusive_threshold(spark, as_on_a_cluster):
    words = [f"w{i}" for i in range(104)]
    boundary_rows = [
        (200, " ".join(words), "a"),
        (201, " ".join(words[:84]), "a"),
        (202, " ".join(words[21:]), "a"),
    ]
    actual = to_sorted_tuples(
        near_duplicate_classes(documents(spark, EDGE_CASE_ROWS + boundary_rows))
    )
    assert actual == to_sorted_tuples(
        find_duplicates_brute_force(EDGE_CASE_ROWS + boundary_rows, 5, 80)
    )
    assert {(201, 80, 200), (202, 79, 202), (5, 1, 4), (1, 0, 1)} <= set(actual)


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    text = generate_text(1, 200)
    expected_rows = [
        (3, text, "a"),
        (3, generate_text(2, 50), "a"),
        (8, "", "a"),
        (8, "", "a"),
        (None, generate_text(3, 50), None),
    ]
    duplicate_rows = [(3, text, "a"), (None, text, "b"), (4, edited(text, 1, 0), "a")]
    assert to_sorted_tuples(
        drop_near_duplicates(documents(spark, duplicate_rows + expected_rows))
    ) == to_sorted_tuples(documents(spark, expected_rows))


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_plan_matches_brute_force(spark, sample_dir, sample_rows):
    expected = [
        (*row, row[0] == row[2])
        for row in find_duplicates_brute_force(sample_rows, 3, 85)
    ]
    assert to_sorted_tuples(
        plans.near_duplicates(spark, sample_dir)
    ) == to_sorted_tuples(expected)
