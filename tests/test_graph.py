import random
from collections import Counter
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from flagpost.analytics.networks import communities, raid_groups
from flagpost.operators.communities import bipartite_communities, sweeps
from flagpost.operators.graph import connected_components, page_rank
from flagpost.operators.layout import ROWS_PER_KEY_SETTING
from flagpost.plans.reports import author_communities
from flagpost.session import written
from tests.rows import at, create_input_df, stored
from tests.support import CLUSTER_LIKE_CONF, collect_sorted_rows, run_sql, settings


def find_connected_components(assignments) -> set[frozenset]:
    nodes_by_component = {}
    for node, component in assignments:
        nodes_by_component.setdefault(component, set()).add(node)
    return {frozenset(nodes) for nodes in nodes_by_component.values()}


@pytest.mark.parametrize("edges_per_task", ["2", "100000"])
def test_connected_components_of_long_chain_star_and_self_loop(spark, edges_per_task):
    chain = [(node, node + 1) for node in range(1500)]
    star = [(2000, leaf) for leaf in range(2001, 2600)]
    edges_df = spark.createDataFrame(
        [*chain, *star, *star, (3000, 3000)], "a long, b long"
    )
    expected = {frozenset(range(1501)), frozenset(range(2000, 2600)), frozenset([3000])}
    with settings(spark, {ROWS_PER_KEY_SETTING: edges_per_task}):
        assert (
            find_connected_components(
                collect_sorted_rows(connected_components(edges_df))
            )
            == expected
        )


def test_raids_are_linked_through_shared_members(spark):
    # Each letter is the author of one comment; uppercase marks a non-hate comment.
    authors_by_hour = ["abc", "cdeXY", "fgh", "efzXYY", "eef", "abc"]
    comments = [
        stored(
            hour * 10 + position,
            timestamp=at(hours=hour),
            user_id=user,
            service_score=-float(user.islower()),
        )
        for hour, users in enumerate(authors_by_hour)
        for position, user in enumerate(users)
    ]
    assert collect_sorted_rows(
        raid_groups(create_input_df(spark, "video_comments", comments))
    ) == [
        *[
            (user, "a", 5, 3, raid_count)
            for user, raid_count in zip("abcde", (2, 2, 3, 1, 1))
        ],
        *[(user, "f", 3, 1, 1) for user in "fgh"],
    ]


def test_page_rank_matches_power_iteration(spark, as_on_a_cluster):
    rng, num_nodes = random.Random(4), 40
    edges = {(0, node) for node in range(1, num_nodes)} | {
        (rng.randrange(25), rng.randrange(num_nodes)) for _ in range(80)
    }
    adjacency = np.zeros((num_nodes, num_nodes))
    adjacency[tuple(zip(*edges))] = 1
    adjacency[adjacency.sum(axis=1) == 0] = 1
    expected = np.full(num_nodes, 1 / num_nodes)
    for _ in range(7):
        expected = 0.15 / num_nodes + 0.85 * expected @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )
    ranks = sorted(
        collect_sorted_rows(
            page_rank(
                spark.createDataFrame(list(edges), "source long, target long"),
                iterations=7,
            )
        )
    )
    assert [rank for _, rank, _ in ranks] == pytest.approx(expected, rel=1e-12)


def test_detects_planted_communities_despite_hub_video(spark):
    rng = random.Random(5)
    authors = [
        (f"{community}{index}", community) for community in "abc" for index in range(30)
    ]
    comments = [
        stored(
            rng.getrandbits(60),
            user_id=user,
            video_id=video,
            service_score=-1.0 if community == "a" else 0.5,
        )
        for user, community in authors
        for video in [
            "viral",
            *[f"{community}-video{index}" for index in rng.sample(range(5), 3)],
        ]
    ]
    result_df = communities(create_input_df(spark, "video_comments", comments))
    actual_rows = collect_sorted_rows(
        result_df, "user_id", "community_id", "community_hate_rate"
    )
    assert find_connected_components(
        row[:2] for row in actual_rows
    ) == find_connected_components(authors)
    assert {row[1:] for row in actual_rows} == {("a0", 1.0), ("b0", 0.0), ("c0", 0.0)}


def test_sweeps_continue_until_modularity_stops_improving(spark, monkeypatch):
    def sweeps_spy(edges):
        for modularity, assignments_df in sweeps(edges):
            history.append((modularity, assignments_df))
            yield modularity, assignments_df

    history, ring_size = [], 600
    ring_edges = [
        (member, (member + offset) % ring_size, 1)
        for member in range(ring_size)
        for offset in range(3)
    ]
    monkeypatch.setattr("flagpost.operators.communities.sweeps", sweeps_spy)
    edges_df = spark.createDataFrame(
        ring_edges, "member long, item long, weight long"
    ).withColumn("item", F.xxhash64("item"))
    result_df = bipartite_communities(edges_df)
    *earlier_scores, last_score = [modularity for modularity, _ in history]
    assert (
        len(earlier_scores) > 4
        and earlier_scores == sorted(set(earlier_scores))
        and last_score <= earlier_scores[-1]
        and result_df is history[-2][1]
    )

    community_by_member = dict(collect_sorted_rows(result_df))
    community_sizes = Counter(community_by_member.values())
    neighbor_counts = [
        Counter(community_by_member[(item - offset) % ring_size] for offset in range(3))
        for item in range(ring_size)
    ]
    expected_modularity = sum(
        max(
            count - 3 * community_sizes[community_id] / ring_size
            for community_id, count in counts.items()
        )
        for counts in neighbor_counts
    ) / len(ring_edges)
    assert expected_modularity == pytest.approx(float(earlier_scores[-1]))


def generate_random_visits(spark):
    rng = random.Random(6)
    visits = {
        (f"user{rng.randrange(40)}", f"video{rng.randrange(15)}", 1) for _ in range(120)
    }
    return spark.createDataFrame(
        sorted(visits), "member string, item string, weight long"
    )


def test_sweep_materializes_no_string_columns_and_reads_cached_edges(
    spark, monkeypatch, capsys
):
    def written_spy(df):
        df.explain()
        dtypes.update(dtype for _, dtype in df.dtypes)
        return written(df)

    dtypes = set()
    sweep_iter = sweeps(generate_random_visits(spark))
    next(sweep_iter)
    monkeypatch.setattr("flagpost.operators.communities.written", written_spy)
    next(sweep_iter)
    sweep_iter.close()
    assert "string" not in dtypes and "InMemoryTableScan" in capsys.readouterr().out


def test_skew_handling_does_not_change_sweep_results(spark):
    def run_two_sweeps():
        return [
            (modularity, dict(collect_sorted_rows(assignments_df)))
            for modularity, assignments_df in islice(
                sweeps(generate_random_visits(spark)), 2
            )
        ]

    with settings(spark, CLUSTER_LIKE_CONF):
        results_with_skew_handling = run_two_sweeps()
    assert results_with_skew_handling == run_two_sweeps()


def test_communities_cover_every_author_and_exceed_modularity_threshold(
    spark, data_dir, awkward_dir
):
    actual_rows = collect_sorted_rows(
        author_communities(spark, data_dir), "user_id", "community_id", "members"
    )
    visits = collect_sorted_rows(
        run_sql(
            "SELECT DISTINCT user_id, video_id FROM video_comments", data_dir
        ).drop_null()
    )
    community_by_user = {user: community_id for user, community_id, _ in actual_rows}
    assert len(actual_rows) == len(community_by_user) and set(community_by_user) == {
        user for user, _ in visits
    }
    assert {row[1:] for row in actual_rows} == set(
        Counter(community_by_user.values()).items()
    )

    if data_dir != awkward_dir:
        community_volumes = Counter(community_by_user[user] for user, _ in visits)
        video_degrees = Counter(video for _, video in visits)
        modularity_terms = Counter()
        for (video, community_id), edge_count in Counter(
            (video, community_by_user[user]) for user, video in visits
        ).items():
            modularity_terms[video] = max(
                modularity_terms[video],
                edge_count
                - video_degrees[video] * community_volumes[community_id] / len(visits),
            )
        assert modularity_terms.total() / len(visits) > 0.42, "bipartite modularity"
