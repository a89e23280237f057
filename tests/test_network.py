"""Compare the graph algorithms with reference implementations on an in-memory graph."""

import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import spark_partition_id

from grantbook.network import brokerage, groups, influence, queries, ties
from grantbook.network.graph import InventorGraph
from grantbook.session import run_concurrently
from tests.support import assert_same_rows, expected_rows, frame, collect_rows


def links_of(spark, teams):
    rows = [
        (f"p{i}", 2020, inventor) for i, team in enumerate(teams) for inventor in team
    ]
    return frame(spark, rows, "patent_id STRING, year INT, inventor_id STRING")


def shared_patents(teams):
    weights = {inventor: Counter() for team in teams for inventor in team}
    for team in teams:
        for src, dst in itertools.permutations(team, 2):
            weights[src][dst] += 1
    return weights


def hop_distances(start, weights):
    hops, queue = {start: 0}, [start]
    for node in queue:
        for neighbor in weights[node].keys() - hops.keys():
            hops[neighbor] = hops[node] + 1
            queue.append(neighbor)
    return hops


@pytest.fixture(scope="module")
def teams():
    """Random teams, a hub, a large team, a long chain, an isolated pair and two solo inventors."""
    rng = random.Random(11)
    inventors = [f"i{i}" for i in range(60)]
    sampled = [rng.sample(inventors, rng.choice([1, 2, 2, 3, 5])) for _ in range(35)]
    hub = [["É", inventor] for inventor in inventors[:14]]
    chain = itertools.pairwise(["i0", *(f"t{i}" for i in range(13))])
    return [
        *sampled,
        *sampled[:6],
        *hub,
        inventors[35:],
        *chain,
        ["𝑘", "Ｚ"],
        ["a"],
        *[["solo"]] * 9,
    ]


@pytest.fixture(scope="module")
def graph(spark, teams):
    return InventorGraph.of(links_of(spark, teams).drop("year"))


def test_components(graph, teams):
    weights = shared_patents(teams)
    distances = {node: hop_distances(node, weights) for node in weights}
    expected = [
        (node, min(reachable), len(reachable)) for node, reachable in distances.items()
    ]
    assert_same_rows(groups.components(graph), expected)


def test_pagerank(graph, teams):
    weights = shared_patents(teams)
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(20):
        dangling = sum(scores[node] for node in weights if not weights[node]) / len(
            weights
        )
        contribs = {
            node: sum(
                scores[src] * n / weights[src].total() for src, n in neighbors.items()
            )
            for node, neighbors in weights.items()
        }
        scores = {
            node: 0.15 / len(weights) + 0.85 * (c + dangling)
            for node, c in contribs.items()
        }
    expected = [(node, len(weights[node]), score) for node, score in scores.items()]
    assert_same_rows(influence.pagerank(graph, iterations=20, damping=0.85), expected)


def test_brokerage(graph, teams):
    weights, expected = shared_patents(teams), []
    for node, neighbors in weights.items():
        closed = [
            src in weights[dst] for src, dst in itertools.combinations(neighbors, 2)
        ]
        clustering_coeff = sum(closed) / len(closed) if closed else None
        expected.append(
            (node, len(neighbors), sum(closed), closed.count(False), clustering_coeff)
        )
    assert_same_rows(brokerage.compute_brokerage(graph), expected)


def test_distance_to_leaders(graph, teams):
    weights = shared_patents(teams)
    patent_counts = Counter(itertools.chain(*teams))
    leaders = sorted(patent_counts, key=lambda node: (-patent_counts[node], node))[:5]
    distances = {leader: hop_distances(leader, weights) for leader in leaders}
    expected = []
    for node in weights:
        candidates = [
            (hops[node], leader) for leader, hops in distances.items() if node in hops
        ]
        expected.append((node, *min(candidates, default=(None, None))))
    assert max(hops or 0 for _, hops, _ in expected) > 3 * influence.STEPS_PER_QUERY
    assert_same_rows(influence.distance_to_leaders(graph, leaders=5), expected)


@pytest.mark.parametrize("small_team", [2, ties.SMALL_TEAM])
def test_recommendations_match_brute_force(spark, teams, monkeypatch, small_team):
    monkeypatch.setattr(ties, "SMALL_TEAM", small_team)
    teams = [*teams, [f"i{i}" for i in range(48, 70)]]
    strength = defaultdict(Counter)
    for team in teams:
        for src, dst in itertools.permutations(team, 2):
            strength[src][dst] += Fraction(1, len(team) - 1)

    def get_weight(src, dst):
        return round(float(strength[src][dst]), 9)

    expected = []
    for src, neighbors in strength.items():
        scores = defaultdict(float)
        for via in neighbors:
            for dst in strength[via].keys() - neighbors.keys() - {src}:
                scores[dst] = max(
                    scores[dst], get_weight(src, via) * get_weight(via, dst)
                )
        top_candidates = sorted(scores, key=lambda dst: (-scores[dst], dst))[:3]
        expected += [(src, rank, dst) for rank, dst in enumerate(top_candidates, 1)]
    assert_same_rows(ties.recommend_partners(links_of(spark, teams), 3), expected)


def test_candidate_paths_of_overlapping_teams_grow_at_most_quadratically(
    spark, as_on_a_cluster
):
    def count_rows_per_partition(size):
        inventors = [f"i{i}" for i in range(size * 3 // 2)]
        external_pairs = [
            [inventor, f"partner of {inventor}"] for inventor in inventors[::10]
        ]
        links = links_of(spark, [inventors[:size], inventors[-size:], *external_pairs])
        paths = ties.generate_candidate_paths(ties.rank_neighbors(links), 5)
        return [
            row["count"]
            for row in paths.groupBy(spark_partition_id()).count().collect()
        ]

    smaller, larger = run_concurrently(
        spark, count_rows_per_partition, [100, 200]
    ).values()
    assert sum(larger) < 4.1 * sum(smaller)
    assert max(larger) < 0.2 * sum(larger)


def test_recommendation_hits_are_comparable_to_common_neighbors_baseline(
    spark, corpus_dir
):
    train_teams = defaultdict(list)
    holdout_teams = defaultdict(list)
    for patent, inventor, year in expected_rows(corpus_dir, "inventor_links"):
        (train_teams if year <= 2022 else holdout_teams)[patent].append(inventor)
    train = shared_patents(train_teams.values())
    holdout = shared_patents(holdout_teams.values())

    baseline_hits = 0
    for inventor, neighbors in train.items():
        common_counts = Counter(dst for via in neighbors for dst in train[via])
        candidates = common_counts.keys() - neighbors.keys() - {inventor}
        top_candidates = sorted(candidates, key=lambda dst: (-common_counts[dst], dst))[
            :5
        ]
        baseline_hits += sum(dst in holdout.get(inventor, ()) for dst in top_candidates)

    recommendations = collect_rows(queries.recommend_collaborators(spark, corpus_dir))
    assert all(
        dst in train and dst not in train[src] for src, _, dst in recommendations
    )
    hits = sum(dst in holdout.get(src, ()) for src, _, dst in recommendations)
    assert hits >= 0.9 * baseline_hits > 100


def test_recovers_planted_communities_despite_bridges_and_large_team(spark):
    rng = random.Random(12)
    planted = [[f"{prefix}{i}" for i in range(6)] for prefix in "abcde"]
    patents = [rng.sample(team, 3) for team in planted for _ in range(14)]
    bridges = [[left[0], right[0]] for left, right in itertools.pairwise(planted)]
    links = links_of(
        spark, [*patents, *bridges, list(itertools.chain(*planted)), ["solo"]]
    )
    expected = [(inventor, team[0], 6) for team in planted for inventor in team]
    actual = groups.communities(InventorGraph.of(links.drop("year")))
    assert_same_rows(actual, [*expected, ("solo", "solo", 1)])


def test_corpus_communities_have_high_modularity(spark, corpus_dir):
    assignments = collect_rows(queries.inventor_communities(spark, corpus_dir))
    community = {inventor: label for inventor, label, _ in assignments}
    internal_weight, degrees = 0, Counter()
    for src, dst, _, strength, _ in expected_rows(corpus_dir, "coinventor_pairs"):
        internal_weight += 2 * strength * (community[src] == community[dst])
        degrees[community[src]] += strength
        degrees[community[dst]] += strength
    expected_fraction = sum(
        (degree / degrees.total()) ** 2 for degree in degrees.values()
    )
    assert internal_weight / degrees.total() - expected_fraction > 0.85
