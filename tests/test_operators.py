"""Tests comparing reusable operators with brute-force results on small, heavily skewed datasets."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, sort_array

from talentlens.operators import graphs, merging, sequences, sizing, spelling, tagging
from talentlens.operators.cooccurrence import count_pairs
from talentlens.operators.mentions import match_answers_to_skills
from talentlens.operators.neighbours import nearest_neighbours
from talentlens.operators.quantiles import exact_quantiles
from talentlens.operators.sizing import create_local_dataframe
from talentlens.schemas import SKILL_ALIASES, SURVEY_RESPONSES
from tests import brute_force
from tests.support import assert_same_rows, rows, make_dataframe

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def chance():
    return random.Random(3)


def generate_random_words(rng, alphabet, count, max_length):
    lengths = (rng.randint(1, max_length) for _ in range(count))
    return sorted({"".join(rng.choices(alphabet, k=length)) for length in lengths})


def generate_random_sets(rng, count, num_items, max_size):
    weights = [1 / (1 + item) for item in reversed(range(num_items))]
    sizes = (rng.randint(0, max_size) for _ in range(count))
    return [
        sorted(set(rng.choices(range(num_items), weights, k=size))) for size in sizes
    ]


@pytest.mark.parametrize(
    "plan", ["many_partitions", "nothing_fits"], ids=["broadcast", "shuffled"]
)
def test_aliases_match_as_tokens_or_substrings(spark, chance, request, plan):
    request.getfixturevalue(plan)
    alphabet = "aabé😀+  .-\u00a0"
    aliases = generate_random_words(chance, alphabet, 300, 5)
    texts = ["", *generate_random_words(chance, alphabet, 150, 30)]
    documents_df = create_local_dataframe(
        spark, enumerate(texts), "id int, text string"
    )
    aliases_df = make_dataframe(
        spark, SKILL_ALIASES, [(alias, "any") for alias in aliases]
    )

    actual = set(rows(tagging.find_aliases(documents_df, aliases_df), "id", "alias"))

    expected = {
        (doc_id, alias)
        for doc_id, text in enumerate(texts)
        for alias in aliases
        if alias in (text if " " in alias else re.split(r"[\s.-]", text))
    }
    assert {pair for pair in actual if pair[1] is not None} == expected
    assert {doc_id for doc_id, _ in actual} == set(range(len(texts)))


def test_with_skills_finds_distinct_skills_throughout_long_text(spark):
    aliases = [("vlm", "Velmora"), ("velmora", "Velmora"), ("qrx server", "QRX Server")]
    texts = [
        (1, "vlm (velmora) " + "du texte " * 20_000 + "xqrx serverless"),
        (2, "velmora: non"),
    ]
    documents_df = create_local_dataframe(spark, texts, "id int, text string")
    tagged_df = tagging.with_skills(
        documents_df, make_dataframe(spark, SKILL_ALIASES, aliases)
    )
    assert dict(rows(tagged_df, "id", sort_array("skills"))) == {
        1: ["QRX Server", "Velmora"],
        2: [],
    }


def test_one_mention_per_respondent_and_skill_is_flagged_as_first(spark):
    aliases_df = make_dataframe(
        spark, SKILL_ALIASES, [("v", "V"), ("vlm", "V"), ("qrx", "Q")]
    )
    response = {
        "language_have_worked_with": "VLM;qrx; v",
        "database_have_worked_with": "v;vlm;go",
    }
    responses_df = make_dataframe(spark, SURVEY_RESPONSES, [response, response, {}])
    actual = Counter(rows(match_answers_to_skills(responses_df, aliases_df, [])))
    assert actual == {("V", True): 2, ("V", False): 6, ("Q", True): 2}


def test_upsert_updates_only_specified_columns_including_nulls(spark):
    schema = "key int, kept string, updated string"
    target_df = create_local_dataframe(spark, [(1, "a", "a"), (2, "b", "b")], schema)
    batch_df = create_local_dataframe(spark, [(2, "new", None), (3, "c", "c")], schema)
    merged_df = merging.upsert(target_df, batch_df, ["key"], ["updated"])
    assert sorted(rows(merged_df)) == [(1, "a", "a"), (2, "b", None), (3, "c", "c")]


def test_new_ids_are_unique_and_independent_of_partitioning(spark):
    def assign_ids(num_partitions):
        keys_df = spark.range(40_000, numPartitions=num_partitions).toDF("key")
        return dict(rows(merging.with_new_ids(keys_df, ["key"], lit(99))))

    ids = assign_ids(1)
    assert len(set(ids.values())) == 40_000
    assert min(ids.values()) > 99
    assert ids == assign_ids(5)


def test_has_at_most_rows_is_exact(spark):
    assert [
        sizing.has_at_most_rows(spark.range(5), limit) for limit in (0, 4, 5, 6)
    ] == [0, 0, 1, 1]


def test_ensure_min_partitions_repartitions_only_when_needed(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism + 1)
    assert sizing.ensure_min_partitions(partitioned_df) is partitioned_df
    assert (
        sizing.ensure_min_partitions(
            spark.range(100, numPartitions=1)
        ).rdd.getNumPartitions()
        == parallelism
    )


def test_runs_span_partition_boundaries_for_hot_key(spark, chance):
    states = {"hot": [0] * 400 + chance.choices([0, 0, 0, 1], k=400), "alone": [1]}
    states |= {f"key{i}": chance.choices([0, 1], k=20) for i in range(10)}
    records = [
        (key, *event) for key, series in states.items() for event in enumerate(series)
    ]
    df = create_local_dataframe(
        spark, chance.sample(records, len(records)), "key string, time int, state int"
    )

    runs_df = sequences.with_runs(df, ["key"], ["time"], "state", lambda a, b: a == b)

    expected = []
    for key, series in states.items():
        is_start = [i == 0 or series[i - 1] != state for i, state in enumerate(series)]
        expected += [
            (key, i, sum(is_start[: i + 1]), i, is_start[i]) for i in range(len(series))
        ]
    assert_same_rows(
        rows(runs_df, "key", "time", "run", "place", "opens_run"), expected
    )
    assert runs_df.filter("key = 'hot'").select("slice").distinct().count() >= 5


def test_sort_key_preserves_sort_order(spark):
    df = spark.range(500).select(F.hash("id").alias("value"))
    sorted_rows = sorted(rows(sequences.with_sort_key(df, [desc("value")], "number")))
    assert all(prev[1] > curr[1] for prev, curr in itertools.pairwise(sorted_rows))


def test_quantiles_are_exact(spark, chance):
    groups = {
        "hot": [chance.gauss(0, 1) for _ in range(900)] + [0.5] * 300,
        "one": [4.0],
    }
    groups |= {"two": [1.0, 2.0], "same": [3.0] * 10}
    records = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    probabilities = {"least": 0.0, "low": 0.25, "middle": 0.5, "high": 0.9, "most": 1.0}

    df = create_local_dataframe(spark, records, "name string, value double")
    result_df = exact_quantiles(df, ["name"], "value", probabilities)

    expected = [
        (
            name,
            len(values),
            float(np.mean(values)),
            *np.quantile(values, [*probabilities.values()]).tolist(),
        )
        for name, values in groups.items()
    ]
    assert_same_rows(rows(result_df), expected)


@pytest.mark.parametrize(
    "items", [12, 6000], ids=["few items", "more items than fit a block"]
)
def test_count_pairs_sums_basket_weights(spark, chance, items):
    baskets = [
        (chance.sample(range(items), chance.randint(0, 4)), chance.randint(1, 3))
        for _ in range(5000)
    ]
    expected = Counter()
    for basket, weight in baskets:
        expected.update(dict.fromkeys(itertools.product(basket, repeat=2), weight))
    df = create_local_dataframe(
        spark, baskets, "items array<int>, weight bigint"
    ).coalesce(1)
    assert {
        (left, right): count for left, right, count in rows(count_pairs(df))
    } == expected


def test_connected_components_handles_long_chains_and_star_graphs(spark, chance):
    chain = chance.sample(range(60), 60)
    edges = [
        *itertools.pairwise(chain),
        *((150, leaf) for leaf in range(100, 200)),
        (300, 301),
        (7, 7),
    ]
    result_df = graphs.connected_components(
        create_local_dataframe(spark, edges, "one int, other int")
    )
    component_ids = brute_force.connected_components(edges)
    assert_same_rows(
        rows(result_df), [pair for pair in component_ids.items() if pair[0] != pair[1]]
    )


def test_pagerank_redistributes_dangling_node_scores(spark):
    nodes_df = spark.range(5).toDF("node")
    edges = [(0, 1, 3), (1, 0, 1), (1, 2, 5), (2, 3, 1)]
    edges_df = create_local_dataframe(
        spark, edges, "source bigint, target bigint, weight bigint"
    )
    transition_matrix = np.array(
        [[0, 1, 0, 0, 0], [1 / 6, 0, 5 / 6, 0, 0], [0, 0, 0, 1, 0], *[[0.2] * 5] * 2]
    )
    expected = np.full(5, 0.1) @ np.linalg.pinv(np.eye(5) - 0.5 * transition_matrix)
    actual = rows(graphs.pagerank(nodes_df, edges_df, 0.5))
    assert_same_rows(actual, list(enumerate(expected.tolist())))
    assert sum(score for _, score in actual) == pytest.approx(1)


def test_single_edit_edges_yield_same_components_as_brute_force(spark, chance):
    words = generate_random_words(chance, "abcé😀", 250, 7)
    edges = rows(
        spelling.build_single_edit_edges(
            create_local_dataframe(spark, zip(words), "word string")
        )
    )
    reference_edges = [
        pair
        for pair in itertools.combinations(words, 2)
        if brute_force.edit_distance(*pair) == 1
    ]
    assert brute_force.connected_components(edges) == brute_force.connected_components(
        reference_edges
    )


@pytest.mark.parametrize("distance", [1, 2])
def test_edit_distance_join_matches_brute_force(spark, chance, distance):
    values, words = (generate_random_words(chance, "abé😀", 150, 9) for _ in range(2))
    result_df = spelling.join_within_edit_distance(
        create_local_dataframe(spark, zip(values), "value string"),
        create_local_dataframe(spark, zip(words), "word string"),
        distance,
    )
    pair_distances = {
        (*pair, brute_force.edit_distance(*pair))
        for pair in itertools.product(values, words)
    }
    assert set(rows(result_df)) == {row for row in pair_distances if row[2] <= distance}


def test_nearest_neighbours_meets_recall_threshold(spark):
    rng = np.random.default_rng(5)
    cluster_probs = rng.dirichlet(np.full(60, 0.1), 12)
    counts = np.array(
        [rng.multinomial(15, cluster_probs[i % 12]) for i in range(2400)], float
    )
    counts[:800] = counts[0]
    vectors = counts / np.linalg.norm(counts, axis=1, keepdims=True)
    records = [
        (str(i), np.flatnonzero(vector).tolist(), vector[vector > 0].tolist())
        for i, vector in enumerate(vectors)
    ]
    df = create_local_dataframe(
        spark, records, "key string, indices array<int>, values array<double>"
    )

    actual = rows(nearest_neighbours(df, 5), "key", "neighbour", "similarity")

    cosines = vectors @ vectors.T - 2 * np.eye(len(vectors))
    fifth_best = np.sort(cosines, axis=1)[:, -5]
    keys, neighbours, similarities = np.array(actual, dtype=float).T
    keys = keys.astype(int)
    neighbours = neighbours.astype(int)
    assert len(set(zip(keys, neighbours))) == len(actual)
    assert similarities == pytest.approx(cosines[keys, neighbours])
    assert np.sum(similarities >= fifth_best[keys] - 1e-9) >= 0.9 * 5 * len(vectors)
