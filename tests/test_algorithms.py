"""Test graph, interval and similarity operators against brute-force Python implementations."""

import random
import string
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from ledgerleaf.operators import graphs
from ledgerleaf.operators.intervals import min_over_covering_intervals
from ledgerleaf.operators.similarity import generate_candidate_pairs, find_similar_pairs
from ledgerleaf.plans.transfers import transfer_account_rank
from ledgerleaf.workspace import glob_paths, get_shared_folder
from tests.support import rows_moved, collect_sorted_rows, run_sql


def reference_find_root(parents, node):
    path = [node]
    while path[-1] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    if path[-1] not in parents:
        return node, path[-1], len(path) - 1
    return node, min(path[path.index(parents[path[-1]]) :]), None


def test_find_roots_handles_long_chains_and_cycles(spark):
    rng = random.Random(1)
    parents = {node: rng.randrange(150) for node in range(140)}
    parents |= {node: node + 1 for node in range(200, 300)}
    for first_node, cycle_length in {400: 2, 500: 16, 600: 37}.items():
        nodes = rng.sample(range(first_node, first_node + 60), 60)
        parents |= dict(zip(nodes, [*nodes[1:], nodes[-cycle_length]]))
    parents = {node: parent for node, parent in parents.items() if node != parent}
    result = graphs.find_roots(
        spark.createDataFrame(parents.items(), "node INT, parent INT")
    )
    assert collect_sorted_rows(result) == [
        reference_find_root(parents, node) for node in sorted(parents)
    ]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((299, leaf) for leaf in range(200, 250)),
        (700, 700),
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    assert (
        collect_sorted_rows(
            graphs.connected_components(spark.createDataFrame(edges, "a INT, b INT"))
        )
        == expected
    )


def test_connected_components_on_linked_hubs_with_skewed_joins(spark, cluster_plans):
    leaves_a = range(100, 160)
    leaves_b = range(200, 260)
    edges = [(hub, leaf) for hub in (1, 999) for leaf in leaves_a]
    edges += [
        *((0, leaf) for leaf in leaves_b),
        (leaves_a[-1], leaves_b[-1]),
        (500, 501),
    ]
    result = graphs.connected_components(spark.createDataFrame(edges, "a INT, b INT"))
    assert collect_sorted_rows(result) == sorted(
        [(501, 500), *((n, 0) for n in (1, 999, *leaves_a, *leaves_b))]
    )


def test_earliest_arrivals_require_strictly_increasing_edge_times(spark):
    rng = random.Random(3)
    edges = [
        (rng.randrange(60), rng.randrange(60), rng.randrange(25)) for _ in range(260)
    ]
    arrivals = {0: -1, 1: -1}
    for src, dst, timestamp in sorted(edges, key=lambda edge: edge[2]):
        if arrivals.get(src, timestamp) < timestamp:
            arrivals.setdefault(dst, timestamp)
    result = graphs.earliest_arrivals(
        spark.createDataFrame(edges, "src INT, dst INT, moment BIGINT"),
        spark.createDataFrame([(0,), (1,)], "node INT"),
    )
    assert len(arrivals) > 20
    assert collect_sorted_rows(result) == sorted(arrivals.items())[2:]


def test_earliest_arrivals_limit_shuffles_and_scratch_tables_on_long_chain(spark):
    chain_edges = spark.range(26).selectExpr(
        "id AS src", "id + 1 AS dst", "id AS moment"
    )
    # These edges could improve node 2's arrival time until it is reached through the chain.
    late_edges = spark.range(100, 10_100).selectExpr(
        "id AS src", "2L AS dst", "id AS moment"
    )
    scratch_pattern = f"{get_shared_folder(spark)}/scratch-*"
    initial_table_count = len(glob_paths(spark, scratch_pattern))
    with rows_moved(spark) as metrics:
        result = graphs.earliest_arrivals(
            chain_edges.union(late_edges), spark.range(1).toDF("node")
        )
    assert collect_sorted_rows(result) == [(node + 1, node) for node in range(26)]
    assert 10_000 < metrics["shuffled"] < 11_000
    assert len(glob_paths(spark, scratch_pattern)) - initial_table_count == 4


def test_account_rank_matches_twenty_pagerank_iterations(spark, awkward, cluster_plans):
    _, transfers = run_sql(
        awkward,
        """SELECT tracct, try_cast(eftacc AS BIGINT) AS payee FROM ledger
           WHERE glsign = 'Db' AND amt > 0 AND payee <> tracct
             AND regexp_full_match(eftacc, ' *[0-9]{1,18} *')""",
    )
    nodes = sorted({node for transfer in transfers for node in transfer})
    out_degrees = Counter(payer for payer, _ in transfers)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        dangling_share = sum(
            scores[node] for node in nodes if not out_degrees[node]
        ) / len(nodes)
        contributions = defaultdict(float)
        for payer, payee in transfers:
            contributions[payee] += scores[payer] / out_degrees[payer]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * (contributions[node] + dangling_share)
            for node in nodes
        }
    payer_counts = Counter(payee for _, payee in set(transfers))

    assert len(out_degrees) < len(nodes)
    assert collect_sorted_rows(transfer_account_rank(spark, awkward)) == [
        (node, pytest.approx(scores[node], rel=1e-12), payer_counts[node])
        for node in nodes
    ]


def test_min_over_covering_intervals_matches_brute_force(spark, cluster_plans):
    rng = random.Random(4)
    spans = {
        (rng.choice([1, 1, 1, 2, 3]), *sorted(rng.choices(range(70), k=2)))
        for _ in range(500)
    }
    rows = [
        (*span, (span[2] - span[1]) * 10 + rng.randrange(150)) for span in sorted(spans)
    ]
    expected = [
        (
            key,
            low,
            high,
            min(v for k, lo, hi, v in rows if k == key and lo <= low and hi >= high),
        )
        for key, low, high, _ in rows
    ]
    intervals = spark.createDataFrame(rows, "key INT, low INT, high INT, value INT")
    assert (
        collect_sorted_rows(
            min_over_covering_intervals(intervals, "key", "low", "high", "value")
        )
        == expected
    )


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        previous_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (char_a != char_b),
                )
            )
    return row[-1]


def test_similar_pairs_match_brute_force_for_short_and_long_strings(spark):
    rng, alphabet = random.Random(5), "ABÉ 🎁"
    texts = set()
    for length in (1, 3, 12, 13, 46, 47, 48, 49, 50, 90):
        original = "".join(rng.choices(alphabet, k=length))
        for edit_count in (0, *[1] * 7, *[2] * 9, 3):
            text = original
            for _ in range(edit_count):
                pos = rng.randrange(len(text) + 1)
                text = (
                    text[:pos]
                    + rng.choice(["", "", *alphabet])
                    + text[pos + rng.randrange(2) :]
                )
            texts.add(text)
    candidate_pairs = (
        (a, b) for a, b in combinations(sorted(texts), 2) if abs(len(a) - len(b)) <= 2
    )
    expected = [
        (a, b, distance)
        for a, b in candidate_pairs
        if (distance := edit_distance(a, b)) <= 2
    ]
    assert (
        collect_sorted_rows(
            find_similar_pairs(
                spark.createDataFrame([(text,) for text in texts], "text STRING")
            )
        )
        == expected
    )


def test_long_strings_are_compared_without_truncation(spark):
    texts = ["AB" * 2500 + suffix for suffix in ("XYZ", "XQQ", "RRR")]
    actual = collect_sorted_rows(
        find_similar_pairs(
            spark.createDataFrame([(text,) for text in texts], "text STRING")
        )
    )
    assert actual == [(texts[1], texts[0], 2)]


def test_long_shared_prefix_yields_few_candidates_with_full_recall(spark):
    # Synthetic company names.
    rng = random.Random(6)
    prefix = "KOPERASI SIMPAN PINJAM MITRA USAHA BERSAMA UNIT "
    names = [
        prefix + "".join(rng.choices(string.ascii_uppercase, k=12))
        for _ in range(20_000)
    ]
    expected_pairs = set()
    for name in names[:300]:
        edited = name
        for pos in rng.sample(range(rng.choice([0, 40]), 59), 2):
            edited = (
                edited[:pos] + rng.choice(["", "1"]) + edited[pos + rng.randrange(2) :]
            )
        if edited != name:
            expected_pairs.add((min(name, edited), max(name, edited)))
            names.append(edited)
    candidates = generate_candidate_pairs(
        spark.createDataFrame(pa.table({"text": names}))
    )
    is_similar = "levenshtein(text_a, text_b, 2) >= 0"
    matches_expr = f"collect_set(struct(text_a, text_b)) FILTER (WHERE {is_similar})"
    ((candidate_count, actual_pairs),) = collect_sorted_rows(
        candidates.selectExpr("count(*)", matches_expr)
    )
    assert expected_pairs == set(actual_pairs)
    assert candidate_count < 100 * len(
        names
    )  # Brute force would compare 10,000 pairs per name.
