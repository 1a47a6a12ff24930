"""Test the graph operators and fuzzy ID matching against brute-force implementations."""

from itertools import pairwise, product
from random import Random
from unittest.mock import Mock

from fieldtally.operators import graphs
from fieldtally.operators.identity import fuzzy_match_ids
from fieldtally.sources.tables import read_tables
from tests.support import to_multiset, make_df, get_query_plan, write_tables

PAIR_SCHEMA = {"one": "bigint", "other": "bigint"}


def spy_on(monkeypatch, name):
    spy = Mock(wraps=getattr(graphs, name))
    monkeypatch.setattr(graphs, name, spy)
    return spy


def test_connected_components_handles_long_chain_hub_and_degenerate_edges(
    spark, monkeypatch
):
    chain_nodes = Random(1).sample(range(300), 300)
    hub_edges = [(1500, leaf) for leaf in range(1000, 2000)]
    degenerate_edges = [
        (5000, 5000),
        (5001, None),
        (None, None),
        (5003, 5002),
        (5002, 5003),
    ]
    large_star_spy = spy_on(monkeypatch, "_large_star")
    components_df = graphs.connected_components(
        make_df(
            spark, PAIR_SCHEMA, [*pairwise(chain_nodes), *hub_edges, *degenerate_edges]
        )
    )
    expected = (
        [(node, 0) for node in range(1, 300)]
        + [(node, 1000) for node in range(1001, 2000)]
        + [(5003, 5002)]
    )
    assert to_multiset(components_df) == to_multiset(expected)
    assert large_star_spy.call_count <= 12


def test_shortest_paths_match_breadth_first_search(spark, monkeypatch):
    edges = [*pairwise(range(70)), (69, 20), (3, 9), (3, 9), (100, 100), (100, 50)]
    expected = []
    for start in {src for src, _ in edges}:
        visited, frontier, depth = set(), {start}, 0
        while frontier := {dst for src, dst in edges if src in frontier} - visited:
            visited, depth = visited | frontier, depth + 1
            expected += [(start, node, depth) for node in frontier]
    join_spy = spy_on(monkeypatch, "salted_join")
    assert to_multiset(
        graphs.all_pairs_shortest_paths(make_df(spark, PAIR_SCHEMA, edges))
    ) == to_multiset(expected)
    assert join_spy.call_count <= 7


def edit_distance(left, right):
    if not left or not right:
        return len(left + right)
    if left[0] == right[0]:
        return edit_distance(left[1:], right[1:])
    return 1 + min(
        edit_distance(left[1:], right),
        edit_distance(left, right[1:]),
        edit_distance(left[1:], right[1:]),
    )


def test_fuzzy_match_finds_all_short_ids_within_one_edit(spark):
    all_ids = [
        "".join(chars)
        for length in range(5)
        for chars in product("aé\U0001f600", repeat=length)
    ]
    sample_ids = {*all_ids[::2], "AA", "É"}
    response_ids = {*all_ids, " Aa ", " ", "a\t", "Éa"}

    def normalize(text):
        return text.strip(" ").replace("A", "a")

    distances = {
        (typed_id, sample_id): edit_distance(normalize(typed_id), normalize(sample_id))
        for typed_id in response_ids - sample_ids
        for sample_id in sample_ids
    }
    response_rows = [
        {"channel": "online", "id": link_id}
        for link_id in [None, *response_ids, *response_ids]
    ]
    sample_rows = [
        {"channel": "online", "id": link_id}
        for link_id in [None, *sample_ids, *sample_ids]
    ]
    sample_rows += [{"channel": "offline", "id": link_id} for link_id in response_ids]
    matches_df = fuzzy_match_ids(
        make_df(spark, "responses", response_rows),
        make_df(spark, "sample_frame", sample_rows),
    )
    assert to_multiset(matches_df) == to_multiset(
        ("online", *pair, distance, 2)
        for pair, distance in distances.items()
        if distance <= 1
    )


def test_fuzzy_match_does_not_broadcast_patterns_even_for_small_inputs(spark, tmp_path):
    tables = {
        "responses": [{"channel": "online", "id": "panel-04711"}],
        "sample_frame": [
            {"channel": "online", "id": link_id}
            for link_id in ("panel-04712", "panel-99999")
        ],
    }
    matches_df = fuzzy_match_ids(
        *read_tables(spark, write_tables(tmp_path, tables), *tables)
    )
    assert to_multiset(matches_df) == to_multiset(
        [("online", "panel-04711", "panel-04712", 1, 1)]
    )
    assert "BroadcastExchange" not in get_query_plan(matches_df)
