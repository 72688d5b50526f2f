"""Test graph jobs on inputs that need many iterations, and PageRank against its exact solution."""

import numpy as np
import pytest

from routeloom.operators import graph as searches
from routeloom.plans import graph, graph_sql
from routeloom.scale import flows
from routeloom.scale.frontier import LookupTable
from tests.support import rows, fetch_sql_rows, build_stop_times, write_tables


def test_station_roots_handles_deep_chains_dangling_parents_and_cycles(spark, tmp_path):
    parents = {f"d{n}": f"d{n - 1}" for n in range(1, 70)} | {"d0": None}
    parents |= {
        "orphan": "nowhere",
        "child": "orphan",
        "self": "self",
        "tail": "c0",
        "tip": "tail",
    }
    parents |= {f"c{n}": f"c{(n + 1) % 4}" for n in range(4)}
    stops = [
        {"stop_id": stop, "parent_station": parent} for stop, parent in parents.items()
    ]
    actual = rows(graph.station_roots(spark, write_tables(tmp_path, stops=stops)))
    roots = {stop: rest for stop, *rest in actual}
    expected = {stop: ["cycle", None, None] for stop in parents}
    expected |= {f"d{n}": ["ok", "d0", n] for n in range(70)}
    expected |= {
        "orphan": ["dangling", "orphan", 0],
        "child": ["dangling", "orphan", 1],
    }
    assert roots == expected


def test_long_trip_chain_is_one_connected_component(spark, tmp_path):
    stop_times = [
        row
        for n in range(300)
        for row in build_stop_times(f"T{n}", [f"s{n:03}", f"s{n + 1:03}"])
    ]
    stop_times += build_stop_times("village", ["v2", "v1", "v2"]) + build_stop_times(
        "lone", ["w"]
    )
    actual = rows(
        graph.network_components(spark, write_tables(tmp_path, stop_times=stop_times))
    )
    chain = [(f"s{n:03}", "s000", 301) for n in range(301)]
    assert sorted(actual) == [*chain, ("v1", "v1", 2), ("v2", "v1", 2), ("w", "w", 1)]


def test_rides_from_hub_respects_trip_direction(spark, tmp_path):
    stop_times = [
        row
        for n in range(6)
        for row in build_stop_times(f"T{n}", [f"x{n}", f"s{n}", f"s{n + 1}"])
    ]
    input_dir = write_tables(tmp_path, stop_times=stop_times)
    rides = dict(rows(graph.rides_from_hub(spark, input_dir, origin="s0")))
    assert rides == {f"s{n}": n for n in range(7)} | {f"x{n}": None for n in range(6)}


def test_shortest_path_minimizes_travel_time_not_hop_count(spark, tmp_path):
    stops = [f"s{n}" for n in range(25)]
    stop_times = build_stop_times("local", stops) + build_stop_times(
        "slow", ["s0", "s24", "end"], 30
    )
    stop_times += build_stop_times("instant", ["end", "twin", "end"], 0)
    input_dir = write_tables(tmp_path, stop_times=stop_times)
    expected = {stop: 60 * n for n, stop in enumerate(stops)} | {
        "end": 54 * 60,
        "twin": 54 * 60,
    }
    assert (
        dict(rows(graph.travel_time_from_hub(spark, input_dir, origin="s0")))
        == expected
    )


def test_long_path_converges_in_few_iterations(spark, tmp_path, monkeypatch):
    stops = [f"s{n}" for n in range(400)]
    stop_times = build_stop_times("out", stops) + build_stop_times(
        "back", stops[::-1], 2
    )
    original_join, join_calls = LookupTable.join, []
    monkeypatch.setattr(
        LookupTable, "join", lambda *args: join_calls.append(1) or original_join(*args)
    )
    result_df = graph.travel_time_from_hub(
        spark, write_tables(tmp_path, stop_times=stop_times), origin="s9"
    )
    assert dict(rows(result_df)) == {
        f"s{n}": max(60 * (n - 9), 120 * (9 - n)) for n in range(400)
    }
    assert len(join_calls) <= 12


def test_shallow_search_does_not_build_shortcut_edges(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(searches, "_with_shortcuts")
    input_dir = write_tables(
        tmp_path, stop_times=build_stop_times("loop", [*"abcdefgh", "a"])
    )
    result_df = graph.travel_time_from_hub(spark, input_dir)
    assert dict(rows(result_df)) == {stop: 60 * n for n, stop in enumerate("abcdefgh")}


def test_shortcut_edges_work_with_large_edge_table(
    spark, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr(searches, "STEPS_WITHOUT_SHORTCUTS", 1)
    stop_times = build_stop_times("local", "abcde") + build_stop_times("slow", "ae", 30)
    result_df = graph.travel_time_from_hub(
        spark, write_tables(tmp_path, stop_times=stop_times), origin="a"
    )
    assert dict(rows(result_df)) == {stop: 60 * n for n, stop in enumerate("abcde")}


@pytest.mark.parametrize("job", [graph.stop_importance])
def test_stop_importance_matches_exact_pagerank(data_dir, result):
    edges = [(src, dst) for src, dst, _ in fetch_sql_rows(data_dir, graph_sql.LINKS)]
    index = {
        stop: n
        for n, stop in enumerate(sorted({stop for edge in edges for stop in edge}))
    }
    scores = dict(rows(result))
    assert scores.keys() == index.keys()
    if num_stops := len(index):
        adjacency = np.zeros((num_stops, num_stops))
        for src, dst in edges:
            adjacency[index[dst], index[src]] = 1
        adjacency[:, adjacency.sum(axis=0) == 0] = 1
        exact = np.linalg.solve(
            np.eye(num_stops) - 0.85 * adjacency / adjacency.sum(axis=0),
            np.full(num_stops, 0.15 / num_stops),
        )
        assert np.abs(exact - [scores[stop] for stop in index]).sum() < 5e-8
        assert sum(scores.values()) == pytest.approx(1, abs=1e-12)


def test_stop_importance_shuffles_blocks_and_splits_hub_edges(
    spark, tmp_path, monkeypatch
):
    num_stops = 400
    edges = {(0, n) for n in range(1, num_stops)} | {
        (n, n // 2) for n in range(1, num_stops - 50)
    }
    edges |= {(n, n + 1) for n in range(num_stops - 50)}
    stop_times = [
        row
        for src, dst in edges
        for row in build_stop_times(f"{src}>{dst}", [str(src), str(dst)])
    ]
    original_step, first_step_stats = flows._step, {}

    def spy_step(messages, tiles, in_full):
        output_df = original_step(messages, tiles, in_full)
        if not first_step_stats:
            first_step_stats.update(
                rows=output_df.count(), slices=tiles.select("slice").distinct().count()
            )
        return output_df

    monkeypatch.setattr(flows, "LINKS_PER_SLICE", 300)
    monkeypatch.setattr(flows, "_step", spy_step)
    scores = dict(
        rows(
            graph.stop_importance(spark, write_tables(tmp_path, stop_times=stop_times))
        )
    )
    assert first_step_stats["rows"] < len(edges) / 10
    assert first_step_stats["slices"] > 1

    adjacency = np.zeros((num_stops, num_stops))
    for src, dst in edges:
        adjacency[dst, src] = 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    exact = np.linalg.solve(
        np.eye(num_stops) - 0.85 * adjacency / adjacency.sum(axis=0),
        [0.15 / num_stops] * num_stops,
    )
    assert np.abs(exact - [scores[str(n)] for n in range(num_stops)]).sum() < 5e-8
