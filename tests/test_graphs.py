"""Test chain roots, connected components and outage groups against brute-force results."""

import random
from collections import Counter
from datetime import date
from itertools import combinations, pairwise

import pytest

from meterproof.frames import create_small_df
from meterproof.operators import graphs, sites
from meterproof.rules import DEFAULT_RULES
from tests.support import (
    make_timestamp,
    meter,
    collect_sorted_rows,
    make_hes_rows,
    sources,
)


def compute_reference_components(edges) -> dict:
    components: dict = {}
    for src, dst in edges:
        if src != dst and None not in (src, dst):
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_find_roots_handles_deep_chains_and_cycles(spark, scratch):
    parents = {0: None, **{node: node - 1 for node in range(1, 140)}}
    parents |= {leaf: 70 for leaf in range(200, 260)}
    parents |= {
        300: 300,
        301: 300,
        310: 311,
        311: 310,
        400: 463,
        **{node: node - 1 for node in range(401, 480)},
    }
    expected = [(node, 0, node) for node in range(140)] + [
        (leaf, 0, 71) for leaf in range(200, 260)
    ]
    expected += [(node, None, None) for node in sorted(parents) if node >= 300]
    edges_df = create_small_df(spark, parents.items(), "node int, parent int")
    assert collect_sorted_rows(graphs.find_roots(edges_df, scratch)) == expected


def test_connected_components_of_path_star_and_random_graphs(spark, scratch):
    rng = random.Random(2)
    edges = [*pairwise(rng.sample(range(200), 200)), *pairwise(range(200, 270))]
    edges += [(999, leaf) for leaf in range(300, 600)]
    edges += [(rng.randrange(600, 800), rng.randrange(600, 800)) for _ in range(150)]
    edges += [(900, 900), (901, None), (None, None), *edges[:20]]
    result_df = graphs.connected_components(
        create_small_df(spark, edges, "one int, another int"), scratch
    )
    assert collect_sorted_rows(result_df) == sorted(
        compute_reference_components(edges).items()
    )


@pytest.mark.parametrize("steps_per_silence", [0, 1000])
@pytest.mark.parametrize("meters, silences, most_each", [(60, 14, 3), (9, 60, 12)])
def test_outage_groups_match_brute_force_with_many_meters_or_many_outages(
    spark, scratch, monkeypatch, meters, silences, most_each, steps_per_silence
):
    monkeypatch.setattr(sites, "_STEPS_PER_SILENCE", steps_per_silence)
    rng = random.Random(meters)
    outages_by_meter = {
        f"M{i}": set(rng.sample(range(1, silences), rng.randint(1, most_each)))
        for i in range(meters)
    }
    # One outage affects a third of the fleet, but a single shared outage is not enough to link meters.
    for meter_id in list(outages_by_meter)[::3]:
        outages_by_meter[meter_id].add(0)
    hes = []
    for meter_id, outages in outages_by_meter.items():
        hours = set(range(3 * silences)) - {3 * outage + 1 for outage in outages}
        hes += make_hes_rows(
            meter_id, (make_timestamp(date(2026, 5, 1), hour) for hour in hours)
        )
    groups = compute_reference_components(
        pair
        for pair in combinations(outages_by_meter, 2)
        if len(outages_by_meter[pair[0]] & outages_by_meter[pair[1]]) >= 2
    )
    group_sizes = Counter(groups.values())
    assert 0 < len(groups) < meters
    inputs = sources(spark, map(meter, outages_by_meter), hes)
    result_df = sites.shared_outage_groups(
        inputs.registry, inputs.hes, DEFAULT_RULES, scratch
    )
    assert collect_sorted_rows(result_df) == sorted(
        (meter_id, group_id, group_sizes[group_id])
        for meter_id, group_id in groups.items()
    )


@pytest.mark.parametrize("silences", [20, 320])
def test_edge_count_scales_linearly_with_shared_outages(
    spark, scratch, monkeypatch, silences
):
    edge_counts = []

    def spy_connected_components(edges_df, scratch_space):
        edge_counts.append(edges_df.count())
        return graphs.connected_components(edges_df, scratch_space)

    monkeypatch.setattr(sites, "connected_components", spy_connected_components)
    meter_ids = [f"M{i:02}" for i in range(30)]
    timestamps = [
        make_timestamp(date(2026, 5, 1), 3 * step) for step in range(silences + 1)
    ]
    inputs = sources(
        spark,
        map(meter, meter_ids),
        [row for meter_id in meter_ids for row in make_hes_rows(meter_id, timestamps)],
    )
    result_df = sites.shared_outage_groups(
        inputs.registry, inputs.hes, DEFAULT_RULES, scratch
    )
    assert (
        collect_sorted_rows(result_df)
        == [(meter_id, "M00", 30) for meter_id in meter_ids]
        and sum(edge_counts) <= 30 * silences
    )


def test_incidental_overlaps_with_large_group_avoid_pairwise_expansion(
    spark, scratch, monkeypatch
):
    edge_counts = []

    def spy_connected_components(edges_df, scratch_space):
        edge_counts.append(edges_df.count())
        return graphs.connected_components(edges_df, scratch_space)

    monkeypatch.setattr(sites, "connected_components", spy_connected_components)
    outages = range(0, 8000, 100)
    outages_by_meter = {f"M{i:02}": {*outages, 100 * i + 50} for i in range(30)}
    # Each outage also affects an unrelated meter, which shares its second outage with one other unrelated meter.
    outages_by_meter |= {
        f"S{outage}": {outage, outage // 200 * 200 + 1} for outage in outages
    }
    # Only "Linked" joins the group: "Near" shares two outages with the group, but at most one with any member.
    outages_by_meter |= {"Linked": {0, 7900}, "Near": {50, 150}}
    rows = [
        (meter_id, start, start + 1)
        for meter_id, starts in outages_by_meter.items()
        for start in starts
    ]
    result_df = sites.group_by_silences(
        create_small_df(spark, rows, "mtr_number string, earlier long, later long"),
        scratch,
    )
    groups = compute_reference_components(
        pair
        for pair in combinations(outages_by_meter, 2)
        if len(outages_by_meter[pair[0]] & outages_by_meter[pair[1]]) >= 2
    )
    assert (
        collect_sorted_rows(result_df) == sorted(groups.items()) and len(groups) == 31
    )
    assert sum(edge_counts) <= 2 * len(rows)
