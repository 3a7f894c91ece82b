"""Grouping of meters by replacement links or by shared outages (silences, i.e. gaps between readings)."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterproof.days import Days
from meterproof.folders import Scratch
from meterproof.frames import METER_DAY_KEYS, union_all
from meterproof.functions import clock
from meterproof.functions.predicates import is_incomplete
from meterproof.operators import bitmaps, counts, feeds
from meterproof.operators.graphs import connected_components, find_roots
from meterproof.operators.skew import join_lookup, splittable_join, with_group_total
from meterproof.rules import Rules
from meterproof.sources.tables import Sources

_SILENCE_KEY = ["earlier", "later"]
# Above this many estimated steps per silence, a group-level search prunes the input to the exhaustive search.
_STEPS_PER_SILENCE = 8


def replacement_chains(registry: DataFrame, scratch: Scratch) -> DataFrame:
    """Trace every registered meter back to the first meter at its site, setting ``looped`` if it hits a cycle.

    Only registered meters count as predecessors. If there are several, the lowest meter number is used.
    """
    entries = registry.filter(F.col("mtr_number").isNotNull())
    meters = entries.select(F.col("mtr_number").alias("node"))
    replacement_links = entries.select(
        F.col("mtr_number").alias("node"), F.col("replaces_mtr_number").alias("parent")
    )
    valid_links = join_lookup(
        replacement_links.dropna().distinct(),
        meters.distinct().toDF("parent"),
        ["parent"],
    )
    parents = (
        union_all(valid_links, meters)
        .groupBy("node")
        .agg(F.min("parent").alias("parent"))
    )
    return find_roots(parents, scratch).select(
        F.col("node").alias("mtr_number"),
        F.col("root").alias("first_meter"),
        "hops",
        F.col("root").isNull().alias("looped"),
    )


def find_exceptions_explained_by_swaps(
    sources: Sources, rules: Rules, scratch: Scratch, days: Days | None = None
) -> DataFrame:
    """For flagged meters that share a site, check whether the site's combined intervals complete the day.

    A site is a connected component of meter numbers linked by replacements, registered or not, and is
    identified by its lowest meter number.
    """
    links = sources.registry.select("mtr_number", "replaces_mtr_number")
    sites = connected_components(links, scratch).toDF("mtr_number", "site")
    site_bitmaps = scratch.keep(
        join_lookup(
            bitmaps.build_combined_bitmaps(sources, rules, days), sites, ["mtr_number"]
        )
    )
    site_counts = (
        bitmaps.merge(site_bitmaps.select("read_date", "site", "anchor", "mdm_bits"))
        .groupBy("read_date", "site")
        .agg(counts.count_mdm_intervals(rules).alias("site_cnt"))
    )
    flagged = counts.aggregate_by_meter_day(site_bitmaps, rules, "site").filter(
        "flagged"
    )
    return (
        splittable_join(
            counts.filter_active_meters(flagged, sources.registry, rules),
            site_counts,
            ["read_date", "site"],
        )
        .withColumn("explained", ~is_incomplete(F.col("site_cnt"), rules))
        .select(*METER_DAY_KEYS, "site", "blp_cnt", "site_cnt", "explained")
    )


def _find_silences(readings: DataFrame, shortest: int, longest: int) -> DataFrame:
    """Find gaps of ``shortest`` to ``longest`` microseconds between a meter's consecutive readings.

    ``earlier`` and ``later`` bound each gap. No such gap fits inside a time bucket of width ``shortest``,
    so only the first and last timestamp of each bucket are needed.
    """
    return (
        readings.groupBy("mtr_number", clock.floor_to("micros", shortest))
        .agg(F.min("micros").alias("later"), F.max("micros").alias("last"))
        .withColumn(
            "earlier",
            F.lag("last").over(Window.partitionBy("mtr_number").orderBy("later")),
        )
        .filter((F.col("later") - F.col("earlier")).between(shortest, longest))
        .select("mtr_number", "earlier", "later")
    )


def _link_by_consecutive_silences(shared_silences: DataFrame) -> DataFrame:
    """Link each meter to the lowest-numbered meter with the same two consecutive silences.

    Produces at most one link per silence. Silences are ordered by descending meter count, so that
    coincidental ones don't separate those caused by a shared communication link.
    """
    previous_silence = F.lag(F.struct(*_SILENCE_KEY)).over(
        Window.partitionBy("mtr_number").orderBy(F.desc("meters"), "earlier")
    )
    silence_pairs = shared_silences.withColumn("before", previous_silence).filter(
        F.col("before").isNotNull()
    )
    links = with_group_total(
        silence_pairs,
        [*_SILENCE_KEY, "before"],
        ["mtr_number"],
        "least",
        F.col("mtr_number"),
        F.min,
    )
    return links.select("mtr_number", "least")


def _filter_cross_group_silences(
    labelled_silences: DataFrame, *extra_keys: str
) -> DataFrame:
    """Keep the silences shared by meters in different groups, since only those can still merge groups."""
    keys = [*_SILENCE_KEY, *extra_keys]
    cross_group_keys = (
        labelled_silences.groupBy(*keys)
        .agg((F.min("group") != F.max("group")).alias("mixed"))
        .filter("mixed")
    )
    return splittable_join(labelled_silences, cross_group_keys, keys, "left_semi")


def _filter_repeatedly_shared_silences(silences: DataFrame) -> DataFrame:
    """Keep the silences shared by multiple ``meters``, for meters that have multiple such ``silences``."""
    with_meter_counts = with_group_total(
        silences.select("mtr_number", *_SILENCE_KEY),
        _SILENCE_KEY,
        ["mtr_number"],
        "meters",
        F.lit(1),
    )
    silences_per_meter = F.count("*").over(Window.partitionBy("mtr_number"))
    return (
        with_meter_counts.filter("meters > 1")
        .withColumn("silences", silences_per_meter)
        .filter("silences > 1")
    )


def _link_by_shared_silence_pairs(silences: DataFrame, scratch: Scratch) -> DataFrame:
    """Return enough links to connect all meters that share two silences, without listing all pairs per silence.

    Two meters and two silences form a 4-cycle in the bipartite meter-silence graph. Each cycle is found once,
    from its highest-degree node (Chiba and Nishizeki, 1985), by following two-hop paths through lower-degree
    nodes only. A silence shared by a million meters thus costs a million short paths, and a meter with many
    silences is a start node rather than an intermediate one.
    """
    silence_key = _SILENCE_KEY
    meter_key = ["mtr_number"]
    shared_silences = _filter_repeatedly_shared_silences(silences)

    def build_node(degree_col: str, *key_cols: str) -> Column:
        fields = (
            F.when(F.lit(name in key_cols), F.col(name)).alias(name)
            for name in meter_key + silence_key
        )
        return F.struct(F.col(degree_col).alias("degree"), *fields)

    edges = scratch.keep(
        shared_silences.select(
            build_node("silences", *meter_key).alias("middle"),
            build_node("meters", *silence_key).alias("end"),
        )
    )
    symmetric_edges = edges.union(edges.select("end", "middle"))
    two_hop_paths = (
        symmetric_edges.filter(F.col("end") > F.col("middle"))
        .withColumnRenamed("end", "start")
        .join(symmetric_edges, "middle")
        .filter(F.col("end") < F.col("start"))
        .select("start", "end", F.col("middle.mtr_number").alias("through"))
    )
    meter_pairs = (
        two_hop_paths.filter(F.col("through").isNull())
        .groupBy(
            F.col("start.mtr_number").alias("one"),
            F.col("end.mtr_number").alias("another"),
        )
        .count()
        .filter(F.col("count") > 1)
    )
    # All meters between the same two silences are connected, so linking each to the lowest-numbered one suffices.
    paths_via_meters = two_hop_paths.filter(F.col("through").isNotNull())
    star_links = with_group_total(
        paths_via_meters,
        ["start", "end"],
        ["through"],
        "least",
        F.col("through"),
        F.min,
    )
    return meter_pairs.select("one", "another").union(
        star_links.select("through", "least")
    )


def _filter_candidate_group_silences(
    labelled_silences: DataFrame, scratch: Scratch
) -> DataFrame:
    """Prune coincidental overlaps between groups, whose meters can link only if the groups share two silences.

    The search collapses each group into a single node, regardless of its size.
    """
    group_silences = scratch.keep(
        labelled_silences.select(
            F.col("group").alias("mtr_number"), *_SILENCE_KEY
        ).distinct()
    )
    group_components = connected_components(
        _link_by_shared_silence_pairs(group_silences, scratch), scratch
    ).toDF("group", "circle")
    return _filter_cross_group_silences(
        scratch.keep(splittable_join(labelled_silences, group_components, ["group"])),
        "circle",
    )


def group_by_silences(silences: DataFrame, scratch: Scratch) -> DataFrame:
    """Group meters that share at least two silences, identifying each ``group`` by its lowest meter number.

    ``silences`` should already be materialized. Meters on the same communication link have their silences in
    the same order, so matching consecutive silences connects them at linear cost. The exhaustive search then
    needs only the silences that span several of those groups.
    """
    shared_silences = scratch.keep(_filter_repeatedly_shared_silences(silences))
    groups = connected_components(
        _link_by_consecutive_silences(shared_silences), scratch
    ).toDF("mtr_number", "group")
    labelled_silences = shared_silences.join(groups, "mtr_number", "left").withColumn(
        "group", F.coalesce("group", "mtr_number")
    )
    cross_group_silences = scratch.keep(_filter_cross_group_silences(labelled_silences))
    estimated_steps = cross_group_silences.agg(
        F.avg(F.least("meters", "silences"))
    ).first()[0]
    if estimated_steps is None:
        return groups
    if estimated_steps > _STEPS_PER_SILENCE:
        cross_group_silences = scratch.keep(
            _filter_candidate_group_silences(cross_group_silences, scratch)
        )
    links = groups.union(_link_by_shared_silence_pairs(cross_group_silences, scratch))
    return connected_components(links, scratch).toDF(*groups.columns)


def shared_outage_groups(
    registry: DataFrame,
    hes: DataFrame,
    rules: Rules,
    scratch: Scratch,
    days: Days | None = None,
    shortest: timedelta = timedelta(hours=2),
    longest: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Group active meters that share at least two outages with identical start and end times."""
    silences = _find_silences(
        feeds.select_hes_successes(hes, rules, days),
        clock.duration_to_micros(shortest),
        clock.duration_to_micros(longest),
    )
    groups = group_by_silences(
        scratch.keep(counts.filter_active_meters(silences, registry, rules)), scratch
    )
    named_groups = groups.toDF("mtr_number", "group_name")
    return with_group_total(
        named_groups, ["group_name"], ["mtr_number"], "group_size", F.lit(1)
    )
