"""Exact nearest-neighbour join within series.

Distance is Euclidean over the unscaled datetime fields of ``time``: month, day, hour, minute and
second. Ties go to the smaller ``seq``. Rows that need neighbours are targets; rows with a non-null
value are donors.

The strategy depends on the size of the series. Nearly every series fits in a single task. Larger
ones have their targets and donors hashed into shards, and every target shard is searched against
each of a bounded number of donor shards. Series beyond that bound (``_crowded``) are partitioned
into tiles: each target first searches its own tile to get an upper bound on the search radius, then
the donors it needs from other tiles within that radius are replicated to its tile. Nothing is
capped or sampled, so all three strategies return the same neighbours.
"""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, isnotnull, lit, row_number

from panelspark import settings
from panelspark.functions.calendar import datetime_fields
from panelspark.functions.columns import to_aliased_columns, quoted
from panelspark.operators.neighbour_search import (
    AXES,
    BLOCK_COLUMNS,
    BLOCK_SIZES,
    NEIGHBOURS_FIELD,
    UNBOUNDED_RADIUS,
    lent_donors,
    with_neighbours,
    with_tiles,
)
from panelspark.operators.skew import LookupTable, join_lookup
from panelspark.operators.sorted_groups import map_sorted_groups, extend_schema
from panelspark.study import SERIES_KEYS
from panelspark.workspace import materialize

# Each donor shard yields candidates for every target, so tiling is cheaper above this many shards.
_DONOR_SHARDS_FOR_FEW_TARGETS = 32

_POINT_KEYS = [*SERIES_KEYS, *AXES]
_TILE_KEYS = [*SERIES_KEYS, "_tile"]
_SHARD_KEYS = ["_target_shard", "_donor_shard"]


def find_nearest_readings(
    readings: DataFrame,
    is_target: Column,
    k: int,
    ignored_fields: Collection[str] = (),
    role_counts: DataFrame | None = None,
) -> DataFrame:
    """Return the rows matching ``is_target``, each with the ``k`` nearest donors in its series.

    ``neighbours`` lists ``(distance, seq, value)`` nearest first, with squared distances, and is
    shorter if the series has fewer than ``k`` donors. A target with a value is one of its own
    donors. Datetime fields in ``ignored_fields``, such as ``second``, are left out of the distance.

    Pass ``role_counts``, the ``targets`` and ``donors`` counts per series, to avoid recomputing them.
    """
    coord_cols = {
        f"_{name}": (lit(0) if name in ignored_fields else field).cast("tinyint")
        for name, field in datetime_fields("time").items()
    }
    role_cols = {
        "_is_target": is_target,
        "_is_donor": isnotnull("value"),
        "_radius": lit(UNBOUNDED_RADIUS),
    }
    points = readings.withColumns({**coord_cols, **role_cols})
    needs_tiling = (
        f"_donor_shards > if(_target_shards > 1, 1, {_DONOR_SHARDS_FOR_FEW_TARGETS})"
    )
    role_counts = (
        _count_targets_and_donors(points, SERIES_KEYS)
        if role_counts is None
        else role_counts
    )
    shard_plan = _plan_shards(
        role_counts,
        SERIES_KEYS,
        settings.group_rows(readings.sparkSession),
        needs_tiling,
    )
    planned_points = shard_plan.join(points, "inner")

    output_cols = list(map(quoted, readings.columns))
    result = _search_and_merge(
        planned_points.filter("NOT _crowded"), shard_plan, output_cols, k
    )
    if shard_plan.measured.any_crowded:
        result = result.union(
            _search_by_tile(planned_points.filter("_crowded"), output_cols, k)
        )
    return result


def _count_targets_and_donors(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    counts = to_aliased_columns(
        targets="count_if(_is_target)", donors="count_if(_is_donor)"
    )
    return points.groupBy(*keys).agg(*counts)


def _plan_shards(
    role_counts: DataFrame,
    keys: Sequence[str],
    donors_per_shard: int,
    needs_tiling: str = "false",
) -> LookupTable:
    """Compute the shard counts and ``_crowded`` flag of each group that has a target."""
    targets_per_shard = settings.group_rows(role_counts.sparkSession)
    shard_cols = to_aliased_columns(
        _targets="targets",
        _donors="donors",
        _target_shards=f"ceil(targets / {targets_per_shard})",
        _donor_shards=f"greatest(1, ceil(donors / {donors_per_shard}))",
    )
    shuffled_rows = "_targets * _donor_shards + _donors * _target_shards"
    return LookupTable(
        role_counts.select(*keys, *shard_cols)
        .filter("_targets > 0")
        .withColumn("_crowded", expr(needs_tiling)),
        keys,
        load="_targets + _donors",
        sent=f"coalesce(sum(if(_crowded, 0, {shuffled_rows})), 0)",
        any_crowded="bool_or(_crowded)",
        any_donors_dealt="bool_or(_donor_shards > 1 AND NOT _crowded)",
        whole_targets="sum(if(_donor_shards = 1, _targets, 0))",
        whole_donors="sum(if(_donor_shards = 1, _donors, 0))",
    )


def _replicate_across_shards(points: DataFrame) -> DataFrame:
    """Replicate each target to every donor shard, and each donor to every target shard."""

    def build_shard_exprs(side: str, replicate_if: str) -> tuple[str, Column]:
        own_shard = f"pmod(xxhash64('{side}', seq, {', '.join(AXES)}), _{side}_shards)"
        all_shards = f"sequence(0L, _{side}_shards - 1)"
        return own_shard, expr(
            f"explode(if({replicate_if}, {all_shards}, array({own_shard})))"
        )

    own_target_shard, target_shards = build_shard_exprs("target", "_is_donor")
    own_donor_shard, donor_shards = build_shard_exprs("donor", "_is_target")
    role_cols = {
        "_is_target": expr(f"_is_target AND _target_shard = {own_target_shard}"),
        "_is_donor": expr(f"_is_donor AND _donor_shard = {own_donor_shard}"),
    }
    return (
        points.withColumn("_target_shard", target_shards)
        .withColumn("_donor_shard", donor_shards)
        .withColumns(role_cols)
        .drop("_targets", "_donors", "_target_shards", "_donor_shards", "_crowded")
    )


def _search_shards(points: DataFrame, shard_plan: LookupTable, k: int) -> DataFrame:
    """Return one row per target and donor shard, with the shard's nearest donors within ``_radius``."""
    sharded = _replicate_across_shards(points)
    group_keys = [*shard_plan.keys, *_SHARD_KEYS]
    search_fn = partial(with_neighbours, k=k)
    schema = extend_schema(sharded, NEIGHBOURS_FIELD)
    return map_sorted_groups(
        sharded, group_keys, ["seq"], search_fn, schema, shard_plan.measured.sent
    )


def _replicate_cross_tile_donors(
    points: DataFrame, shard_plan: LookupTable, k: int
) -> DataFrame:
    """Copy the donors selected by targets from other tiles into those targets' home tiles."""
    sharded = _replicate_across_shards(points)
    group_keys = [*shard_plan.keys, *_SHARD_KEYS]
    search_fn = partial(lent_donors, k=k)
    donors = map_sorted_groups(
        sharded,
        group_keys,
        ["seq"],
        search_fn,
        sharded.schema,
        shard_plan.measured.sent,
    )
    return donors.withColumn("_tile", col("_home"))


def _search_and_merge(
    points: DataFrame, shard_plan: LookupTable, target_cols: Sequence[str], k: int
) -> DataFrame:
    """Return one row per target, with the ``k`` nearest donors across all shards of its group.

    Neighbour lists are many times larger than their rows, so groups with a single donor shard skip
    the merge shuffle, unless they have so few targets that a second scan would cost more.
    """

    def search(df: DataFrame) -> DataFrame:
        return _search_shards(df, shard_plan, k).select(*target_cols, "neighbours")

    def search_with_merge(df: DataFrame) -> DataFrame:
        top_k = f"slice(sort_array(flatten(collect_list(neighbours))), 1, {k})"
        return (
            search(df).groupBy(*target_cols).agg(*to_aliased_columns(neighbours=top_k))
        )

    if not shard_plan.measured.any_donors_dealt:
        return search(points)
    if shard_plan.measured.whole_targets * k <= shard_plan.measured.whole_donors:
        return search_with_merge(points)
    single_shard = points.filter("_donor_shards = 1")
    multi_shard = points.filter("_donor_shards > 1")
    return search(single_shard).union(search_with_merge(multi_shard))


def _search_by_tile(points: DataFrame, target_cols: Sequence[str], k: int) -> DataFrame:
    """Find the neighbours of targets in ``_crowded`` series by partitioning the series into tiles.

    Rows with the same coordinates are interchangeable, so targets are deduplicated by point for
    the cross-tile search, and only the first ``k`` donors per point are kept. Targets in one tile
    mostly select the same donors, so those donors are shuffled back instead of a list per target.
    """
    donors_per_shard = 2 * settings.group_rows(points.sparkSession)
    required_cols = [*target_cols, *AXES, "_tile", "_is_target", "_radius"]
    tiled = materialize(_assign_tiles(points, k).select(required_cols))
    donors = materialize(
        tiled.filter("value IS NOT NULL")
        .withColumn(
            "_copy", row_number().over(Window.partitionBy(_POINT_KEYS).orderBy("seq"))
        )
        .filter(f"_copy <= {k}")
        .select(*_POINT_KEYS, "_tile", "seq", "value", "_copy")
    )

    def prepare_search(
        target_df: DataFrame, donor_df: DataFrame
    ) -> tuple[DataFrame, LookupTable]:
        target_df = target_df.select(
            "*", *to_aliased_columns(_is_target="true", _is_donor="false")
        )
        donor_df = donor_df.select(
            "*", *to_aliased_columns(_is_target="false", _is_donor="true")
        )
        combined = target_df.unionByName(donor_df, allowMissingColumns=True)
        shard_plan = _plan_shards(
            _count_targets_and_donors(combined, _TILE_KEYS),
            _TILE_KEYS,
            donors_per_shard,
        )
        return shard_plan.join(combined, "inner"), shard_plan

    targets = tiled.filter("_is_target").drop("_is_target")
    distinct_targets = materialize(
        targets.select(*_POINT_KEYS, "_tile", "_radius").distinct()
    )
    local_matches = _search_shards(*prepare_search(distinct_targets, donors), k)
    radius = to_aliased_columns(
        _radius=f"coalesce(get(neighbours, {k - 1}).distance, {UNBOUNDED_RADIUS})"
    )
    candidate_tiles = _find_candidate_tiles(
        materialize(local_matches.select(*_POINT_KEYS, "_tile", *radius)), donors
    )
    replicated = _replicate_cross_tile_donors(
        *prepare_search(materialize(candidate_tiles), donors), k
    )
    cross_tile_donors = materialize(replicated.select(donors.columns).distinct())
    return _search_and_merge(
        *prepare_search(targets, donors.union(cross_tile_donors)), target_cols, k
    )


def _assign_tiles(points: DataFrame, k: int) -> DataFrame:
    """Add a ``_tile`` column, derived from each series' histogram of donors per block."""
    capacity = settings.group_rows(points.sparkSession) // 2
    block_exprs = {
        name: f"{axis} div {BLOCK_SIZES[axis]}"
        for name, axis in zip(BLOCK_COLUMNS, AXES)
    }
    blocked = points.select("*", *to_aliased_columns(**block_exprs))
    histogram = blocked.groupBy(*SERIES_KEYS, *BLOCK_COLUMNS).agg(
        *to_aliased_columns(_donors="count(value)")
    )
    assign_fn = partial(with_tiles, capacity=capacity, k=k)
    tiles = map_sorted_groups(
        histogram,
        SERIES_KEYS,
        BLOCK_COLUMNS,
        assign_fn,
        extend_schema(histogram, "_tile int"),
    )
    return join_lookup(
        blocked, tiles.drop("_donors"), [*SERIES_KEYS, *BLOCK_COLUMNS], "inner"
    )


def _find_candidate_tiles(targets: DataFrame, donors: DataFrame) -> DataFrame:
    """Return one row per target and other ``_tile`` that may have donors within its ``_radius``.

    Tile pairs are pruned by bounding box first, so a target is checked only against the few tiles
    in range of some target in its own tile, ``_home``. A series has at most 6,400 tiles.
    """

    def build_bbox_aggs(side: str) -> list[Column]:
        bounds = {
            f"{axis}_{side}_{agg}": f"{agg}({axis})"
            for axis in AXES
            for agg in ("min", "max")
        }
        return to_aliased_columns(**bounds)

    def bbox_distance_sql(min_suffix: str, max_suffix: str) -> str:
        gaps = (
            f"greatest(0, {axis}_donor_min - {axis}{max_suffix}, {axis}{min_suffix} - {axis}_donor_max)"
            for axis in AXES
        )
        return " + ".join(f"{gap} * {gap}" for gap in gaps)

    target_boxes = targets.groupBy(_TILE_KEYS).agg(
        *build_bbox_aggs("target"), *to_aliased_columns(_reach="max(_radius)")
    )
    donor_boxes = donors.groupBy(*SERIES_KEYS, *to_aliased_columns(_other="_tile")).agg(
        *build_bbox_aggs("donor")
    )
    tile_pairs = join_lookup(target_boxes, donor_boxes, SERIES_KEYS, "inner").filter(
        f"_other != _tile AND {bbox_distance_sql('_target_min', '_target_max')} <= _reach"
    )
    return (
        join_lookup(
            targets,
            tile_pairs.select("_tile", *donor_boxes.columns),
            _TILE_KEYS,
            "inner",
        )
        .filter(f"{bbox_distance_sql('', '')} <= _radius")
        .select(
            *_POINT_KEYS, *to_aliased_columns(_home="_tile", _tile="_other"), "_radius"
        )
    )
