"""Plan bike moves that rebalance stations to half capacity, shortest moves first."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.operators.graphs import ROWS_PER_TASK
from spokewise.operators.nearest_first import nearest_first_transfers
from spokewise.operators.proximity import (
    POSITION,
    estimate_candidate_pairs,
    find_pairs_within_radius,
)
from spokewise.operators.shaping import union_all
from spokewise.operators.transfers import (
    find_uncontested_transfers,
    get_remaining_members,
)
from spokewise.plans.geography import get_geolocated_stations
from spokewise.plans.readings import HAS_VALID_COUNTS
from spokewise.session import materialize
from spokewise.sources.tables import read_readings

NETWORK_KEYS = ["network_id"]

# The last radius is the maximum move distance; the others are intermediate search radii.
RADII_M = (0, 4, 15, 60, 125, 250, 500, 1_000, 2_000)
PAIRS_PER_STATION = 100


def _build_unbalanced_queues(stations: DataFrame) -> DataFrame:
    """Queue operational stations that are not half full, by position and surplus or deficit."""
    surplus = "bikes_available - (bigint(bikes_available) + docks_available) DIV 2"
    operational = stations.filter(f"{HAS_VALID_COUNTS} AND is_renting AND is_returning")
    return operational.filter(f"{surplus} != 0").selectExpr(
        *NETWORK_KEYS,
        *POSITION,
        "station_id AS member",
        f"abs({surplus}) AS amount",
        f"{surplus} > 0 AS gives",
        f"concat_ws(' ', latitude, longitude, {surplus} > 0) AS queue",
    )


def _run_matching_pass(
    pending: DataFrame, radii: Sequence[int], max_pairs: int
) -> tuple[int, DataFrame | None]:
    """Return the largest radius that fits the pair budget, and the uncontested moves within it."""
    head = F.min("member").alias("head")
    queues = pending.groupBy(*NETWORK_KEYS, *POSITION, "gives", "queue").agg(head)
    supply = queues.filter("gives")
    demand = queues.filter("NOT gives")
    pair_counts = estimate_candidate_pairs(supply, demand, NETWORK_KEYS, radii)
    radius = max((r for r in radii if pair_counts[r] <= max_pairs), default=min(radii))
    edges = find_pairs_within_radius(supply, demand, NETWORK_KEYS, radius).selectExpr(
        *NETWORK_KEYS,
        "one.queue AS giving",
        "other.queue AS taking",
        "one.head AS giver",
        "other.head AS taker",
        "distance_m AS cost",
    )
    return radius, find_uncontested_transfers(pending, edges, NETWORK_KEYS)


def plan_moves(
    stations: DataFrame,
    radii: Sequence[int] = RADII_M,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Plan moves from surplus to deficit stations within each network, closest pairs first.

    A network with up to `rows_per_task` unbalanced stations is solved in one task by
    nearest-neighbour search, without enumerating pairs. Larger networks are first reduced by
    distributed passes, whose radius grows as shorter moves are exhausted. The limit affects
    performance only, not the result.
    """
    pending = materialize(_build_unbalanced_queues(stations))
    moves = []
    while radii:
        large_networks = materialize(
            pending.groupBy(*NETWORK_KEYS).count().filter(f"count > {rows_per_task}")
        )
        small_network_stations = pending.join(large_networks, NETWORK_KEYS, "left_anti")
        moves.append(
            nearest_first_transfers(small_network_stations, NETWORK_KEYS, max(radii))
        )
        if large_networks.isEmpty():
            break
        pending = pending.join(large_networks, NETWORK_KEYS, "left_semi")
        radius, transfers = _run_matching_pass(
            pending, radii, PAIRS_PER_STATION * pending.count()
        )
        if transfers is None:
            radii = [r for r in radii if r > radius]
        else:
            moves.append(transfers)
            pending = get_remaining_members(pending, transfers)
    return union_all(moves).selectExpr(
        *NETWORK_KEYS,
        "giver AS from_station_id",
        "taker AS to_station_id",
        "amount AS bikes",
        "cost AS distance_m",
    )


def rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the moves of up to two kilometres that would rebalance the current stations."""
    return plan_moves(get_geolocated_stations(read_readings(spark, data_dir)))
