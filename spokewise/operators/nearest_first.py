"""Greedy nearest-first transfers within groups that fit in one task, without enumerating pairs.

Uses the nearest-neighbour chain algorithm. A supplier and a receiver that are mutual nearest
neighbours are matched before either is matched with another point. Following nearest neighbours
from any point must end at such a pair, since each hop is shorter than the last. After a transfer
the search resumes from the remaining chain, so the number of searches is linear in the point count.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spokewise.functions.geo import EARTH_RADIUS_M, to_cartesian
from spokewise.session import ship_package


def _chord_squared_to_metres(chord_squared: float) -> int:
    half_angle = math.asin(min(math.sqrt(chord_squared) / (2 * EARTH_RADIUS_M), 1))
    return math.floor(2 * EARTH_RADIUS_M * half_angle + 0.5)


def _chord_squared_threshold(metres: int) -> float:
    """Return the squared chord length at which distances start rounding to more than `metres`."""
    return (2 * EARTH_RADIUS_M * math.sin((metres + 0.5) / (2 * EARTH_RADIUS_M))) ** 2


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i", vectors, vectors)


def _leaves(
    coords: np.ndarray, points: np.ndarray, leaf_size: int
) -> Iterator[np.ndarray]:
    """Yield k-d tree leaves of at most `leaf_size` points by bisecting along the widest axis."""
    if len(points) <= leaf_size:
        yield points
        return
    axis_values = coords[points, np.ptp(coords[points], axis=0).argmax()]
    for half in np.array_split(points[np.argsort(axis_values, kind="stable")], 2):
        yield from _leaves(coords, half, leaf_size)


class _ActivePointIndex:
    """Spatial index of the remaining suppliers or receivers, stored as leaves with bounding boxes."""

    def __init__(self, coords: np.ndarray, points: np.ndarray):
        self._places = coords
        self._leaves = list(_leaves(coords, points, max(math.isqrt(len(points)), 64)))
        self._leaf_of = np.zeros(len(coords), np.int64)
        self._low, self._high = np.empty((2, len(self._leaves), 3))
        for leaf_id, leaf in enumerate(self._leaves):
            self._leaf_of[leaf] = leaf_id
            self._fit_box(leaf_id)

    def _fit_box(self, leaf_id: int) -> None:
        coords = self._places[self._leaves[leaf_id]]
        self._low[leaf_id] = coords.min(axis=0, initial=np.inf)
        self._high[leaf_id] = coords.max(axis=0, initial=-np.inf)

    def remove(self, point: int) -> None:
        leaf_id = self._leaf_of[point]
        self._leaves[leaf_id] = self._leaves[leaf_id][self._leaves[leaf_id] != point]
        self._fit_box(leaf_id)

    def nearest(self, query: np.ndarray, radius: int) -> tuple[int, int] | None:
        """Return (rounded metres, index) of the nearest point within `radius`, lowest index on ties."""
        lower_bounds = _squared_norms(
            np.maximum(np.maximum(self._low - query, query - self._high), 0)
        )
        if lower_bounds.min() > _chord_squared_threshold(radius):
            return None
        upper_bound = _squared_norms(
            self._places[self._leaves[lower_bounds.argmin()]] - query
        ).min()
        leaf_ids = np.flatnonzero(
            lower_bounds
            <= max(
                upper_bound,
                _chord_squared_threshold(_chord_squared_to_metres(upper_bound)),
            )
        )
        candidates = np.concatenate([self._leaves[leaf_id] for leaf_id in leaf_ids])
        chords_sq = _squared_norms(self._places[candidates] - query)
        metres = _chord_squared_to_metres(chords_sq.min())
        tied = candidates[
            (chords_sq < _chord_squared_threshold(metres))
            | (chords_sq == chords_sq.min())
        ]
        return (metres, int(tied.min())) if metres <= radius else None


def _generate_transfers(
    coords: np.ndarray, is_supplier: np.ndarray, remaining: list[int], radius: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (supplier, receiver, metres, amount) for points indexed in id order."""
    index_by_side = {
        side: _ActivePointIndex(coords, np.flatnonzero(is_supplier == side))
        for side in (True, False)
    }
    for start in np.flatnonzero(is_supplier).tolist():
        chain = []
        while chain or remaining[start]:
            chain = chain or [start]
            current = chain[-1]
            metres, neighbour = index_by_side[not is_supplier[current]].nearest(
                coords[current], radius
            ) or (None, None)
            if neighbour is None:
                remaining[chain.pop()] = 0
                index_by_side[is_supplier[current]].remove(current)
            elif chain[-2:-1] != [neighbour]:
                chain.append(neighbour)
            else:
                pair = (
                    (current, neighbour)
                    if is_supplier[current]
                    else (neighbour, current)
                )
                amount = min(remaining[current], remaining[neighbour])
                yield *pair, metres, amount
                for point in pair:
                    remaining[point] -= amount
                    if not remaining[point]:
                        index_by_side[is_supplier[point]].remove(point)
                del chain[-2:]


def nearest_first_transfers(
    members: DataFrame, group: Sequence[str], radius: int
) -> DataFrame:
    """Greedily allocate transfers within `radius`, in order of `cost` (metres), `giver`, `taker`.

    Members have a unique `member` id, a position, an `amount` and a `gives` flag. Each group is
    processed in a single task, so the caller must have checked that it fits.
    """

    def match_group(table: pa.Table) -> pa.Table:
        table = table.sort_by("member")
        coords = np.column_stack([table[axis].to_numpy() for axis in "xyz"])
        transfers = list(
            _generate_transfers(
                coords, table["gives"].to_numpy(), table["amount"].to_pylist(), radius
            )
        )
        supplier, receiver, cost, amount = (
            np.array(transfers, np.int64).reshape(-1, 4).T
        )
        endpoints = {
            "giver": table["member"].take(supplier),
            "taker": table["member"].take(receiver),
        }
        keys = {name: table[name].take(supplier) for name in group}
        return pa.table({**keys, **endpoints, "cost": cost, "amount": amount})

    ship_package(members.sparkSession)
    output_cols = ("member AS giver", "member AS taker", "0L AS cost", "0L AS amount")
    points = members.withColumns(to_cartesian()).select(
        *group, "member", "amount", "gives", *"xyz"
    )
    return points.groupBy(*group).applyInArrow(
        match_group, members.selectExpr(*group, *output_cols).schema
    )
