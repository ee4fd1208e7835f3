"""The step-by-step part of dispatching, which runs inside tasks on groups that ``matching`` keeps small.

Each choice of a courier changes who is free for the next, which no join or window can express. The public
functions take the Arrow tables of one group and return its matches.
"""

from __future__ import annotations

import heapq
import sys
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from parcelflow.functions.geo import EARTH_RADIUS_KM

# Executors get this module's code with each task, so the package need not be installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SERVED_SCHEMA = "call_id bigint, zone string, courier_id string, free_from bigint, distance_m bigint"
PAIRED_SCHEMA = "call_id bigint, zone string, courier_id string, distance_m bigint"

_RADIUS_M = 1000 * EARTH_RADIUS_KM


def serve_by_id(pickups: pa.Table, spells: pa.Table) -> pa.Table:
    """Give each pickup, in call order, the open and unused spell of the smallest courier id."""
    return _assign_pickups(pickups, spells, None)


def serve_by_distance(pickups: pa.Table, offers: pa.Table) -> pa.Table:
    """As ``serve_by_id``, but prefer the nearest courier. The ``offers`` with a ``seen_at`` are positions."""
    seen = pc.is_valid(offers["seen_at"])
    return _assign_pickups(pickups, offers.filter(pc.invert(seen)), offers.filter(seen))


def _assign_pickups(
    pickups: pa.Table, spells: pa.Table, sightings: pa.Table | None
) -> pa.Table:
    pickups = pickups.sort_by("call_id")
    ids = pc.unique(spells["courier_id"]).sort()
    owners = pc.index_in(spells["courier_id"], ids).to_pylist()
    # Latest first. Where one spell ends as the next begins, the end (-1) is popped before the beginning.
    changes = sorted(
        [
            *zip(spells["free_from"].to_pylist(), range(len(owners)), owners),
            *zip(spells["free_until"].to_pylist(), [-1] * len(owners), owners),
        ],
        reverse=True,
    )
    fleet = _CourierPositionIndex(pickups, sightings, ids) if sightings else None
    open_spells, by_id, matches = {}, [], []
    for pickup, call_id in enumerate(pickups["call_id"].to_pylist()):
        while changes and changes[-1][0] < call_id:
            _, spell, courier = changes.pop()
            if spell < 0:
                open_spells.pop(courier, None)
            else:
                open_spells[courier] = spell
                heapq.heappush(by_id, courier)
            if fleet:
                fleet.set_free(courier, spell >= 0)
        if not open_spells:
            continue
        courier, metres = fleet.nearest_free(pickup) if fleet else (None, None)
        while courier not in open_spells:
            courier = heapq.heappop(by_id)
        matches.append((pickup, open_spells.pop(courier), metres))
        if fleet:
            fleet.set_free(courier, False)
    return _matches_to_table(
        matches, pickups, spells.select(["zone", "courier_id", "free_from"])
    )


def pair_closest(pickups: pa.Table, couriers: pa.Table) -> pa.Table:
    """Repeatedly match the closest remaining pair; ties go to the smaller call id, then courier id.

    Two points that are each other's nearest end up together whatever happens elsewhere. Following nearest
    neighbours from any point leads to such a pair, so the pairs never have to be listed or sorted.
    """
    tables = pickups.sort_by("call_id"), couriers.sort_by("courier_id")
    fewer = int(couriers.num_rows < pickups.num_rows)
    sides = [_PointQueues(table) for table in tables] if tables[fewer].num_rows else []
    matches = []
    for seed in range(tables[fewer].num_rows):
        chain = [] if sides[fewer].gone[seed] else [seed]
        while chain:
            side = (fewer + len(chain) - 1) % 2
            other, metres = sides[1 - side].index.nearest(
                sides[side].index.vectors[chain[-1]]
            )
            if chain[-2:-1] != [other]:
                chain.append(other)
                continue
            pickup, courier = (other, chain[-1]) if side else (chain[-1], other)
            sides[0].remove(pickup)
            sides[1].remove(courier)
            matches.append((pickup, courier, metres))
            del chain[-2:]
    return _matches_to_table(
        matches, tables[0], tables[1].select(["zone", "courier_id"])
    )


def _matches_to_table(
    matches: list[tuple], pickups: pa.Table, couriers: pa.Table
) -> pa.Table:
    pickup, courier, metres = (
        pa.array([match[i] for match in matches], pa.int64()) for i in range(3)
    )
    chosen = couriers.take(courier).add_column(
        0, "call_id", pickups["call_id"].take(pickup)
    )
    return chosen.append_column("distance_m", metres)


def _unit_vectors(points: pa.Table) -> np.ndarray:
    lat, lng = (
        np.radians(points[name].to_numpy()) for name in ("latitude", "longitude")
    )
    return np.column_stack(
        [np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)]
    )


class _PointIndex:
    """Fixed points that are switched on and off, packed into tiles so that a search measures only a few."""

    def __init__(self, points: pa.Table, ranks: np.ndarray) -> None:
        self.vectors = _unit_vectors(points)
        self._ranks = ranks
        count = len(ranks)
        self._tile_size = max(64, isqrt(count))
        strip = points["latitude"].to_numpy().argsort().argsort() // (
            self._tile_size * isqrt(self._tile_size)
        )
        order = np.lexsort((points["longitude"].to_numpy(), strip))
        self._slots = order.argsort()
        self._tiles = np.pad(order, (0, -count % self._tile_size), mode="edge").reshape(
            -1, self._tile_size
        )
        corners = self.vectors[self._tiles]
        self._low = corners.min(axis=1)
        self._high = corners.max(axis=1)
        self._on = np.zeros(self._tiles.shape, bool)
        self._on_per_tile = np.zeros(len(self._tiles), int)

    def switch(self, point: int, on: bool) -> None:
        tile, place = divmod(int(self._slots[point]), self._tile_size)
        if self._on[tile, place] != on:
            self._on[tile, place] = on
            self._on_per_tile[tile] += 1 if on else -1

    def nearest(self, vector: np.ndarray) -> tuple[int, int] | tuple[None, None]:
        """The nearest point that is on, and its whole metres; of equally near ones, that of lowest rank."""
        tiles = self._on_per_tile.nonzero()[0]
        if not len(tiles):
            return None, None
        if len(tiles) > 4:
            gaps = _norms(vector.clip(self._low, self._high) - vector)[tiles]
            reach = self._measure(tiles[gaps.argmin()], vector)[1].min()
            tiles = tiles[gaps <= reach + 1.01 / _RADIUS_M]
        points, chords = self._measure(tiles, vector)
        metres = np.floor(2 * _RADIUS_M * np.arcsin(np.minimum(chords / 2, 1)) + 0.5)
        tied = points[metres == metres.min()]
        return int(tied[self._ranks[tied].argmin()]), int(metres.min())

    def _measure(
        self, tiles: np.ndarray, vector: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        points = self._tiles[tiles][self._on[tiles]]
        return points, _norms(self.vectors[points] - vector)


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


class _PointQueues:
    """Unmatched points in id order. Of several at one spot only the first is on, as it would win any tie."""

    def __init__(self, points: pa.Table) -> None:
        self.index = _PointIndex(points, np.arange(points.num_rows))
        self.gone = [False] * points.num_rows
        self._behind, last_at = {}, {}
        for point, spot in enumerate(
            zip(points["latitude"].to_pylist(), points["longitude"].to_pylist())
        ):
            if spot in last_at:
                self._behind[last_at[spot]] = point
            else:
                self.index.switch(point, True)
            last_at[spot] = point

    def remove(self, point: int) -> None:
        self.gone[point] = True
        self.index.switch(point, False)
        if point in self._behind:
            self.index.switch(self._behind[point], True)


class _CourierPositionIndex:
    """Where the free couriers are at a pickup's time. A sighting is on while it is a free courier's latest."""

    def __init__(self, pickups: pa.Table, sightings: pa.Table, ids: pa.Array) -> None:
        sightings = sightings.sort_by("seen_at")
        owners = pc.index_in(sightings["courier_id"], ids).to_numpy()
        self._index = _PointIndex(sightings, owners)
        self._owners = owners.tolist()
        self._senders = _unit_vectors(pickups)
        self._visible = (
            sightings["seen_at"]
            .to_numpy()
            .searchsorted(pickups["received_at"].to_numpy(), "right")
        )
        self._trails = [[] for _ in range(len(ids))]
        self._free = [False] * len(ids)
        self._applied = 0

    def set_free(self, courier: int, free: bool) -> None:
        self._free[courier] = free
        self._show(courier, free)

    def nearest_free(self, pickup: int) -> tuple[int, int] | tuple[None, None]:
        if np.isnan(self._senders[pickup, 0]):
            return None, None
        self._wind_to(int(self._visible[pickup]))
        sighting, metres = self._index.nearest(self._senders[pickup])
        return (None, None) if sighting is None else (self._owners[sighting], metres)

    def _wind_to(self, visible: int) -> None:
        """Apply the first ``visible`` sightings. This goes backwards if a later call bears an earlier time."""
        forward = visible > self._applied
        for sighting in (
            range(self._applied, visible)
            if forward
            else range(self._applied - 1, visible - 1, -1)
        ):
            courier = self._owners[sighting]
            if self._free[courier]:
                self._show(courier, False)
            if forward:
                self._trails[courier].append(sighting)
            else:
                self._trails[courier].pop()
            if self._free[courier]:
                self._show(courier, True)
        self._applied = visible

    def _show(self, courier: int, on: bool) -> None:
        if self._trails[courier]:
            self._index.switch(self._trails[courier][-1], on)
