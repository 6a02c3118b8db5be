"""The way of each run: its shape, its place on the planned route, and the journey behind it.

A run is gathered into one row that holds its reports as arrays, a day's reports of one
vehicle at most. The steps that depend on all earlier reports run over these arrays in
Arrow batches.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from avlkit.functions.geo import EARTH_RADIUS_M
from avlkit.operators.stops import stop_locations

RUN = ["vehicle_journey_id", "time_frame"]
DEGREE_M = 111_195.0


def _located(pings: DataFrame) -> DataFrame:
    """The distinct reports of runs that have a position."""
    return pings.select(*RUN, "ts_us", "longitude", "latitude").dropna().distinct()


def _as_row(reports: DataFrame) -> DataFrame:
    """One row for each run, its reports in order of time, longitude and latitude."""
    ordered = reports.groupBy(*RUN).agg(F.array_sort(F.collect_list(F.struct("ts_us", "longitude", "latitude"))).alias("reports"))
    return ordered.select(*RUN, "reports", F.col("reports.longitude").alias("lon"), F.col("reports.latitude").alias("lat"))


def kept_points(lon: np.ndarray, lat: np.ndarray, max_m: float) -> np.ndarray:
    """The numbers of the points that keep a line's shape within max_m metres, in order."""
    x, y = lon * DEGREE_M * np.cos(np.radians(lat[0])), lat * DEGREE_M
    kept, open_ = {0, len(x) - 1}, [(0, len(x) - 1)]
    while open_:
        a, b = open_.pop()
        if b - a < 2:
            continue
        dx, dy = x[b] - x[a], y[b] - y[a]
        px, py = x[a + 1 : b] - x[a], y[a + 1 : b] - y[a]
        length = dx * dx + dy * dy
        along = np.clip((px * dx + py * dy) / length, 0, 1) if length > 0 else 0.0
        away = np.hypot(px - along * dx, py - along * dy)
        furthest = int(away.argmax())
        if away[furthest] > max_m:
            kept.add(a + 1 + furthest)
            open_ += [(a, a + 1 + furthest), (a + 1 + furthest, b)]
    return np.array(sorted(kept))


def simplify_journey_tracks(pings: DataFrame, max_m: float = 20) -> DataFrame:
    """The reports of each run that keep its shape: no other lies further than max_m from the line between them.

    The first and last report stay. Of several at one instant, the one with the smallest
    longitude, then latitude, counts.
    """
    first = F.min(F.struct("longitude", "latitude")).alias("at")
    reports = _located(pings).groupBy(*RUN, "ts_us").agg(first).select(*RUN, "ts_us", "at.*")

    @F.pandas_udf("array<int>")
    def kept(lon: pd.Series, lat: pd.Series) -> pd.Series:
        return pd.Series([kept_points(x, y, max_m) for x, y in zip(lon, lat, strict=True)])

    runs = _as_row(reports).select(*RUN, "reports", F.explode(kept("lon", "lat")).alias("at"))
    return runs.select(*RUN, F.get("reports", "at").alias("report")).select(*RUN, "report.*")


def place_in_order(away: np.ndarray) -> np.ndarray:
    """For each report (row) the stop (column) of the placement with the least sum that never moves back.

    Of equally good placements it is the one with the earliest stops.
    """
    total = away.copy()
    for i in range(1, len(total)):
        total[i] += np.minimum.accumulate(total[i - 1])
    places = np.empty(len(total), int)
    end = total.shape[1]
    for i in range(len(total) - 1, -1, -1):
        places[i] = total[i, :end].argmin()
        end = places[i] + 1
    return places


def _metres(lon: np.ndarray, lat: np.ndarray, stop_lon: np.ndarray, stop_lat: np.ndarray) -> np.ndarray:
    lon, lat, stop_lon, stop_lat = np.radians(lon)[:, None], np.radians(lat)[:, None], np.radians(stop_lon), np.radians(stop_lat)
    half = np.sin((stop_lat - lat) / 2) ** 2 + np.cos(lat) * np.cos(stop_lat) * np.sin((stop_lon - lon) / 2) ** 2
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(half, 1)))


def place_runs(lon: pd.Series, lat: pd.Series, stop_lon: pd.Series, stop_lat: pd.Series) -> pd.DataFrame:
    """The places of each run's reports on its route and their distances, as arrays."""
    at, distance_m = [], []
    for run in zip(lon, lat, stop_lon, stop_lat, strict=True):
        away = _metres(*run)
        places = place_in_order(away)
        at.append(places.astype(np.int32))
        distance_m.append(away[np.arange(len(places)), places])
    return pd.DataFrame({"at": pd.Series(at, dtype=object), "distance_m": pd.Series(distance_m, dtype=object)})


def match_runs_to_routes(pings: DataFrame, timetable: DataFrame) -> DataFrame:
    """The planned stop of each report of a run, with its distance.

    Along a run the stop never moves back. Of all such placements it is the one with the
    smallest sum of distances, so a single GPS error does not throw a run off its route.
    What the reports themselves say about stops plays no part.
    """
    located = timetable.join(stop_locations(pings).select("stop_id", "lon", "lat"), "stop_id")
    stop = F.struct("stop_seq", "stop_time_id", "stop_id", "lon", "lat")
    routes = located.groupBy("vehicle_journey_id", F.col("service_date").alias("time_frame")).agg(F.array_sort(F.collect_list(stop)).alias("route"))
    runs = _as_row(_located(pings)).join(routes, RUN).withColumns({"stop_lon": F.col("route.lon"), "stop_lat": F.col("route.lat")})

    @F.pandas_udf("at array<int>, distance_m array<double>")
    def placed(lon: pd.Series, lat: pd.Series, stop_lon: pd.Series, stop_lat: pd.Series) -> pd.DataFrame:
        return place_runs(lon, lat, stop_lon, stop_lat)

    found = runs.select(*RUN, "route", "reports", placed("lon", "lat", "stop_lon", "stop_lat").alias("placed"))
    each = F.arrays_zip("reports", F.col("placed.at").alias("at"), F.col("placed.distance_m").alias("distance_m"))
    rows = found.select(*RUN, "route", F.explode(each).alias("r"))
    stops = rows.select(*RUN, "r.reports.*", F.get("route", F.col("r.at")).alias("stop"), "r.distance_m")
    return stops.select(*RUN, "ts_us", "longitude", "latitude", "stop.stop_time_id", "stop.stop_seq", "stop.stop_id", "distance_m")


def best_chain(calls: np.ndarray, rows: np.ndarray, gains: np.ndarray) -> int:
    """The largest sum of gains of pairs that rise in both calls and rows; pairs come ordered by call."""
    if (np.diff(calls) > 0).all() and (np.diff(rows) > 0).all():
        return int(gains.sum())
    best = np.zeros(len(gains), np.int64)
    for i in range(len(gains)):
        before = (calls[:i] < calls[i]) & (rows[:i] < rows[i])
        best[i] = gains[i] + best[:i].max(where=before, initial=0)
    return int(best.max(initial=0))


PAIRS_AT_ONCE = 1_000_000


def _spread(lists: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The values of all lists in one array, the list each comes from, and its place there."""
    sizes = lists.map(len).to_numpy(np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return np.concatenate(lists.to_list()).astype(np.int64), owner, np.arange(len(owner)) - (sizes.cumsum() - sizes)[owner]


def best_candidates(runs: pd.DataFrame, planned: pd.DataFrame, limit_us: int, slot: int, slot_us: int) -> tuple[list[int], list[int], list[int]]:
    """The run numbers, best candidates and scores among journeys whose first agreement with the run is in a time slot."""
    us, run, call = _spread(runs["us"])
    stop = _spread(runs["stops"])[0]
    planned_us, journey, row = _spread(planned["planned_us"])
    planned_stop = _spread(planned["stops"])[0]
    ids = planned["candidate"].to_numpy(np.int64)
    # Rows in order of stop and time, so those within the limit of a call are neighbours.
    times = np.unique(planned_us)
    width = len(times) + 1
    place = planned_stop * width + np.searchsorted(times, planned_us)
    order = place.argsort(kind="stable")
    place, planned_us, journey, row = place[order], planned_us[order], journey[order], row[order]
    start = np.searchsorted(place, stop * width + np.searchsorted(times, us - limit_us, "right"))
    met = np.searchsorted(place, stop * width + np.searchsorted(times, us + limit_us)) - start

    found: tuple[list[int], list[int], list[int]] = ([], [], [])
    blocks = np.bincount(run, met, len(runs)).cumsum() // PAIRS_AT_ONCE
    for block in np.unique(blocks):
        some = np.flatnonzero((blocks[run] == block) & (met > 0))
        if not len(some):
            continue
        at = np.repeat(some, met[some])
        to = np.arange(len(at)) + np.repeat(start[some] - (met[some].cumsum() - met[some]), met[some])
        pair = run[at] * len(ids) + journey[to]
        order = pair.argsort(kind="stable")
        at, to, pair = at[order], to[order], pair[order]
        gain = limit_us - np.abs(us[at] - planned_us[to])
        first = np.flatnonzero(np.diff(pair, prepend=-1))
        # Each call pairs once, so its best gain bounds what it can bring.
        once = np.flatnonzero((np.diff(pair, prepend=-1) != 0) | (np.diff(at, prepend=-1) != 0))
        bound = np.add.reduceat(np.maximum.reduceat(gain, once), np.searchsorted(once, first))
        end = np.append(first[1:], len(pair))
        of, candidate = pair[first] // len(ids), ids[pair[first] % len(ids)]
        here = np.flatnonzero(us[at[first]] // slot_us == slot)
        # The most promising candidate of each run comes first, then those that could still beat it.
        last, best = -1, (0, 0)
        for i in here[np.lexsort((candidate[here], -bound[here], of[here]))]:
            if of[i] != last:
                last, best = of[i], (0, 0)
                for column, value in zip(found, (last, 0, 0), strict=True):
                    column.append(int(value))
            if (bound[i], -candidate[i]) > best:
                pairs = slice(first[i], end[i])
                best = max(best, (best_chain(call[at[pairs]], row[to[pairs]], gain[pairs]), -int(candidate[i])))
                found[1][-1], found[2][-1] = -best[1], best[0]
    return found


def identify_unlabelled_runs(pings: DataFrame, timetable: DataFrame, limit_s: int = 1200) -> DataFrame:
    """The planned journey that each run's calls at stops fit best, and how well.

    A call and a planned stop that agree score limit_s less the seconds between them; pairs
    never cross. The run's own id only names it. Runs and journeys meet whole in the hours of
    their calls, so what agrees is compared there and only the best journey of each run
    leaves. The most promising one is scored first, and then those that could still beat it.
    """
    limit_us = limit_s * 1_000_000
    slot_us = max(3_600_000_000, 2 * limit_us)
    arrivals = pings.filter("at_stop = 1").select(*RUN, "stop_id", "ts_us").dropna().groupBy(*RUN, "stop_id").agg(F.min("ts_us").alias("us"))
    runs = arrivals.groupBy(*RUN).agg(F.array_sort(F.collect_list(F.struct("us", "stop_id"))).alias("calls"))
    slots = F.array_distinct(F.transform("calls.us", lambda us: F.floor(us / slot_us)))
    calls = runs.select(*RUN, F.col("calls.us").alias("us"), F.col("calls.stop_id").alias("stops"), F.explode(slots).alias("slot"))

    order = F.array_sort(F.collect_list(F.struct("stop_seq", "stop_time_id", "stop_id", F.unix_micros("scheduled_at").alias("planned_us"))))
    planned = timetable.groupBy(F.col("service_date").alias("time_frame"), F.col("vehicle_journey_id").alias("candidate")).agg(order.alias("rows"))
    near = F.array_distinct(F.flatten(F.transform("rows.planned_us", lambda us: F.array(F.floor((us - limit_us) / slot_us), F.floor((us + limit_us) / slot_us)))))
    planned = planned.select("time_frame", "candidate", F.col("rows.planned_us").alias("planned_us"), F.col("rows.stop_id").alias("stops"), F.explode(near).alias("slot"))

    def compare(key: tuple, runs: pd.DataFrame, planned: pd.DataFrame) -> pd.DataFrame:
        number, candidate, score = best_candidates(runs, planned, limit_us, key[1], slot_us) if len(runs) and len(planned) else ([], [], [])
        return runs[RUN].iloc[number].assign(candidate=candidate, score_us=score)

    place = ["time_frame", "slot"]
    scores = calls.groupBy(*place).cogroup(planned.groupBy(*place)).applyInPandas(
        compare, "vehicle_journey_id long, time_frame date, candidate long, score_us long")
    best = scores.groupBy(*RUN).agg(F.max(F.struct("score_us", -F.col("candidate"))).alias("best"))
    return runs.select(*RUN).join(best, RUN, "left").select(
        *RUN, (-F.col("best.col2")).alias("matched_journey_id"), (F.col("best.score_us") / 1_000_000).alias("score"))
