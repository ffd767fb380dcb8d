"""Comparing stations with those around them.

Sites are put into cubes of three-dimensional space whose edge is the search
distance, so a site's neighbours lie in its own cube or one that touches it.
That holds at the poles and across the date line, where degrees don't.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxverify.operators.nearest import station_points

EARTH_RADIUS_KM = 6371.0
AXES = ["x", "y", "z"]


def _places(stations: DataFrame, distance_km: float) -> tuple[DataFrame, list, list]:
    """Sites as points of space (site, station, x, y, z), and two lists of columns: their cube and, exploded, those around it."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    place = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    edge = distance_km / EARTH_RADIUS_KM  # no shorter than the chord
    sites = station_points(stations).select(F.col("raw_station").alias("site"), "station", *[v.alias(k) for k, v in place.items()])
    cells = [F.floor(F.col(k) / edge).alias(f"c{k}") for k in place]
    reach = [F.explode(F.sequence(F.floor(F.col(k) / edge) - 1, F.floor(F.col(k) / edge) + 1)).alias(f"c{k}") for k in place]
    return sites, cells, reach


def neighbour_sites(stations: DataFrame, distance_km: float = 50.0) -> DataFrame:
    """site, neighbour and neighbour_station for all pairs of sites with different padded ids at most ``distance_km`` apart.

    Distances are great circles on a sphere.  Sites without coordinates have no neighbours.
    """
    sites, cells, reach = _places(stations, distance_km)
    near = sites
    for step in reach:
        near = near.select("*", step)
    others = sites.select(F.col("site").alias("neighbour"), F.col("station").alias("neighbour_station"),
                          *[F.col(k).alias(f"n{k}") for k in AXES], *cells)
    chord = F.sqrt(sum((F.col(k) - F.col(f"n{k}")) ** 2 for k in AXES))
    km = 2 * EARTH_RADIUS_KM * F.asin(F.least(chord / 2, F.lit(1.0)))
    return near.join(others, [f"c{k}" for k in AXES]).where((F.col("station") != F.col("neighbour_station")) & (km <= distance_km)) \
        .select("site", "station", "neighbour", "neighbour_station")


def present(daily: DataFrame) -> DataFrame:
    """station, date and temperature_maximum of the days that have one."""
    return daily.where(F.col("temperature_maximum").isNotNull()).select("station", "date", "temperature_maximum")


def _series(values: DataFrame, period) -> DataFrame:
    """One row per station and period with its days (since 1970) and values, which is far smaller than a row for each."""
    day = F.struct(F.unix_date("date").alias("day"), F.col("temperature_maximum").alias("value"))
    return values.repartition("station").groupBy("station", period.alias("period")).agg(F.collect_list(day).alias("s")).select(
        "station", "period", "s.day", "s.value")


class _Block:
    """The places of a block with their series side by side: a row per place and a column per day."""

    def __init__(self, places: pd.DataFrame, distance_km: float):
        self.distance_km = distance_km
        self.at = places[AXES].to_numpy()
        self.station = pd.factorize(places["station"])[0]
        self.first = min(int(d.min()) for d in places["day"])
        width = max(int(d.max()) for d in places["day"]) - self.first + 1
        self.value = np.zeros((len(places), width))
        self.known = np.zeros((len(places), width), bool)
        for k, (day, value) in enumerate(zip(places["day"], places["value"])):
            self.value[k, day - self.first] = value
            self.known[k, day - self.first] = True

    def around(self, k: int) -> np.ndarray:
        """The rows of a place's neighbours."""
        chord = np.sqrt(((self.at - self.at[k]) ** 2).sum(axis=1))
        km = 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(chord / 2, 1.0))
        return np.flatnonzero((km <= self.distance_km) & (self.station != self.station[k]))


def _beside_neighbours(stations: DataFrame, values: DataFrame, distance_km: float, compare, schema: str, period=None) -> DataFrame:
    """``compare(value, known, near, near_known)`` for each site with values, on its own days and those of its neighbours.

    It returns columns of ``schema``, the first being places in these arrays, which become dates.  Sites are put into blocks
    three search distances wide.  A station's series goes once to each block that needs it, and who is whose neighbour is
    found there, so what is moved grows with the reports and not with the pairs.  A task holds the series of one
    block, or one ``period`` of them where days can be compared apart.
    """
    sites, cells, reach = _places(stations, distance_km)
    block = F.xxhash64(*[F.floor(F.col(k) * EARTH_RADIUS_KM / (3 * distance_km)) for k in AXES])
    homes = sites.withColumn("home", F.min(block).over(Window.partitionBy("site", "station")))
    needed = homes.select(F.col("home").alias("block"), *AXES)
    for step in reach:
        needed = needed.select("*", step)
    on = [f"c{k}" for k in AXES]
    places = homes.select("*", *cells).join(needed.select("block", *on).distinct(), on).select(
        "block", "site", "station", *AXES, (F.col("home") == F.col("block")).alias("own"))
    names = [c.split()[0] for c in schema.split(", ")]

    def run(places: pd.DataFrame) -> pd.DataFrame:
        block, sites, found = _Block(places, distance_km), [], []
        for site, rows in places.reset_index(drop=True).query("own").groupby("site", sort=False).groups.items():
            near = np.concatenate([block.around(k) for k in rows])
            sites.append(site)
            found.append(compare(block.value[rows[0]], block.known[rows[0]], block.value[near], block.known[near]))
        whole = {n: np.concatenate(parts) for n, parts in zip(names, zip(*found))} if found else dict.fromkeys(names, [])
        site = np.repeat(np.array(sites, object), [len(f[0]) for f in found])
        out = pd.DataFrame({"site": pd.Series(site, dtype=object), **whole})
        return out.assign(**{names[0]: out[names[0]] + block.first})

    series = _series(values, F.lit(0) if period is None else period)
    compared = places.join(series, "station").groupBy("block", "period").applyInPandas(run, f"site string, {schema}")
    return compared.select("site", F.date_from_unix_date(names[0]).alias("date"), *names[1:])


def departures(stations: DataFrame, values: DataFrame, distance_km: float = 50.0) -> DataFrame:
    """site, date and departure: how far a site's value lies from the mean of those neighbours that have one.

    ``values`` hold station, date and temperature_maximum, one row per station and date.
    """
    def compare(value, known, near, near_known):
        n = near_known.sum(axis=0)
        at = np.flatnonzero(known & (n > 0))
        return at, value[at] - near.sum(axis=0)[at] / n[at]

    return _beside_neighbours(stations, values, distance_km, compare, "day int, departure double", F.year("date"))


def neighbour_temperature_check(stations: DataFrame, daily: DataFrame, distance_km: float = 50.0) -> DataFrame:
    """Per site with neighbours that report: how far its daily maximum temperatures lie from their mean.

    ``n_neighbours`` counts all of its neighbours, ``n_days`` the dates on
    which the site and one of them or more have a value.
    """
    pairs = neighbour_sites(stations, distance_km)
    days = departures(stations, present(daily), distance_km).groupBy("site").agg(
        F.count("*").alias("n_days"), F.avg("departure").alias("mean_departure"), F.avg(F.abs("departure")).alias("mean_abs_departure"))
    counts = pairs.groupBy("site").agg(F.count("*").alias("n_neighbours"))
    return days.join(counts, "site").select(F.col("site").alias("station"), "n_neighbours", "n_days", "mean_departure", "mean_abs_departure")


def station_breakpoints(stations: DataFrame, daily: DataFrame, distance_km: float = 50.0, least_range: float = 1e-6) -> DataFrame:
    """Per site, the month in which its departure from its neighbours shifted most clearly.

    This is the standard normal homogeneity test on monthly means: with z their standard scores, a break after k
    of n months scores k a^2 + (n - k) b^2, a and b being the means of z before and after it.  As z sums up to zero,
    a running sum of z gives every score.  Of equal scores the earliest counts; they are compared to nine
    digits, which rounding errors don't reach.  Sites with one month, or without any change, have no row.
    """
    monthly = departures(stations, present(daily), distance_km).groupBy(
        "site", F.trunc("date", "month").alias("month")).agg(F.avg("departure").alias("x"))
    whole = Window.partitionBy("site")
    so_far = whole.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    k, n, x = F.col("k"), F.col("n_months"), F.col("x")
    scored = monthly.withColumns({"n_months": F.count("*").over(whole), "mean": F.avg("x").over(whole), "sd": F.stddev_pop("x").over(whole),
                                  "range": F.max("x").over(whole) - F.min("x").over(whole)}).where(F.col("range") > least_range)
    running = scored.withColumns({"k": F.count("*").over(so_far), "z": F.sum((x - F.col("mean")) / F.col("sd")).over(so_far),
                                  "next": F.lead("month").over(whole.orderBy("month"))}).where(k < n)
    score = F.col("z") ** 2 / k + F.col("z") ** 2 / (n - k)
    # Mean after less mean before, from the running sum of z.
    shift = -F.col("z") * F.col("sd") * (1 / (n - k) + 1 / k)
    best = F.max_by(F.struct(F.col("next").alias("break_month"), shift.alias("shift"), score.alias("statistic")),
                    F.struct(F.round(score, 9), -k))
    return running.groupBy(F.col("site").alias("station"), "n_months").agg(best.alias("best")).select("station", "n_months", "best.*")


def fill_missing_temperatures(stations: DataFrame, daily: DataFrame, distance_km: float = 50.0) -> DataFrame:
    """Per site and date from its first to its last value: the maximum temperature, estimated where it is missing.

    An estimate is the mean over the neighbours with a value that day, each freed of its usual distance from the
    site.  That distance is taken over the dates on which both report; a neighbour without such a date is not used.
    """
    def compare(value, known, near, near_known):
        both = near_known & known
        shared = both.sum(axis=1)
        used = shared > 0
        near, near_known, both = near[used], near_known[used], both[used]
        offset = np.where(both, value - near, 0.0).sum(axis=1) / shared[used]
        at = np.arange(np.argmax(known), len(known) - np.argmax(known[::-1]))
        n = np.where(known, 0, near_known.sum(axis=0))[at]
        total = np.where(near_known, near + offset[:, None], 0.0).sum(axis=0)[at]
        estimate = np.divide(total, n, out=np.full(len(at), np.nan), where=n > 0)
        return at, np.where(known[at], value[at], estimate), ~known[at], n

    filled = _beside_neighbours(stations, present(daily), distance_km, compare,
                                "day int, temperature_maximum double, estimated boolean, n_neighbours bigint")
    return filled.withColumnRenamed("site", "station")
