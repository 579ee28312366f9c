"""Airports' delays without the punctuality of the airlines that fly there."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

FAIR_DDL = "airport string, direction string, flights bigint, avg_delay double, fair_delay double"


def _groups(airport: np.ndarray, airline: np.ndarray) -> np.ndarray:
    """For each pair of an airport and an airline, the group of airports that its airport shares airlines with."""
    group = np.arange(airport.max() + 1)
    while True:
        least = np.full(airline.max() + 1, len(group))
        np.minimum.at(least, airline, group[airport])
        joined = group.copy()
        np.minimum.at(joined, airport, least[airline])
        if (joined == group).all():
            return group[airport]
        group = joined


def _row_terms(flights: np.ndarray, delay: np.ndarray) -> np.ndarray:
    """The least-squares terms of the rows of one group, the first row's being zero."""
    share = flights / flights.sum(axis=0)
    left = np.diag(flights.sum(axis=1)) - share @ flights.T
    right = delay.sum(axis=1) - share @ delay.sum(axis=0)
    return np.append(0.0, np.linalg.solve(left[1:, 1:], right[1:]))


def airport_terms(flights: np.ndarray, delay: np.ndarray) -> np.ndarray:
    """The airport terms of one group, from flights and summed delays by airport (row) and airline.

    Only the terms of the side with fewer members are solved for; the
    others follow from them. The airline terms' weighted mean is zero.
    """
    if flights.shape[0] <= flights.shape[1]:
        airport = _row_terms(flights, delay)
        airline = (delay.sum(axis=0) - airport @ flights) / flights.sum(axis=0)
    else:
        airline = _row_terms(flights.T, delay.T)
        airport = (delay.sum(axis=1) - flights @ airline) / flights.sum(axis=1)
    return airport + np.average(airline, weights=flights.sum(axis=0))


def _compare(pairs: pd.DataFrame) -> pd.DataFrame:
    airport, airline = (pd.factorize(pairs[c], use_na_sentinel=False)[0] for c in ("airport", "airline"))
    found = []
    for _, part in pairs.groupby(_groups(airport, airline)):
        row, airports = pd.factorize(part["airport"], use_na_sentinel=False)
        column, airlines = pd.factorize(part["airline"], use_na_sentinel=False)
        flights, delay = np.zeros((2, len(airports), len(airlines)))
        flights[row, column], delay[row, column] = part["flights"], part["delay"]
        found.append(pd.DataFrame({
            "airport": airports, "direction": part["direction"].iloc[0], "flights": part["flights"].groupby(row).sum().to_numpy(),
            "avg_delay": delay.sum(axis=1) / flights.sum(axis=1), "fair_delay": airport_terms(flights, delay)}))
    return pd.concat(found)


def fair_airport_delays(flights: DataFrame) -> DataFrame:
    """Per airport and direction the mean delay, and that left when airlines' own punctuality is taken out.

    Each batch's delay is explained by a term of its airport and one of its
    airline, fitted by least squares with flights as weights. Airports can be
    compared if they share airlines, directly or through other airports; in
    such a group the airline terms have a weighted mean of zero. An airport
    that shares none keeps its mean delay.

    Spark sums the batches up first. A task then holds one direction's pairs of
    an airport and an airline, whose number doesn't grow with the flights.
    """
    usable = flights.where(F.col("direction").isin("A", "D") & (F.col("flights") > 0) & F.col("avg_delay").isNotNull())
    pairs = usable.groupBy("direction", "airport", "airline").agg(
        F.sum("flights").alias("flights"),
        F.sum(F.col("flights").cast("decimal(19,0)") * F.col("avg_delay")).cast("double").alias("delay"))
    return pairs.groupBy("direction").applyInPandas(_compare, FAIR_DDL)
