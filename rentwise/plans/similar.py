"""Films rented by the same customers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentwise.operators.facts import load_current
from rentwise.operators.ranking import dense_numbers
from rentwise.sources import lake as lake_io

# Customers with more films than this are heavy; the heaviest ones are counted apart.
MANY_FILMS = 500
HEAVY = 8
# A film with more renters than this is compared in several parts.
MANY_RENTERS = 100_000


def film_renters(spark: SparkSession, lake: str) -> DataFrame:
    """Distinct (film_id, customer_id) of current rentals of catalogue films."""
    t = load_current(spark, lake, ["rental", "inventory", "film"], {"rental": ["inventory_id", "customer_id"], "inventory": ["film_id"], "film": []})
    films = t["inventory"].join(t["film"].select("film_id"), "film_id").select("inventory_id", "film_id")
    return t["rental"].where("customer_id is not null").join(films, "inventory_id").select("film_id", "customer_id").distinct()


def nearest(kinds: list[tuple[int, int, int, int]], most: int, crowd: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Finds each film's most similar ones among the films of its renters, see :func:`overlaps`.

    The function takes (part, film, others) rows, those of a film's part one after another.
    ``kinds`` has (renters, bits, first number, films) of the films that are equal in both.
    """
    renters, bits, first, size = np.array(kinds, np.int64).reshape(-1, 4).T

    def through_heavy(own: int) -> np.ndarray:
        """Of the films that share heavy customers with ``own``, for each count of them those of fewest renters."""
        shared, found = np.bitwise_count(bits & own), [np.zeros(0, np.int64)]
        for n in range(1, own.bit_count() + 1):
            some = np.flatnonzero(shared == n)
            # one film may be in its own list, hence one more than asked for
            enough = np.flatnonzero(np.cumsum(size[some]) > most)
            if len(enough):
                some = some[renters[some] <= renters[some[enough[0]]]]
            found += [first[k] + np.arange(min(size[k], most + 1)) for k in some]
        return np.concatenate(found)

    short = {int(own): through_heavy(int(own)) for own in set(bits)}

    def best(film: int, part: int, met: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        own = np.searchsorted(first, film, "right") - 1
        apart = short[int(bits[own])]
        apart = apart[apart % (renters[own] // crowd + 1) == part]
        other, light = np.unique(np.concatenate([apart, *met]), return_counts=True)
        light -= np.isin(other, apart, assume_unique=True)
        other, light = other[other != film], light[other != film]
        kind = np.searchsorted(first, other, "right") - 1
        shared = light + np.bitwise_count(bits[kind] & bits[own])
        similarity = shared / (renters[own] + renters[kind] - shared)
        if len(other) > most:
            chosen = np.flatnonzero(similarity >= np.partition(similarity, -most)[-most])
            # equally similar films of one kind are numbered by id, so the first ones are enough
            chosen = chosen[np.lexsort((other[chosen], shared[chosen], kind[chosen]))]
            fresh = np.diff(kind[chosen], prepend=-1).astype(bool) | np.diff(shared[chosen], prepend=-1).astype(bool)
            start = np.flatnonzero(fresh)
            chosen = chosen[np.arange(len(chosen)) - np.repeat(start, np.diff(np.append(start, len(chosen)))) < most]
            other, shared, similarity = other[chosen], shared[chosen], similarity[chosen]
        return np.full(len(other), film), other, shared, similarity

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
            types = (pa.int32(), pa.int32(), pa.int64(), pa.float64())
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), t) for c, t in zip(zip(*found), types)], ["film", "other", "shared_customers", "similarity"])

        now, met = None, []
        for batch in batches:
            part, film = (batch.column(c).to_numpy().astype(np.int64) for c in (0, 1))
            ends, others = batch.column(2).offsets.to_numpy(), batch.column(2).values.to_numpy()
            starts = np.flatnonzero(np.diff(part, prepend=-1).astype(bool) | np.diff(film, prepend=-1).astype(bool))
            found = []
            for a, b in zip(starts, np.append(starts[1:], len(film))):
                if now != (film[a], part[a]):
                    if now:
                        found.append(best(*now, met))
                    now, met = (film[a], part[a]), []
                met.append(others[ends[a] : ends[b]])
            if found:
                yield batch_of(found)
        if now:
            yield batch_of([best(*now, met)])

    return run


def overlaps(renters: DataFrame, most: int = 10, many: int = MANY_FILMS, heavy: int = HEAVY, crowd: int = MANY_RENTERS) -> DataFrame:
    """For every film the ``most`` others whose renters overlap most with its own.

    Films meet through the customers they share.  Each film is sent the films of each
    of its renters, as one list of numbers, and counts them where they arrive, so pairs of films are
    never shuffled.  A film of over ``crowd`` renters is compared in several parts, each with
    a part of the other films.

    A customer who rented nearly everything would pair nearly all films, so up to ``heavy``
    customers with over ``many`` films send no lists.  Each film instead carries one bit for
    each of them, from which their share in any pair follows.  Films that share none but
    heavy customers are the more similar the fewer renters they have, so a short list for
    each set of bits holds all that can be among a film's most similar ones.  All
    customers count, and the result is exact.
    """
    busy = renters.groupBy("customer_id").count().where(F.col("count") > many).orderBy(F.desc("count"), "customer_id").limit(heavy)
    apart = [r["customer_id"] for r in busy.collect()]
    bits = F.lit(0)
    for i, customer in enumerate(apart):
        bits = F.when(F.col("customer_id") == customer, 1 << i).otherwise(bits)
    films = renters.groupBy("film_id").agg(F.count(F.lit(1)).alias("renters"), F.bit_or(bits).alias("bits"))
    # films of one kind are numbered one after another, so a number tells a film's renters and bits
    films = lake_io.stage(dense_numbers(films.orderBy("renters", "bits", "film_id"), "film"), "numbered-films")
    kinds = films.groupBy("renters", "bits").agg(F.min("film").alias("first"), F.count(F.lit(1)).alias("films")).orderBy("first").collect()

    light = renters.where(~F.col("customer_id").isin(apart)) if apart else renters
    parts = F.expr(f"cast(renters div {crowd} + 1 as int)").alias("parts")
    lists = light.join(films, "film_id").groupBy("customer_id").agg(F.collect_list(F.struct("film", parts)).alias("films"))
    sent = lists.select(F.explode("films").alias("to"), F.col("films.film").alias("others"))
    sent = sent.select(F.explode(F.sequence(F.lit(0), F.col("to.parts") - 1)).alias("part"), "to.film", "to.parts", "others")
    here = F.when(F.col("parts") == 1, F.col("others")).otherwise(F.filter("others", lambda other: other % F.col("parts") == F.col("part")))
    sent = sent.select("part", "film", here.alias("others"))
    # films that only heavy customers rented have no list
    sent = sent.unionByName(films.select(F.explode(F.sequence(F.lit(0), F.expr(f"cast(renters div {crowd} as int)"))).alias("part"), "film", F.array().cast("array<int>").alias("others")))
    sent = sent.repartition("film", "part").sortWithinPartitions("film", "part")
    near = sent.mapInArrow(nearest([tuple(k) for k in kinds], most, crowd), "film int, other int, shared_customers long, similarity double")

    near = near.join(films.select(F.col("film").alias("other"), F.col("film_id").alias("similar_film_id")), "other").join(films.select("film", "film_id"), "film")
    near = near.select("film_id", "similar_film_id", "shared_customers", "similarity")
    place = F.row_number().over(Window.partitionBy("film_id").orderBy(F.desc("similarity"), "similar_film_id")).cast("long")
    return near.withColumn("position", place).where(F.col("position") <= most).select("film_id", "position", "similar_film_id", "shared_customers", "similarity")


def similar_films(spark: SparkSession, lake: str) -> DataFrame:
    """Customers who rented this film also rented: the ten films whose customers overlap most with its own."""
    return overlaps(lake_io.stage(film_renters(spark, lake), "film-renters"))
