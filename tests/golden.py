"""A small hand-worked rental lake whose recommendation results are known.

Categories 1 Action, 2 Comedy, 3 Drama.  Films 1-7 are Action, 8-9 Comedy,
10 Drama; films 4 and 5 share the title DELTA; film 7 is never rented.  Every
film has one copy with inventory_id = 10 * film_id, and film 1 a second copy
(11).  Rentals are at midnight in May 2005; customer 4 rents copy 999, which
does not exist.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from rentwise import registry

STAMP = dt.datetime(2024, 1, 1)

TITLES = {1: "ALPHA", 2: "BRAVO", 3: "CHARLIE", 4: "DELTA", 5: "DELTA", 6: "ECHO", 7: "FOXTROT", 8: "GOLF", 9: "HOTEL", 10: "INDIA"}
FILM_CATEGORY = {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1, 7: 1, 8: 2, 9: 2, 10: 3}
RENTALS = {
    1: [(10, 1), (11, 2), (80, 3)],
    2: [(10, 1), (20, 1), (30, 1), (40, 1), (50, 1), (60, 1), (90, 4), (100, 5)],
    3: [(20, 6), (80, 6)],
    4: [(999, 7)],
}

EXPECTED_RECOMMENDATIONS = {
    (1, "Action", 1, 2, "BRAVO", 2, 1),
    (1, "Action", 1, 3, "CHARLIE", 1, 2),
    (1, "Action", 1, 4, "DELTA", 1, 3),
    (1, "Action", 1, 5, "DELTA", 1, 3),
    (1, "Comedy", 2, 9, "HOTEL", 1, 1),
    (2, "Comedy", 3, 8, "GOLF", 2, 1),
    (3, "Action", 1, 1, "ALPHA", 3, 1),
    (3, "Action", 1, 3, "CHARLIE", 1, 2),
    (3, "Action", 1, 4, "DELTA", 1, 3),
    (3, "Action", 1, 5, "DELTA", 1, 3),
    (3, "Comedy", 2, 9, "HOTEL", 1, 1),
}


def _film_row(film_id: int):
    return (film_id, TITLES[film_id], None, 2006, 1, None, 3, None, 90, None, "G", STAMP, "{}", None)


def write_golden_lake(spark: SparkSession, folder: str) -> str:
    rows = {
        "category": [(1, "Action", STAMP), (2, "Comedy", STAMP), (3, "Drama", STAMP)],
        "film": [_film_row(f) for f in TITLES],
        "film_category": [(f, c, STAMP) for f, c in FILM_CATEGORY.items()],
        "inventory": [(10 * f, f, 1, STAMP) for f in TITLES] + [(11, 1, 1, STAMP)],
        "rental": [],
        "actor": [],
        "film_actor": [],
    }
    rental_id = 0
    for customer, rentals in RENTALS.items():
        for inventory_id, day in rentals:
            rental_id += 1
            when = dt.datetime(2005, 5, day)
            rows["rental"].append((rental_id, when, inventory_id, customer, None, 1, STAMP))
    for name, data in rows.items():
        spark.createDataFrame(data, registry.table(name).schema).write.parquet(f"{folder}/{name}.parquet")
    return folder
