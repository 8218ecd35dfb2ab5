"""The rules of the recommendation reports, applied to plain rows one by one.

Slow and simple on purpose: the Spark results are compared with these.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from functools import cached_property

import pyarrow.parquet as pq

from rentwise import registry
from rentwise.operators.facts import FACT_COLUMNS, FACT_TABLES
from tests.oracle import rows_of_spark, same_multiset


def nulls_first(value):
    return value is not None, value if value is not None else 0


def newest(rows: list[dict], name: str) -> list[dict]:
    """The latest version of each key; of versions written together, the first by the columns that reports use."""
    if name == "film_category":
        return [dict(film_id=f, category_id=c) for f, c in {(r["film_id"], r["category_id"]) for r in rows}]
    key = registry.table(name).key[0]
    best = {}
    for row in rows:
        age = -(row["last_update"] - dt.datetime(1970, 1, 1)).total_seconds() if row["last_update"] else float("inf")
        order = (age, *[nulls_first(row[c]) for c in registry.table(name).names if c in FACT_COLUMNS[name]])
        if row[key] not in best or order < best[row[key]][0]:
            best[row[key]] = order, row
    return [row for _, row in best.values()]


class Rules:
    """Results of the reports over tables given as lists of rows."""

    def __init__(self, tables: dict[str, list[dict]], since=None, until=None):
        current = {name: newest(tables[name], name) for name in FACT_TABLES}
        categories = {r["category_id"]: r["name"] for r in current["category"] if r["category_id"] is not None}
        titles = {r["film_id"]: r["title"] for r in current["film"] if r["film_id"] is not None}
        genres = defaultdict(list)
        for link in current["film_category"]:
            if link["category_id"] in categories:
                genres[link["film_id"]].append(categories[link["category_id"]])
        copies = {r["inventory_id"]: r["film_id"] for r in current["inventory"] if r["inventory_id"] is not None}
        self.facts = []
        for r in current["rental"]:
            film, when = copies.get(r["inventory_id"]), r["rental_date"]
            if film in titles and (since is None or when and when >= since) and (until is None or when and when < until):
                self.facts += [(r["customer_id"], film, titles[film], genre, when) for genre in genres[film]]

    @classmethod
    def of(cls, folder: str, **span) -> Rules:
        return cls({n: pq.read_table(os.path.join(folder, f"{n}.parquet")).to_pylist() for n in FACT_TABLES}, **span)

    @cached_property
    def category_counts(self):
        dates = defaultdict(list)
        for customer, _, _, genre, when in self.facts:
            dates[customer, genre].append(when)
        return [(*key, len(d), max((x for x in d if x), default=None)) for key, d in dates.items()]

    @cached_property
    def category_ranks(self):
        """Most rentals first, then the latest date (an unknown one before all), then the name."""
        own = defaultdict(list)
        for row in self.category_counts:
            own[row[0]].append(row)
        never = dt.datetime.max
        out = []
        for rows in own.values():
            rows.sort(key=lambda r: r[1])
            rows.sort(key=lambda r: (r[2], r[3] or never), reverse=True)  # equal ones stay in order of name
            out += [(*row, rank) for rank, row in enumerate(rows, 1)]
        return out

    @cached_property
    def film_counts(self):
        popularity = Counter(f[1] for f in self.facts)
        return [(film, title, genre, popularity[film]) for film, title, genre in {f[1:4] for f in self.facts}]

    @cached_property
    def shelves(self):
        """Films of each category with their rank by popularity and title, equal ones sharing it."""
        out = defaultdict(list)
        for film, title, genre, n in self.film_counts:
            out[genre].append((film, title, n))
        return out

    @staticmethod
    def ranked(films):
        """(film, title, popularity, rank) with equal popularity and title sharing a rank."""
        order = lambda f: (-f[2], f[1] is None, f[1] or "")
        place = {key: i for i, key in enumerate(sorted({order(f) for f in films}), 1)}
        return [(*f, place[order(f)]) for f in films]

    @property
    def top_films_per_category(self):
        return [(genre, *film) for genre, films in self.shelves.items() for film in self.ranked(films) if film[3] <= 3]

    @property
    def category_candidates(self):
        return [(c, g, rank, *film) for c, g, _, _, rank in self.category_ranks for film in self.shelves[g]]

    @cached_property
    def watched(self):
        """Films known to be rented by a customer; a null customer is nobody in particular."""
        return {f[:2] for f in self.facts if f[0] is not None}

    @property
    def unwatched_candidates(self):
        return [r for r in self.category_candidates if (r[0], r[3]) not in self.watched]

    @cached_property
    def recommendation_ranks(self):
        out = []
        for c, g, _, _, rank in self.category_ranks:
            out += [(c, g, rank, *film) for film in self.ranked([f for f in self.shelves[g] if (c, f[0]) not in self.watched])]
        return out

    @cached_property
    def recommendations(self):
        return [r for r in self.recommendation_ranks if r[6] <= 3]

    @property
    def total_counts(self):
        return list(Counter(f[0] for f in self.facts).items())

    @cached_property
    def averages(self):
        counts = defaultdict(list)
        for _, genre, n, _ in self.category_counts:
            counts[genre].append(n)
        return counts

    @property
    def average_category_count(self):
        return [(genre, sum(n) / len(n)) for genre, n in self.averages.items()]

    @cached_property
    def top_category_percentile(self):
        share = {(g, n): -(-100 * sum(x >= n for x in counts) // len(counts)) for g, counts in self.averages.items() for n in set(counts)}
        return [(c, g, n, share[g, n]) for c, g, n, _ in self.category_counts]

    @cached_property
    def top_category_insights(self):
        share, average = {r[:2]: r[3] for r in self.top_category_percentile}, dict(self.average_category_count)
        return [(c, g, n, round(n - average[g], 4), share[c, g]) for c, g, n, _, rank in self.category_ranks if rank == 1]

    @cached_property
    def second_category_insights(self):
        total = dict(self.total_counts)
        return [(c, g, n, round(100 * n / total[c], 4)) for c, g, n, _, rank in self.category_ranks if rank == 2]

    @property
    def customer_insight_report(self):
        films = defaultdict(list)
        for r in sorted(self.recommendations, key=lambda r: (r[6], r[3])):
            films[r[0], r[2]].append(r[3])
        second = {r[0]: r[1:] for r in self.second_category_insights}
        return [(*top, films[top[0], 1], *second.get(top[0], (None,) * 3), films[top[0], 2] if top[0] in second else None) for top in self.top_category_insights]

    @property
    def category_share_chart(self):
        sums = Counter()
        for r in self.recommendations:
            sums[r[1]] += r[2]
        return [(genre, n, 100 * n / sum(sums.values())) for genre, n in sums.items()]

    @property
    def category_rank_chart(self):
        films = Counter()
        for r in self.recommendations:
            films[r[2]] += r[5]
        ranks = Counter(r[2] for r in self.recommendations)
        return [(rank, rank * ranks[rank], n) for rank, n in films.items()]

    @property
    def recommendations_preview(self):
        return sorted(self.recommendations, key=lambda r: (nulls_first(r[0]), r[2], r[6], r[3]))[:10]

    @property
    def category_popularity(self):
        return [
            (g, len(own), len({f[0] for f in own} - {None}), len({f[1] for f in own}))
            for g in {f[3] for f in self.facts} for own in [[f for f in self.facts if f[3] == g]]
        ]

    @property
    def monthly_category_trend(self):
        months = defaultdict(list)
        for customer, _, _, genre, when in self.facts:
            months[genre, when and dt.datetime(when.year, when.month, 1)].append(customer)
        return [(*key, len(c), len(set(c) - {None})) for key, c in months.items()]


def assert_follows(df, rows, digits=4):
    """The Spark result holds exactly these rows, whatever their order."""
    ok, message = same_multiset(rows_of_spark(df), rows, digits)
    assert ok, message
