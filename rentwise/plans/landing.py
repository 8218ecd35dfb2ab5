"""Landing jobs: stream the message log into the lake, then read what landed.

Every job takes a session and a lake folder holding the message log
(``topic_messages.parquet``).  Two more settings say where it works:

* ``into``: the lake that receives the rows, which may be the given lake itself.  By
  default it is a new one in the work folder, and the given lake stays as it is.
* ``work``: the folder of stream progress (``checkpoint``) and rejected records
  (``quarantine``).  A job that gets the same folder again resumes where it stopped
  and lands nothing twice.  By default it is a new folder under the shared
  checkpoint folder.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise import registry
from rentwise.functions import codec, stamps
from rentwise.operators.facts import FACT_COLUMNS, CurrentTables, copy_categories, load_current
from rentwise.operators.merge import branch, has_key, replace_by_current, upsert
from rentwise.plans import recommend
from rentwise.plans.sql_common import current_rows_cte, decoded_sql, landed_sql, with_current
from rentwise.session import run_folder
from rentwise.sources import lake as lake_io
from rentwise.sources import topics as topic_io
from rentwise.sources.files import has_data
from rentwise.sources.jdbc import JdbcTable
from rentwise.sources.keyed_store import KeyedStoreTable
from rentwise.sources.versions import TableFiles, read_state
from rentwise.streaming import ingest as ing
from rentwise.streaming import stateful

RENTAL = registry.table("rental")


def land_topics(
    spark: SparkSession, lake: str, topics: list[str] | None, job: str, into: str | None = None, work: str | None = None, **kwargs
) -> tuple[str, str]:
    """Land ``topics`` of the lake's message log; returns the lake they went to and the work folder."""
    work = work or run_folder(spark, job)
    into = into or f"{work}/lake"
    ing.ingest(spark, topic_io.log_path(lake), into, work, topics, **kwargs)
    return into, work


def land_topic(spark: SparkSession, lake: str, topic: str, **where) -> DataFrame:
    """Land one topic and return the rows of its table in the receiving lake."""
    into, _ = land_topics(spark, lake, [topic], f"land-{topic}", **where)
    return lake_io.read_table(spark, into, topic)


def _land_job(topic: str):
    def job(spark: SparkSession, lake: str, **where: str) -> DataFrame:
        return land_topic(spark, lake, topic, **where)

    job.__name__ = f"land_{topic}_topic"
    job.__doc__ = f"Land the {topic} topic of the message log as typed {topic} rows."
    return job


land_rental_topic = _land_job("rental")
land_film_topic = _land_job("film")
land_inventory_topic = _land_job("inventory")
land_category_topic = _land_job("category")
land_actor_topic = _land_job("actor")
land_film_actor_topic = _land_job("film_actor")
land_film_category_topic = _land_job("film_category")


def ingest_all_topics(spark: SparkSession, lake: str, **where: str) -> DataFrame:
    """Land all seven topics through one subscription; landed and rejected per topic."""
    into, work = land_topics(spark, lake, None, "ingest-all", **where)
    return ing.landed_counts(spark, into, f"{work}/quarantine")


def continuous_rental_ingest(spark: SparkSession, lake: str, interval: str = "15 seconds", **where: str) -> DataFrame:
    """Ingest the rental topic in processing-time micro-batches until the log is drained."""
    into, _ = land_topics(spark, lake, ["rental"], "continuous-rental", trigger=interval, **where)
    return lake_io.read_table(spark, into, "rental")


def land_rental_topic_with_uuid(
    spark: SparkSession, lake: str, store: KeyedStoreTable | None = None, work: str | None = None
) -> DataFrame:
    """Land rentals into a table of the wide-column store, with a leading UUID key.

    The UUID derives from the record's log position, so a replayed batch
    writes the same keys and the store keeps one copy.  Without ``store`` the
    table is a folder beside the stream's progress.
    """
    work = work or run_folder(spark, "land-rental-uuid")
    table = store or KeyedStoreTable("rentals", "rental", fmt="parquet", path=f"{work}/store/rental")

    def keyed(rows: DataFrame) -> DataFrame:
        position = ing.QUARANTINE_KEY
        return rows.select(stamps.record_uuid(*position).alias("uuid"), *RENTAL.names, *position, "value")

    land_topics(spark, lake, ["rental"], "land-rental-uuid", work=work, transform={"rental": keyed}, writers={"rental": table.write_batch})
    columns = ", ".join(f"{name} {kind.simpleString()}" for name, kind in RENTAL.columns)
    return table.read(spark, f"uuid string, {columns}")


def land_rental_topic_database(spark: SparkSession, lake: str, table: JdbcTable) -> DataFrame:
    """Land the rental topic into a relational database table instead of the lake.

    Each batch replaces its own ``batch_id`` rows, so a replayed batch is not
    appended twice.  Returns the table's rows as read back.
    """
    run = run_folder(spark, "land-rental-jdbc")
    ing.ingest(
        spark, topic_io.log_path(lake), f"{run}/lake", run, ["rental"], writers={"rental": table.write_batch}
    )
    return lake_io.conform_columns(table.read(spark), "rental")


def own_lake(spark: SparkSession, lake: str, work: str) -> str:
    """A lake in the work folder that starts with the rows of ``lake``; made once, then kept."""
    target = f"{work}/lake"
    return target if read_state(spark, target) else branch(spark, lake, target)


def recommendations_from_messages(
    spark: SparkSession, lake: str, k: int = 3, into: str | None = None, work: str | None = None
) -> DataFrame:
    """Land the whole message log, then rebuild the recommendations over lake plus landed rows.

    The result replaces the recommendation table beside the stream's progress.
    """
    work = work or run_folder(spark, "reco-from-messages")
    into = into or own_lake(spark, lake, work)
    land_topics(spark, lake, None, "reco-from-messages", into, work)
    analysis = recommend.RentalAnalysis.from_lake(spark, into)
    stored = lake_io.materialize(analysis.recommendations(k), f"{work}/warehouse/{recommend.RESULT_TABLE}")
    analysis.release(spark)
    return stored


def recommendation_changes(spark: SparkSession, lake: str, into: str | None = None, work: str | None = None) -> DataFrame:
    """What newly arrived messages change in the recommendation table, so that only news is sent out.

    One row per customer, category and film that was added, dropped or moved to another rank,
    with the ranks before and after.  The table is brought to its state after the messages.
    """
    ranks = ["category_rank", "reco_rank"]
    # without titles and counts, which would be shuffled with every candidate
    before = recommend.recommendations(spark, lake).select("customer_id", "category_name", "film_id", *ranks)
    old = lake_io.stage(before, "recommendations-before")
    new = recommendations_from_messages(spark, lake, into=into, work=work).select(*before.columns)
    rows = old.withColumn("new", F.lit(False)).unionByName(new.withColumn("new", F.lit(True)))
    sides = {"old": ~F.col("new"), "new": F.col("new")}
    columns = [F.max(F.when(when, F.col(r))).cast("long").alias(f"{side}_{r}") for r in ranks for side, when in sides.items()]
    both = rows.groupBy("customer_id", "category_name", "film_id").agg(*columns)
    moved = (F.col("old_category_rank") != F.col("new_category_rank")) | (F.col("old_reco_rank") != F.col("new_reco_rank"))
    change = F.when(F.col("old_reco_rank").isNull(), "added").when(F.col("new_reco_rank").isNull(), "dropped").when(moved, "moved")
    key = [F.col(c) for c in ("customer_id", "category_name", "film_id")]
    return both.select(*key, change.alias("change"), *[f"{side}_{r}" for r in ranks for side in sides]).where("change is not null")


def upsert_topic(spark: SparkSession, lake: str, topic: str, into: str | None = None, work: str | None = None) -> DataFrame:
    """Merge the records of a topic into its lake table batch by batch, newest version winning.

    Each batch rewrites only the parts of the table that hold its keys.
    """
    work = work or run_folder(spark, f"upsert-{topic}")
    into = into or own_lake(spark, lake, work)
    replace_by_current(spark, into, [topic])
    land_topics(spark, lake, [topic], f"upsert-{topic}", into, work, writers={topic: partial(upsert, lake=into, name=topic)})
    return lake_io.read_table(spark, into, topic)


def upsert_film_topic(spark: SparkSession, lake: str, **where: str) -> DataFrame:
    """Merge film records from the log into the lake film table, newest version winning."""
    return upsert_topic(spark, lake, "film", **where)


def stream_upsert_rentals(spark: SparkSession, lake: str, **where: str) -> DataFrame:
    """Merge the rental stream into the lake rental table by key, newest version winning."""
    return upsert_topic(spark, lake, "rental", **where)


def _loose_counts(spark: SparkSession, lake: str, name: str, load: int) -> tuple[int, int, int]:
    """Rows of a table that no merge has seen: those of other loads, those of load ``load``, and those without a key."""
    files = lake_io.table_files(spark, lake, name)
    loose = lake_io.read_files(spark, name, TableFiles("", files.loose)).select("*", F.lit(None).cast("bigint").alias("batch_id"))
    if has_data(spark, files.landing):
        batches = spark.read.schema(f"{', '.join(f'{n} {t.simpleString()}' for n, t in registry.table(name).columns)}, batch_id bigint")
        loose = loose.unionByName(batches.parquet(files.landing))
    own = F.coalesce(F.shiftright("batch_id", 32) == load, F.lit(False))
    return tuple(loose.agg(F.count_if(~own), F.count_if(own), F.count_if(~has_key(name))).first())


def refresh_lake_from_log(spark: SparkSession, lake: str, into: str | None = None, work: str | None = None) -> DataFrame:
    """Land the message log in a filled lake, then replace every table by its current state.

    Rows land beside those the lake holds.  Then all seven tables switch at
    once to one row per key, the newest version; rows without a key are kept
    apart.  A run that stopped before the switch is completed by the next one with
    the same ``into`` and ``work``, and reports the records of both.  A further
    run lands nothing and leaves the tables as they are.

    Returns per table the rows stored before, the records landed, the rows set
    aside and the rows of the new table.
    """
    work = work or run_folder(spark, "refresh-lake")
    into = into or own_lake(spark, lake, work)
    land_topics(spark, lake, None, "refresh-lake", into, work)
    load = ing.load_number(spark, f"{work}/checkpoint")
    names = list(registry.TOPICS)
    before = {n: (lake_io.table_files(spark, into, n).split_rows, *_loose_counts(spark, into, n, load)) for n in names}
    replace_by_current(spark, into, names)
    report = [(n, split + other, own, aside, lake_io.table_files(spark, into, n).split_rows) for n, (split, other, own, aside) in before.items()]
    return spark.createDataFrame(report, "table_name string, stored bigint, landed bigint, set_aside bigint, current_rows bigint")


# -- stateful operators on the rental stream ---------------------------------


def _rental_stream(spark: SparkSession, lake: str, **kwargs) -> DataFrame:
    stream = topic_io.stream_log(spark, topic_io.log_path(lake), ["rental"], **kwargs)
    return codec.valid(codec.decode(stream, "rental"))


def _drain_file_sink(df: DataFrame, run: str) -> DataFrame:
    q = (
        df.writeStream.format("parquet")
        .option("path", f"{run}/out")
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    ing.drain(q)
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(f"{run}/out")


def stream_dedup_by_key(spark: SparkSession, lake: str) -> DataFrame:
    """One row per rental_id from the rental stream (state over the whole stream)."""
    run = run_folder(spark, "dedup-rental")
    return _drain_file_sink(stateful.dedup_by_key(_rental_stream(spark, lake), ["rental_id"]), run)


def dedup_rentals_within_watermark(
    spark: SparkSession, log: str, run: str, delay: str = "15 seconds", partitions: int | None = None, **stream_kwargs
) -> DataFrame:
    """Rental records of ``log`` with repeated keys dropped while the event-time
    watermark on rental_date is within ``delay`` of them; records behind the
    watermark are discarded.  The keys of a batch are kept in ``partitions``."""
    stream = codec.valid(codec.decode(topic_io.stream_log(spark, log, ["rental"], **stream_kwargs), "rental"))
    deduped = stateful.dedup_within_watermark(stream, ["rental_id"], "rental_date", delay)
    with stateful.state_partitions(spark, partitions):
        return _drain_file_sink(deduped, run)


def stream_dedup_within_watermark(spark: SparkSession, lake: str, delay: str = "15 seconds") -> DataFrame:
    """Drop repeated rental keys within an event-time watermark on rental_date."""
    run = run_folder(spark, "dedup-watermark")
    return dedup_rentals_within_watermark(spark, topic_io.log_path(lake), run, delay)


def _drain_changelog(df: DataFrame, run: str, key: list[str]) -> DataFrame:
    q = (
        df.writeStream.outputMode("update")
        .foreachBatch(stateful.ChangelogSink(f"{run}/changelog"))
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    ing.drain(q)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    return stateful.latest_state(df.sparkSession, f"{run}/changelog", key, schema)


def stream_count_by_key(spark: SparkSession, lake: str) -> DataFrame:
    """Running count of valid records per rental_id, as of the drained log."""
    run = run_folder(spark, "count-rental")
    counts = stateful.count_by_key(_rental_stream(spark, lake), ["rental_id"])
    return _drain_changelog(counts, run, ["rental_id"])


def _static_dims(spark: SparkSession, lake: str) -> CurrentTables:
    return load_current(spark, lake, ("inventory", "film", "film_category", "category"), FACT_COLUMNS)


def stream_category_counts(spark: SparkSession, lake: str) -> DataFrame:
    """Running rentals per (customer, category): the stream joined to the lake's film dimensions."""
    run = run_folder(spark, "stream-category-counts")
    rentals = stateful.dedup_by_key(_rental_stream(spark, lake), ["rental_id"])
    # The static side is written once, not recomputed from the lake each batch.
    copies = lake_io.stage(copy_categories(_static_dims(spark, lake)), "copy-categories")
    facts = rentals.select("inventory_id", "customer_id").join(copies, "inventory_id")
    counts = facts.groupBy("customer_id", "category_name").agg(F.count(F.lit(1)).alias("rental_count"))
    return _drain_changelog(counts, run, ["customer_id", "category_name"])


def stream_film_popularity(spark: SparkSession, lake: str) -> DataFrame:
    """Running rental count per film from the rental stream, through the lake inventory."""
    run = run_folder(spark, "stream-film-popularity")
    rentals = stateful.dedup_by_key(_rental_stream(spark, lake), ["rental_id"])
    inventory = _static_dims(spark, lake)["inventory"].where(F.col("film_id").isNotNull())
    copies = lake_io.stage(inventory.select("inventory_id", "film_id"), "copy-films")
    joined = rentals.select("inventory_id").join(copies, "inventory_id")
    counts = joined.groupBy("film_id").agg(F.count(F.lit(1)).alias("rental_count"))
    return _drain_changelog(counts, run, ["film_id"])


def late_rentals(spark: SparkSession, log: str, run: str, delay_seconds: int = 15, **stream_kwargs) -> DataFrame:
    """Rental records that arrive behind a watermark of ``delay_seconds`` on rental_date."""
    stream = codec.valid(codec.decode(topic_io.stream_log(spark, log, ["rental"], **stream_kwargs), "rental"))
    sink = stateful.LateRowSink(f"{run}/late", f"{run}/watermark", "rental_date", delay_seconds)
    q = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    ing.drain(q)
    return _read_or_empty(spark, f"{run}/late")


def _read_or_empty(spark: SparkSession, path: str) -> DataFrame:
    if lake_io.has_data(spark, path):
        return lake_io.conform_columns(spark.read.parquet(path), "rental")
    return spark.createDataFrame([], RENTAL.schema)


# -- the same results in plain SQL -------------------------------------------


def _land_sql(topic: str) -> str:
    return f"SELECT * FROM {landed_sql(topic)}"


def _with_landed(name: str) -> str:
    cols = ", ".join(registry.table(name).names)
    return f"(SELECT {cols} FROM {name} UNION ALL SELECT {cols} FROM {landed_sql(name)})"


def _upsert_sql(name: str) -> str:
    key = registry.table(name).key[0]
    return f"WITH {current_rows_cte(name, _with_landed(name) + f' AS _u WHERE {key} IS NOT NULL')} SELECT * FROM {name}_cur"


LAND_RENTAL_TOPIC_SQL = _land_sql("rental")
LAND_FILM_TOPIC_SQL = _land_sql("film")
LAND_INVENTORY_TOPIC_SQL = _land_sql("inventory")
LAND_CATEGORY_TOPIC_SQL = _land_sql("category")
LAND_ACTOR_TOPIC_SQL = _land_sql("actor")
LAND_FILM_ACTOR_TOPIC_SQL = _land_sql("film_actor")
LAND_FILM_CATEGORY_TOPIC_SQL = _land_sql("film_category")
CONTINUOUS_RENTAL_INGEST_SQL = LAND_RENTAL_TOPIC_SQL
INGEST_ALL_TOPICS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS topic, count(*) FILTER (WHERE _reject IS NULL) AS landed, "
    f"count(*) FILTER (WHERE _reject IS NOT NULL) AS rejected FROM {decoded_sql(t)}"
    for t in registry.TOPICS
)
STREAM_COUNT_BY_KEY_SQL = f"SELECT rental_id, count(*) AS records FROM {landed_sql('rental')} GROUP BY rental_id"
UPSERT_FILM_TOPIC_SQL = _upsert_sql("film")
STREAM_UPSERT_RENTALS_SQL = _upsert_sql("rental")
_DISTINCT_RENTALS = f"(SELECT DISTINCT * FROM {landed_sql('rental')})"
STREAM_DEDUP_BY_KEY_SQL = f"SELECT * FROM {_DISTINCT_RENTALS}"
STREAM_FILM_POPULARITY_SQL = f"""WITH {with_current("inventory", keep=FACT_COLUMNS)}
SELECT i.film_id, count(*) AS rental_count
FROM {_DISTINCT_RENTALS} r JOIN inventory_cur i ON r.inventory_id = i.inventory_id
WHERE i.film_id IS NOT NULL GROUP BY i.film_id"""
STREAM_CATEGORY_COUNTS_SQL = f"""WITH {with_current("inventory", "film", "film_category", "category", keep=FACT_COLUMNS)}
SELECT r.customer_id, c.name AS category_name, count(*) AS rental_count
FROM {_DISTINCT_RENTALS} r
JOIN inventory_cur i ON r.inventory_id = i.inventory_id
JOIN film_cur f ON i.film_id = f.film_id
JOIN film_category_cur fc ON f.film_id = fc.film_id
JOIN category_cur c ON fc.category_id = c.category_id
GROUP BY r.customer_id, c.name"""
