"""How document filters interact: what each takes away, in every order they could run in.

Each text is measured once and reduced to a mask with one bit per filter it fails.
Documents are then counted per part and mask, which leaves at most 32 cells a part.

The orders are enumerated by a recursive query.  It starts from the masks that occur,
and each level extends every prefix of filters by each letter not yet in it, carries the
bits of the filters applied, and emits what this step does to each mask: whether its
documents are removed here, or would have been if an earlier filter had not done so.
Joining these rows with the cells gives the counts.  The recursion sees masks and never
documents or parts, so it stays at some ten thousand rows whatever the table holds.

The filters: A fewer than 50 words; B under 65 % distinct words; C over 5 % of characters
in A-Z; D any of ``#$%&*|``; E equal to the text of a document with a smaller id.

Defined cases: a null text is empty, and a null source is the part with an empty name; a
null id comes after all others; rows that repeat an id are not copies of each other; an empty
text fails only A, and E as a copy; labels that are missing or null count for nothing, and of
several labels of a document the greatest counts; very long texts are measured whole; an
empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentwise.llm.tables import documents
from rentwise.sources.lake import stage

FILTERS = "ABCDE"
SPACE = r"[\x20\x09-\x0D]+"
LAST_ID = (1 << 63) - 1

STEPS_SQL = """
WITH RECURSIVE steps(filter_order, step, bit, applied, mask) AS (
    SELECT '', 0, 0, 0, mask FROM {masks}
    UNION ALL
    SELECT concat(filter_order, letter), step + 1, shiftleft(1, locate(letter, '{filters}') - 1), applied | bit, mask
    FROM (SELECT *, explode(filter(split('{filters}', ''), l -> locate(l, filter_order) = 0)) AS letter FROM steps)
)
SELECT filter_order, step, bit, mask,
       (mask & (applied | bit)) = 0 AS kept,
       (mask & bit) != 0 AND (mask & applied) = 0 AS removed,
       (mask & bit) != 0 AND (mask & applied) != 0 AS redundant,
       mask = bit AS unique_fails
FROM steps WHERE step > 0
"""


def failures(text: Column) -> Column:
    """Bits of the filters A to D that ``text`` fails."""
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    size, characters = F.size(words), F.char_length(text)
    capitals = characters - F.char_length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    failed = [size < 50, 100 * F.size(F.array_distinct(words)) < 65 * size, 100 * capitals > 5 * characters, text.rlike(r"[#$%&*|]")]
    return sum((F.when(f, F.lit(1 << i)).otherwise(0) for i, f in enumerate(failed)), F.lit(0))


def cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, n, good, toxic): documents per part and set of filters they fail."""
    text = F.coalesce("text", F.lit(""))
    measured = docs.select(
        "doc_id", F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"), F.coalesce("source", F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"), failures(text).alias("mask"),
    )
    measured = stage(measured, "measured-texts")
    # The first document of every text.  Joining on the id as well spreads the copies of one text.
    first = measured.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    marked = measured.join(first, ["digest", "id"], "left").join(marks, "doc_id", "left")
    copy = F.when(F.col("first"), F.lit(0)).otherwise(1 << FILTERS.index("E"))
    return marked.groupBy("part", (F.col("mask") + copy).alias("mask")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic")
    )


def steps(masks: DataFrame) -> DataFrame:
    """What the last filter of every prefix of an order does to documents of each mask."""
    return masks.sparkSession.sql(STEPS_SQL.replace("{filters}", FILTERS), masks=masks)


def interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts per part, order of the filters and step.

    ``shapley`` is what a step's filter removes, summed over all orders.
    """
    found = stage(cells(docs, labels), "mask-cells")
    effects = stage(steps(found.select("mask").distinct()), "filter-steps")

    def count(when: str, what: str, name: str) -> Column:
        return F.sum(F.when(F.col(when), F.col(what)).otherwise(0)).alias(name)

    prefixes = found.join(F.broadcast(effects), "mask").groupBy("part", F.col("filter_order").alias("prefix"), "step", "bit").agg(
        count("kept", "n", "kept"), count("removed", "n", "removed"), count("redundant", "n", "redundant"), count("unique_fails", "n", "unique_fails"),
        count("removed", "good", "good_lost"), count("removed", "toxic", "toxic_lost"),
    )
    # a step has the same effect in all orders that begin alike
    orders = effects.where(F.col("step") == len(FILTERS)).select("filter_order").distinct()
    orders = orders.select("filter_order", F.explode(F.sequence(F.lit(1), F.length("filter_order"))).alias("length"))
    orders = orders.select("filter_order", F.expr("substring(filter_order, 1, length)").alias("prefix"))
    shapley = F.sum("removed").over(Window.partitionBy("part", "bit"))
    return prefixes.join(F.broadcast(orders), "prefix").select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", shapley.alias("shapley")
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source of the document table, for all orders of the filters."""
    return interactions(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
