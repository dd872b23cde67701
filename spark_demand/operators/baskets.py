"""Menu items that guests buy together: frequent sets over the receipts of the sales log.

A set can only be frequent if each of its parts is, so sets grow by one item
at a time from the frequent ones, and only receipts that hold such a set go on
to the next size.  At a support of one in a thousand, no more than a thousand
times the items of an average receipt are frequent, however long the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_demand.operators.panel import item_dictionary
from spark_demand.workspace import run_folder, written_once


def receipt_lines(raw_sales: DataFrame) -> DataFrame:
    """``ticket_id, item``: the different items of each receipt."""
    named = raw_sales.where("menu is not null and ticket_id is not null")
    return named.select("ticket_id", F.col("menu").alias("item")).distinct()


def frequent_sets(lines: DataFrame, per_mille: int = 1, least: int = 3) -> DataFrame:
    """Sets of two or more items on ``per_mille`` of all receipts, and on ``least`` at least.

    ``lines`` has a row per receipt and item.  Returns ``items`` (names in
    code-point order), ``receipts`` that hold them all, ``support`` (their
    share of all receipts) and ``lift`` (support over the product of the
    items' own, 1 for chance).
    """
    spark = lines.sparkSession
    folder = run_folder(spark, "frequent_sets")
    lines = written_once(lines, f"{folder}/lines")
    total = lines.agg(F.count_distinct("ticket_id")).first()[0]
    frequent = (F.col("receipts") >= least) & (1000 * F.col("receipts") >= per_mille * total)

    single = lines.groupBy("item").agg(F.count("*").alias("receipts")).where(frequent)
    names = written_once(item_dictionary(single).join(single, "item"), f"{folder}/items")
    ids = F.array_sort(F.collect_list("item_id")).alias("ids")
    baskets = lines.join(names, "item").groupBy("ticket_id").agg(ids).where("size(ids) > 1")
    # The set so far, and the items after its last one that may still join it.
    held = baskets.select(F.array().cast("array<int>").alias("found"), F.col("ids").alias("rest"))
    found, size = [], 0
    while True:
        size += 1
        longer = held.select("found", "rest", F.posexplode("rest").alias("at", "next"))
        rest = F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest")
        held = longer.select(F.concat("found", F.array("next")).alias("found"), rest)
        if size > 1:
            held = written_once(held, f"{folder}/held-{size}")
            counts = held.groupBy("found").agg(F.count("*").alias("receipts")).where(frequent)
            counts = written_once(counts, f"{folder}/sets-{size}")
            if counts.isEmpty():
                break
            found.append(counts)
            held = held.where("size(rest) > 0").join(counts.select("found"), "found", "left_semi")

    sets = spark.createDataFrame([], "found array<int>, receipts bigint")
    for counts in found:
        sets = sets.union(counts)
    each = sets.select("*", F.explode("found").alias("item_id")).join(
        names.select("item_id", "item", F.col("receipts").alias("alone")), "item_id"
    )
    named = each.groupBy("found", "receipts").agg(
        F.array_sort(F.collect_list("item")).alias("items"), F.product(F.col("alone") / total).alias("chance")
    )
    support = F.col("receipts") / F.lit(total)
    return named.select("items", "receipts", support.alias("support"), (support / F.col("chance")).alias("lift"))
