"""Mixing sources to target weights.

Documents get random but repeatable keys.  Each source is laid out in key
order and cut exactly where its token budget ends, found by prefix sums over
key ranges and then within the one range that holds the cut.  A source whose
budget exceeds its size is repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.operators.materialize import reuse
from eventlens.sources.tables import read_table

#: Weights of the sources in ascending order of name (null last), repeating.
WEIGHTS = (5, 2, 1)
#: Words in the mix, as a part of the words in all sources.
SHARE = 1.5
MOST_EPOCHS = 2
_RANGE_BITS = 12


def word_count(text: str = "text") -> F.Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, epochs: int = MOST_EPOCHS) -> DataFrame:
    """Targets for rows (source, source_size): ``share`` of all sizes dealt by
    weight, but at most ``epochs`` times a source's size; the excess goes to
    the others by weight until none is above."""
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1).cast("double")
    # Sources fill up in the order of size by weight.  The first that stays open sets the level of all later ones.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    before, everything = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    rest = F.col("total") * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    open_weight = F.col("weights") - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        sizes.withColumns({"weight": weight, "most": F.col("source_size") * float(epochs)})
        .withColumns({"total": F.sum("source_size").over(everything), "weights": F.sum("weight").over(everything)})
        .withColumns({"place": F.row_number().over(filling), "level": rest / open_weight})
        .withColumn("opens", F.when(F.col("level") * F.col("weight") < F.col("most"), F.struct("place", "level")))
        .withColumn("level", F.min("opens").over(everything)["level"])
        .withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))))
        .select("source", "source_size", "target")
    )


def mix(docs: DataFrame, size: F.Column, source: str = "source", doc_id: str = "doc_id", seed: int = 7, **targets) -> DataFrame:
    """``docs`` with size, source_size, target and taken instead of any
    columns of these names.

    ``taken`` is how many tokens of the document the mix uses, repeats
    counted; the document at a source's cut is used in part.  Null sources
    form one source.  Rows that share a document id share its key, and the
    cut's rest in proportion to their sizes.  Null, empty and blank texts have
    size 0 and are never taken; very long ones are counted whole.  An empty
    table gives an empty one.
    """
    docs = docs.drop("size", "source_size", "target", "taken")
    # The given columns ride along in one, so that their names cannot clash.
    keyed = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"), size.cast("long").alias("size"), F.xxhash64(F.lit(seed), F.col(doc_id)).alias("key"))
    keyed = keyed.withColumn("range", F.shiftright("key", 64 - _RANGE_BITS))
    narrow = reuse(keyed.drop("row"))

    same = lambda a, b: F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))
    ranges = narrow.groupBy("source", "range").agg(F.sum("size").alias("size"))
    budgets = source_targets(ranges.groupBy("source").agg(F.sum("size").alias("source_size")), **targets)
    budgets = budgets.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    budgets = reuse(budgets.withColumn("rest", F.floor("target") - F.col("epochs") * F.col("source_size")))

    def holding_cut(rows: DataFrame, by: str) -> DataFrame:
        """The row of each source in which the running sum passes ``rest``."""
        running = F.sum("size").over(Window.partitionBy("source").orderBy(by)) - F.col("size")
        return rows.withColumn("before", running).where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("size")))

    cut = holding_cut(ranges.alias("r").join(budgets.alias("b"), same("r", "b")).select("r.*", "b.rest"), "range")
    within = narrow.alias("n").join(cut.alias("c"), same("n", "c") & (F.col("n.range") == F.col("c.range")))
    within = within.select("n.source", "n.key", "n.size", (F.col("c.rest") - F.col("c.before")).alias("rest"))
    cut = holding_cut(within.groupBy("source", "key").agg(F.sum("size").alias("size"), F.first("rest").alias("rest")), "key")
    cut = cut.select("source", F.col("key").alias("cut_key"), F.col("size").alias("cut_size"), (F.col("rest") - F.col("before")).alias("cut_rest"))
    plan = reuse(budgets.alias("b").join(cut.alias("c"), same("b", "c"), "left").select("b.*", "cut_key", "cut_size", "cut_rest"))

    part = (
        F.when(F.col("key") < F.col("p.cut_key"), F.col("size"))
        .when(F.col("key") == F.col("p.cut_key"), F.floor(F.col("size") * F.col("p.cut_rest") / F.col("p.cut_size")))
        .otherwise(0)
    )
    joined = keyed.alias("d").join(plan.alias("p"), same("d", "p"))
    taken = (F.col("p.epochs") * F.col("size") + part).cast("long").alias("taken")
    return joined.select("d.row.*", "d.size", "p.source_size", "p.target", taken)


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the
    corpus takes."""
    docs = read_table(spark, root, "documents")
    return mix(docs, word_count()).select("doc_id", "size", "source_size", "target", "taken")


def mixed_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents of the mix as often as it takes them; the one at a
    source's cut is taken whole or not at all."""
    copies = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    mixed = mix(docs, word_count()).select(F.struct(*docs.columns).alias("row"), F.explode(F.array_repeat(F.lit(1), copies)))
    return mixed.select("row.*")
