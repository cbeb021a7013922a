"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of documents in a seeded random order, and may be passed through
several times. A document's virtual finish time is the number of its source's words up to it
divided by the source's weight. Taking documents by finish time serves all sources in
proportion to their weights; a source that runs out leaves its share to the others. The mix
ends where the words taken reach the total budget.

No step holds a source or the corpus in one task: running totals come from a range sort whose
partitions are summed on their own and shifted by the totals before them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.llm.rules import SPACE
from tablegraph.operators.sampling import number_rows, running_total
from tablegraph.session import materialize, tabulate


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, passes: int) -> DataFrame:
    """``source, source_size, weight, target`` for each source.

    Sources in code-point order, null last, take ``weights`` in turn and divide ``share`` of
    all words by them. No target exceeds ``passes`` times its source; what is cut off there is
    divided among the others again.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("place") % len(weights) + 1).cast("int"))
    ranked = materialize(number_rows(per, [F.col("source").asc_nulls_last()], "place").select(
        "source", "source_size", weight.alias("weight"), (passes * F.col("source_size")).alias("most")))
    budget = share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, None
    while True:  # each step fills at least one more source, or ends
        at = F.col("most") <= level * F.col("weight")
        used, rest, now = ranked.agg(F.sum(F.when(at, F.col("most"))), F.sum(F.when(~at, F.col("weight"))),
                                     F.count_if(at)).first()
        if now == full or not rest:
            break
        level, full = (budget - (used or 0)) / rest, now
    target = F.least(F.col("most").cast("double"), level * F.col("weight")) if rest else F.col("most").cast("double")
    return ranked.select("source", "source_size", "weight", target.alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, passes: int = 2,
                key: str = "doc_id", source: str = "source", text: str = "text", seed: int = 5) -> DataFrame:
    """``<key>, size, source_size, target, taken`` for every document.

    ``size`` counts words, 0 for a null text; ``taken`` is a multiple of it from 0 to
    ``passes``. A document whose middle lies before the end of the mix is taken whole, so each
    source ends within about half a document of its target. Null is a source of its own,
    repeated rows are documents of their own, an empty table gives an empty result, and the
    same input gives the same mix.
    """
    words = F.size(F.array_remove(F.split(F.coalesce(F.col(f"`{text}`"), F.lit("")), SPACE, -1), ""))
    sizes = tabulate(docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{source}`").alias("source"),
                                 words.cast("long").alias("size")), "mix-sizes")
    targets = source_targets(sizes, weights, share, passes)
    queue = running_total(sizes, [F.col("source").asc_nulls_last(), F.xxhash64("id", F.lit(seed)), "id", "size"],
                          "size", "before")
    first = queue.groupBy("source").agg(F.min("before").alias("first"))
    first = first.withColumnRenamed("source", "named")
    facts = targets.join(first, F.col("source").eqNullSafe(F.col("named"))).drop("source")
    facts = tabulate(facts, "mix-sources")  # of known size, so that a large source need not move
    middle = F.col("before") - F.col("first") + F.col("size") / 2
    timed = queue.join(facts, F.col("source").eqNullSafe(F.col("named"))).select(
        "id", "size", "source_size", "target",
        F.transform(F.sequence(F.lit(0), F.lit(passes - 1)),
                    lambda p: (p * F.col("source_size") + middle) / F.col("weight")).alias("finish"))
    timed = materialize(timed)
    stream = timed.where("size > 0").select("id", "size", F.explode("finish").alias("finish"))
    budget = share * (sizes.agg(F.sum("size")).first()[0] or 0)
    served = running_total(stream, ["finish", "id", "size"], "size", "before")
    end = served.where(F.col("before") + F.col("size") / 2 <= budget).agg(F.max("finish")).first()[0]
    times = F.size(F.filter("finish", lambda t: t <= F.lit(end if end is not None else -1.0)))
    return timed.select(F.col("id").alias(key), "size", "source_size", "target",
                        (F.col("size") * times).cast("long").alias("taken"))
