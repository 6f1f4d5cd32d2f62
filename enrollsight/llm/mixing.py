"""Mix sources to target weights under one budget of tokens.

Documents belong to the leaves of a tree, such as domain, language and source.
The budget flows from the root down: every node's children share it by weight,
but none gets more than its documents can give in ``max_epochs`` passes.  What a
child can't use goes to its siblings first; only what all of them together
can't use goes back up.  A leaf spends its budget on whole passes over its
documents and then on a prefix of one more, each in a seeded order of its own.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from enrollsight.llm.texts import free_name
from enrollsight.sources.workspace import saved


#: Parts of a leaf's seeded order that are summed before the one with the prefix's end is looked at row by row.
PARTS_BITS = 10


def word_count(text: str = "text") -> Column:
    """Words of a text, the usual stand-in for its tokens."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def seeded_order(seed: int, epoch: Column, text_hash: Column) -> Column:
    """A document's place in its leaf's order for one pass, from 0 to 2**63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, F.col("doc_id").cast("long"), text_hash), 1)


def share_out(children: DataFrame, parents: list[str], budget: Column) -> DataFrame:
    """Add ``share``: each parent's ``budget`` dealt to its children by ``weight``, none above its ``capacity``.

    Children fill up in the order of capacity per weight.  The first that its
    part of the rest doesn't fill settles the rate for all after it.
    """
    by = Window.partitionBy(*parents, F.lit(0))
    order = by.orderBy(F.col("capacity") / F.col("weight"), *[c for c in children.columns if c.startswith("level")])
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.greatest(F.lit(0.0), budget - F.coalesce(F.sum("capacity").over(before), F.lit(0)))
    rate = left / F.sum("weight").over(after)
    found = children.withColumn("rate", rate).withColumn("open", F.col("rate") * F.col("weight") < F.col("capacity"))
    settled = F.first(F.when(F.col("open"), F.col("rate")), ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    share = F.coalesce(settled * F.col("weight"), F.col("capacity").cast("double"))
    return found.withColumn("share", F.least(share, F.col("capacity").cast("double"))).drop("rate", "open")


def leaf_budgets(leaves: DataFrame, depth: int, budget: float, max_epochs: int, weights: Mapping[tuple, float], temper: float) -> DataFrame:
    """``level0, level1, ..., tokens, budget`` for each leaf of ``leaves(level0, ..., tokens)``.

    ``weights`` maps paths from the root, of any length, to weights among their
    siblings.  Nodes without one weigh their tokens to the power ``temper``.
    """
    given = leaves.sparkSession.createDataFrame(
        [(len(path), "\0".join("" if x is None else str(x) for x in path), float(w)) for path, w in weights.items()], "depth int, path string, given double")
    shares = None
    for level in range(depth):
        node = [f"level{k}" for k in range(level + 1)]
        path = F.concat_ws("\0", *[F.coalesce(c, F.lit("")) for c in node])
        nodes = leaves.groupBy(*node).agg(F.sum("tokens").alias("tokens")).withColumn("path", path)
        nodes = nodes.join(given.filter(F.col("depth") == level + 1).drop("depth"), "path", "left").drop("path")
        nodes = nodes.withColumns({"capacity": F.col("tokens") * max_epochs,
                                   "weight": F.greatest(F.coalesce("given", F.pow("tokens", F.lit(temper))), F.lit(1e-9))}).drop("given")
        if shares is None:
            shares = share_out(nodes, [], F.lit(float(budget)))
        else:
            up = shares.select(*[F.col(c).alias(f"up_{c}") for c in node[:-1]], F.col("share").alias("above"))
            same = [F.col(c).eqNullSafe(F.col(f"up_{c}")) for c in node[:-1]]
            shares = share_out(nodes.join(up, same).drop(*[f"up_{c}" for c in node[:-1]]), node[:-1], F.col("above")).drop("above")
    return shares.select(*[f"level{k}" for k in range(depth)], "tokens", F.col("share").alias("budget"))


def mix_documents(docs: DataFrame, levels: Mapping[str, Column], budget_share: float = 0.9, max_epochs: int = 2,
                  weights: Mapping[tuple, float] | None = None, temper: float = 0.7, seed: int = 0, into: str = "mix") -> DataFrame:
    """Rows of ``docs`` chosen so that their tokens follow the target weights.

    ``levels`` names the tree's levels, from the root, and how a row tells its
    node; a missing value is a node of its own.  The budget is ``budget_share``
    of all tokens.  Returns ``docs`` with a struct ``into`` of the level names,
    ``n_tokens`` and ``epoch`` (from 0), one row for every pass that takes the
    document; ``docs`` must not have a column of that name.  A leaf never exceeds its budget.  Documents without words cost
    nothing and come with the passes they fall into.  Repeated rows stay
    together.  An empty table gives an empty result.
    """
    if free_name(docs, into) != into:
        raise ValueError(f"there is a column {into} already")
    level = [f"level{k}" for k in range(len(levels))]
    own = [c.cast("string") for c in levels.values()]
    rows = docs.select(*[c.alias(n) for c, n in zip(own, level)], F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
                       word_count().alias("tokens"))
    rows = saved(rows, "mix-rows")
    leaves = saved(rows.groupBy(*level).agg(F.sum("tokens").alias("tokens")), "mix-leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    plan = leaf_budgets(leaves, len(level), total * budget_share, max_epochs, weights or {}, temper)
    # Rounding must neither lose nor add a whole pass.
    passes = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(0)
    plan = plan.withColumn("passes", passes.cast("int")).withColumn("rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("passes") * F.col("tokens")))
    plan = saved(plan.select(*[F.col(c).alias(f"of_{c}") for c in level], "passes", "rest"), "mix-plan")
    same = lambda: [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in level]

    # The prefix of the last pass ends somewhere in the seeded order: first find the part, then the row.
    order = seeded_order(seed, F.col("passes"), F.col("text_hash"))
    ordered = rows.join(plan, same()).withColumn("order", order).withColumn("part", F.shiftright("order", 63 - PARTS_BITS))
    leaf = [f"of_{c}" for c in level]
    sums = ordered.groupBy(*leaf, "rest", "part").agg(F.sum("tokens").alias("in_part"))
    running = F.sum("in_part").over(Window.partitionBy(*leaf).orderBy("part"))
    ends = (sums.withColumn("before", running - F.col("in_part")).filter((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("in_part") > F.col("rest")))
            .select(*[F.col(c).alias(f"end_{c}") for c in leaf], F.col("part").alias("end_part"), "before"))
    at_end = ordered.join(ends, [*[F.col(c).eqNullSafe(F.col(f"end_{c}")) for c in leaf], F.col("part") == F.col("end_part")])
    spent = F.col("before") + F.sum("tokens").over(Window.partitionBy(*leaf).orderBy("order"))
    cuts = at_end.withColumn("fits", spent <= F.col("rest")).groupBy(*leaf, "end_part").agg(F.max(F.when(F.col("fits"), F.col("order"))).alias("last"))
    cuts = cuts.select(*[F.col(c).alias(f"cut_{c}") for c in leaf], F.coalesce("last", F.shiftleft("end_part", 63 - PARTS_BITS) - 1).alias("last"))
    plan = plan.join(cuts, [F.col(c).eqNullSafe(F.col(f"cut_{c}")) for c in leaf], "left")
    plan = saved(plan.select(F.struct(*leaf, "passes", "last").alias("__plan")), "mix-cuts")

    keyed = docs.withColumn("__own", F.struct(*[c.alias(n) for c, n in zip(own, level)]))
    mixed = keyed.join(plan, [F.col(f"__own.{c}").eqNullSafe(F.col(f"__plan.of_{c}")) for c in level])
    passes = F.col("__plan.passes")
    placed = seeded_order(seed, passes, F.xxhash64("text"))
    taken = passes + F.when((passes < max_epochs) & (placed <= F.col("__plan.last")), 1).otherwise(0)
    mixed = mixed.withColumn("__taken", taken).filter("__taken > 0").withColumn("__epoch", F.explode(F.sequence(F.lit(0), F.col("__taken") - 1)))
    mix = F.struct(*[F.col(f"__own.{c}").alias(n) for c, n in zip(level, levels)], word_count().alias("n_tokens"), F.col("__epoch").alias("epoch"))
    return mixed.select(*[F.col(f"`{c}`") for c in docs.columns], mix.alias(into))


def document_tree() -> dict[str, Column]:
    """Domain (by length: note, article or book), language and source of a document."""
    size = F.coalesce(F.length("text"), F.lit(0))
    domain = F.when(size < 1000, "note").when(size < 10_000, "article").otherwise("book")
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}
