"""Connected components over shared attributes, as iterated Spark joins.

Entities (say customers) are linked when they share an attribute value (an e-mail address, a
phone number). Rather than emitting every pair of entities that share a value, the graph is kept
bipartite: entity -> value memberships. Each round gives every value the smallest label among
its members and every entity the smallest label among its values, so labels move two hops per
round, and then lets every entity take the label of its label (pointer jumping), which halves
long label chains; rounds continue until no label changes. Every round's labels are written to the
shared checkpoint folder and read back, which cuts the lineage and tells Spark their real size: its estimate
for joined checkpoints is multiplied in every round, up to numbers that fill the driver's memory. Labels are
merged, not broadcast, so none pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.session import store


def connected_components(members: DataFrame, entity: str = "entity", value: str = "value") -> DataFrame:
    """Label every entity of ``members`` (entity, value) with the smallest entity id in its component.

    Entities whose value is NULL still get a label (their own id).
    """
    m = members.select(F.col(entity).alias("e"), F.col(value).alias("v")).filter(F.col("e").isNotNull())
    links = m.filter(F.col("v").isNotNull()).distinct()
    links = store(links, "links")
    labels = store(m.select("e").distinct().withColumn("label", F.col("e")), "labels")
    while True:
        value_label = links.join(labels.hint("merge"), "e").groupBy("v").agg(F.min("label").alias("vl"))
        pulled = links.join(value_label.hint("merge"), "v").groupBy("e").agg(F.min("vl").alias("pl"))
        stepped = labels.join(pulled.hint("merge"), "e", "left").select(
            "e", F.least(F.col("label"), F.coalesce(F.col("pl"), F.col("label"))).alias("label"))
        # Pointer jumping: adopt the label of your label, which halves label chains each round.
        jumped = stepped.join(stepped.select(F.col("e").alias("label"), F.col("label").alias("ll")).hint("merge"), "label", "left")
        nxt = labels.join(jumped.select("e", F.least("label", F.coalesce("ll", "label")).alias("new")).hint("merge"), "e").select(
            "e", F.col("new").alias("label"), (F.col("new") < F.col("label")).alias("_moved"))
        nxt = store(nxt, "labels")
        moved = nxt.filter(F.col("_moved")).limit(1).count()
        labels = nxt.select("e", "label")
        if moved == 0:
            break
    return labels.select(F.col("e").alias(entity), F.col("label").alias("component"))


def shared_value_members(df: DataFrame, entity: str, values: dict, max_holders: int) -> DataFrame:
    """(entity, value) memberships from several attribute columns.

    ``values`` maps a tag to a column expression; NULLs never link, and a value held by more
    than ``max_holders`` distinct entities is treated as a placeholder and dropped. Placeholders that make up more than a thousandth
    of all memberships go before the shuffle, which would bring all their holders to one task.
    """
    parts = [df.select(F.col(entity).alias("entity"), F.concat(F.lit(tag + ":"), expr).alias("value"))
             for tag, expr in values.items()]
    m = parts[0]
    for p in parts[1:]:
        m = m.unionByName(p)
    m = m.filter(F.col("entity").isNotNull()).distinct()
    holders = m.filter(F.col("value").isNotNull()).groupBy("value").agg(F.count(F.lit(1)).alias("_holders"))
    linking = holders.filter(F.col("_holders") <= max_holders).select("value")
    common = max(max_holders, m.count() // 1000)
    hot = [r["value"] for r in holders.filter(F.col("_holders") > common).select("value").collect()]  # fewer than 1,000
    known = m.filter(F.col("value").isNotNull() & ~F.col("value").isin(hot) if hot else F.col("value").isNotNull())
    kept = known.join(linking, "value", "left_semi")
    return kept.unionByName(m.select("entity", F.lit(None).cast("string").alias("value")))
