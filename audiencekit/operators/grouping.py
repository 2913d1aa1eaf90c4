"""Groups of people with a similar mix of interests.

People with the same mix are one weighted point, and centres move to the mean
of their points until hardly anybody is nearer to another centre.  The first
centres are the means of people by their most frequent category, and no step
makes groups looser, so the result is at least as tight as that grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekit.functions import labels as LB
from audiencekit.operators.profiles import category_affinity
from audiencekit.operators.sizing import reliable_checkpoint

#: Share of people that may be nearer to another group's centre at the end.
SETTLED = 0.008


def interest_mixes(events: DataFrame) -> DataFrame:
    """(individual_id, mix): each person's share of events in every documented category, in their order."""
    shares = [F.sum(F.when(F.col("content_category") == c, F.col("share")).otherwise(0.0)) for c in LB.CATEGORIES]
    return category_affinity(events).groupBy("individual_id").agg(F.array(*shares).alias("mix"))


def _top_category() -> F.Column:
    """Position of the largest share, the alphabetically first of several."""
    order = sorted(range(len(LB.CATEGORIES)), key=LB.CATEGORIES.__getitem__, reverse=True)
    return F.expr(f"array_max(array({', '.join(f'struct(mix[{i}], {n} AS n, {i} AS i)' for n, i in enumerate(order))})).i")


def _nearest(centres: dict[int, list[float]]) -> F.Column:
    """Group whose centre is nearest to ``mix``, the first of several.

    Centres are data to the expression, not part of its code, which would be compiled anew for each step.
    """
    held = ", ".join(f"struct({k} AS k, array({', '.join(f'{x!r}D' for x in c)}) AS c)" for k, c in centres.items())
    far = "aggregate(zip_with(mix, g.c, (x, y) -> (x - y) * (x - y)), 0D, (s, x) -> s + x)"
    return F.expr(f"array_min(transform(array({held}), g -> struct({far} AS d, g.k AS k))).k")


def _moved(points: DataFrame, group: F.Column, new: F.Column) -> tuple[int, dict[int, list[float]]]:
    """(people whose group changes, mean mix of each new group).

    Sums are decimal, so they don't depend on the order of rows.
    """
    sums = [F.sum(F.expr(f"cast(mix[{i}] AS decimal(16,15)) * people")) for i in range(len(LB.CATEGORIES))]
    rows = points.groupBy(new.alias("k")).agg(
        F.sum("people"), F.sum(F.when(group != new, F.col("people")).otherwise(0)), *sums).orderBy("k").collect()  # a row per group
    return sum(r[2] for r in rows), {k: [float(x) / n for x in totals] for k, n, _, *totals in rows}


def audience_groups(events: DataFrame) -> DataFrame:
    """(individual_id, group_id): people with similar shares of events by category, at most one group per category.

    Only people with an event in a documented category have a group.
    """
    people = reliable_checkpoint(interest_mixes(events))
    points = reliable_checkpoint(people.groupBy("mix").agg(F.count(F.lit(1)).alias("people")))
    total = points.agg(F.sum("people")).first()[0] or 0
    group = _top_category()
    _, centres = _moved(points, group, group)
    while centres:
        nearest = _nearest(centres)
        moved, centres = _moved(points, group, nearest)
        if moved <= SETTLED * total:
            break
        group = nearest
    return people.select("individual_id", group.cast("int").alias("group_id"))
