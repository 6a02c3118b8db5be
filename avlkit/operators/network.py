"""The stop network: stops linked by the lines that serve them, or by planned trips.

The graph is the distinct (line, stop) incidence of at-stop pings, or the distinct pairs
of consecutive planned stops; its size is fixed by the route network rather than by the
number of rows. The algorithms are iterative joins and aggregations over that table;
results are checkpointed to the cluster's shared folder every round or few, so the
lineage, and the plan Spark must analyse, stays short.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from avlkit.config import shared_dir
from avlkit.operators.stops import line_stop_pairs


def _cut(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stop_reachability(pings: DataFrame, origin: int, k: int = 2) -> DataFrame:
    """Stops reachable from ``origin`` with at most ``k`` changes of line, and the fewest changes.

    Breadth-first search on the bipartite line-stop graph: lines through the frontier
    stops are boarded, their stops become the next frontier. Line '0' (out of service)
    is not a line to ride. Direction of travel is ignored.
    """
    inc = line_stop_pairs(pings).filter(F.col("line_id") != "0")
    inc = _cut(inc)
    spark = pings.sparkSession
    reached = spark.createDataFrame([(int(origin), 0)], "stop_id INT, changes INT")
    frontier = reached.select("stop_id")
    used_lines = spark.createDataFrame([], "line_id STRING")
    for changes in range(0, k + 1):
        lines = (
            inc.join(frontier, "stop_id", "left_semi").select("line_id").distinct()
            .join(used_lines, "line_id", "left_anti")
        )
        new_stops = (
            inc.join(lines, "line_id", "left_semi").select("stop_id").distinct()
            .join(reached.select("stop_id"), "stop_id", "left_anti")
        )
        step = new_stops.withColumn("changes", F.lit(changes))
        reached = _cut(reached.unionByName(step))
        used_lines = _cut(used_lines.unionByName(lines))
        frontier = step.select("stop_id")
    return reached


def stop_network_components(pings: DataFrame) -> DataFrame:
    """Connected groups of stops, two stops being linked when some line serves both.

    Label propagation over the incidence: a line takes the smallest label of its stops,
    a stop the smallest label of its lines, and then the label that its label has by now,
    which makes the rounds few on long chains too. It ends when no label changes. Each stop's
    component is the smallest stop id in it; ``size`` counts its stops.
    """
    inc = _cut(line_stop_pairs(pings))
    labels = _cut(inc.select("stop_id").distinct().withColumn("component", F.col("stop_id")))
    while True:
        line_labels = (
            inc.join(labels, "stop_id").groupBy("line_id").agg(F.min("component").alias("lc"))
        )
        proposed = (
            inc.join(line_labels, "line_id").groupBy("stop_id").agg(F.min("lc").alias("nc"))
        )
        lower = labels.join(proposed, "stop_id").select(
            "stop_id", F.col("component").alias("_old"), F.least("component", "nc").alias("_new"))
        further = lower.select(F.col("stop_id").alias("_new"), F.col("_new").alias("_next"))
        updated = _cut(
            lower.join(further, "_new")
            .select("stop_id", F.col("_next").alias("component"), (F.col("_next") < F.col("_old")).alias("_changed"))
        )
        changed = updated.filter("_changed").limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            break
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("stop_id", "component", "size")


DOUBLINGS = 3  # eight trips are followed in one step
STEPS_A_CUT = 6


def _follow(moves: DataFrame, values: DataFrame, start: DataFrame) -> DataFrame:
    """Per stop, ``start`` plus what its ``moves`` bring from the ``values`` of other stops."""
    brought = moves.join(values, "stop_id").select(F.col("to_stop").alias("stop_id"), (F.col("value") * F.col("share")).alias("value"))
    return brought.unionByName(start).groupBy("stop_id").agg(F.sum("value").alias("value"))


def stop_importance(timetable: DataFrame, follow: float = 0.85, error: float = 1e-9) -> DataFrame:
    """How much of the planned service flows through each stop; all values sum to 1.

    A traveller starts at any stop and keeps taking planned trips to the next stop, each
    time with chance ``follow``, else starts anew anywhere, as also where no trip leaves.
    A stop's importance is the share of time spent there. Trips weigh by their share
    among the trips from their stop, so a denser timetable alone changes nothing. Rows that
    repeat in all but ``stop_time_id`` count once; rows without a stop are left out.

    Starting anew from stops without trips only scales all values alike. So it is enough to
    add up what arrives after 0, 1, 2, ... trips, and to divide by the total. Trips are first
    combined to moves of eight, which needs an eighth of the steps; the sum ends when all
    further terms together are below ``error`` of the total.
    """
    rows = timetable.filter(F.col("stop_id").isNotNull()).drop("stop_time_id").distinct()
    run = Window.partitionBy("vehicle_journey_id", "service_date").orderBy("stop_seq", "scheduled_at", "stop_id")
    trips = (
        rows.select("stop_id", F.lead("stop_id").over(run).alias("to_stop"))
        .groupBy("stop_id", "to_stop").agg(F.count(F.lit(1)).alias("trips"))
        .filter(F.col("to_stop").isNotNull())
    )
    leaving = F.sum("trips").over(Window.partitionBy("stop_id"))
    moves = _cut(trips.select("stop_id", "to_stop", (F.lit(follow) * F.col("trips") / leaving).alias("share")))
    values = timetable.select("stop_id").filter(F.col("stop_id").isNotNull()).distinct().withColumn("value", F.lit(1.0))
    for _ in range(DOUBLINGS):
        values = _cut(_follow(moves, values, values))
        onward = moves.select(F.col("stop_id").alias("to_stop"), F.col("to_stop").alias("_end"), F.col("share").alias("_then"))
        moves = _cut(
            moves.join(onward, "to_stop").groupBy("stop_id", F.col("_end").alias("to_stop"))
            .agg(F.sum(F.col("share") * F.col("_then")).alias("share"))
        )
    start = values
    steps = math.ceil(math.log(error * (1 - follow), follow) / 2**DOUBLINGS)
    for step in range(1, steps + 1):
        values = _follow(moves, values, start)
        if step % STEPS_A_CUT == 0 or step == steps:
            values = _cut(values)
    total = values.agg(F.sum("value").alias("total")).scalar()
    return values.select("stop_id", (F.col("value") / total).alias("importance"))
