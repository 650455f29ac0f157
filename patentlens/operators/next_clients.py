"""Clients that a law firm doesn't serve yet but is close to.

Firms and clients form a graph, linked by their common applications.  A walker
starts at a firm, follows links in proportion to their applications, and now
and then jumps back.  The share of time it spends at a client says how closely
shared clients and firms link the two.

These shares solve a linear system.  Since the walk can be run backwards with
the same probabilities, the eigenvalues of a step to a client and back lie
between 0 and 1, and Chebyshev's iteration solves it in about 20 rounds, where
plain iteration takes over 60.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patentlens.functions.text import norm, norm_is_blank, words
from patentlens.session import materialize

JUMP = 0.15
# Rounds end when the shares of each target are right to this much in total.
TOLERANCE = 1e-10


def known_links(pairs: DataFrame) -> DataFrame:
    """(firm, client, applications) between known parties in compared form."""
    return pairs.groupBy(F.trim(norm(F.col("firm"))).alias("firm"), F.trim(norm(F.col("client"))).alias("client")) \
        .agg(F.sum("applications").cast("double").alias("applications")) \
        .where(~F.col("firm").isin("", "unknown", "unknown pro se") & ~F.col("client").isin("", "unknown"))


def home_firms(targets: DataFrame, firms: DataFrame) -> DataFrame:
    """(target, firm, applications) for the firms whose name holds the target as a phrase.

    They meet by the target's first word before the phrase is compared."""
    phrases = targets.select("target", norm(F.col("target")).alias("phrase")).where(~norm_is_blank(F.col("phrase"))) \
        .withColumn("word", F.split(F.trim("phrase"), " ")[0])
    return firms.select("firm", "applications", F.explode(words(F.col("firm"))).alias("word")).join(phrases, "word") \
        .where(F.contains(F.concat(F.lit(" "), "firm", F.lit(" ")), F.col("phrase"))).select("target", "firm", "applications")


def likely_next_clients(pairs: DataFrame, targets: DataFrame) -> DataFrame:
    """(target_firm, client, score, rank): clients without a link to any firm
    that matches the target, by the share of its walk spent there."""
    links = materialize(known_links(pairs), "firm_client_links")
    firms = links.groupBy("firm").agg(F.sum("applications").alias("applications"))
    clients = links.groupBy("client").agg(F.sum("applications").alias("client_applications"))
    # The chance of each link, seen from either end.
    steps = materialize(links.join(firms.withColumnRenamed("applications", "firm_applications"), "firm").join(clients, "client").select(
        "firm", "client", (F.col("applications") / F.col("firm_applications")).alias("to_client"),
        (F.col("applications") / F.col("client_applications")).alias("to_firm")), "firm_client_steps")
    homes = materialize(home_firms(targets, firms), "home_firms")

    def to_clients(at: DataFrame, value: str) -> DataFrame:
        return at.join(steps, "firm").groupBy("target", "client").agg(F.sum(F.col(value) * F.col("to_client") * (1 - JUMP)).alias("share"))

    total = F.sum("applications").over(Window.partitionBy("target"))
    reach = (1 - JUMP) ** 2
    middle, half = 1 - reach / 2, reach / 2
    left = JUMP * F.col("applications") / total
    # Solved for the shares at firms: ``left`` is what is missing, ``move`` the next change.
    state = materialize(homes.select("target", "firm", F.lit(0.0).alias("share"), left.alias("left"), (left / middle).alias("move")), "client_walk")
    damping = half / middle
    while (state.groupBy("target").agg(F.sum(F.abs("left")).alias("left")).agg(F.max("left")).first()[0] or 0) > TOLERANCE:
        back = to_clients(state, "move").join(steps, "client").groupBy("target", "firm") \
            .agg(F.sum(F.col("share") * F.col("to_firm") * (1 - JUMP)).alias("back"))
        following = 1 / (2 * middle / half - damping)
        now = state.join(back, ["target", "firm"], "full").fillna(0.0)
        missing = F.col("left") - F.col("move") + F.col("back")
        state = materialize(now.select(
            "target", "firm", (F.col("share") + F.col("move")).alias("share"), missing.alias("left"),
            (following * damping * F.col("move") + 2 * following / half * missing).alias("move")), "client_walk")
        damping = following
    served = homes.join(links, "firm").select("target", "client")
    best = Window.partitionBy("target").orderBy(F.desc("score"), "client")
    return to_clients(state, "share").withColumnRenamed("share", "score").where("score > 0").join(served, ["target", "client"], "left_anti") \
        .select(F.col("target").alias("target_firm"), "client", "score", F.row_number().over(best).alias("rank"))
