"""How visitors move through the shop: page transitions and the checkout funnel.

Both need the order of hits within a session.  A session may be endless (a
monitor, a shared address), so no session is ever sorted in one task: hits
are ordered within (visitor, minute), and what a minute passes on to the next
is a small summary.

The labelled hits given here carry ``client_ip``, ``session_start_ms``, ``ts``,
``ts_ms``, ``line_id`` and ``page``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.functions.logformat import utc_day
from sessionlens.operators.hits import MINUTE_MS, _bucket, with_previous

KEY = "client_ip"
START = "session_start_ms"

# The funnel's steps: the pages that count, by a prefix each or by an exact name.
FUNNEL = [
    ("viewed", "/shop/product/", None),
    ("reached_cart", "/shop/cart/", "/shop/cart"),
    ("reached_wallet", "/shop/wallet/", "/shop/wallet"),
]


def page_transitions(labelled: DataFrame) -> DataFrame:
    """from_page, to_page, transitions, sessions: which page follows which within a session.

    Hits follow each other in (ts, line_id) order; a page may follow itself.
    Transitions are counted per session first, so ``sessions`` needs no
    distinct count.
    """
    narrow = labelled.select(KEY, START, "ts", "ts_ms", "line_id", "page")
    before = with_previous(narrow, KEY, ["ts", "line_id"], [START, "page"], _bucket(F.col("ts_ms"), MINUTE_MS), "_p")
    steps = before.filter(F.col(f"_p.{START}") == F.col(START)).select(
        KEY, START, F.col("_p.page").alias("from_page"), F.col("page").alias("to_page")
    )
    per_session = steps.groupBy("from_page", "to_page", KEY, START).agg(F.count(F.lit(1)).alias("_n"))
    return per_session.groupBy("from_page", "to_page").agg(
        F.sum("_n").alias("transitions"), F.count(F.lit(1)).alias("sessions")
    )


def funnel_step(page: Column, steps: list[tuple[str, str, str | None]] = FUNNEL) -> Column:
    """The number of the step that a page belongs to, from 0; null for other pages."""
    column = F.lit(None).cast("int")
    for number, (_, prefix, exact) in enumerate(steps):
        belongs = page.startswith(prefix) if exact is None else page.startswith(prefix) | (page == exact)
        column = F.when(belongs, number).otherwise(column)
    return column


def _any(condition: Column, before: Window | None = None) -> Column:
    """Whether any row meets the condition: of a group, or of the rows before this one."""
    found = F.max(condition)
    return F.coalesce(found.over(before) if before is not None else found, F.lit(False))


def funnel_reached(labelled: DataFrame) -> DataFrame:
    """client_ip, session_start_ms and the three steps of the funnel: whether a session took them in order.

    Sessions without any hit on a step's page are left out.  Each (session,
    minute) is reduced to which parts of the funnel it holds in order: a step,
    two steps in a row, or all three.  Running over a session's minutes, those
    parts are joined: a cart counts in a minute that has one after a product,
    or that has any once a product was seen before.
    """
    steps = labelled.withColumn("_step", funnel_step(F.col("page"))).filter("_step IS NOT NULL").select(
        KEY, START, "ts", "line_id", "_step", _bucket(F.col("ts_ms"), MINUTE_MS).alias("_minute")
    )
    product, cart, wallet = [F.col("_step") == k for k in range(3)]
    earlier = Window.partitionBy(KEY, START, "_minute").orderBy("ts", "line_id").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        steps.withColumn("_pc", cart & _any(product, earlier))
        .withColumn("_cw", wallet & _any(cart, earlier))
        .withColumn("_pcw", wallet & _any(F.col("_pc"), earlier))
        .groupBy(KEY, START, "_minute")
        .agg(*[_any(c).alias(n) for n, c in {
            "_p": product, "_c": cart, "_w": wallet, "_pc": F.col("_pc"), "_cw": F.col("_cw"), "_pcw": F.col("_pcw")}.items()])
    )
    minutes = Window.partitionBy(KEY, START).orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    joined = parts.withColumn("_seen", _any(F.col("_p"), minutes)).withColumn(
        "_cart", F.col("_pc") | F.col("_seen") & F.col("_c")
    ).withColumn("_wallet", F.col("_pcw") | F.col("_seen") & F.col("_cw") | _any(F.col("_cart"), minutes) & F.col("_w"))
    reached = dict(zip([name for name, _, _ in FUNNEL], ["_p", "_cart", "_wallet"]))
    return joined.groupBy(KEY, START).agg(*[_any(F.col(c)).alias(name) for name, c in reached.items()])


def funnel_per_day(sessions: DataFrame, reached: DataFrame) -> DataFrame:
    """day, sessions, viewed, reached_cart, reached_wallet by the UTC day that sessions start on.

    ``sessions`` has one row per session with ``start_ms``.  Both inputs are
    added up per day, so they need not be joined.
    """
    names = [name for name, _, _ in FUNNEL]
    every = sessions.select(utc_day(F.col("start_ms")).alias("day"), F.lit(1).alias("sessions"), *[F.lit(0).alias(n) for n in names])
    taken = reached.select(utc_day(F.col(START)).alias("day"), F.lit(0).alias("sessions"), *[F.col(n).cast("int").alias(n) for n in names])
    return every.unionByName(taken).groupBy("day").agg(*[F.sum(c).alias(c) for c in ["sessions", *names]])


PRODUCT = FUNNEL[0][1]


def viewed_products(labelled: DataFrame) -> DataFrame:
    """client_ip, session_start_ms, product: each product that a session views, once."""
    views = labelled.filter(F.col("page").startswith(PRODUCT))
    return views.select(KEY, START, F.expr(f"substring(page, {len(PRODUCT) + 1})").alias("product")).distinct()


def products_viewed_together(viewed: DataFrame, best: int = 10, least: int = 2) -> DataFrame:
    """product, rank, other, together, score: for each product the ``best`` others viewed in the same sessions.

    ``together`` counts the sessions that view both, ``least`` at least, and
    ``score`` is its square over the product of both products' own sessions.
    Products with fewer sessions than ``least`` are left out before any pair is
    made, each pair is counted in one direction only, and Spark adds up counts
    before it shuffles them.
    """
    often = viewed.groupBy("product").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least)
    one = viewed.join(often, "product")
    two = one.select(KEY, START, F.col("product").alias("other"), F.col("n").alias("other_n"))
    pairs = one.join(two, [KEY, START]).filter(F.col("product") < F.col("other")).groupBy("product", "n", "other", "other_n").agg(
        F.count(F.lit(1)).alias("together")).filter(F.col("together") >= least)
    score = (F.col("together") * F.col("together") / (F.col("n") * F.col("other_n"))).alias("score")
    scored = pairs.select("product", "other", "together", score)
    both = scored.unionByName(scored.select(F.col("other").alias("product"), F.col("product").alias("other"), "together", "score"))
    rank = F.row_number().over(Window.partitionBy("product").orderBy(F.desc("score"), "other"))
    return both.withColumn("rank", rank).filter(F.col("rank") <= best).select("product", "rank", "other", "together", "score")
