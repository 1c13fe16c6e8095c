"""The variant table over time: what each crawl run changed, without a copy of the table per run.

An upsert overwrites prices and availability. Here every variant keeps one row
per stretch of runs in which it looked the same, so the table as it stood after
any run is the set of stretches that cover the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators import scoring
from vitrine.operators.ranking import with_row_number
from vitrine.schema import CRAWL_KEY, FEATURES
from vitrine.session import broadcast_if_small, checkpointed

STATE = ["price", "available"]
FIXED = ["title", "vendor", "grams"]


def numbered_runs(runs: DataFrame) -> DataFrame:
    """run_id, started_at and run_no 1, 2, 3 ... in the order in which runs apply."""
    order = [F.col("started_at").asc(), F.col("run_id").asc()]
    return checkpointed(with_row_number(runs.select("run_id", "started_at"), order, "run_no"))


def variant_periods(stored: DataFrame, arrivals: DataFrame, runs: DataFrame) -> DataFrame:
    """Each variant's longest stretches of runs with an unchanged price and availability.

    ``arrivals`` carry ``seq``; ``runs`` are numbered. Number 0 stands for the
    stored table before all runs. Of a variant's arrivals in one run the last
    counts. A stretch lasts from ``run_no`` until before ``next_no`` (NULL for
    the last). Title, vendor and grams are the stored ones, or those of the
    first arrival. Arrivals are reduced per run before the shuffle, so a
    variant's window holds at most one row per run.
    """
    per_run = arrivals.groupBy("variant_id", "run_id").agg(
        F.max_by(F.struct(*STATE), "seq").alias("state"), F.min_by(F.struct(*FIXED), "seq").alias("fixed"))
    per_run = per_run.join(broadcast_if_small(runs.select("run_id", "run_no")), "run_id").drop("run_id")
    before = stored.select("variant_id", F.struct(*STATE).alias("state"), F.struct(*FIXED).alias("fixed"),
                           F.lit(0).cast("bigint").alias("run_no"))
    in_order = Window.partitionBy("variant_id").orderBy("run_no")
    rows = before.unionByName(per_run).select(
        "variant_id", "run_no", "state", F.first("fixed").over(in_order).alias("fixed"),
        F.lag("state").over(in_order).eqNullSafe(F.col("state")).alias("same"))
    changed = rows.where(~F.col("same"))
    return changed.select("variant_id", "run_no", F.lead("run_no").over(in_order).alias("next_no"),
                          "state.*", "fixed.*")


def price_history(periods: DataFrame, runs: DataFrame) -> DataFrame:
    """The stretches as dated periods: variant_id, period, valid_from, valid_to, price, available."""
    dates = runs.select("run_no", "started_at")
    begins = broadcast_if_small(dates.select("run_no", F.col("started_at").alias("valid_from")))
    ends = broadcast_if_small(dates.select(F.col("run_no").alias("next_no"), F.col("started_at").alias("valid_to")))
    nth = F.row_number().over(Window.partitionBy("variant_id").orderBy("run_no"))
    return periods.withColumn("period", nth).join(begins, "run_no", "left").join(ends, "next_no", "left").select(
        "variant_id", "period", "valid_from", "valid_to", *STATE)


def _alive(changes: DataFrame, key: list[str], asked: DataFrame) -> DataFrame:
    """``asked`` (``key``, run_no and more) with ``n``, how many prices ``key`` holds after that run, where any."""
    moves = changes.groupBy(*key, "run_no").agg(F.sum("change").alias("change"))
    rows = moves.unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy(*key).orderBy("run_no")  # rows of the same run count as well
    return rows.withColumn("n", F.sum("change").over(so_far)).where("asked and n > 0").drop("change", "asked")


def vendor_price_index(periods: DataFrame, runs: DataFrame) -> DataFrame:
    """Median price of each vendor's available variants after every run: run_id, vendor, median_price.

    Prices are never listed per run. Only their comings and goings are kept, and the two
    middle prices are narrowed down for all runs at once: to a wide price band, a
    narrow band within it, then a price. Each step counts only what lies in the band
    found before, so a run costs a few dozen counts per vendor however many variants it has.
    """
    offered = periods.where(F.col("available") & F.col("vendor").isNotNull() & ~F.isnan("price")
                            & (F.col("price") > 0) & (F.col("price") < float("inf")))
    comes = F.struct(F.greatest("run_no", F.lit(1).cast("bigint")).alias("run_no"), F.lit(1).alias("change"))
    goes = F.struct(F.col("next_no").alias("run_no"), F.lit(-1).alias("change"))
    changes = offered.select("vendor", "price", F.inline(F.array(comes, goes))).where("run_no is not null")
    changes = checkpointed(changes.groupBy("vendor", "price", "run_no").agg(F.sum("change").alias("change"))
                           .where("change != 0")
                           .select("*", F.lit(0).alias("all"), F.floor(F.log("price") * 4).alias("band"),
                                   F.floor(F.log("price") * 80).alias("narrow_band")))

    asked = changes.select("vendor").distinct().crossJoin(F.broadcast(runs.select("run_no")))
    middle = F.explode(F.array_distinct(F.array(F.expr("(n + 1) div 2"), F.expr("n div 2 + 1")))).alias("place")
    wanted = _alive(changes, ["vendor"], asked).select("vendor", "run_no", F.lit(0).alias("all"), middle)
    for outer, inner in (("all", "band"), ("band", "narrow_band"), ("narrow_band", "price")):
        wanted = checkpointed(wanted)
        parts = changes.select("vendor", outer, inner).distinct()
        asked = wanted.select("vendor", "run_no", outer).distinct().join(parts, ["vendor", outer])
        upwards = Window.partitionBy("vendor", "run_no", outer).orderBy(inner)
        counts = _alive(changes, ["vendor", outer, inner], asked).withColumn("upto", F.sum("n").over(upwards))
        wanted = wanted.join(counts, ["vendor", "run_no", outer]).where("place <= upto and place > upto - n").select(
            "vendor", "run_no", inner, F.expr("place - (upto - n)").alias("place"))
    medians = wanted.groupBy("run_no", "vendor").agg(
        (F.min("price") * 0.5 + F.max("price") * 0.5).alias("median_price"))
    return medians.join(broadcast_if_small(runs.select("run_no", "run_id")), "run_no").select(
        "run_id", "vendor", "median_price")


def _in_blocks(rows: DataFrame, n_runs: int) -> DataFrame:
    """Each stretch as one or two blocks of runs (``start``, ``size`` a power of 2) that together cover it.

    Two blocks may overlap, which does no harm to minima, maxima and best rows.
    """
    size = F.expr("shiftleft(1L, length(bin(last - first + 1)) - 1)")
    first = F.greatest("run_no", F.lit(1).cast("bigint"))
    last = F.coalesce(F.col("next_no") - 1, F.lit(n_runs).cast("bigint"))
    covered = rows.withColumns({"first": first, "last": last}).where("first <= last").withColumn("size", size)
    return covered.withColumn("start", F.explode(F.array_distinct(F.array("first", F.expr("last - size + 1")))))


def _run_of_block() -> Column:
    return F.explode(F.sequence(F.col("start"), F.col("start") + F.col("size") - 1)).alias("run_no")


def _best_titles(rows: DataFrame, group: list[str], k: int, *carried: str) -> DataFrame:
    """The k best titles of each group with their best row: score, minus_id, and the ``carried`` columns."""
    best = rows.groupBy(*group, "title").agg(F.max(F.struct("score", "minus_id", *carried)).alias("best"))
    place = F.row_number().over(Window.partitionBy(*group).orderBy(F.col("best").desc()))
    return best.withColumn("place", place).where(F.col("place") <= k)


def top_k_by_run(periods: DataFrame, runs: DataFrame, k: int) -> DataFrame:
    """run_no and title of the k best products after every run, scaled anew on each run's table.

    Scores change with the scale, so no one ranking serves all runs. But the best
    titles of each block of runs, ranked on one common scale, give k good titles for
    every run, and the k-th of them is a floor: only variants that reach the floor of a
    run on that run's own scale are ranked there. Floors are looked through once per
    distinct scale, not per run.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    cleaned = scoring.positive_price(periods).select(
        "title", F.negative("variant_id").alias("minus_id"), *FEATURES, "run_no", "next_no")
    blocks = _in_blocks(cleaned, runs.count())
    limits = {f"{f}_{how}": getattr(F, how) for f in FEATURES for how in ("min", "max")}
    merged = [how(name).alias(name) for name, how in limits.items()]
    bounds = checkpointed(blocks.groupBy("start", "size").agg(*scoring.bound_columns(FEATURES))
                          .select(_run_of_block(), *limits).groupBy("run_no").agg(*merged))
    score = scoring.weighted_sum(scoring.scaled).alias("score")

    common = blocks.crossJoin(F.broadcast(bounds.agg(*merged))).select(
        "start", "size", "title", "minus_id", *FEATURES, score)
    good = _best_titles(common, ["start", "size"], k, *FEATURES).select(
        _run_of_block(), "title", "best.minus_id", *[f"best.{f}" for f in FEATURES])
    good = checkpointed(_best_titles(good.join(F.broadcast(bounds), "run_no").select(
        "run_no", "title", "minus_id", score), ["run_no"], k))

    # A run with fewer than k titles has no floor; all of its titles are among the good ones.
    floor = good.where(F.col("place") == k).select("run_no", F.struct("best.score", "best.minus_id").alias("floor"))
    floors = checkpointed(bounds.join(floor, "run_no").withColumnRenamed("run_no", "at"))
    scales = floors.groupBy(*limits).agg(F.min("floor").alias("floor"), F.min("at").alias("from"), F.max("at").alias("to"))
    reaches = F.struct(score, "minus_id") >= F.col("floor")
    goes_on = F.col("next_no").isNull()
    able = cleaned.join(F.broadcast(scales), (F.col("run_no") <= F.col("to"))
                        & (goes_on | (F.col("next_no") > F.col("from"))) & reaches, "left_semi")
    ranked = able.join(F.broadcast(floors), (F.col("run_no") <= F.col("at"))
                       & (goes_on | (F.col("next_no") > F.col("at"))) & reaches).select(
        F.col("at").alias("run_no"), "title", "minus_id", score)
    rows = ranked.unionByName(good.select("run_no", "title", "best.minus_id", "best.score"))
    return _best_titles(rows, ["run_no"], k).select("run_no", "title")


def top_k_stability(periods: DataFrame, runs: DataFrame, k: int = 10) -> DataFrame:
    """How many of a run's k best products are still among the k best after the next run.

    A product is its exact title; rows without a title are one product.
    Columns: run_id, previous_run_id, previous_count, stayed.
    """
    top = checkpointed(top_k_by_run(periods, runs, k))
    now = top.select("run_no", F.struct("title").alias("product"), F.lit(1).alias("here"))
    before = top.select((F.col("run_no") + 1).alias("run_no"), F.struct("title").alias("product"))
    # A struct is never NULL itself, so a missing title equals a missing title.
    counts = before.join(now, ["run_no", "product"], "left").groupBy("run_no").agg(
        F.count(F.lit(1)).alias("previous_count"), F.count("here").alias("stayed"))
    previous = runs.select((F.col("run_no") + 1).alias("run_no"), F.col("run_id").alias("previous_run_id"))
    return runs.join(previous, "run_no").join(counts, "run_no", "left").select(
        "run_id", "previous_run_id", F.coalesce("previous_count", F.lit(0)).cast("bigint").alias("previous_count"),
        F.coalesce("stayed", F.lit(0)).cast("bigint").alias("stayed"))


def delisted_variants(elements: DataFrame, stops: DataFrame, crawls: DataFrame) -> DataFrame:
    """Variants that a later, cleanly ended crawl of their storefront no longer brought.

    ``elements`` are arrivals with ``seq``; ``crawls`` number every listed crawl
    (``crawl_seq``). The next clean crawl is found once per crawl, not per
    variant. Columns: variant_id, domain, last_seen_run_id, missing_since_run_id.
    """
    listed = crawls.select(*CRAWL_KEY, "crawl_seq").join(
        stops.select(*CRAWL_KEY, F.lower("domain").alias("domain"), "status"), CRAWL_KEY)
    later = Window.partitionBy("domain").orderBy("crawl_seq").rowsBetween(1, Window.unboundedFollowing)
    clean = F.when(F.col("status") == "ok", F.struct("crawl_seq", "run_id"))
    missed = listed.where(F.col("domain").isNotNull()).select(
        *CRAWL_KEY, "domain", F.min(clean).over(later)["run_id"].alias("missing_since_run_id"))
    missed = missed.where(F.col("missing_since_run_id").isNotNull())
    last = elements.groupBy("variant_id").agg(F.max("seq").alias("last")).select(
        "variant_id", "last.run_id", "last.domain_pos")
    return last.join(broadcast_if_small(checkpointed(missed)), CRAWL_KEY).select(
        "variant_id", "domain", F.col("run_id").alias("last_seen_run_id"), "missing_since_run_id")
