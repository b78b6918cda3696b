"""Whom to contact under cost and capacity: thresholds, policies, sensitivity and plans.

Capacities here are small (tens to a few hundred contacts), so selections are
top-k windows that Spark limits per partition before any shuffle.  Parameter
grids never re-sort the data: counts that do not depend on a parameter are
aggregated once and then crossed with the (broadcast, fixed-size) grid.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsdecide.functions.columns import count_if, hash_normal, hash_uniform
from opsdecide.functions.joins import join_keys
from opsdecide.functions.ranking import top_k

# Contact thresholds 0.05, 0.10, ..., 0.95, built as i/20 and rounded to three
# places so that tied scores compare the same way as the written thresholds.
THRESHOLDS = tuple(round(i / 20, 3) for i in range(1, 20))


@dataclass(frozen=True)
class ThresholdCosts:
    benefit: float = 10.0
    cost_fp: float = 1.0
    cost_fn: float = 5.0
    capacity: int = 30


def threshold_counts(scored: DataFrame, by: Sequence[str] = ("model",), capacity: int = 30,
                     thresholds: Sequence[float] = THRESHOLDS, p: str = "p", y: str = "y",
                     id_col: str = "appointment_id") -> DataFrame:
    """Per group and threshold t: eligible (p >= t), acted, TP and FP among acted, positives.

    The acted rows for t are the min(eligible, capacity) highest scores among
    those >= t, i.e. the scores >= t within the group's overall top
    ``capacity``.  Eligible counts come from one pass that maps each row to
    the number of thresholds it clears.
    """
    by = list(by)
    spark = scored.sparkSession
    grid = F.broadcast(spark.createDataFrame([(i + 1, float(t)) for i, t in enumerate(thresholds)],
                                             "level int, threshold double"))
    level = sum((F.when(F.col(p) >= F.lit(float(t)), 1).otherwise(0) for t in thresholds), F.lit(0))
    per_level = scored.groupBy(*by, level.alias("_lvl")).agg(
        F.count(F.lit(1)).alias("_c"), count_if(F.col(y) == 1).alias("_pos"))
    totals = per_level.groupBy(*by).agg(F.sum("_pos").alias("positives"))
    eligible = (per_level.join(grid, F.col("_lvl") >= F.col("level"), "inner")
                .groupBy(*by, "threshold").agg(F.sum("_c").alias("eligible")))
    top = top_k(scored, by, [F.col(p).desc(), F.col(id_col).asc()], capacity, "_rank")
    acted = (top.crossJoin(grid).filter(F.col(p) >= F.col("threshold"))
             .groupBy(*by, "threshold").agg(F.count(F.lit(1)).alias("acted"),
                                            count_if(F.col(y) == 1).alias("tp"),
                                            count_if(F.col(y) == 0).alias("fp")))
    groups = totals.crossJoin(grid.select("threshold"))
    out = (groups.join(eligible, [*by, "threshold"], "left").join(acted, [*by, "threshold"], "left")
           .na.fill(0, ["eligible", "acted", "tp", "fp"]))
    return out.withColumn("fn", F.col("positives") - F.col("tp"))


def value_thresholds(counts: DataFrame, benefit: Column | float, cost_fp: Column | float,
                     cost_fn: Column | float, capacity: int) -> DataFrame:
    """Net value and quality of acting at each threshold, from ``threshold_counts``."""
    b = benefit if isinstance(benefit, Column) else F.lit(float(benefit))
    cfp = cost_fp if isinstance(cost_fp, Column) else F.lit(float(cost_fp))
    cfn = cost_fn if isinstance(cost_fn, Column) else F.lit(float(cost_fn))
    net = b * F.col("tp") - cfp * F.col("fp") - cfn * F.col("fn")
    prec = F.when(F.col("acted") > 0, F.col("tp") / F.col("acted")).otherwise(0.0)
    rec = F.when(F.col("positives") > 0, F.col("tp") / F.col("positives")).otherwise(0.0)
    out = (counts.withColumn("net", net.cast("double"))
           .withColumn("gain", F.col("net") + cfn * F.col("positives"))
           .withColumn("precision", prec).withColumn("recall", rec))
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    return out.withColumn("f1", f1).withColumn("binding", F.col("eligible") > capacity)


def threshold_sweep(scored: DataFrame, costs: ThresholdCosts = ThresholdCosts(),
                    by: Sequence[str] = ("model",)) -> DataFrame:
    counts = threshold_counts(scored, by, costs.capacity)
    out = value_thresholds(counts, costs.benefit, costs.cost_fp, costs.cost_fn, costs.capacity)
    return out.select(*by, "threshold", "eligible", "acted", "tp", "fp", "fn", "net", "gain",
                      "precision", "recall", "f1", "binding")


def _best_row_key() -> Column:
    """Highest net, then higher F1, fewer actions, higher threshold."""
    return F.struct(F.col("net"), F.col("f1"), -F.col("acted"), F.col("threshold"))


def best_threshold(sweep: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """Per model the best threshold row; best_model marks the highest net (tie: forest)."""
    by = list(by)
    best = sweep.groupBy(*by).agg(F.max_by(F.struct("threshold", "net", "f1", "acted"), _best_row_key()).alias("b"))
    best = best.select(*by, "b.threshold", "b.net", "b.f1", "b.acted")
    tie = F.when(F.col("model") == "forest", 1).otherwise(0)
    winner = best.agg(F.max_by("model", F.struct("net", tie, F.col("model"))).alias("_winner"))
    return (best.crossJoin(winner).withColumn("best_model", F.col("model") == F.col("_winner"))
            .drop("_winner"))


def threshold_sensitivity(scored: DataFrame, cost_fn_grid: Sequence[float] = (2, 5, 10, 20),
                          benefit_grid: Sequence[float] = (5, 10, 15, 25), cost_fp: float = 1.0,
                          capacity: int = 30, by: Sequence[str] = ("model",)) -> DataFrame:
    """Best threshold per model for each (FN cost, benefit); the counts are computed once."""
    by = list(by)
    spark = scored.sparkSession
    grid = F.broadcast(spark.createDataFrame([(float(c), float(b)) for c in cost_fn_grid for b in benefit_grid],
                                             "cost_fn double, benefit double"))
    counts = threshold_counts(scored, by, capacity).crossJoin(grid)
    valued = value_thresholds(counts, F.col("benefit"), cost_fp, F.col("cost_fn"), capacity)
    best = valued.groupBy(*by, "cost_fn", "benefit").agg(
        F.max_by(F.struct("threshold", "net", "acted"), _best_row_key()).alias("b"))
    return best.select(*by, "cost_fn", "benefit", "b.threshold", "b.net", "b.acted")


def risk_bands(scores: DataFrame, shortlist: int = 50, min_risk: float = 0.15,
               high: float = 0.30, medium: float = 0.15) -> DataFrame:
    """High / medium / low risk band per score and a shortlist of the top scores above ``min_risk``."""
    p = F.col("p_no_show")
    band = F.when(p >= high, "high").when(p >= medium, "medium").otherwise("low")
    top = (top_k(scores.filter(p >= min_risk), [], [p.desc(), F.col("appointment_id").asc()], shortlist, "_r")
           .select("appointment_id", F.lit(True).alias("shortlisted")))
    return (scores.select("appointment_id", "p_no_show").join(top, "appointment_id", "left")
            .select("appointment_id", "p_no_show", band.alias("band"),
                    F.coalesce(F.col("shortlisted"), F.lit(False)).alias("shortlisted")))


# ---------------------------------------------------------------- decision frame and policies

ASSUMED_UPLIFT = 0.055
POLICY_ORDER = ("none", "treat_all", "random", "risk", "uplift", "net_value")


@dataclass(frozen=True)
class PolicyConfig:
    benefit: float = 10.0
    cost: float = 0.4
    capacity: int = 30
    fraction: float = 0.2
    min_net: float = 0.0
    quality: float = 0.8


def decision_frame(scores: DataFrame, benefit: float = 10.0, cost: float = 0.4) -> DataFrame:
    """Risk, uplift (assumed 0.055 where no treated score), money benefit, net and margin."""
    imputed = F.col("p_treated").isNull()
    uplift = F.when(imputed, F.lit(ASSUMED_UPLIFT)).otherwise(F.col("p_no_show") - F.col("p_treated"))
    return scores.select(
        "appointment_id", F.col("p_no_show").alias("risk"), uplift.alias("uplift"),
        imputed.alias("uplift_imputed"), (F.lit(benefit) * uplift).alias("benefit"),
        (F.lit(benefit) * uplift - F.lit(cost)).alias("net"),
        F.abs(F.col("p_no_show") - 0.5).alias("margin"), "true_benefit")


def capacity_expr(n: Column, capacity: int | None, fraction: float | None) -> Column:
    """min(capacity, max(1, floor(fraction·n))), each part optional."""
    parts = []
    if fraction is not None:
        parts.append(F.greatest(F.lit(1), F.floor(n * F.lit(fraction))).cast("bigint"))
    if capacity is not None:
        parts.append(F.lit(capacity).cast("bigint"))
    if not parts:
        return n
    return parts[0] if len(parts) == 1 else F.least(*parts)


def _ordered_top(frame: DataFrame, order: Column, k_max: int, name: str, by: Sequence[str] = ()) -> DataFrame:
    return top_k(frame, by, [order.desc(), F.col("appointment_id").asc()], k_max, "rank").withColumn(
        "ordering", F.lit(name))


def compare_policies_grid(frame: DataFrame, grid: DataFrame, capacity: int = 30,
                          fraction: float | None = 0.2) -> DataFrame:
    """Per (benefit, cost) cell of ``grid`` and policy: selection size, means and net values.

    Orders by risk and by uplift do not depend on the cell (B > 0), and the
    net-value selection is the uplift order cut at uplift >= (C + min)/B, so
    two top-``capacity`` lists serve every cell.
    """
    frame = frame.select("appointment_id", "risk", "uplift", "true_benefit")
    stats = frame.agg(F.count(F.lit(1)).alias("n"), F.avg("risk").alias("m_risk"),
                      F.avg("uplift").alias("m_uplift"), F.avg("true_benefit").alias("m_tb"),
                      F.sum("uplift").alias("s_uplift"), F.sum("true_benefit").alias("s_tb"))
    stats = stats.withColumn("k", capacity_expr(F.col("n"), capacity, fraction))
    tops = _ordered_top(frame, F.col("risk"), capacity, "risk").unionByName(
        _ordered_top(frame, F.col("uplift"), capacity, "uplift"))
    cells = grid.crossJoin(stats)
    bc, cc = F.col("benefit"), F.col("cost")
    sel = (tops.crossJoin(cells).filter(F.col("rank") <= F.col("k"))
           .withColumn("policy", F.col("ordering")))
    net_sel = (sel.filter(F.col("ordering") == "uplift")
               .filter(bc * F.col("uplift") - cc >= F.lit(0.0))
               .withColumn("policy", F.lit("net_value")))
    chosen = sel.unionByName(net_sel)
    agg = chosen.groupBy("benefit", "cost", "policy").agg(
        F.count(F.lit(1)).alias("selected"), F.avg("risk").alias("mean_risk"), F.avg("uplift").alias("mean_uplift"),
        F.sum(bc * F.col("uplift") - cc).alias("predicted_net"),
        F.sum(bc * F.col("true_benefit") - cc).alias("true_net"))
    spark = frame.sparkSession
    policies = spark.createDataFrame([(p, i) for i, p in enumerate(POLICY_ORDER)], "policy string, _order int")
    full = cells.crossJoin(F.broadcast(policies)).join(agg, ["benefit", "cost", "policy"], "left")
    pol = F.col("policy")
    n, k = F.col("n"), F.col("k")
    selected = (F.when(pol == "none", F.lit(0)).when(pol == "treat_all", n).when(pol == "random", k)
                .otherwise(F.coalesce(F.col("selected"), F.lit(0)))).cast("bigint")
    mean_risk = (F.when(pol == "none", F.lit(None)).when(pol.isin("treat_all", "random"), F.col("m_risk"))
                 .otherwise(F.col("mean_risk")))
    mean_uplift = (F.when(pol == "none", F.lit(None)).when(pol.isin("treat_all", "random"), F.col("m_uplift"))
                   .otherwise(F.col("mean_uplift")))
    pred = (F.when(pol == "none", 0.0).when(pol == "treat_all", bc * F.col("s_uplift") - cc * n)
            .when(pol == "random", k * (bc * F.col("m_uplift") - cc))
            .otherwise(F.coalesce(F.col("predicted_net"), F.lit(0.0))))
    true = (F.when(pol == "none", 0.0).when(pol == "treat_all", bc * F.col("s_tb") - cc * n)
            .when(pol == "random", k * (bc * F.col("m_tb") - cc))
            .otherwise(F.coalesce(F.col("true_net"), F.lit(0.0))))
    out = full.select("benefit", "cost", "policy", "_order", selected.alias("selected"),
                      mean_risk.cast("double").alias("mean_risk"), mean_uplift.cast("double").alias("mean_uplift"),
                      pred.cast("double").alias("predicted_net"), true.cast("double").alias("true_net"),
                      (selected >= k).alias("binding"))
    w = Window.partitionBy("benefit", "cost")
    # Policies that select the same rows may differ in the last bits of their sums; that is a tie.
    key = F.struct(F.round("true_net", 9), -F.col("_order"))
    best = F.max(F.when(pol != "treat_all", key)).over(w)
    return (out.withColumn("winner", (pol != "treat_all") & (key == best))
            .withColumn("break_even", F.col("cost") / F.col("benefit")))


def compare_policies(frame: DataFrame, config: PolicyConfig = PolicyConfig()) -> DataFrame:
    spark = frame.sparkSession
    grid = spark.createDataFrame([(float(config.benefit), float(config.cost))], "benefit double, cost double")
    out = compare_policies_grid(frame, grid, config.capacity, config.fraction)
    return out.orderBy("_order").select("policy", "selected", "mean_risk", "mean_uplift", "predicted_net",
                                        "true_net", "binding", "winner", "break_even")


def policy_cost_sensitivity(frame: DataFrame, benefits: Sequence[float] = (5, 10, 15, 25),
                            costs: Sequence[float] = (0.2, 0.4, 1, 2), capacity: int = 30,
                            fraction: float | None = 0.2) -> DataFrame:
    """Winning policy and its true net for each (benefit, cost)."""
    spark = frame.sparkSession
    grid = spark.createDataFrame([(float(b), float(c)) for b in benefits for c in costs],
                                 "benefit double, cost double")
    out = compare_policies_grid(frame, F.broadcast(grid), capacity, fraction)
    return out.filter("winner").select("benefit", "cost", F.col("policy").alias("winner"), "true_net")


# ---------------------------------------------------------------- regret grid

GRID_CAPACITIES = (10, 30, 50, 100)
GRID_BENEFITS = (5, 10, 25)
GRID_COSTS = (0.2, 0.4, 1, 2)
GRID_QUALITIES = (0.0, 0.25, 0.5, 0.75, 1.0)
REGRET_POLICIES = ("none", "risk", "uplift", "net_value")


def policy_sensitivity_grid(frame: DataFrame, capacities=GRID_CAPACITIES, benefits=GRID_BENEFITS,
                            costs=GRID_COSTS, qualities=GRID_QUALITIES, by: Sequence[str] = ()) -> DataFrame:
    """Regret of none / risk / uplift / net_value against the best selection, per grid cell.

    With ``by`` columns every batch they name gets a grid of its own, all in one plan.

    blend = (1 - q)·uplift + q·true_benefit.  For B > 0 every ordering depends
    only on q (risk, true benefit, blend), so each ordering is cut once to the
    largest capacity and the cells are evaluated on those few hundred rows.
    """
    spark, by = frame.sparkSession, list(by)
    kmax = max(capacities)
    n = frame.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
    lists = [_ordered_top(frame, F.col("risk"), kmax, "risk", by).withColumn("quality", F.lit(None).cast("double")),
             _ordered_top(frame, F.col("true_benefit"), kmax, "best", by).withColumn("quality",
                                                                                 F.lit(None).cast("double"))]
    for q in qualities:
        blended = frame.withColumn("blend", (1 - q) * F.col("uplift") + q * F.col("true_benefit"))
        lists.append(_ordered_top(blended, F.col("blend"), kmax, "blend", by).withColumn("quality", F.lit(float(q))))
    cols = [*by, "ordering", "quality", "rank", "risk", "uplift", "true_benefit"]
    tops = lists[0].select(*cols)
    for extra in lists[1:]:
        tops = tops.unionByName(extra.select(*cols))
    tops = tops.withColumn("blend", F.when(F.col("quality").isNotNull(),
                                           (1 - F.col("quality")) * F.col("uplift")
                                           + F.col("quality") * F.col("true_benefit")))
    cells = spark.createDataFrame([(int(c), float(b), float(co), float(q)) for c in capacities for b in benefits
                                   for co in costs for q in qualities],
                                  "capacity int, benefit double, cost double, cell_quality double")
    cells = F.broadcast(cells).crossJoin(n).withColumn("k", F.least(F.col("capacity").cast("bigint"), F.col("n")))
    value = F.col("benefit") * F.col("true_benefit") - F.col("cost")
    j = join_keys(tops, cells, by).filter(F.col("rank") <= F.col("k"))
    j = j.filter(F.col("quality").isNull() | (F.col("quality") == F.col("cell_quality")))
    key = [*by, "capacity", "benefit", "cost", "cell_quality"]
    agg = j.groupBy(*key).agg(
        F.sum(F.when((F.col("ordering") == "best") & (value >= 0), value)).alias("best"),
        F.sum(F.when(F.col("ordering") == "risk", value)).alias("v_risk"),
        F.sum(F.when(F.col("ordering") == "blend", value)).alias("v_uplift"),
        F.sum(F.when((F.col("ordering") == "blend")
                     & (F.col("benefit") * F.col("blend") - F.col("cost") >= 0), value)).alias("v_net"))
    full = join_keys(cells.select(*key), agg, key, "left")
    z = F.lit(0.0)
    best = F.coalesce(F.col("best"), z)
    out = full.select(
        *by, "capacity", "benefit", "cost", F.col("cell_quality").alias("quality"), best.alias("best"),
        best.alias("regret_none"), (best - F.coalesce(F.col("v_risk"), z)).alias("regret_risk"),
        (best - F.coalesce(F.col("v_uplift"), z)).alias("regret_uplift"),
        (best - F.coalesce(F.col("v_net"), z)).alias("regret_net_value"))
    # Regrets are sums of doubles whose last bits depend on summation order;
    # winners are compared at 1e-9 so that an exact tie stays a tie.
    regrets = F.array(*[F.struct(F.round(F.col("regret_" + p), 9).alias("r"), F.lit(i).alias("o"),
                                 F.lit(p).alias("p")) for i, p in enumerate(REGRET_POLICIES)])
    return out.withColumn("winner", F.array_min(regrets)["p"])


def policy_win_regions(cells: DataFrame) -> DataFrame:
    """Per winning policy: cells won, axis ranges and mean regret of the winner."""
    own = F.col("regret_none")
    for p in REGRET_POLICIES[1:]:
        own = F.when(F.col("winner") == p, F.col("regret_" + p)).otherwise(own)
    return cells.withColumn("_own", own).groupBy("winner").agg(
        F.count(F.lit(1)).alias("cells"),
        F.min("capacity").alias("min_capacity"), F.max("capacity").alias("max_capacity"),
        F.min("benefit").alias("min_benefit"), F.max("benefit").alias("max_benefit"),
        F.min("cost").alias("min_cost"), F.max("cost").alias("max_cost"),
        F.min("quality").alias("min_quality"), F.max("quality").alias("max_quality"),
        F.avg("_own").alias("mean_regret"))


GRID_AXES = ("capacity", "benefit", "cost", "quality")


def policy_consensus(cells: DataFrame, batch: str) -> DataFrame:
    """Which policy wins each grid cell in most batches, and how firmly.

    ``cells`` holds one sensitivity grid per value of ``batch``.  Of policies that win equally often, the one that
    won the earliest batch counts.  ``agreement`` is the winner's share of the batches; regrets are means over
    batches, whatever their size.  Votes are counted per cell and policy first, so a cell never collects its batches.
    """
    regrets = [f"regret_{p}" for p in REGRET_POLICIES]
    votes = cells.groupBy(*GRID_AXES, F.col("winner").alias("_policy")).agg(
        F.count(F.lit(1)).alias("_wins"), F.min(batch).alias("_since"), *[F.sum(r).alias(r) for r in regrets])
    wins, batches = F.max("_wins"), F.sum("_wins")
    return votes.groupBy(*GRID_AXES).agg(
        batches.cast("int").alias("batches"), F.min_by("_policy", F.struct(-F.col("_wins"), "_since")).alias("winner"),
        (wins / batches).alias("agreement"), (wins == batches).alias("stable"),
        *[(F.sum(r) / batches).alias(r) for r in regrets])


def policy_frontiers(cells: DataFrame, axes: Sequence[str] = GRID_AXES) -> DataFrame:
    """Neighbouring grid cells, one axis apart with the others fixed, whose winners differ.

    The grid is a few hundred cells; each axis is a ``lag`` over a window
    partitioned by the other axes, and the four results are unioned.
    """
    out = None
    for axis in axes:
        others = [a for a in axes if a != axis]
        w = Window.partitionBy(*others).orderBy(axis)
        step = cells.select(*others, axis, "winner",
                            F.lag(axis).over(w).alias("_from"), F.lag("winner").over(w).alias("_from_winner"))
        part = step.filter(F.col("_from").isNotNull() & (F.col("_from_winner") != F.col("winner"))).select(
            F.lit(axis).alias("axis"),
            *[F.col(a).cast("double").alias(a) for a in axes if a != axis],
            F.col("_from").cast("double").alias("from_value"), F.col(axis).cast("double").alias("to_value"),
            F.col("_from_winner").alias("from_winner"), F.col("winner").alias("to_winner"))
        for a in axes:
            if a == axis:
                part = part.withColumn(a, F.lit(None).cast("double"))
        part = part.select("axis", *axes, "from_value", "to_value", "from_winner", "to_winner")
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- prescription

def choose_policy(mean_uplift: Column, benefit: Column, cost: Column, quality: float) -> Column:
    """none if C > B·m (m = mean uplift, 0.055 if missing or not positive), else uplift or risk."""
    m = F.when(mean_uplift.isNull() | (mean_uplift <= 0), F.lit(ASSUMED_UPLIFT)).otherwise(mean_uplift)
    return (F.when(cost > benefit * m, "none")
            .when(F.lit(quality) >= 0.75, "uplift").otherwise("risk"))


def prescribe(frame: DataFrame, config: PolicyConfig = PolicyConfig(benefit=10.0, cost=0.2)) -> DataFrame:
    """Every scored row with its action, priority (0 if not chosen), reason and uncertainty."""
    stats = frame.agg(F.count(F.lit(1)).alias("n"),
                      F.avg(F.when(~F.col("uplift_imputed"), F.col("uplift"))).alias("m"))
    stats = stats.select("n", choose_policy(F.col("m"), F.lit(config.benefit), F.lit(config.cost),
                                            config.quality).alias("policy"),
                         capacity_expr(F.col("n"), config.capacity, config.fraction).alias("k"))
    kmax = config.capacity
    tops = (_ordered_top(frame, F.col("risk"), kmax, "risk")
            .unionByName(_ordered_top(frame, F.col("uplift"), kmax, "uplift")))
    chosen = (tops.crossJoin(stats).filter((F.col("ordering") == F.col("policy")) & (F.col("rank") <= F.col("k")))
              .select("appointment_id", F.col("rank").cast("int").alias("priority")))
    out = frame.crossJoin(stats.select("policy")).join(chosen, "appointment_id", "left")
    action = F.when(F.col("priority").isNotNull(), "contact").otherwise("no_action")
    reason = (F.when(F.col("policy") == "none",
                     F.format_string("contact cost %.2f exceeds expected benefit", F.lit(config.cost)))
              .when(F.col("priority").isNotNull(),
                    F.format_string("rank %d by %s (risk %.3f, uplift %.3f)", F.col("priority"), F.col("policy"),
                                    F.col("risk"), F.col("uplift")))
              .otherwise(F.format_string("outside the top %d by %s", F.lit(kmax), F.col("policy"))))
    return out.select("appointment_id", "policy", action.alias("action"),
                      F.coalesce(F.col("priority"), F.lit(0)).cast("int").alias("priority"),
                      F.col("margin").alias("uncertainty"), reason.alias("reason"))


def cost_what_if(frame: DataFrame, config: PolicyConfig = PolicyConfig(benefit=10.0, cost=0.2),
                 multipliers: Sequence[float] = (0.5, 1, 2, 5, 20)) -> DataFrame:
    """The prescription's policy and number of contacts when contact cost is scaled."""
    spark = frame.sparkSession
    mult = F.broadcast(spark.createDataFrame([(float(m),) for m in multipliers], "multiplier double"))
    stats = frame.agg(F.count(F.lit(1)).alias("n"),
                      F.avg(F.when(~F.col("uplift_imputed"), F.col("uplift"))).alias("m"))
    out = stats.crossJoin(mult).withColumn("cost", F.lit(config.cost) * F.col("multiplier"))
    policy = choose_policy(F.col("m"), F.lit(config.benefit), F.col("cost"), config.quality)
    k = F.least(capacity_expr(F.col("n"), config.capacity, config.fraction), F.col("n"))
    return out.select("multiplier", "cost", policy.alias("policy"),
                      F.when(policy == "none", F.lit(0)).otherwise(k).cast("bigint").alias("contacts"))


# ---------------------------------------------------------------- intervention catalogue

# Default action catalogue: (key, category, min_risk, max_risk, effectiveness, uptake, cost, revenue).
DEFAULT_CATALOG = (
    ("reminder", "communication", 0.35, 1.0, 0.20, 0.75, 280.0, 12500.0),
    ("confirmation", "communication", 0.55, 1.0, 0.30, 0.60, 480.0, 12500.0),
    ("overbooking", "capacity", 0.60, 1.0, 0.12, 0.95, 100.0, 12500.0),
    ("waitlist", "capacity", 0.40, 1.0, 0.18, 0.85, 150.0, 12500.0),
)
CATALOG_SCHEMA = ("key string, category string, min_risk double, max_risk double, effectiveness double, "
                  "uptake double, cost double, revenue double")


def catalog_frame(spark, rows=DEFAULT_CATALOG) -> DataFrame:
    return spark.createDataFrame(list(rows), CATALOG_SCHEMA)


def demand_pressure(forecast: DataFrame, keys: Sequence[str], low: float = 0.5, high: float = 2.0) -> DataFrame:
    """Forecast ``demand`` per day over the series' ``capacity``, its mean demand (at least 1), as ``pressure``."""
    keys = list(keys)
    capacity = forecast.groupBy(*keys).agg(F.greatest(F.avg("yhat"), F.lit(1.0)).alias("capacity"))
    ratio = F.col("yhat") / F.col("capacity")
    return join_keys(forecast, capacity, keys).select(
        *keys, "ds", F.col("yhat").alias("demand"), "capacity",
        F.least(F.greatest(ratio, F.lit(low)), F.lit(high)).alias("pressure"))


def recommend_interventions(risk: DataFrame, catalog: DataFrame, k: int | None = 200, pressure: Column | float = 1.0,
                            revenue: Column | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """For the top k risks (all without k), the best-value matching action, the runner-up and expected value.

    risk is clipped to [0, 1] (NULL -> 0).  Among actions with min_risk <= risk
    <= max_risk the highest effect·uptake - cost/10,000 wins; with none, the
    action whose min_risk is closest.  slots = risk·effect·uptake·min(1.25,
    0.85 + 0.25·pressure) (+0.05 for overbooking); net = slots·revenue -
    cost·uptake; priority = (0.6·risk + 0.2·pressure)·max(net, 0).  The
    catalogue is a handful of rows: it travels as one array and every row
    chooses from it, without a shuffle.  ``keep`` names columns to pass on.
    """
    r = F.least(F.greatest(F.coalesce(F.col("risk"), F.lit(0.0)), F.lit(0.0)), F.lit(1.0))
    rows = risk.withColumn("risk", r)
    if k is not None:
        rows = top_k(rows, [], [F.col("risk").desc(), F.col("appointment_id").asc()], k, "_rank")
    actions = catalog.agg(F.collect_list(F.struct("*")).alias("_actions"))

    def ranked(chosen: Column, order) -> Column:
        return F.array_sort(F.transform(chosen, lambda a: F.struct(order(a).alias("order"), a["key"].alias("key"),
                                                                   a.alias("action"))))

    fits = F.filter("_actions", lambda a: F.col("risk").between(a["min_risk"], a["max_risk"]))
    best = ranked(fits, lambda a: a["cost"] / 10000.0 - a["effectiveness"] * a["uptake"])
    nearest = ranked(F.col("_actions"), lambda a: F.abs(a["min_risk"] - F.col("risk")))
    chosen = (rows.crossJoin(F.broadcast(actions)).withColumn("_best", best)
              .withColumn("_a", F.coalesce(F.get("_best", 0), F.get(nearest, 0))["action"]))
    pr = pressure if isinstance(pressure, Column) else F.lit(float(pressure))
    slots = (F.col("risk") * F.col("_a.effectiveness") * F.col("_a.uptake") * F.least(F.lit(1.25), 0.85 + 0.25 * pr)
             + F.when(F.col("_a.key") == "overbooking", 0.05).otherwise(0.0))
    rev = F.col("_a.revenue") if revenue is None else F.when(revenue > 0, revenue).otherwise(F.col("_a.revenue"))
    out = chosen.withColumn("slots", slots).withColumn("net", F.col("slots") * rev - F.col("_a.cost") * F.col("_a.uptake"))
    out = out.withColumn("priority", (0.6 * F.col("risk") + 0.2 * pr) * F.greatest(F.col("net"), F.lit(0.0)))
    return out.select("appointment_id", *keep, "risk", F.col("_a.key").alias("action"),
                      F.get("_best", 1)["key"].alias("runner_up"), "slots", "net", "priority", "_a.effectiveness",
                      "_a.uptake", "_a.cost", "_a.revenue")


def intervention_mix(recs: DataFrame) -> DataFrame:
    """Per action: count and mean risk, effect, uptake, revenue and cost."""
    return recs.groupBy("action").agg(
        F.count(F.lit(1)).alias("count"), F.avg("risk").alias("mean_risk"),
        F.avg("effectiveness").alias("mean_effectiveness"), F.avg("uptake").alias("mean_uptake"),
        F.avg("revenue").alias("mean_revenue"), F.avg("cost").alias("mean_cost"))


def impact_intervals(recs: DataFrame, replicates: int = 1000, seed: int = 42, pressure: float = 1.0,
                     effect_sd: float = 0.04, max_effect: float = 0.85, fill_rate: float = 0.65,
                     independent_draws: bool = False) -> DataFrame:
    """Resampled uncertainty of an intervention plan: mean, 5th and 95th percentile per metric.

    Each plan row is replicated ``replicates`` times (a bounded explode of a
    bounded plan).  Per row and replicate, hash-seeded draws decide the
    baseline no-show (probability risk), whether the action is taken
    (uptake) and its effect (effect + N(0, sd), clipped to [0, max]).  With
    one shared draw a slot is recovered only when the no-show would have
    happened and the taken action prevents it; ``independent_draws`` draws
    the treated outcome separately instead.  Overbooking fills a remaining
    no-show with probability fill_rate·pressure.  Cost is the action's cost
    when taken.  Metrics: slots, revenue, cost and net per replicate, and
    the expected no-shows before and after the plan.
    """
    rep = recs.select("appointment_id", "risk", "action", "effectiveness", "uptake", "cost", "revenue",
                      F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("replicate"))
    key = F.concat_ws(":", F.col("appointment_id"), F.col("replicate").cast("string"))
    u_show = hash_uniform(seed, "show", key)
    u_take = hash_uniform(seed, "take", key)
    u_fill = hash_uniform(seed, "fill", key)
    eff = F.least(F.greatest(F.col("effectiveness") + effect_sd * hash_normal(seed, "effect", key), F.lit(0.0)),
                  F.lit(max_effect))
    taken = u_take < F.col("uptake")
    no_show = u_show < F.col("risk")
    if independent_draws:
        treated_no_show = hash_uniform(seed, "treated", key) < F.col("risk") * (F.lit(1.0) - eff)
    else:
        treated_no_show = u_show < F.col("risk") * (F.lit(1.0) - eff)
    recovered = no_show & taken & ~treated_no_show
    filled = (no_show & ~recovered & (F.col("action") == "overbooking")
              & (u_fill < F.lit(min(1.0, fill_rate * pressure))))
    slots = recovered.cast("double") + filled.cast("double")
    per = rep.select("replicate", slots.alias("slots"), (slots * F.col("revenue")).alias("revenue"),
                     F.when(taken, F.col("cost")).otherwise(0.0).alias("cost"))
    totals = per.groupBy("replicate").agg(F.sum("slots").alias("slots"), F.sum("revenue").alias("revenue"),
                                          F.sum("cost").alias("cost"))
    totals = totals.withColumn("net", F.col("revenue") - F.col("cost"))
    metrics = ["slots", "revenue", "cost", "net"]
    long = totals.select(F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("v"))
                                             for m in metrics])).alias("m")).select("m.*")
    bands = long.groupBy("metric").agg(F.avg("v").alias("mean"), F.percentile("v", 0.05).alias("p05"),
                                       F.percentile("v", 0.95).alias("p95"))
    before = recs.agg(F.sum("risk").alias("_b"))
    mean_slots = bands.filter(F.col("metric") == "slots").select(F.col("mean").alias("_s"))
    extra = before.crossJoin(mean_slots).select(F.explode(F.array(
        F.struct(F.lit("no_shows_before").alias("metric"), F.col("_b").alias("mean")),
        F.struct(F.lit("no_shows_after").alias("metric"), (F.col("_b") - F.col("_s")).alias("mean")))).alias("e")
    ).select("e.metric", "e.mean", F.lit(None).cast("double").alias("p05"), F.lit(None).cast("double").alias("p95"))
    return bands.unionByName(extra)
