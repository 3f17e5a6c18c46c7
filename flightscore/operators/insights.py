"""Reports over a scored flight table: where, when and why flights are difficult.

Each function takes the batch-scored table (one row per flight row, with the twelve
features, `delay_minutes`, `hour` and the five results) and returns a small table.
Grouped reports aggregate with a map-side partial step; top-k reports sort only the
aggregated rows, and every sort carries a tie-break so results are repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightscore.functions.features import DAY, DEST, FEATURES
from flightscore.functions.numeric import ratio, round_half_away
from flightscore.functions.ranking import exact_quantiles


def _difficult() -> F.Column:
    return F.col("difficulty_class") == "Difficult"

CLASSES = ["Easy", "Medium", "Difficult"]


def _share(cond) -> F.Column:
    return ratio(F.count_if(F.coalesce(cond, F.lit(False))), F.count(F.lit(1)))


def destination_difficulty(scored: DataFrame, k: int = 10) -> DataFrame:
    """Top-k destinations by mean score (rounded to 2 places before ranking)."""
    agg = (scored.where(F.col(DEST).isNotNull()).groupBy(F.col(DEST).alias("destination")).agg(
        F.avg("difficulty_score").alias("a"), F.stddev_samp("difficulty_score").alias("s"),
        F.count(F.lit(1)).alias("flight_count"), _share(_difficult()).alias("d"),
        F.avg("delay_minutes").alias("dl"), F.avg("load_factor").alias("lf"),
        F.avg("ground_time_pressure").alias("gp")))
    out = agg.select(
        "destination", round_half_away("a", 2).alias("avg_difficulty_score"),
        round_half_away("s", 2).alias("std_difficulty_score"), F.col("flight_count").cast("long"),
        round_half_away("d", 2).alias("difficult_share"), round_half_away("dl", 2).alias("avg_delay_minutes"),
        round_half_away("lf", 2).alias("avg_load_factor"), round_half_away("gp", 2).alias("avg_ground_time_pressure"))
    return out.orderBy(F.desc("avg_difficulty_score"), F.asc("destination")).limit(k)


def driver_prevalence(scored: DataFrame) -> DataFrame:
    """Share of Difficult flights meeting each of eight operational conditions."""
    p = exact_quantiles(scored.select("bags_per_pax"), "bags_per_pax", {"pb": 0.75}).crossJoin(
        exact_quantiles(scored.select("ssr_intensity"), "ssr_intensity", {"ps": 0.75}))
    d = scored.where(_difficult()).crossJoin(F.broadcast(p))
    conditions = [
        ("Ground Time Issues", F.col("insufficient_ground_time") == 1),
        ("High Load (>85%)", F.col("load_factor") > 0.85),
        ("Peak Hour Operations", F.col("is_peak_hour") == 1),
        ("High Baggage Volume", F.col("bags_per_pax") > F.col("pb")),
        ("Transfer Bag Complexity", F.col("transfer_bag_pct") > 0.2),
        ("Special Service Intensity", F.col("ssr_intensity") > F.col("ps")),
        ("International Flights", F.col("is_international") == 1),
        ("Large Aircraft", F.col("aircraft_size") >= 3),
    ]
    wide = d.agg(*[_share(c).alias(f"s{i}") for i, (_, c) in enumerate(conditions)])
    long = wide.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("driver"), F.col(f"s{i}").alias("share"))
        for i, (name, _) in enumerate(conditions)])))
    # With no Difficult flight the aggregate has one row of null shares.
    return long.orderBy(F.desc_nulls_last("share"), "driver")


def primary_driver_counts(scored: DataFrame, k: int | None = None) -> DataFrame:
    out = (scored.where(_difficult()).groupBy("primary_driver")
           .agg(F.count(F.lit(1)).cast("long").alias("difficult_flights"))
           .orderBy(F.desc("difficult_flights"), "primary_driver"))
    return out.limit(k) if k else out


def hourly_pattern(scored: DataFrame) -> DataFrame:
    return (scored.where(F.col("hour").isNotNull()).groupBy("hour").agg(
        F.avg("difficulty_score").alias("avg_difficulty_score"),
        F.stddev_samp("difficulty_score").alias("std_difficulty_score"),
        _share(_difficult()).alias("difficult_share")).orderBy("hour"))


def class_performance(scored: DataFrame) -> DataFrame:
    agg = scored.groupBy("difficulty_class").agg(
        F.avg("delay_minutes").alias("a"), F.stddev_samp("delay_minutes").alias("s"),
        F.count("daily_rank").cast("long").alias("ranked_flights"),
        F.avg("load_factor").alias("l"), F.avg("ground_time_pressure").alias("g"))
    return agg.select("difficulty_class", round_half_away("a", 2).alias("avg_delay_minutes"),
                      round_half_away("s", 2).alias("std_delay_minutes"), "ranked_flights",
                      round_half_away("l", 2).alias("avg_load_factor"),
                      round_half_away("g", 2).alias("avg_ground_time_pressure"))


def difficult_destination_counts(scored: DataFrame, k: int = 10) -> DataFrame:
    return (scored.where(_difficult() & F.col(DEST).isNotNull()).groupBy(F.col(DEST).alias("destination"))
            .agg(F.count(F.lit(1)).cast("long").alias("difficult_flights"))
            .orderBy(F.desc("difficult_flights"), "destination").limit(k))


def delay_by_class(scored: DataFrame) -> DataFrame:
    """Mean delay of Easy, Medium and Difficult, always three rows."""
    spark = scored.sparkSession
    classes = spark.createDataFrame([(i + 1, c) for i, c in enumerate(CLASSES)], "seq int, difficulty_class string")
    means = scored.groupBy("difficulty_class").agg(F.avg("delay_minutes").alias("avg_delay_minutes"))
    return classes.join(means, "difficulty_class", "left").select(
        "seq", "difficulty_class", "avg_delay_minutes").orderBy("seq")


def class_distribution(scored: DataFrame) -> DataFrame:
    counts = scored.groupBy("difficulty_class").agg(F.count(F.lit(1)).cast("long").alias("flight_count"))
    total = Window.partitionBy()
    # The grouped table has at most three rows, so the unpartitioned window is tiny.
    return (counts.withColumn("percent", round_half_away(
        F.col("flight_count") * 100.0 / F.sum("flight_count").over(total), 1))
        .orderBy(F.desc("flight_count"), "difficulty_class"))


def load_factor_histogram(scored: DataFrame, bins: int = 50) -> DataFrame:
    """`bins` equal-width bins from min to max of the load factor (last bin closed)."""
    v = scored.where(F.col("load_factor").isNotNull()).select(F.col("load_factor").alias("v"))
    bounds = v.agg(F.min("v").alias("lo0"), F.max("v").alias("hi0"), F.avg("v").alias("mean"))
    bounds = bounds.where(F.col("lo0").isNotNull()).select(
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
        "mean")
    width = (F.col("hi") - F.col("lo")) / bins
    guess = F.floor((F.col("v") - F.col("lo")) / width).cast("int") + 1
    start = F.col("lo") + (F.col("_g") - 1) * width
    end = F.col("lo") + F.col("_g") * width
    # Nudge the division's guess so a value sits in the bin whose published edges hold it.
    idx = F.when(F.col("v") < start, F.col("_g") - 1).when(F.col("v") >= end, F.col("_g") + 1).otherwise(F.col("_g"))
    counted = (v.crossJoin(F.broadcast(bounds)).withColumn("_g", guess)
               .select(F.least(F.greatest(idx, F.lit(1)), F.lit(bins)).alias("bin"))
               .groupBy("bin").agg(F.count(F.lit(1)).alias("n")))
    grid = bounds.select("lo", "hi", "mean", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    w = (F.col("hi") - F.col("lo")) / bins
    return (grid.join(counted, "bin", "left").select(
        "bin", (F.col("lo") + (F.col("bin") - 1) * w).alias("bin_start"),
        (F.col("lo") + F.col("bin") * w).alias("bin_end"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("flight_count"),
        F.col("mean").alias("mean_load_factor")).orderBy("bin"))


CORRELATION_VARIABLES = ["ground_time_pressure", "load_factor", "bags_per_pax", "transfer_bag_pct",
                         "ssr_intensity", "family_complexity", "historical_delay", "difficulty_score"]


def feature_correlation_matrix(scored: DataFrame, cols: list[str] = CORRELATION_VARIABLES) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are non-null; null
    with fewer than two such rows or a constant variable. One aggregation pass."""
    aggs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            x, y = F.col(a), F.col(b)
            both = x.isNotNull() & y.isNotNull()
            xs, ys = F.when(both, x), F.when(both, y)
            aggs += [F.covar_pop(xs, ys).alias(f"c{i}_{j}"), F.var_pop(xs).alias(f"vx{i}_{j}"),
                     F.var_pop(ys).alias(f"vy{i}_{j}"), F.count(xs).alias(f"n{i}_{j}")]
    wide = scored.agg(*aggs)
    entries = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            vx, vy = (f"vx{lo}_{hi}", f"vy{lo}_{hi}")
            r = F.when((F.col(f"n{lo}_{hi}") >= 2) & (F.col(vx) > 0) & (F.col(vy) > 0),
                       F.col(f"c{lo}_{hi}") / F.sqrt(F.col(vx) * F.col(vy)))
            if i == j:
                r = F.when(r.isNotNull(), F.lit(1.0))
            entries.append(F.struct(F.lit(a).alias("row_feature"), F.lit(b).alias("col_feature"),
                                    r.alias("correlation")))
    return wide.select(F.inline(F.array(*entries)))


def delay_trend_fit(scored: DataFrame) -> DataFrame:
    """Least-squares line of delay on score over complete pairs."""
    pairs = scored.where(F.col("difficulty_score").isNotNull() & F.col("delay_minutes").isNotNull())
    return pairs.agg(
        F.regr_slope("delay_minutes", "difficulty_score").alias("slope"),
        F.regr_intercept("delay_minutes", "difficulty_score").alias("intercept"),
        F.count(F.lit(1)).cast("long").alias("n_pairs"),
        (F.max("difficulty_score") > F.min("difficulty_score")).alias("_differ"),
    ).select(F.when(F.col("_differ"), F.col("slope")).alias("slope"),
             F.when(F.col("_differ"), F.col("intercept")).alias("intercept"), "n_pairs")


def delay_box_stats(scored: DataFrame) -> DataFrame:
    """Quartiles, whiskers and outliers of delay per class."""
    d = scored.where(F.col("delay_minutes").isNotNull()).select("difficulty_class", "delay_minutes")
    q = exact_quantiles(d, "delay_minutes", {"q1": 0.25, "median": 0.5, "q3": 0.75},
                        group_cols=["difficulty_class"])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo, hi = F.col("q1") - 1.5 * F.col("iqr"), F.col("q3") + 1.5 * F.col("iqr")
    x = F.col("delay_minutes")
    stats = d.join(F.broadcast(q), "difficulty_class").groupBy("difficulty_class").agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"), F.first("iqr").alias("iqr"),
        F.min(F.when(x >= lo, x)).alias("lower_whisker"), F.max(F.when(x <= hi, x)).alias("upper_whisker"),
        F.count_if((x < lo) | (x > hi)).cast("long").alias("outliers"))
    return stats


def rank_variance(ranked: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Sample variance of each rank column (default: the twelve `<feature>_rank`),
    named without the `_rank` suffix, smallest first."""
    columns = columns or [f"{f}_rank" for f in FEATURES]
    names = [c[:-len("_rank")] if c.endswith("_rank") else c for c in columns]
    wide = ranked.agg(*[F.var_samp(c).alias(f"v{i}") for i, c in enumerate(columns)])
    long = wide.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("feature"), F.col(f"v{i}").alias("variance")) for i, n in enumerate(names)])))
    return long.orderBy(F.asc_nulls_first("variance"), "feature")


def summary_stats(scored: DataFrame) -> DataFrame:
    return scored.agg(
        F.count(F.lit(1)).cast("long").alias("total_flights"),
        F.count_if(_difficult()).cast("long").alias("difficult_flights"),
        F.count_if(F.col("difficulty_class") == "Medium").cast("long").alias("medium_flights"),
        F.count_if(F.col("difficulty_class") == "Easy").cast("long").alias("easy_flights"),
        F.avg("difficulty_score").alias("avg_difficulty_score"),
        F.avg("delay_minutes").alias("avg_delay_all"),
        F.avg(F.when(_difficult(), F.col("delay_minutes"))).alias("avg_delay_difficult"),
        F.avg("load_factor").alias("avg_load_factor"),
        F.count_if(F.col("insufficient_ground_time") == 1).cast("long").alias("insufficient_ground_time_flights"),
        F.count_if(F.col("is_international") == 1).cast("long").alias("international_flights"))


def repeat_difficult_flights(scored: DataFrame) -> DataFrame:
    """Per company and flight number: days flown, Difficult days and their share.

    Rows first collapse to one per (company, number, day), so the distinct counts are
    plain counts over a table no larger than the flight table."""
    per_day = (scored.where(F.col(DAY).isNotNull())
               .groupBy("company_id", "flight_number", DAY)
               .agg(F.max(_difficult().cast("int")).alias("dd"), F.sum("difficulty_score").alias("ss"),
                    F.count(F.lit(1)).alias("nn")))
    return per_day.groupBy("company_id", "flight_number").agg(
        F.count(F.lit(1)).cast("long").alias("days_flown"),
        F.sum("dd").cast("long").alias("difficult_days"),
        (F.sum("dd") / F.count(F.lit(1))).alias("difficult_day_share"),
        (F.sum("ss") / F.sum("nn")).alias("avg_difficulty_score"))


def weekly_driver_trend(scored: DataFrame) -> DataFrame:
    d = scored.where(_difficult() & F.col(DAY).isNotNull()).withColumn("week_start", F.trunc(DAY, "week"))
    counts = d.groupBy("week_start", "primary_driver").agg(F.count(F.lit(1)).cast("long").alias("difficult_flights"))
    weekly = counts.groupBy("week_start").agg(F.sum("difficult_flights").alias("_w"))
    return (counts.join(weekly, "week_start")
            .select("week_start", "primary_driver", "difficult_flights",
                    (F.col("difficult_flights") / F.col("_w")).alias("week_share"))
            .orderBy("week_start", F.desc("difficult_flights"), "primary_driver"))


def busiest_day(scored: DataFrame) -> DataFrame:
    return (scored.where(F.col(DAY).isNotNull()).groupBy(DAY)
            .agg(F.count(F.lit(1)).cast("long").alias("flight_count"))
            .orderBy(F.desc("flight_count"), DAY).limit(1))


def recommendations(scored: DataFrame) -> DataFrame:
    """Rule-based recommendations; the five general rules come from one aggregation,
    then one row per destination among the three hardest."""
    p75 = exact_quantiles(scored.select("ssr_intensity"), "ssr_intensity", {"p": 0.75})
    df = scored.crossJoin(F.broadcast(p75))
    tight = F.col("insufficient_ground_time") == 1
    peak = F.col("is_peak_hour") == 1
    full = F.col("load_factor") > 0.85
    ssr_high = F.coalesce(F.col("ssr_intensity") > F.col("p"), F.lit(False))
    transfer = F.col("transfer_bag_pct") > 0.3
    fn = F.col("flight_number")
    g = df.agg(
        _share(tight).alias("tight_share"), F.count_distinct(F.when(tight, fn)).alias("tight_n"),
        ratio(F.count_if(peak & _difficult()), F.count_if(peak)).alias("peak_share"),
        F.count_distinct(F.when(peak & _difficult(), fn)).alias("peak_n"),
        F.count_if(full).alias("full_rows"), F.avg(F.when(full, F.col("delay_minutes"))).alias("full_delay"),
        F.count_distinct(F.when(full, fn)).alias("full_n"),
        F.count_if(ssr_high).alias("ssr_rows"), F.count_distinct(F.when(ssr_high, fn)).alias("ssr_n"),
        F.count_if(transfer).alias("tr_rows"), F.count_distinct(F.when(transfer, fn)).alias("tr_n"))

    def rule(order, category, issue, action, priority, figure, n, fires):
        return F.struct(F.lit(order).alias("o"), F.lit(category).alias("category"), issue.alias("issue"),
                        F.lit(action).alias("action"), F.lit(priority).alias("priority"),
                        figure.cast("double").alias("figure"), F.lit(None).cast("string").alias("destination"),
                        n.cast("long").alias("affected_flights"), fires.alias("fires"))

    rules = g.select(F.inline(F.array(
        rule(1, "Ground Operations",
             F.format_string("%.1f%% of flights are scheduled below their minimum turn time", F.col("tight_share") * 100),
             "Protect minimum turn times when building the schedule and pre-stage ground crews",
             "High", F.col("tight_share"), F.col("tight_n"), F.col("tight_share") > 0.1),
        rule(2, "Peak Hour Operations",
             F.format_string("%.1f%% of peak-hour flights are Difficult", F.col("peak_share") * 100),
             "Add gate and ramp staff during the morning and evening peaks",
             "High", F.col("peak_share"), F.col("peak_n"), F.col("peak_share") > 0.3),
        rule(3, "Passenger Management",
             F.format_string("Flights above 85%% load average %.1f minutes of delay", F.col("full_delay")),
             "Open boarding earlier and add agents for nearly full flights",
             "Medium", F.col("full_delay"), F.col("full_n"), F.col("full_rows") > 0),
        rule(4, "Special Services",
             F.format_string("%d flights carry an unusually high share of special service requests", F.col("ssr_rows")),
             "Assign dedicated assistance staff ahead of departure",
             "Medium", F.col("ssr_rows"), F.col("ssr_n"), F.col("ssr_rows") > 0),
        rule(5, "Baggage Handling",
             F.format_string("%d flights have more than 30%% transfer bags", F.col("tr_rows")),
             "Pre-position baggage teams for tight transfer connections",
             "High", F.col("tr_rows"), F.col("tr_n"), F.col("tr_rows") > 0),
    ))).where("fires").drop("fires")

    top3 = destination_difficulty(scored, 3).select("destination", "avg_difficulty_score")
    top3 = top3.withColumn("o", 6 + F.row_number().over(
        Window.orderBy(F.desc("avg_difficulty_score"), "destination")) / 10.0)
    per_dest = (scored.join(top3.select("destination"), scored[DEST] == top3["destination"])
                .groupBy("destination").agg(F.count_distinct("flight_number").cast("long").alias("affected_flights")))
    routes = top3.join(per_dest, "destination", "left").select(
        "o", F.lit("Route-Specific").alias("category"),
        F.format_string("Flights to %s are among the hardest to turn", F.col("destination")).alias("issue"),
        F.lit("Review turn plans and staffing for this destination").alias("action"),
        F.lit("Medium").alias("priority"), F.lit(None).cast("double").alias("figure"), "destination",
        F.coalesce(F.col("affected_flights"), F.lit(0)).cast("long").alias("affected_flights"))
    both = rules.withColumn("o", F.col("o").cast("double")).unionByName(routes)
    return (both.withColumn("seq", F.row_number().over(Window.orderBy("o")).cast("int"))
            .select("seq", "category", "issue", "action", "priority", "figure", "destination", "affected_flights")
            .orderBy("seq"))


def business_impact_terms(scored: DataFrame, daily_flights: float = 580, days: float = 365) -> DataFrame:
    return scored.agg(ratio(F.count_if(_difficult()), F.count(F.lit(1))).alias("difficult_share"),
                      F.avg(F.when(_difficult(), F.col("delay_minutes"))).alias("avg_difficult_delay")
                      ).withColumn("difficult_flights_annual",
                                   F.lit(float(daily_flights)) * F.col("difficult_share") * F.lit(float(days)))


def business_impact(scored: DataFrame, cost_per_minute: float = 75, daily_flights: float = 580,
                    days: float = 365, improvement: float = 0.20) -> DataFrame:
    t = business_impact_terms(scored, daily_flights, days)
    minutes = F.col("difficult_flights_annual") * F.col("avg_difficult_delay") * F.lit(float(improvement))
    return t.select("difficult_share", "avg_difficult_delay", "difficult_flights_annual",
                    minutes.alias("minutes_saved_annual"),
                    (minutes * F.lit(float(cost_per_minute))).alias("annual_savings"))


def impact_sensitivity(scored: DataFrame, rates=(0.10, 0.15, 0.20, 0.25), cost_per_minute: float = 75,
                       daily_flights: float = 580, days: float = 365) -> DataFrame:
    t = business_impact_terms(scored, daily_flights, days)
    return t.select(F.explode(F.array(*[F.lit(float(r)) for r in rates])).alias("improvement"),
                    "difficult_flights_annual", "avg_difficult_delay").select(
        "improvement",
        (F.col("difficult_flights_annual") * F.col("avg_difficult_delay") * F.col("improvement")
         * F.lit(float(cost_per_minute))).alias("annual_savings")).orderBy("improvement")


def baseline_comparison(scored: DataFrame, q: float = 0.8) -> DataFrame:
    """Two one-feature rules against the Difficult label: above the feature's P80."""
    label = _difficult()
    parts = []
    for name in ["load_factor", "historical_delay"]:
        th = exact_quantiles(scored.select(name), name, {"t": q})
        pred = F.coalesce(F.col(name) > F.col("t"), F.lit(False))
        m = scored.crossJoin(F.broadcast(th)).agg(
            F.first("t").alias("threshold"), F.count(F.lit(1)).alias("n"),
            F.count_if(pred & label).alias("tp"), F.count_if(pred & ~label).alias("fp"),
            F.count_if(~pred & label).alias("fn"), F.count_if(~pred & ~label).alias("tn"))
        prec = F.coalesce(ratio(F.col("tp"), F.col("tp") + F.col("fp")), F.lit(0.0))
        rec = F.coalesce(ratio(F.col("tp"), F.col("tp") + F.col("fn")), F.lit(0.0))
        parts.append(m.select(
            F.lit(name).alias("baseline"), "threshold",
            F.coalesce(ratio(F.col("tp") + F.col("tn"), F.col("n")), F.lit(0.0)).alias("accuracy"),
            prec.alias("precision"), rec.alias("recall"),
            F.coalesce(ratio(2 * prec * rec, prec + rec), F.lit(0.0)).alias("f1")))
    return parts[0].unionByName(parts[1])


def _over_scores(select: str) -> str:
    from flightscore.operators.scoring import BATCH_SCORES_SQL
    return f"WITH s AS ({BATCH_SCORES_SQL}) {select}"


def _r(expr: str, k: int) -> str:
    return f"(sign({expr}) * floor(abs({expr}) * {10 ** k} + 0.5 + 1e-6) / {10 ** k} + 0.0)"


# Check SQL (DuckDB dialect) for the reports over batch scores.
SUMMARY_STATS_SQL = _over_scores("""
SELECT CAST(COUNT(*) AS BIGINT) AS total_flights,
  CAST(COUNT(*) FILTER (WHERE difficulty_class = 'Difficult') AS BIGINT) AS difficult_flights,
  CAST(COUNT(*) FILTER (WHERE difficulty_class = 'Medium') AS BIGINT) AS medium_flights,
  CAST(COUNT(*) FILTER (WHERE difficulty_class = 'Easy') AS BIGINT) AS easy_flights,
  AVG(difficulty_score) AS avg_difficulty_score, AVG(delay_minutes) AS avg_delay_all,
  AVG(delay_minutes) FILTER (WHERE difficulty_class = 'Difficult') AS avg_delay_difficult,
  AVG(load_factor) AS avg_load_factor,
  CAST(COUNT(*) FILTER (WHERE insufficient_ground_time = 1) AS BIGINT) AS insufficient_ground_time_flights,
  CAST(COUNT(*) FILTER (WHERE is_international = 1) AS BIGINT) AS international_flights
FROM s""")

CLASS_DISTRIBUTION_SQL = _over_scores(f"""
SELECT difficulty_class, CAST(COUNT(*) AS BIGINT) AS flight_count,
       {_r("100.0 * COUNT(*) / SUM(COUNT(*)) OVER ()", 1)} AS percent
FROM s GROUP BY 1""")

HOURLY_PATTERN_SQL = _over_scores("""
SELECT hour, AVG(difficulty_score) AS avg_difficulty_score, STDDEV_SAMP(difficulty_score) AS std_difficulty_score,
       CAST(COUNT(*) FILTER (WHERE difficulty_class = 'Difficult') AS DOUBLE) / COUNT(*) AS difficult_share
FROM s WHERE hour IS NOT NULL GROUP BY 1""")

PRIMARY_DRIVER_COUNTS_SQL = _over_scores("""
SELECT primary_driver, CAST(COUNT(*) AS BIGINT) AS difficult_flights
FROM s WHERE difficulty_class = 'Difficult' GROUP BY 1""")

DELAY_BY_CLASS_SQL = _over_scores("""
SELECT c.seq, c.difficulty_class, AVG(s.delay_minutes) AS avg_delay_minutes
FROM (VALUES (1, 'Easy'), (2, 'Medium'), (3, 'Difficult')) c(seq, difficulty_class)
LEFT JOIN s USING (difficulty_class) GROUP BY 1, 2""")

CLASS_PERFORMANCE_SQL = _over_scores(f"""
SELECT difficulty_class, {_r("AVG(delay_minutes)", 2)} AS avg_delay_minutes,
       {_r("STDDEV_SAMP(delay_minutes)", 2)} AS std_delay_minutes, CAST(COUNT(daily_rank) AS BIGINT) AS ranked_flights,
       {_r("AVG(load_factor)", 2)} AS avg_load_factor, {_r("AVG(ground_time_pressure)", 2)} AS avg_ground_time_pressure
FROM s GROUP BY 1""")

DESTINATION_DIFFICULTY_SQL = _over_scores(f"""
SELECT * FROM (
  SELECT scheduled_arrival_station_code AS destination, {_r("AVG(difficulty_score)", 2)} AS avg_difficulty_score,
    {_r("STDDEV_SAMP(difficulty_score)", 2)} AS std_difficulty_score, CAST(COUNT(*) AS BIGINT) AS flight_count,
    {_r("CAST(COUNT(*) FILTER (WHERE difficulty_class = 'Difficult') AS DOUBLE) / COUNT(*)", 2)} AS difficult_share,
    {_r("AVG(delay_minutes)", 2)} AS avg_delay_minutes, {_r("AVG(load_factor)", 2)} AS avg_load_factor,
    {_r("AVG(ground_time_pressure)", 2)} AS avg_ground_time_pressure
  FROM s WHERE scheduled_arrival_station_code IS NOT NULL GROUP BY 1)
ORDER BY avg_difficulty_score DESC, destination LIMIT 10""")

DIFFICULT_DESTINATION_COUNTS_SQL = _over_scores("""
SELECT scheduled_arrival_station_code AS destination, CAST(COUNT(*) AS BIGINT) AS difficult_flights
FROM s WHERE difficulty_class = 'Difficult' AND scheduled_arrival_station_code IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10""")

BUSIEST_DAY_SQL = _over_scores("""
SELECT scheduled_departure_date_local, CAST(COUNT(*) AS BIGINT) AS flight_count
FROM s WHERE scheduled_departure_date_local IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1""")

REPEAT_DIFFICULT_FLIGHTS_SQL = _over_scores("""
SELECT company_id, flight_number, CAST(COUNT(DISTINCT scheduled_departure_date_local) AS BIGINT) AS days_flown,
  CAST(COUNT(DISTINCT scheduled_departure_date_local) FILTER (WHERE difficulty_class = 'Difficult') AS BIGINT)
    AS difficult_days,
  CAST(COUNT(DISTINCT scheduled_departure_date_local) FILTER (WHERE difficulty_class = 'Difficult') AS DOUBLE)
    / COUNT(DISTINCT scheduled_departure_date_local) AS difficult_day_share,
  AVG(difficulty_score) AS avg_difficulty_score
FROM s WHERE scheduled_departure_date_local IS NOT NULL GROUP BY 1, 2""")

WEEKLY_DRIVER_TREND_SQL = _over_scores("""
SELECT week_start, primary_driver, difficult_flights,
       CAST(difficult_flights AS DOUBLE) / SUM(difficult_flights) OVER (PARTITION BY week_start) AS week_share
FROM (SELECT CAST(date_trunc('week', scheduled_departure_date_local) AS DATE) AS week_start, primary_driver,
             CAST(COUNT(*) AS BIGINT) AS difficult_flights
      FROM s WHERE difficulty_class = 'Difficult' AND scheduled_departure_date_local IS NOT NULL GROUP BY 1, 2)""")

BUSINESS_IMPACT_SQL = _over_scores("""
SELECT d AS difficult_share, a AS avg_difficult_delay, 580 * d * 365 AS difficult_flights_annual,
       580 * d * 365 * a * 0.2 AS minutes_saved_annual, 580 * d * 365 * a * 0.2 * 75 AS annual_savings
FROM (SELECT CAST(COUNT(*) FILTER (WHERE difficulty_class = 'Difficult') AS DOUBLE) / COUNT(*) AS d,
             AVG(delay_minutes) FILTER (WHERE difficulty_class = 'Difficult') AS a FROM s)""")

DELAY_TREND_FIT_SQL = _over_scores("""
SELECT regr_slope(delay_minutes, difficulty_score) AS slope, regr_intercept(delay_minutes, difficulty_score) AS intercept,
       CAST(COUNT(*) AS BIGINT) AS n_pairs
FROM s WHERE delay_minutes IS NOT NULL AND difficulty_score IS NOT NULL""")

DELAY_BOX_STATS_SQL = _over_scores("""
SELECT q.difficulty_class, q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
  MIN(s.delay_minutes) FILTER (WHERE s.delay_minutes >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
  MAX(s.delay_minutes) FILTER (WHERE s.delay_minutes <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
  CAST(COUNT(*) FILTER (WHERE s.delay_minutes < q.q1 - 1.5 * (q.q3 - q.q1)
                         OR s.delay_minutes > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS outliers
FROM (SELECT difficulty_class, quantile_cont(delay_minutes, 0.25) AS q1, quantile_cont(delay_minutes, 0.5) AS median,
             quantile_cont(delay_minutes, 0.75) AS q3, CAST(COUNT(*) AS BIGINT) AS n
      FROM s WHERE delay_minutes IS NOT NULL GROUP BY 1) q
JOIN s ON s.difficulty_class = q.difficulty_class AND s.delay_minutes IS NOT NULL
GROUP BY q.difficulty_class, q.n, q.q1, q.median, q.q3""")

IMPACT_SENSITIVITY_SQL = _over_scores("""
SELECT r AS improvement, 580 * d * 365 * a * r * 75 AS annual_savings
FROM (SELECT CAST(COUNT(*) FILTER (WHERE difficulty_class = 'Difficult') AS DOUBLE) / COUNT(*) AS d,
             AVG(delay_minutes) FILTER (WHERE difficulty_class = 'Difficult') AS a FROM s),
     (VALUES (0.10), (0.15), (0.20), (0.25)) v(r)""")


def _baseline_sql(feature: str) -> str:
    return f"""
SELECT '{feature}' AS baseline, th AS threshold,
  CAST(tp + tn AS DOUBLE) / n AS accuracy,
  CASE WHEN tp + fp > 0 THEN CAST(tp AS DOUBLE) / (tp + fp) ELSE 0.0 END AS precision,
  CASE WHEN tp + fn > 0 THEN CAST(tp AS DOUBLE) / (tp + fn) ELSE 0.0 END AS recall,
  CASE WHEN tp > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
FROM (SELECT th, COUNT(*) AS n,
        COUNT(*) FILTER (WHERE COALESCE({feature} > th, false) AND difficulty_class = 'Difficult') AS tp,
        COUNT(*) FILTER (WHERE COALESCE({feature} > th, false) AND difficulty_class IS DISTINCT FROM 'Difficult') AS fp,
        COUNT(*) FILTER (WHERE NOT COALESCE({feature} > th, false) AND difficulty_class = 'Difficult') AS fn,
        COUNT(*) FILTER (WHERE NOT COALESCE({feature} > th, false) AND difficulty_class IS DISTINCT FROM 'Difficult') AS tn
      FROM s, (SELECT quantile_cont({feature}, 0.8) AS th FROM s) q GROUP BY th)"""


BASELINE_COMPARISON_SQL = _over_scores(_baseline_sql("load_factor") + " UNION ALL " + _baseline_sql("historical_delay"))

DRIVER_PREVALENCE_SQL = _over_scores("""
, q AS (SELECT quantile_cont(bags_per_pax, 0.75) AS pb, quantile_cont(ssr_intensity, 0.75) AS ps FROM s),
d AS (SELECT s.*, q.pb, q.ps FROM s, q WHERE difficulty_class = 'Difficult')
SELECT 'Ground Time Issues' AS driver, AVG(CASE WHEN insufficient_ground_time = 1 THEN 1.0 ELSE 0.0 END) AS share FROM d
UNION ALL SELECT 'High Load (>85%)', AVG(CASE WHEN load_factor > 0.85 THEN 1.0 ELSE 0.0 END) FROM d
UNION ALL SELECT 'Peak Hour Operations', AVG(CASE WHEN is_peak_hour = 1 THEN 1.0 ELSE 0.0 END) FROM d
UNION ALL SELECT 'High Baggage Volume', AVG(CASE WHEN bags_per_pax > pb THEN 1.0 ELSE 0.0 END) FROM d
UNION ALL SELECT 'Transfer Bag Complexity', AVG(CASE WHEN transfer_bag_pct > 0.2 THEN 1.0 ELSE 0.0 END) FROM d
UNION ALL SELECT 'Special Service Intensity', AVG(CASE WHEN ssr_intensity > ps THEN 1.0 ELSE 0.0 END) FROM d
UNION ALL SELECT 'International Flights', AVG(CASE WHEN is_international = 1 THEN 1.0 ELSE 0.0 END) FROM d
UNION ALL SELECT 'Large Aircraft', AVG(CASE WHEN aircraft_size >= 3 THEN 1.0 ELSE 0.0 END) FROM d""")


def _correlation_sql() -> str:
    parts = []
    for a in CORRELATION_VARIABLES:
        for b in CORRELATION_VARIABLES:
            both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
            r = (f"CASE WHEN COUNT(*) FILTER (WHERE {both}) >= 2 AND VAR_POP({a}) FILTER (WHERE {both}) > 0 "
                 f"AND VAR_POP({b}) FILTER (WHERE {both}) > 0 THEN "
                 f"{'1.0' if a == b else f'CORR({a}, {b}) FILTER (WHERE {both})'} END")
            parts.append(f"SELECT '{a}' AS row_feature, '{b}' AS col_feature, {r} AS correlation FROM s")
    return _over_scores(" UNION ALL ".join(parts))


FEATURE_CORRELATION_MATRIX_SQL = _correlation_sql()

# Bins counted by comparing each value with the published edges of every bin.
LOAD_FACTOR_HISTOGRAM_SQL = _over_scores("""
, b AS (SELECT CASE WHEN MIN(load_factor) = MAX(load_factor) THEN MIN(load_factor) - 0.5 ELSE MIN(load_factor) END AS lo,
               CASE WHEN MIN(load_factor) = MAX(load_factor) THEN MAX(load_factor) + 0.5 ELSE MAX(load_factor) END AS hi,
               AVG(load_factor) AS mean
        FROM s WHERE load_factor IS NOT NULL HAVING COUNT(load_factor) > 0),
g AS (SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * (hi - lo) / 50 AS bin_start, lo + i * (hi - lo) / 50 AS bin_end,
             hi, mean FROM b, range(1, 51) t(i))
SELECT g.bin, g.bin_start, g.bin_end,
       CAST(COUNT(s.load_factor) AS BIGINT) AS flight_count, g.mean AS mean_load_factor
FROM g LEFT JOIN s ON s.load_factor >= g.bin_start AND (s.load_factor < g.bin_end OR (g.bin = 50 AND s.load_factor = g.hi))
GROUP BY g.bin, g.bin_start, g.bin_end, g.mean""")
