"""Activity reports over the loaded attempts.

All of them aggregate first and rank or join afterwards, so no task ever holds
all rows of a learner or of a week: the learner who owns a large share of a
week is reduced to one row per week by the partial aggregate before any
exchange, and rankings run on bounded candidate sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attemptflow.functions.coercion import indicator, true_count


def learner_weeks(raw: DataFrame) -> DataFrame:
    """Distinct (week, learner) pairs of non-NULL learners."""
    return (raw.where(F.col("lti_user_id").isNotNull())
            .select(F.col("upload_period").alias("week"), "lti_user_id")
            .distinct())


def learner_week_counts(raw: DataFrame) -> DataFrame:
    """Attempts per (week, non-NULL learner). Columns: week, lti_user_id, attempts."""
    return (raw.where(F.col("lti_user_id").isNotNull())
            .groupBy(F.col("upload_period").alias("week"), "lti_user_id")
            .agg(F.count(F.lit(1)).alias("attempts")))


def weekly_active_learners(raw: DataFrame) -> DataFrame:
    """Per loaded week: attempts, distinct learners, submit and run attempts."""
    return (
        raw.groupBy(F.col("upload_period").alias("week"))
        .agg(F.count(F.lit(1)).alias("attempts"),
             F.countDistinct("lti_user_id").alias("learners"),
             F.count(F.when(F.col("attempt_type") == "submit", F.lit(1))).alias("submit_attempts"),
             F.count(F.when(F.col("attempt_type") == "run", F.lit(1))).alias("run_attempts"))
    )


def learner_week_matrix(raw: DataFrame) -> DataFrame:
    """Attempts and correct attempts per (week, learner), NULL learner its own group."""
    return (
        raw.groupBy(F.col("upload_period").alias("week"), "lti_user_id")
        .agg(F.count(F.lit(1)).cast("int").alias("attempts"),
             true_count("is_correct").cast("int").alias("correct"))
    )


def type_ratio_by_week(raw: DataFrame) -> DataFrame:
    """Correct ratio per (week, exact attempt type)."""
    return (
        raw.groupBy(F.col("upload_period").alias("week"), "attempt_type")
        .agg(F.count(F.lit(1)).alias("attempts"),
             F.avg(indicator("is_correct")).cast("double").alias("correct_ratio"))
    )


def top_learners_by_week(raw: DataFrame, k: int = 10, buckets: int | None = None) -> DataFrame:
    """The ``k`` most active learners of each week, ties to the smaller id.

    A week's ranking never runs over all its learners in one task. For ``k``
    up to Spark's window group-limit threshold the planner keeps each
    partition's top ``k`` per week before the exchange (``WindowGroupLimit``),
    so a week's final task ranks at most ``k`` rows per partition. Beyond that
    threshold learners are spread over hash buckets first and only each
    bucket's top ``k`` survive; the global top ``k`` is always among them.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = raw.sparkSession
    order = [F.col("attempts").desc(), F.col("lti_user_id").asc()]
    counts = learner_week_counts(raw)
    threshold = int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))
    if k > threshold:
        if buckets is None:
            buckets = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
        in_bucket = Window.partitionBy("week", "bucket").orderBy(*order)
        counts = (counts.withColumn("bucket", F.pmod(F.xxhash64("lti_user_id"), F.lit(buckets)))
                  .withColumn("r", F.row_number().over(in_bucket))
                  .where(F.col("r") <= k))
    in_week = Window.partitionBy("week").orderBy(*order)
    return (
        counts.withColumn("rank_in_week", F.row_number().over(in_week))
        .where(F.col("rank_in_week") <= k)
        .select("week", F.col("rank_in_week").cast("int"), "lti_user_id", "attempts")
    )


def first_weeks(raw: DataFrame) -> DataFrame:
    """(week, learner, first_week): each active pair with the learner's first week.

    The window is partitioned by learner over distinct pairs, so a partition
    holds one row per week of that learner, however many attempts it made.
    """
    by_learner = Window.partitionBy("lti_user_id")
    return learner_weeks(raw).withColumn("first_week", F.min("week").over(by_learner))


def new_vs_returning(raw: DataFrame) -> DataFrame:
    """Per loaded week: active learners, those seen for the first time, and returning ones."""
    weeks = raw.select(F.col("upload_period").alias("week")).distinct()
    counts = (
        first_weeks(raw).groupBy("week")
        .agg(F.count(F.lit(1)).alias("active"),
             F.count(F.when(F.col("week") == F.col("first_week"), F.lit(1))).alias("new_learners"))
        .withColumn("returning_learners", F.col("active") - F.col("new_learners"))
    )
    return weeks.join(counts, "week", "left").fillna(0)


def cohort_retention(raw: DataFrame) -> DataFrame:
    """Of learners first seen in week C, how many are active n weeks later.

    One row per cohort and every loaded week on or after it, including weeks
    where nobody of the cohort came back (active 0).
    """
    pairs = first_weeks(raw).withColumnRenamed("first_week", "cohort")
    active = pairs.groupBy("cohort", "week").agg(F.count(F.lit(1)).alias("active"))
    sizes = (active.where(F.col("week") == F.col("cohort"))
             .select("cohort", F.col("active").alias("cohort_size")))
    weeks = raw.select(F.col("upload_period").alias("week")).distinct()
    last_week = raw.agg(F.max("upload_period")).first()[0]
    if last_week is None:
        return pairs.sparkSession.createDataFrame(
            [], "cohort date, weeks_after int, cohort_size bigint, active bigint, share double")
    grid = (sizes.select("cohort", "cohort_size",
                         F.explode(F.sequence("cohort", F.lit(last_week),
                                              F.expr("INTERVAL 7 DAYS"))).alias("week"))
            .join(weeks, "week", "left_semi"))
    return (
        grid.join(active, ["cohort", "week"], "left")
        .select("cohort",
                (F.datediff("week", "cohort") / 7).cast("int").alias("weeks_after"),
                "cohort_size",
                F.coalesce("active", F.lit(0)).cast("bigint").alias("active"))
        .withColumn("share", (F.col("active") / F.col("cohort_size")).cast("double"))
    )


def learner_correct_ratio(raw: DataFrame) -> DataFrame:
    """Per learner over all history: submits, correct submits, ratio, first and last attempt."""
    submit = F.col("attempt_type") == "submit"
    return (
        raw.where(F.col("lti_user_id").isNotNull())
        .groupBy("lti_user_id")
        .agg(F.count(F.lit(1)).alias("attempts"),
             F.count(F.when(submit, F.lit(1))).alias("submits"),
             F.count(F.when(submit & F.col("is_correct"), F.lit(1))).alias("correct_submits"),
             F.min("created_at").alias("first_at"),
             F.max("created_at").alias("last_at"),
             F.countDistinct("upload_period").cast("int").alias("weeks"))
        .withColumn("submit_ratio",
                    F.when(F.col("submits") > 0,
                           (F.col("correct_submits") / F.col("submits")).cast("double")))
        .select("lti_user_id", "attempts", "submits", "correct_submits", "submit_ratio",
                "first_at", "last_at", "weeks")
    )


def attempts_per_day(raw: DataFrame) -> DataFrame:
    """Attempts per calendar day of created_at within each loaded week."""
    day = F.to_date("created_at")
    return (
        raw.where(F.col("created_at").isNotNull())
        .groupBy(F.col("upload_period").alias("week"), day.alias("day"))
        .agg(F.count(F.lit(1)).alias("attempts"))
        .withColumn("in_week", (F.col("day") >= F.col("week"))
                    & (F.col("day") <= F.date_add("week", 6)))
    )


def learner_share_skew(raw: DataFrame) -> DataFrame:
    """Per week: the busiest learner's share and the fewest learners covering half.

    ``half_learners`` is computed from the histogram of per-learner counts
    (how many learners made exactly c attempts), which has far fewer rows than
    there are learners, so the running sum never needs one task per week over
    all learners.
    """
    counts = learner_week_counts(raw)
    per_week = counts.groupBy("week").agg(
        F.sum("attempts").alias("total"),
        F.min(F.struct((-F.col("attempts")).alias("neg"), "lti_user_id")).alias("top"))
    histogram = counts.groupBy("week", F.col("attempts").alias("c")).agg(
        F.count(F.lit(1)).alias("n"))
    desc = Window.partitionBy("week").orderBy(F.col("c").desc())
    running = desc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = (histogram.join(per_week.select("week", "total"), "week")
             .withColumn("covered", F.sum(F.col("c") * F.col("n")).over(running))
             .withColumn("learners", F.sum("n").over(running))
             .withColumn("covered_before", F.col("covered") - F.col("c") * F.col("n"))
             .withColumn("learners_before", F.col("learners") - F.col("n")))
    # The first histogram step whose running total reaches half of the week.
    crossing = (steps.where((F.col("covered") * 2 >= F.col("total"))
                            & (F.col("covered_before") * 2 < F.col("total")))
                .select("week",
                        (F.col("learners_before")
                         + F.ceil((F.col("total") - 2 * F.col("covered_before"))
                                  / (2 * F.col("c")))).cast("int").alias("half_learners")))
    return (
        per_week.join(crossing, "week")
        .select("week", "total",
                F.col("top.lti_user_id").alias("top_learner"),
                ((-F.col("top.neg")) / F.col("total")).cast("double").alias("top_share"),
                "half_learners")
    )


def learner_streaks(raw: DataFrame) -> DataFrame:
    """Per learner: active weeks and the longest run of consecutive active weeks.

    Columns: lti_user_id, active_weeks, longest_streak, streak_start, last_week.
    Consecutive loaded weeks are seven days apart, so a week's number minus
    its rank among the learner's weeks is constant along a run (gaps and
    islands). The window is partitioned by learner over distinct weeks, so a
    partition holds at most one row per week.
    """
    by_learner = Window.partitionBy("lti_user_id").orderBy("week")
    runs = (learner_weeks(raw)
            .withColumn("island", F.floor(F.datediff("week", F.lit("1970-01-05")) / 7)
                        - F.row_number().over(by_learner))
            .groupBy("lti_user_id", "island")
            .agg(F.count(F.lit(1)).alias("length"), F.min("week").alias("start"),
                 F.max("week").alias("end")))
    return (
        runs.groupBy("lti_user_id")
        .agg(F.sum("length").cast("int").alias("active_weeks"),
             F.max(F.struct(F.col("length"), (-F.datediff("start", F.lit("1970-01-05")))
                            .alias("neg_start"), F.col("start"))).alias("best"),
             F.max("end").alias("last_week"))
        .select("lti_user_id", "active_weeks",
                F.col("best.length").cast("int").alias("longest_streak"),
                F.col("best.start").alias("streak_start"), "last_week")
    )


def week_over_week_change(raw: DataFrame) -> DataFrame:
    """Per (week, attempt type): attempts and correct ratio against the week before.

    Columns: week, attempt_type, attempts, correct_ratio, prev_attempts,
    prev_ratio, attempts_delta, ratio_delta (previous-week values NULL when
    that week had no attempts of the type). Both sides of the join are the
    small per-(week, type) aggregate, matched on type and week minus seven
    days, NULL type included.
    """
    cur = type_ratio_by_week(raw)
    prev = cur.select(F.date_add("week", 7).alias("p_week"), F.col("attempt_type").alias("p_type"),
                      F.col("attempts").alias("prev_attempts"),
                      F.col("correct_ratio").alias("prev_ratio"))
    joined = cur.join(prev, (cur["week"] == prev["p_week"])
                      & cur["attempt_type"].eqNullSafe(prev["p_type"]), "left")
    return joined.select(
        "week", "attempt_type", "attempts", "correct_ratio", "prev_attempts", "prev_ratio",
        (F.col("attempts") - F.col("prev_attempts")).alias("attempts_delta"),
        (F.col("correct_ratio") - F.col("prev_ratio")).alias("ratio_delta"))


def attempts_by_weekday_hour(raw: DataFrame) -> DataFrame:
    """Per loaded week: attempts by ISO day of week (1 = Monday) and hour of created_at.

    Columns: week, weekday, hour, attempts, learners. Shows when learners
    practise; rows with NULL created_at are left out.
    """
    ts = F.col("created_at")
    return (
        raw.where(ts.isNotNull())
        .groupBy(F.col("upload_period").alias("week"),
                 (F.weekday(ts) + 1).cast("int").alias("weekday"),
                 F.hour(ts).cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("attempts"),
             F.countDistinct("lti_user_id").alias("learners"))
    )


# Key of passback_params that names the exercise.
EXERCISE_KEY = "$.lis_outcome_service_url"


def exercise_name(passback: Column) -> Column:
    """The exercise's address in the passback JSON; NULL unless it is text there."""
    found = F.try_variant_get(F.try_parse_json(passback), EXERCISE_KEY, "variant")
    return F.when(F.schema_of_variant(found) == "STRING",
                  F.try_variant_get(F.try_parse_json(passback), EXERCISE_KEY, "string"))


def exercise_difficulty(raw: DataFrame) -> DataFrame:
    """Per exercise: submits, learners, solvers and the tries that solving takes.

    Columns: exercise, submits, learners, solvers, first_try_solvers, avg_tries
    (over solvers, up to and including the first correct submit). Submits count
    in the order of created_at, NULL last, ties by id. Rows are aggregated per
    learner before they are shuffled; a second pass counts the submits up to
    each learner's first correct one.
    """
    order = F.struct(F.col("created_at").isNull().alias("undated"), "created_at", "id")
    submits = raw.where((F.col("attempt_type") == "submit") & F.col("lti_user_id").isNotNull()).select(
        exercise_name(F.col("passback_params")).alias("exercise"), "lti_user_id",
        F.coalesce("is_correct", F.lit(False)).alias("solved"), order.alias("at"))
    learners = submits.groupBy("exercise", "lti_user_id").agg(
        F.count(F.lit(1)).alias("submits"), F.min_by("solved", "at").alias("at_once"),
        F.min(F.when(F.col("solved"), F.col("at"))).alias("solved_at"))
    solvers = learners.where("solved_at IS NOT NULL").select(
        F.col("exercise").alias("e"), F.col("lti_user_id").alias("l"), "solved_at")
    tries = (submits.join(solvers, F.col("exercise").eqNullSafe(F.col("e")) & (F.col("lti_user_id") == F.col("l")))
             .where(F.col("at") <= F.col("solved_at")).groupBy("e").agg(F.count(F.lit(1)).alias("tries")))
    totals = learners.groupBy("exercise").agg(
        F.sum("submits").alias("submits"), F.count(F.lit(1)).alias("learners"),
        F.count("solved_at").alias("solvers"), F.count_if("at_once").alias("first_try_solvers"))
    return (totals.join(tries, F.col("exercise").eqNullSafe(F.col("e")), "left")
            .select("exercise", "submits", "learners", "solvers", "first_try_solvers",
                    (F.col("tries") / F.col("solvers")).alias("avg_tries")))
