"""Collections account rules: promise factor, bucket movement, status changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callgrid.operators.latest import latest_per_key

KEPT_PROMISE = "cumplida"


def promise_factor(accounts: DataFrame) -> DataFrame:
    """Factor per account row from bucket ``b``, suggested bucket ``s`` (NULL
    read as 0) and a kept promise (exactly ``'cumplida'``):
    ``b = s`` -> 1.0, ``s = 0 < b`` -> 2.0, ``0 < s < b`` -> 1.5, else 0.0;
    0.0 when the promise was not kept."""
    b = F.col("dpd_bucket")
    s = F.coalesce(F.col("dpd_bucket_sug"), F.lit(0))
    kept = F.coalesce(F.col("promesa_cumplida") == KEPT_PROMISE, F.lit(False))
    factor = (F.when(~kept, 0.0)
              .when(b == s, 1.0)
              .when((s == 0) & (b > 0), 2.0)
              .when((s > 0) & (s < b), 1.5)
              .otherwise(0.0))
    return accounts.select("contrato", "folio", "fecha", "dpd_bucket", s.alias("dpd_bucket_sug"),
                           "promesa_cumplida", factor.cast("double").alias("factor"))


def bucket_movement(accounts: DataFrame) -> DataFrame:
    """Bucket delta ``b - s`` (0.0 when ``s`` is NULL or the delta is 6, taken
    before the fill) and roll class: RB when ``b > s``, LE when ``b < s``, else ST."""
    b = F.col("dpd_bucket")
    raw = F.col("dpd_bucket_sug")
    delta = F.when(raw.isNull() | ((b - raw) == 6), F.lit(0.0)).otherwise((b - raw).cast("double"))
    s = F.coalesce(raw, F.lit(0))
    cls = F.when(b > s, "RB").when(b < s, "LE").otherwise("ST")
    return accounts.select("contrato", "folio", "fecha", "dpd_bucket", s.alias("dpd_bucket_sug"),
                           delta.alias("bucket_delta"), cls.alias("bucket_class"))


def status_changes_to_s3(accounts: DataFrame) -> DataFrame:
    """Last change to status s3 from s1/s2 per (contrato, folio, anio, mes).

    Rows are first reduced to one per account and date (map-side combined), so
    the per-account ordering only sees distinct dates.
    """
    st = F.lower("status")
    days = accounts.groupBy("contrato", "folio", "fecha").agg(
        F.coalesce(F.bool_or(st == "s3"), F.lit(False)).alias("to_s3"),
        F.coalesce(F.bool_or(st.isin("s1", "s2")), F.lit(False)).alias("from_s12"))
    w = Window.partitionBy("contrato", "folio").orderBy("fecha")
    changes = (days.withColumn("prev_s12", F.lag("from_s12").over(w))
               .filter(F.col("to_s3") & F.coalesce(F.col("prev_s12"), F.lit(False))))
    return (changes.groupBy("contrato", "folio", F.year("fecha").alias("anio"), F.month("fecha").alias("mes"))
            .agg(F.max("fecha").alias("fecha_cambio")))


def last_status_per_month(accounts: DataFrame) -> DataFrame:
    """The last daily row per (contrato, folio, anio, mes)."""
    rows = accounts.select("contrato", "folio", F.year("fecha").alias("anio"), F.month("fecha").alias("mes"),
                           "fecha", "status", "dpd_bucket", "promesa_cumplida")
    return latest_per_key(rows, ["contrato", "folio", "anio", "mes"], ["fecha"],
                          ["fecha", "status", "dpd_bucket", "promesa_cumplida"])


def months_present(df: DataFrame, date_col: str = "fecha") -> DataFrame:
    """Distinct ``yyyy-MM`` months of the non-NULL dates of ``date_col``."""
    return (df.filter(F.col(date_col).isNotNull())
            .select(F.date_format(date_col, "yyyy-MM").alias("month")).distinct())


def weekly_means(df: DataFrame, date_col: str = "fecha", columns: list[str] | None = None) -> DataFrame:
    """Mean of every numeric column per week ending on Sunday, empty weeks kept.

    The weekly aggregate is map-side combined; the calendar of week ends is
    generated from the one-row date range and left-joined, so weeks without
    rows come back with ``rows = 0`` and NULL means.
    """
    numeric = ("byte", "short", "int", "bigint", "float", "double", "tinyint", "smallint")
    if columns is None:
        columns = [f.name for f in df.schema.fields
                   if f.name != date_col and (f.dataType.simpleString() in numeric
                                              or f.dataType.simpleString().startswith("decimal"))]
    week_end = F.next_day(F.date_sub(F.col(date_col), 1), "Sun")
    dated = df.filter(F.col(date_col).isNotNull()).withColumn("week_end", week_end)
    weekly = dated.groupBy("week_end").agg(F.count(F.lit(1)).alias("rows"),
                                           *[F.avg(c).alias(c) for c in columns])
    span = dated.agg(F.min("week_end").alias("lo"), F.max("week_end").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_end"))
    return (calendar.join(weekly, "week_end", "left")
            .select("week_end", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    *[F.col(c).cast("double").alias(c) for c in columns]))


def roll_rates(accounts: DataFrame, date_col: str = "fecha") -> DataFrame:
    """Share of each delinquency bucket that moves to each bucket by the next month.

    An account's bucket of a month is that of its latest date, on ties the
    greatest. ``to_bucket`` is NULL for accounts without a row in the following
    month; the latest month, which has none yet, is left out.
    """
    number = F.year(date_col) * 12 + F.month(date_col)
    monthly = accounts.groupBy("contrato", "folio", number.alias("number")).agg(
        F.max(F.struct(date_col, "dpd_bucket")).alias("last"))
    # At most one row per account and month, so the window of an account stays small.
    following = Window.partitionBy("contrato", "folio").orderBy("number")
    moves = monthly.select(
        "number", F.date_format(f"last.{date_col}", "yyyy-MM").alias("month"), F.col("last.dpd_bucket").alias("from_bucket"),
        F.when(F.lead("number").over(following) == F.col("number") + 1,
               F.lead("last.dpd_bucket").over(following)).alias("to_bucket"))
    newest = accounts.agg(F.max(date_col).alias("newest")).select(
        (F.year("newest") * 12 + F.month("newest")).alias("newest"))
    counts = (moves.join(F.broadcast(newest), F.col("number") < F.col("newest"))
              .groupBy("month", "from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("accounts")))
    total = F.sum("accounts").over(Window.partitionBy("month", "from_bucket"))
    return counts.withColumn("share", F.col("accounts") / total)


def delinquency_episodes(daily: DataFrame) -> DataFrame:
    """Episodes of each account: longest runs of its dates with a bucket above 0.

    A date's bucket is the greatest of its rows; days without rows don't break
    an episode. The date that follows an episode is the one that cured it.
    """
    days = daily.filter(F.col("fecha").isNotNull()).groupBy("contrato", "folio", "fecha").agg(
        F.max("dpd_bucket").alias("bucket"), F.coalesce(F.bool_or(F.col("promesa_cumplida") == "cumplida"), F.lit(False)).alias("kept"))
    in_order = Window.partitionBy("contrato", "folio").orderBy("fecha")  # one row per date of an account
    behind = F.col("bucket") > 0
    begins = behind & ~F.coalesce(F.lag("bucket").over(in_order) > 0, F.lit(False))
    days = (days.withColumns({"begins": begins.cast("int"), "next": F.lead("fecha").over(in_order)})
                .withColumn("episode", F.sum("begins").over(in_order).cast("int")).filter(behind))
    found = days.groupBy("contrato", "folio", "episode").agg(
        F.min("fecha").alias("start_date"), F.max("fecha").alias("last_date"),
        F.min(F.struct((-F.col("bucket")).alias("less"), "fecha")).alias("peak"), F.count_if("kept").alias("kept_promises"),
        F.max(F.struct("fecha", "next"))["next"].alias("cured_date"))
    return found.select("contrato", "folio", "episode", "start_date", "last_date", (-F.col("peak.less")).alias("peak_bucket"),
                        F.col("peak.fecha").alias("peak_date"), "kept_promises", "cured_date", F.datediff("cured_date", "start_date").alias("days_to_cure"))
