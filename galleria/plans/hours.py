"""Opening hours: spans, validation, weekly summaries and day questions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galleria.catalogue import Catalogue
from galleria.functions.text import WEEKDAYS, clock_minutes, format_clock, weekday
from galleria.operators.cleaning import copies_after_first, keep_first
from galleria.plans.cleanup import HOURS_KEYS, HOURS_ORDER, clean_hours_per_museum, hours_days, over_clean
from galleria.sources.files import write_tables


def with_minutes(hours: DataFrame) -> DataFrame:
    """Hours rows plus weekday, open/close minutes since midnight and the span."""
    return (
        hours.withColumn("weekday", weekday("day"))
        .withColumn("open_minutes", clock_minutes("open"))
        .withColumn("close_minutes", clock_minutes("close"))
        .withColumn("span_minutes", (F.col("close_minutes") - F.col("open_minutes")).cast("int"))
    )


def opening_spans(cat: Catalogue) -> DataFrame:
    """Every clean hours row with its weekday, clock minutes and opening span.

    Closing after midnight gives a negative span, as the arithmetic does.
    """
    return with_minutes(cat.clean.museum_hours).select(
        "museum_id", "day", "open", "close", "weekday", "open_minutes", "close_minutes", "span_minutes"
    )


def _row_checks(cat: Catalogue) -> DataFrame:
    known = cat.museum.select("museum_id").where(F.col("museum_id").isNotNull()).distinct()
    flagged = with_minutes(cat.museum_hours).join(known.withColumn("__known", F.lit(True)), "museum_id", "left")
    return flagged.withColumn("__known", F.coalesce(F.col("__known"), F.lit(False)))


def invalid_hours(cat: Catalogue) -> DataFrame:
    """Raw hours rows that fail a check, one row per (row, failed check).

    Checks: ``bad_day`` (names no weekday), ``bad_open`` and ``bad_close`` (no
    clock value), ``unknown_museum`` (no museum row), ``repeated_day`` (not the
    first copy of its (museum_id, day) in copy order).
    """
    checked = _row_checks(cat)
    cols = ["museum_id", "day", "open", "close"]
    reasons = F.array_compact(
        F.array(
            F.when(F.col("weekday").isNull(), F.lit("bad_day")),
            F.when(F.col("open_minutes").isNull(), F.lit("bad_open")),
            F.when(F.col("close_minutes").isNull(), F.lit("bad_close")),
            F.when(~F.col("__known"), F.lit("unknown_museum")),
        )
    )
    per_row = checked.select(*cols, F.explode(reasons).alias("reason"))
    repeated = copies_after_first(cat.museum_hours.select(*cols), HOURS_KEYS, HOURS_ORDER).withColumn(
        "reason", F.lit("repeated_day")
    )
    return per_row.unionByName(repeated)


def valid_hours(cat: Catalogue) -> DataFrame:
    """Raw hours rows that pass every check of ``invalid_hours``, unchanged."""
    cols = ["museum_id", "day", "open", "close"]
    checked = _row_checks(cat)
    passing = checked.where(
        F.col("weekday").isNotNull()
        & F.col("open_minutes").isNotNull()
        & F.col("close_minutes").isNotNull()
        & F.col("__known")
    ).select(*cols)
    # Rows passing the per-row checks lose only their later copies.
    firsts = keep_first(cat.museum_hours.select(*cols), HOURS_KEYS, HOURS_ORDER)
    a, b = firsts.alias("__f"), passing.distinct().alias("__p")
    cond = [F.col(f"__f.`{c}`").eqNullSafe(F.col(f"__p.`{c}`")) for c in cols]
    return a.join(b, cond, "left_semi")


def quarantine_hours(cat: Catalogue, target: str) -> dict[str, str]:
    """Write failing hours rows (with reasons) and passing rows as two new tables."""
    paths = write_tables(
        {"museum_hours_quarantine": invalid_hours(cat), "museum_hours_accepted": valid_hours(cat)}, target
    )
    return {"quarantine": paths["museum_hours_quarantine"], "accepted": paths["museum_hours_accepted"]}


def museum_week_schedule(cat: Catalogue) -> DataFrame:
    """Per museum: rows, distinct open weekdays, all-week flag, extremes of the week.

    Weekdays are folded into a 7-bit mask, so the whole summary is one hash
    aggregate with fixed-size buffers.
    """
    day_bits = F.create_map(*[item for i, d in enumerate(WEEKDAYS) for item in (F.lit(d), F.lit(1 << i))])
    bit = day_bits[F.col("weekday")]
    summary = with_minutes(cat.clean.museum_hours).groupBy("museum_id").agg(
        F.count(F.lit(1)).alias("hour_rows"),
        F.coalesce(F.bit_count(F.bit_or(bit)), F.lit(0)).cast("long").alias("open_days"),
        F.min("open_minutes").alias("__earliest"),
        F.max("close_minutes").alias("__latest"),
        F.max("span_minutes").alias("longest_span_minutes"),
    )
    return summary.select(
        "museum_id",
        "hour_rows",
        "open_days",
        (F.col("open_days") == 7).alias("all_week"),
        format_clock("__earliest").alias("earliest_open"),
        format_clock("__latest").alias("latest_close"),
        F.col("longest_span_minutes").cast("int").alias("longest_span_minutes"),
    )


def _museums_open_on(hours: DataFrame, day: str) -> DataFrame:
    return hours.where(weekday("day") == day).select("museum_id").distinct()


def open_sun_mon_in(cat: Catalogue) -> DataFrame:
    """Museums open Sunday and Monday, shown with their Monday rows.

    Only (museum_id, day) of the clean hours matter, and cleanup keeps every
    such pair, so the distinct raw pairs are used.
    """
    hours = hours_days(cat)
    mondays = hours.where(weekday("day") == "MONDAY").join(_museums_open_on(hours, "SUNDAY"), "museum_id", "left_semi")
    joined = mondays.join(cat.museum.select("museum_id", "name", "city"), "museum_id")
    return joined.select("museum_id", "name", "city", "day").distinct()


def open_sun_mon_exists(cat: Catalogue) -> DataFrame:
    """Museums open Sunday and Monday, shown with their Sunday rows and address."""
    hours = hours_days(cat)
    sundays = hours.where(weekday("day") == "SUNDAY").join(_museums_open_on(hours, "MONDAY"), "museum_id", "left_semi")
    joined = sundays.join(cat.museum.select("museum_id", "name", "city", "state", "country"), "museum_id")
    return joined.select(
        "museum_id", F.col("name").alias("museum_name"), "city", "state", "country", "day"
    ).distinct()


def _rows_per_museum(cat: Catalogue) -> DataFrame:
    return clean_hours_per_museum(cat, "rows")


def open_daily_exact(cat: Catalogue, days: int = 7) -> DataFrame:
    """One row: museums with exactly ``days`` clean hours rows."""
    return _rows_per_museum(cat).agg(F.count(F.when(F.col("rows") == days, 1)).alias("no_of_museums"))


def open_daily_at_least(cat: Catalogue, days: int = 7) -> DataFrame:
    """One row: museums with ``days`` or more clean hours rows."""
    return _rows_per_museum(cat).agg(F.count(F.when(F.col("rows") >= days, 1)).alias("musuems_all_day_open"))


def longest_open_day(cat: Catalogue) -> DataFrame:
    """The museum-days with the longest opening span.

    The longest span is a one-value aggregate, so finding the winners is a
    filter and not a global sort.  When no row has a span, every row ties.
    """
    spans = with_minutes(cat.clean.museum_hours)
    longest = spans.select(F.max("span_minutes")).scalar()
    winners = spans.where(F.col("span_minutes").eqNullSafe(longest))
    joined = winners.join(cat.museum.select("museum_id", "name", "state"), "museum_id")
    return joined.select(
        "name",
        "state",
        F.round(F.col("span_minutes") / F.lit(60.0), 6).cast("double").alias("hr_open"),
        "day",
        format_clock("open_minutes").alias("open_time"),
        format_clock("close_minutes").alias("close_time"),
    )


# SQL statements of the results: weekday and clock parsing written out in DuckDB.
_SPANS = r"""
spans AS (
  SELECT *, close_minutes - open_minutes AS span_minutes FROM (
    SELECT museum_id, "day", "open", "close",
      CASE WHEN upper(rtrim("day", ' ')) IN ('MONDAY','TUESDAY','WEDNESDAY','THURSDAY','FRIDAY','SATURDAY','SUNDAY')
           THEN upper(rtrim("day", ' ')) END AS weekday,
      CASE WHEN regexp_matches(substr("open", 1, 5), '^(0[1-9]|1[0-2]):[0-5][0-9]$')
            AND upper(right("open", 2)) IN ('AM', 'PM')
           THEN (CAST(substr("open", 1, 2) AS INTEGER) % 12) * 60 + CAST(substr("open", 4, 2) AS INTEGER)
                + CASE WHEN upper(right("open", 2)) = 'PM' THEN 720 ELSE 0 END END AS open_minutes,
      CASE WHEN regexp_matches(substr("close", 1, 5), '^(0[1-9]|1[0-2]):[0-5][0-9]$')
            AND upper(right("close", 2)) IN ('AM', 'PM')
           THEN (CAST(substr("close", 1, 2) AS INTEGER) % 12) * 60 + CAST(substr("close", 4, 2) AS INTEGER)
                + CASE WHEN upper(right("close", 2)) = 'PM' THEN 720 ELSE 0 END END AS close_minutes
    FROM clean_hours))
"""


def _clock(col: str) -> str:
    return f"CASE WHEN {col} IS NOT NULL THEN printf('%02d:%02d:00', {col} // 60, {col} % 60) END"


OPENING_SPANS_SQL = over_clean(f"""
WITH {_SPANS}
SELECT museum_id, "day", "open", "close", weekday, open_minutes::INTEGER AS open_minutes,
       close_minutes::INTEGER AS close_minutes, span_minutes::INTEGER AS span_minutes FROM spans
""")

MUSEUM_WEEK_SCHEDULE_SQL = over_clean(f"""
WITH {_SPANS}
SELECT museum_id, count(*)::BIGINT AS hour_rows, count(DISTINCT weekday)::BIGINT AS open_days,
       count(DISTINCT weekday) = 7 AS all_week,
       {_clock('min(open_minutes)')} AS earliest_open,
       {_clock('max(close_minutes)')} AS latest_close,
       max(span_minutes)::INTEGER AS longest_span_minutes
FROM spans GROUP BY museum_id
""")

OPEN_DAILY_EXACT_SQL = over_clean("""
SELECT count(*)::BIGINT AS no_of_museums FROM (
  SELECT museum_id FROM clean_hours GROUP BY museum_id HAVING count(*) = 7)
""")

OPEN_DAILY_AT_LEAST_SQL = over_clean("""
SELECT count(*)::BIGINT AS musuems_all_day_open FROM (
  SELECT museum_id FROM clean_hours GROUP BY museum_id HAVING count(*) >= 7)
""")

LONGEST_OPEN_DAY_SQL = over_clean(f"""
WITH {_SPANS}
SELECT m.name, m.state, round(s.span_minutes / 60.0, 6)::DOUBLE AS hr_open, s."day",
       {_clock('s.open_minutes')} AS open_time, {_clock('s.close_minutes')} AS close_time
FROM museum m JOIN (
  SELECT *, rank() OVER (ORDER BY span_minutes DESC NULLS LAST) AS rnk FROM spans) s
ON m.museum_id = s.museum_id WHERE s.rnk = 1
""")

INVALID_HOURS_SQL = r"""
WITH raw AS (
  SELECT museum_id, "day", "open", "close",
    upper(rtrim("day", ' ')) IN ('MONDAY','TUESDAY','WEDNESDAY','THURSDAY','FRIDAY','SATURDAY','SUNDAY') AS good_day,
    regexp_matches(substr("open", 1, 5), '^(0[1-9]|1[0-2]):[0-5][0-9]$') AND upper(right("open", 2)) IN ('AM','PM') AS good_open,
    regexp_matches(substr("close", 1, 5), '^(0[1-9]|1[0-2]):[0-5][0-9]$') AND upper(right("close", 2)) IN ('AM','PM') AS good_close,
    museum_id IN (SELECT museum_id FROM museum) AS known,
    row_number() OVER (PARTITION BY museum_id, "day" ORDER BY "open" ASC NULLS LAST, "close" ASC NULLS LAST) AS rn
  FROM museum_hours)
SELECT museum_id, "day", "open", "close", 'bad_day' AS reason FROM raw WHERE good_day IS NOT TRUE
UNION ALL SELECT museum_id, "day", "open", "close", 'bad_open' FROM raw WHERE good_open IS NOT TRUE
UNION ALL SELECT museum_id, "day", "open", "close", 'bad_close' FROM raw WHERE good_close IS NOT TRUE
UNION ALL SELECT museum_id, "day", "open", "close", 'unknown_museum' FROM raw WHERE known IS NOT TRUE
UNION ALL SELECT museum_id, "day", "open", "close", 'repeated_day' FROM raw WHERE rn > 1
"""
