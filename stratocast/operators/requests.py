"""Forecast requests: normalisation, validation, lookups and JSON answers.

A request names a city and a date.  A served location matches when it contains the
upper-cased city as a literal substring.  Rather than testing every (request,
location) pair, the distinct locations are expanded into their substrings once and
requests are matched by an equi-join on that text, so the cost grows with the
number of matches, not with requests times locations.  Answers are built once per
distinct (city, month) or (city, day) and then joined back to the requests, so a
popular city is looked up once no matter how often it is asked for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratocast.functions import strip_space

FIRST_DAY = dt.date(2013, 1, 1)
LAST_DAY = dt.date(2016, 3, 30)
# yyyy-MM-dd written with ASCII digits.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

RECORD_FIELDS = ["location", "temp_date", "act_temp", "pred_temp"]


def normalize_requests(requests: DataFrame) -> DataFrame:
    """``city_key`` upper-cased; ``day_key`` without dashes; ``month_key`` its first six characters."""
    day_key = F.regexp_replace("date_text", "-", "")
    return requests.select(
        "request_id",
        F.upper("city").alias("city_key"),
        day_key.alias("day_key"),
        F.substring(day_key, 1, 6).alias("month_key"),
    )


def request_checks(
    requests: DataFrame, first_day: dt.date = FIRST_DAY, last_day: dt.date = LAST_DAY
) -> DataFrame:
    """Every request in one projection: ``request_id, valid, reason, req_date, city_key, month``.

    Checks in order: empty city, empty date, not a real ``yyyy-MM-dd`` date, year
    outside the served years, date after the last served day.  Both bounds are
    accepted.  ``city_key`` is the upper-cased city and ``month`` (``yyyyMM``) the
    month of an accepted date.
    """
    city, text = F.col("city"), F.col("date_text")
    parsed = F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))
    reason = (
        F.when(city.isNull() | (city == ""), F.lit("empty_city"))
        .when(text.isNull() | (text == ""), F.lit("empty_date"))
        .when(parsed.isNull(), F.lit("bad_date"))
        .when(
            (F.year(parsed) < first_day.year) | (F.year(parsed) > last_day.year),
            F.lit("year_out_of_range"),
        )
        .when(parsed > F.lit(last_day), F.lit("after_cutoff"))
        .when(parsed < F.lit(first_day), F.lit("before_start"))
    )
    req_date = F.when(reason.isNull(), parsed)
    return requests.select(
        "request_id",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        req_date.alias("req_date"),
        F.upper(city).alias("city_key"),
        F.date_format(req_date, "yyyyMM").alias("month"),
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """``valid``, the first failing ``reason`` and the parsed ``req_date`` of each request."""
    return request_checks(requests).select("request_id", "valid", "reason", "req_date")


def valid_request_keys(requests: DataFrame) -> DataFrame:
    """Accepted requests with ``city_key``, ``req_date`` and ``month`` (``yyyyMM``)."""
    return request_checks(requests).where("valid").select("request_id", "city_key", "req_date", "month")


def location_substrings(locations: DataFrame, lengths: list[int]) -> DataFrame:
    """Every distinct (substring, location) of the distinct locations, for the given lengths.

    A location of ``L`` characters gives ``L - k + 1`` substrings of length ``k``;
    only the lengths of the keys actually looked up are generated.
    """
    loc = locations.select("location").distinct().where(F.col("location").isNotNull())
    n = F.length("location")
    sized = loc.select("location", F.explode(F.array(*[F.lit(k) for k in lengths])).alias("k")).where(
        F.col("k") <= n
    )
    starts = sized.select("location", "k", F.explode(F.sequence(F.lit(1), n - F.col("k") + 1)).alias("s"))
    return starts.select(F.substring("location", F.col("s"), F.col("k")).alias("key"), "location").distinct()


def matching_locations(keys: DataFrame, serving: DataFrame) -> DataFrame:
    """``city_key, location`` for every distinct key and served location containing it.

    The distinct key lengths (at most the longest key) are collected; locations are
    expanded into their substrings of those lengths and matched by equality.
    """
    distinct_keys = keys.select("city_key").distinct().where(F.col("city_key").isNotNull())
    lengths = sorted(
        r["k"] for r in distinct_keys.select(F.length("city_key").alias("k")).distinct().collect() if r["k"]
    )
    if not lengths:
        return distinct_keys.select("city_key", F.lit(None).cast("string").alias("location")).where(F.lit(False))
    subs = location_substrings(serving, lengths)
    return distinct_keys.join(subs, distinct_keys["city_key"] == subs["key"]).select("city_key", "location")


def _served_months(serving: DataFrame, keys: DataFrame) -> DataFrame:
    """Serving rows of the requested months only.

    Accepted dates lie in the served years, so there are at most a few dozen
    distinct months; they are filtered on the partition column, which prunes the
    table's files to those months.
    """
    months = sorted(r["month"] for r in keys.select("month").distinct().collect())
    return serving.where(F.col("month").isin(months))


def month_answers(keys: DataFrame, serving: DataFrame) -> DataFrame:
    """``city_key, month`` and the serving rows of matching locations in that month.

    Computed once per distinct (city, month) of the accepted requests.
    """
    wanted = keys.select("city_key", "month").distinct()
    served = _served_months(serving, wanted)
    matches = matching_locations(wanted, served)
    return (
        wanted.join(matches, "city_key")
        .join(served, ["location", "month"])
        .select("city_key", "month", *RECORD_FIELDS)
    )


def day_answers(keys: DataFrame, serving: DataFrame) -> DataFrame:
    """``city_key, req_date`` and the serving rows of matching locations on that day."""
    wanted = keys.select("city_key", "month", F.col("req_date").alias("temp_date")).distinct()
    served = _served_months(serving, wanted)
    matches = matching_locations(wanted, served)
    return (
        wanted.join(matches, "city_key")
        .join(served.drop("month"), ["location", "temp_date"])
        .select("city_key", F.col("temp_date").alias("req_date"), *RECORD_FIELDS)
    )


def lookup_month(keys: DataFrame, serving: DataFrame) -> DataFrame:
    """``request_id`` with the serving rows of matching locations in the requested month."""
    answers = month_answers(keys, serving)
    return keys.select("request_id", "city_key", "month").join(
        answers, ["city_key", "month"]
    ).select("request_id", *RECORD_FIELDS)


def lookup_day(keys: DataFrame, serving: DataFrame) -> DataFrame:
    """``request_id`` with the serving rows of matching locations on the requested day."""
    answers = day_answers(keys, serving)
    return keys.select("request_id", "city_key", "req_date").join(
        answers, ["city_key", "req_date"]
    ).select("request_id", *RECORD_FIELDS)


def _records_json(rows: F.Column) -> F.Column:
    """JSON array of records ordered by day then location, each with a 0-based index."""
    ordered = F.array_sort(rows)
    indexed = F.transform(
        ordered,
        lambda r, i: F.struct(
            i.alias("index"),
            r["location"].alias("location"),
            F.date_format(r["temp_date"], "yyyy-MM-dd").alias("temp_date"),
            r["act_temp"].alias("act_temp"),
            r["pred_temp"].alias("pred_temp"),
        ),
    )
    return F.to_json(indexed)


def _documents(answers: DataFrame, doc_key: list[str]) -> DataFrame:
    record = F.struct("temp_date", "location", "act_temp", "pred_temp")
    return answers.groupBy(*doc_key).agg(_records_json(F.collect_list(record)).alias("doc"))


def json_documents(keys: DataFrame, serving: DataFrame, scope: str) -> DataFrame:
    """``request_id, doc``: a JSON document of each accepted request's month or day lookup.

    A document is built once per distinct (city, month) or (city, day) and joined
    back to the requests; requests without a match get ``[]``.  A document holds at
    most the rows of one month of the matching locations.
    """
    if scope == "month":
        doc_key, answers = ["city_key", "month"], month_answers(keys, serving)
    else:
        doc_key, answers = ["city_key", "req_date"], day_answers(keys, serving)
    built = _documents(answers, doc_key)
    return keys.select("request_id", *doc_key).join(built, doc_key, "left").select(
        "request_id", F.coalesce(F.col("doc"), F.lit("[]")).alias("doc")
    )


def answer_requests(requests: DataFrame, serving: DataFrame) -> DataFrame:
    """Validate every request, then attach month and day JSON documents to valid ones.

    Requests are checked in one projection; documents are built per distinct
    (city, month) and (city, day) of the accepted requests and joined back on those
    keys, so the requests are read once and never joined with themselves.
    """
    checked = request_checks(requests)
    accepted = checked.where("valid")
    month_docs = _documents(month_answers(accepted, serving), ["city_key", "month"])
    day_docs = _documents(day_answers(accepted, serving), ["city_key", "req_date"])
    answered = (
        checked.join(month_docs.withColumnRenamed("doc", "_month_doc"), ["city_key", "month"], "left")
        .join(day_docs.withColumnRenamed("doc", "_day_doc"), ["city_key", "req_date"], "left")
    )
    return answered.select(
        "request_id",
        "valid",
        "reason",
        F.when(F.col("valid"), F.coalesce(F.col("_month_doc"), F.lit("[]"))).alias("month_json"),
        F.when(F.col("valid"), F.coalesce(F.col("_day_doc"), F.lit("[]"))).alias("day_json"),
    )


def request_city_name(city: str | F.Column = "city") -> F.Column:
    """City as counted: trimmed, inner white space collapsed, upper-cased; empty is NULL."""
    name = F.upper(F.regexp_replace(strip_space(city), r"\s+", " "))
    return F.when(name != "", name)


def request_city_counts(requests: DataFrame) -> DataFrame:
    """Requests per city name and month of submission (``yyyy-MM``)."""
    return (
        requests.select(
            request_city_name("city").alias("city"),
            F.date_format("submitted_at", "yyyy-MM").alias("sub_month"),
        )
        .where(F.col("city").isNotNull())
        .groupBy("city", "sub_month")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def invalid_request_summary(checked: DataFrame) -> DataFrame:
    """Rejected requests per reason."""
    return (
        checked.where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_requested_cities(requests: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most requested city names with their counts.

    Counts are exact: a count per city is aggregated on the map side, so even a city
    that takes most requests costs one row per task; the top ``k`` are then taken
    without sorting the whole table.
    """
    counts = (
        requests.select(request_city_name("city").alias("city"))
        .where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("n_est"))
    )
    return counts.orderBy(F.col("n_est").desc(), F.col("city").asc()).limit(k)
