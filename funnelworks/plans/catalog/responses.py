"""Parse raw JSON responses into typed catalog rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode_outer,
    isnull,
    max_by,
)

from funnelworks.functions.columns import case_when
from funnelworks.functions.dates import parse_date
from funnelworks.functions.labels import request_key
from funnelworks.functions.numbers import parse_number
from funnelworks.functions.payloads import parse_json_object

MOVIE_COLUMNS = ("movie_name", "release_date", "movie_rating")
CATALOG_SCHEMA = "movie_name string, release_date date, movie_rating double, seq bigint"
REJECT_SCHEMA = "seq bigint, request_key string, reason string"
_RESPONSE_FIELDS = ("Response", "Title", "Released", "imdbRating")


def decode_responses(feed: DataFrame) -> DataFrame:
    """Decode each response and set its ``outcome``: 'ok' with the movie fields, or the first validation failure."""
    responses = feed.where("kind = 'response'")
    # A generator evaluates its input once, which prevents downstream filters from re-parsing the JSON.
    fields = explode_outer(array(parse_json_object("body", _RESPONSE_FIELDS))).alias(
        "fields"
    )
    parsed = responses.select("seq", "request_key", fields).withColumns(
        {
            "movie_name": col("fields.Title"),
            "release_date": parse_date("fields.Released"),
            "movie_rating": parse_number("fields.imdbRating"),
        }
    )
    outcome = case_when(
        [
            (isnull("fields"), "malformed"),
            (~col("fields.Response").eqNullSafe("True"), "not_found"),
            (isnull("movie_name"), "bad_title"),
            (isnull("release_date"), "bad_date"),
            (isnull("movie_rating"), "bad_rating"),
        ],
        "ok",
    )
    return parsed.withColumn("outcome", outcome).selectExpr(
        "seq",
        "request_key",
        "outcome",
        *[f"if(outcome = 'ok', {name}, NULL) AS {name}" for name in MOVIE_COLUMNS],
    )


def parse_responses(feed: DataFrame) -> DataFrame:
    """Decode and deduplicate responses. Decoding first avoids shuffling the raw bodies."""
    return decode_responses(feed).distinct()


def movies(responses: DataFrame) -> DataFrame:
    """Return the valid responses as catalog rows."""
    return responses.where("outcome = 'ok'").select(*MOVIE_COLUMNS, "seq")


def rejects(responses: DataFrame) -> DataFrame:
    """Return invalid responses with their rejection reason. A 'not_found' response is not rejected."""
    invalid = responses.where("outcome NOT IN ('ok', 'not_found')")
    return invalid.selectExpr("seq", "request_key", "outcome AS reason")


def pending_lookups(titles: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the listed titles that have no valid response yet, with their ``attempts`` and ``last_outcome``."""
    requested_titles = titles.groupBy(request_key("key").alias("request_key")).agg(
        F.min("key").alias("title")
    )
    attempt_stats = responses.groupBy("request_key").agg(
        count("*").alias("attempts"),
        max_by("outcome", "seq").alias("last_outcome"),
        bool_or(col("outcome") == "ok").alias("answered"),
    )
    pending = requested_titles.join(attempt_stats, "request_key", "left").where(
        "answered IS NOT TRUE"
    )
    return pending.drop("answered").fillna(0, "attempts")
