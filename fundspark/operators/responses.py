"""Parse stored history service responses into request outcomes and typed prices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundspark.functions.values import once, parse_iso_date, parse_number
from fundspark.operators.joins import lookup
from fundspark.operators.ordering import latest_per_key
from fundspark.operators.series import SERIES_KEY, deduplicate_prices
from fundspark.session import repartition_by_row_count

REQUEST_KEY = ["scheme_code", "from_date", "to_date"]
MAX_ATTEMPTS = 3
FIRST_ERROR_STATUS = 400
THROTTLED_STATUS = 429

# JSON path to the price records in a response body. Only the first NAV group is read.
_RECORDS_PATH = "$[0].data.nav_groups[0].historical_records"
_RECORDS_SCHEMA = "array<struct<date: string, nav: string>>"
_PLAIN_BODY_SCHEMA = (
    "data struct<nav_groups: array<struct<historical_records: array<string>>>>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_attempts(attempts: DataFrame) -> DataFrame:
    """Parse each attempt's response body, adding `is_success` and `records`.

    Spark's JSON parsers ignore trailing content after the first value. To detect it, the body is
    wrapped in an array with its own digest as a sentinel. The digest is the second element only if
    the body terminates correctly, and a body cannot contain its own digest.

    The variant parser handles type mismatches best but may reject duplicate keys. Bodies that it
    rejects fall back to `from_json`, which keeps the last value of a duplicate key.
    """
    should_parse = (F.col("http_status") < FIRST_ERROR_STATUS) & F.col("body").rlike(
        r"\A\s*\{"
    )
    digest = F.sha2("body", 256)
    wrapped_body = F.concat(F.lit("["), "body", F.lit(', "'), digest, F.lit('"]'))
    is_parsed = F.isnotnull("parsed")
    sentinel = F.when(is_parsed, F.try_variant_get("parsed", "$[1]", "string")).when(
        should_parse,
        F.get(F.from_json(wrapped_body, "array<string>", _STRICT_JSON_OPTIONS), 1),
    )
    records = F.when(
        is_parsed, F.try_variant_get("parsed", _RECORDS_PATH, _RECORDS_SCHEMA)
    )
    return (
        attempts.withColumn(
            "parsed", once(F.when(should_parse, F.try_parse_json(wrapped_body)))
        )
        .withColumn("is_success", once(F.coalesce(sentinel == digest, F.lit(False))))
        .withColumn(
            "records", records.when(F.col("is_success"), _parse_plain_records())
        )
        .drop("parsed")
    )


def _parse_plain_records() -> Column:
    first_group = F.get(
        F.from_json("body", _PLAIN_BODY_SCHEMA)["data"]["nav_groups"], 0
    )
    return F.transform(
        first_group["historical_records"],
        lambda record: F.from_json(record, "date string, nav string"),
    )


def _limit_attempts(attempts: DataFrame) -> DataFrame:
    request_window = Window.partitionBy(*REQUEST_KEY).orderBy("response_id")
    numbered = attempts.withColumn("attempt", F.row_number().over(request_window))
    return numbered.where(F.col("attempt") <= MAX_ATTEMPTS)


def with_recorded_responses(requests: DataFrame, attempts: DataFrame) -> DataFrame:
    """Add `recorded`, the first attempts from each request's best-matching recorded date range.

    The best match is the scheme's range with the largest overlap in days. Ties go to the latest.
    """
    responses = F.sort_array(
        F.collect_list(F.struct("response_id", "http_status", "body"))
    )
    recordings = (
        _limit_attempts(attempts)
        .groupBy("scheme_code", F.struct("from_date", "to_date").alias("range"))
        .agg(responses.alias("recorded"))
    )
    ranges = attempts.select(
        "scheme_code", F.struct("from_date", "to_date").alias("range")
    )
    overlap = (
        "datediff(least(to_date, range.to_date), greatest(from_date, range.from_date))"
    )
    best_matches = (
        lookup(requests, ranges.distinct(), "scheme_code")
        .where(f"{overlap} >= 0")
        .groupBy(*REQUEST_KEY)
        .agg(F.expr(f"max_by(range, struct({overlap}, range)) AS range"))
        .join(recordings, ["scheme_code", "range"])
        .drop("range")
    )
    joined = requests.join(best_matches, REQUEST_KEY, "left")
    return joined.withColumn("recorded", F.coalesce("recorded", F.array()))


def outcomes(attempts: DataFrame) -> DataFrame:
    """Return one row per request with the first success, if any, among its first three attempts.

    `records` holds the successful response's price records as strings. A record of the wrong type
    becomes null, which preserves positions and leaves the other records intact.
    """
    return (
        _parse_attempts(_limit_attempts(attempts))
        .withColumn("success", F.when(F.col("is_success"), F.col("attempt")))
        .groupBy(*REQUEST_KEY)
        .agg(
            F.isnotnull(F.min("success")).alias("succeeded"),
            F.coalesce(F.min("success"), F.max("attempt")).alias("attempts"),
            F.min_by("response_id", "success").alias("response_id"),
            F.min_by("records", "success").alias("records"),
        )
    )


def outcomes_from_last_attempts(last_attempts: DataFrame) -> DataFrame:
    """Compute `outcomes` from only each request's final `attempt`, so no body is shuffled."""
    return _parse_attempts(last_attempts).selectExpr(
        *REQUEST_KEY,
        "succeeded",
        "attempt AS attempts",
        "if(succeeded, response_id, NULL) AS response_id",
        "if(succeeded, records, NULL) AS records",
    )


def summarise_outcomes(request_outcomes: DataFrame) -> DataFrame:
    """Replace `records` with `record_count`, which is null for failed requests."""
    record_count = F.expr(
        "CASE WHEN succeeded THEN bigint(coalesce(array_size(records), 0)) END"
    )
    return request_outcomes.withColumn("record_count", record_count).drop("records")


def get_failed_requests(request_outcomes: DataFrame) -> DataFrame:
    return request_outcomes.where("NOT succeeded").select(*REQUEST_KEY, "attempts")


def extract_price_records(request_outcomes: DataFrame) -> DataFrame:
    """Return each record that has a valid date and a finite price, with its 1-based `position`."""
    parsed_price = F.struct(
        parse_iso_date("record.date").alias("nav_date"),
        parse_number("record.nav").alias("nav"),
    )
    return (
        request_outcomes.selectExpr(
            "response_id", *REQUEST_KEY, "posexplode(records) AS (index, record)"
        )
        .withColumn("price", once(parsed_price))
        .where("price.nav_date IS NOT NULL AND price.nav IS NOT NULL")
        .selectExpr("response_id", "index + 1 AS position", *REQUEST_KEY, "price.*")
    )


def build_fetched_series(request_outcomes: DataFrame) -> DataFrame:
    """Deduplicate fetched prices by scheme and date, keeping the latest request's last record.

    `request_outcomes` is scanned twice, the first time to count its records.
    """
    record_count = request_outcomes.agg(F.sum(F.array_size("records"))).first()[0] or 0
    order_by = ["from_date", "response_id", "position"]
    records = extract_price_records(request_outcomes).select(
        *SERIES_KEY, "nav", *order_by
    )
    repartitioned = repartition_by_row_count(records, record_count, *SERIES_KEY)
    return latest_per_key(repartitioned, SERIES_KEY, order_by).select(
        *SERIES_KEY, "nav"
    )


def get_prices_by_request(request_outcomes: DataFrame) -> DataFrame:
    """Return one price per request and date, keeping the last record for duplicate dates."""
    latest_nav = F.max_by("nav", "position").alias("nav")
    return (
        extract_price_records(request_outcomes)
        .groupBy(*REQUEST_KEY, "nav_date")
        .agg(latest_nav)
    )


def with_price_change_counts(
    request_outcomes: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Add metrics comparing each request's prices with the stored series in `deliveries`.

    `price_count` and `nav_sum` cover all of the request's prices. `prices_added` counts those with
    a new date, and `prices_changed` those that differ from the stored value.
    """
    prices = get_prices_by_request(request_outcomes)
    stored_prices = deduplicate_prices(
        deliveries, only=request_outcomes
    ).withColumnRenamed("nav", "old_nav")
    metrics = {
        "price_count": "count(*)",
        "prices_added": "count_if(old_nav IS NULL)",
        "prices_changed": "count_if(old_nav != nav)",
        "nav_sum": "sum(nav)",
    }
    totals = (
        prices.join(stored_prices, SERIES_KEY, "left")
        .groupBy(*REQUEST_KEY)
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in metrics.items()))
    )
    joined = request_outcomes.drop("records").join(totals, REQUEST_KEY, "left")
    return joined.withColumns({name: F.coalesce(name, F.lit(0)) for name in metrics})


def aggregate_health_by_interval(
    attempts: DataFrame, interval: str = "5 minutes"
) -> DataFrame:
    """Count attempts by outcome in tumbling windows. `attempts` may be a streaming DataFrame."""
    status = F.col("http_status")
    outcome_conditions = {
        "timeouts": status.isNull(),
        "throttled": status == THROTTLED_STATUS,
        "errors": (status >= FIRST_ERROR_STATUS) & (status != THROTTLED_STATUS),
        "bad_bodies": (status < FIRST_ERROR_STATUS) & ~F.col("is_success"),
        "successes": F.col("is_success"),
    }
    return (
        _parse_attempts(attempts)
        .groupBy(F.window("fetched_at", interval))
        .agg(
            F.count("*").alias("attempts"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in outcome_conditions.items()
            ),
        )
        .selectExpr("window.start AS window_start", "attempts", *outcome_conditions)
    )
