"""Parse and generate per-scheme CSV files, the interchange format for price series.

Each file is represented as a `(file_name, content)` row. It is named `<scheme code>.csv`, has the
columns `Date` and `NAV` in any order, and uses no quoting.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundspark.functions.values import (
    is_digits,
    iso_date_sql,
    once,
    parse_iso_date,
    parse_number,
)
from fundspark.operators.series import SERIES_KEY

_FILE_NAME_PATTERN = r"\A([0-9]+)(?:\.0)?\.csv\z"
_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_DATE, _NAV = "Date", "NAV"


def _unique_header_index(header: Column, name: str) -> Column:
    """Return the index of the header field `name`, or null if it is missing or duplicated."""
    is_unique = F.size(header) - F.size(F.array_remove(header, name)) == 1
    return F.when(is_unique, F.array_position(header, name).cast("int") - 1)


def with_scheme_code(files: DataFrame) -> DataFrame:
    """Add the `scheme_code` parsed from the file name, or null if the name does not match."""
    scheme_code = F.nullif(
        F.regexp_extract("file_name", _FILE_NAME_PATTERN, 1), F.lit("")
    )
    return files.withColumn("scheme_code", scheme_code)


def _parse_and_validate(files: DataFrame) -> DataFrame:
    """Return each file with its `status`, its `rows` split into fields, and its column indexes."""
    lines = F.array_remove(
        F.split(F.regexp_replace("content", _BYTE_ORDER_MARK, ""), "\r?\n"), ""
    )
    header = F.col("header")
    date_field_sql = "get(row, date_index)"
    invalid_date_sql = (
        f"{date_field_sql} != '' AND {iso_date_sql(date_field_sql)} IS NULL"
    )
    status = (
        F.when(F.isnull("scheme_code"), "bad_name")
        .when(header.isNull(), "unreadable")
        .when(F.isnull("date_index") | F.isnull("nav_index"), "bad_header")
        .when(F.expr("exists(rows, row -> size(row) > size(header))"), "ragged")
        .when(F.expr(f"exists(rows, row -> {invalid_date_sql})"), "bad_date")
        .otherwise("ok")
    )
    return (
        files.select(
            "file_name",
            "scheme_code",
            once(F.transform(lines, lambda line: F.split(line, ","))).alias("lines"),
        )
        .selectExpr(
            "file_name",
            "scheme_code",
            "get(lines, 0) AS header",
            "slice(lines, 2, array_size(lines)) AS rows",
        )
        .withColumns(
            {
                "date_index": _unique_header_index(header, _DATE),
                "nav_index": _unique_header_index(header, _NAV),
            }
        )
        .withColumn("status", once(status))
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Return each file's `status`: "ok", or the first error that rejects the whole file.

    An invalid date rejects the file, as it suggests corruption. An invalid price only drops its line.
    """
    return _parse_and_validate(with_scheme_code(files)).selectExpr(
        "file_name",
        "scheme_code",
        "status",
        "CASE WHEN status = 'ok' THEN bigint(size(rows)) END AS data_lines",
    )


def extract_price_lines(files: DataFrame) -> DataFrame:
    """Return the lines of valid files that have both a date and a finite price."""
    parsed_price = F.struct(
        parse_iso_date("get(row, date_index)").alias("nav_date"),
        parse_number("get(row, nav_index)").alias("nav"),
    )
    # A scheme has at most two file names, and the raw text is smaller than the parsed rows. Shuffling
    # the text once parallelizes parsing, and all later per-scheme steps reuse the partitioning.
    partitioned_files = (
        with_scheme_code(files)
        .where("scheme_code IS NOT NULL")
        .repartition("scheme_code")
    )
    return (
        _parse_and_validate(partitioned_files)
        .where("status = 'ok'")
        .selectExpr("*", "posexplode(rows) AS (line_no, row)")
        .withColumn("price", once(parsed_price))
        .where("price.nav_date IS NOT NULL AND price.nav IS NOT NULL")
        .select("file_name", "line_no", "scheme_code", "price.*")
    )


def to_series(files: DataFrame) -> DataFrame:
    """Deduplicate prices per scheme and date, keeping the greatest file name, then the last line."""
    last_line = F.max(F.struct("file_name", "line_no", "nav")).alias("last")
    return (
        extract_price_lines(files)
        .groupBy(*SERIES_KEY)
        .agg(last_line)
        .select(*SERIES_KEY, "last.nav", "last.file_name")
    )


def from_series(series: DataFrame) -> DataFrame:
    """Build one date-ordered file per series, skipping non-numeric codes as unsafe file names."""
    line = F.concat_ws(
        ",", F.col("nav_date").cast("string"), F.col("nav").cast("string")
    )
    lines = F.sort_array(F.collect_list(F.struct("nav_date", line.alias("text")))).text
    return (
        series.where(is_digits("scheme_code"))
        .groupBy("scheme_code")
        .agg(
            F.concat_ws("\n", F.lit(f"{_DATE},{_NAV}"), lines, F.lit("")).alias(
                "content"
            )
        )
        .selectExpr("concat(scheme_code, '.csv') AS file_name", "content")
    )


def summarize_files(files: DataFrame) -> DataFrame:
    """Return the row count and the first and last date and price of each `from_series` file."""
    endpoint_columns = {}
    for prefix, index in (("first", 2), ("last", -1)):
        fields_sql = f"split(try_element_at(lines, {index}), ',')"
        endpoint_columns[f"{prefix}_date"] = parse_iso_date(f"get({fields_sql}, 0)")
        endpoint_columns[f"{prefix}_nav"] = parse_number(f"get({fields_sql}, 1)")
    return files.withColumn(
        "lines", once(F.array_remove(F.split("content", "\n"), ""))
    ).select(
        F.regexp_extract("file_name", _FILE_NAME_PATTERN, 1).alias("scheme_code"),
        F.col("file_name").alias("path"),
        F.expr("bigint(size(lines) - 1) AS row_count"),
        *(value.alias(name) for name, value in endpoint_columns.items()),
    )
