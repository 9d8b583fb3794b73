"""Line parsers for the three delimited inputs: ratings, users and client deliveries.

Each parser takes a table of lines (``source_file, line_no, value`` and any
extra columns, as produced by ``tessera.sources.read_lines``) and returns typed
records. Malformed lines are reported by a companion function, so a caller can
either fail a load on them (strict mode) or set them aside (drop mode); a line
is never both a record and malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.numbers import SIGNED_DIGITS, parse_int32
from tessera.functions.text import before_first, field, split_all, split_strict, strip_cr

RATINGS_DELIMITER = "\t"
USERS_DELIMITER = "|"
CLIENTS_DELIMITER = "\t"
# A client delivery line starting with this text is a header, wherever it occurs.
CLIENT_HEADER_PREFIX = "CodigoCliente"

USER_ID_FIELD = 0
OCCUPATION_FIELD = 3
USER_MIN_FIELDS = 4
CLIENT_MIN_FIELDS = 3


class MalformedInputError(ValueError):
    """Raised by strict loads when an input line cannot be parsed."""


ON_MALFORMED = ("fail", "drop")


def check_mode(on_malformed: str) -> str:
    if on_malformed not in ON_MALFORMED:
        raise ValueError(f"on_malformed must be one of {ON_MALFORMED}, not {on_malformed!r}")
    return on_malformed


def _position_columns(lines: DataFrame, extra: tuple[str, ...] = ()) -> list[str]:
    """The columns locating a line that ``lines`` carries (``[load_no,] source_file, line_no``).

    Lines read without positions (``read_line_values``) carry none, and the
    parsers then return the parsed fields only.
    """
    return [c for c in (*extra, "source_file", "line_no") if c in lines.columns]


# --- ratings ---------------------------------------------------------------


def clean_line(value: Column | str = "value") -> Column:
    """The line without its trailing carriage return; a missing (NULL) line counts as blank."""
    return F.coalesce(strip_cr(value), F.lit(""))


def rating_key(value: Column | str = "value") -> Column:
    """The user key of a ratings line: the text before the first tab, as written.

    A line without a tab is its own key and a blank line gives ``''``; no
    ratings line is ever rejected.
    """
    return before_first(clean_line(value), RATINGS_DELIMITER)


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """``source_file, line_no, user_id`` for every ratings line, blank lines included."""
    return lines.select(*_position_columns(lines), rating_key("value").alias("user_id"))


def _typed_ratings(lines: DataFrame) -> DataFrame:
    """``lines`` without carriage returns, with their fields and whether they are well-formed."""
    fields = split_all("value", RATINGS_DELIMITER)
    item, rating, seconds = (field(F.col("_fields"), i) for i in (1, 2, 3))
    whole = item.rlike(r"^[0-9]+\z") & item.try_cast("bigint").isNotNull()
    return lines.withColumn("value", clean_line("value")).withColumn("_fields", fields).withColumn(
        "_ok", F.coalesce(whole & rating.rlike(r"^[1-5]?\z") & seconds.rlike(r"^[0-9]{1,10}\z"), F.lit(False)))


def parse_ratings(lines: DataFrame) -> DataFrame:
    """``source_file, line_no, user_id, item_id, rating, rated_at`` of every well-formed ratings line.

    The first four tab-separated fields are the user, the item as digits within
    BIGINT, a rating from 1 to 5 or nothing (null), and the epoch seconds. The
    user is taken as written. Repeated lines each give a row.
    """
    user, item, rating, seconds = (field(F.col("_fields"), i) for i in range(4))
    return _typed_ratings(lines).where("_ok").select(
        *_position_columns(lines), user.alias("user_id"), item.try_cast("bigint").alias("item_id"), rating.try_cast("int").alias("rating"),
        F.timestamp_seconds(seconds.try_cast("bigint")).alias("rated_at"))


def malformed_rating_lines(lines: DataFrame) -> DataFrame:
    """``source_file, line_no, value`` of every ratings line that ``parse_ratings`` leaves out, blank ones included."""
    return _typed_ratings(lines).where("NOT _ok").select(*_position_columns(lines), "value")


# --- users -----------------------------------------------------------------


def _user_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("value", clean_line("value")).withColumn("_fields", split_strict("value", USERS_DELIMITER))


def _user_ok(fields: Column) -> Column:
    # A blank line splits into one empty field, so it never reaches the minimum.
    return F.size(fields) >= USER_MIN_FIELDS


def parse_user_lines(lines: DataFrame) -> DataFrame:
    """``source_file, line_no, user_id, occupation`` for every well-formed users line.

    The line is split on every literal ``|`` after its trailing empty fields
    are dropped; it needs at least four fields. ``user_id`` is field 0 and
    ``occupation`` field 3, exactly as written (never NULL).
    """
    f = _user_fields(lines)
    return f.where(_user_ok(F.col("_fields"))).select(
        *_position_columns(lines),
        field(F.col("_fields"), USER_ID_FIELD).alias("user_id"),
        field(F.col("_fields"), OCCUPATION_FIELD).alias("occupation"),
    )


def malformed_user_lines(lines: DataFrame) -> DataFrame:
    """``source_file, line_no, value`` of every users line ``parse_user_lines`` rejects.

    ``value`` is the line without its trailing carriage return.
    """
    f = _user_fields(lines)
    return f.where(~_user_ok(F.col("_fields"))).select(*_position_columns(lines), "value")


def user_keys(lines: DataFrame) -> DataFrame:
    """``user_id, occupation`` of every well-formed users line, for joins."""
    return parse_user_lines(lines).select("user_id", "occupation")


# --- client deliveries -----------------------------------------------------


def _client_fields(lines: DataFrame, header_prefix: str) -> DataFrame:
    return (
        lines.withColumn("value", clean_line("value"))
        .where(~F.col("value").startswith(header_prefix))
        .withColumn("_fields", split_strict("value", CLIENTS_DELIMITER))
        .withColumn("_client_id", parse_int32(field(F.col("_fields"), 0)))
    )


def _client_ok() -> Column:
    return (F.size("_fields") >= CLIENT_MIN_FIELDS) & F.col("_client_id").isNotNull()


def parse_client_records(
    lines: DataFrame, on_malformed: str = "drop", header_prefix: str = CLIENT_HEADER_PREFIX
) -> DataFrame:
    """Typed client records from delivery lines: ``[load_no,] source_file, line_no,
    client_id, residence, operation_code``.

    Header lines (starting with ``header_prefix``, case-sensitive, anywhere in
    a file) give no row. The rest are
    split on tab with trailing empty fields dropped; a valid line has at least
    three fields and a field 0 that is an optional sign and ASCII digits within
    the signed 32-bit range (``+7`` and ``007`` are 7). Extra fields are ignored.

    With ``on_malformed="fail"`` the first malformed line met fails the Spark
    job that evaluates the result, so a write built on it commits nothing.
    """
    check_mode(on_malformed)
    f = _client_fields(lines, header_prefix)
    if on_malformed == "drop":
        f = f.where(_client_ok())
    else:
        error = F.raise_error(
            F.concat(
                F.lit("malformed client line "),
                F.col("source_file"),
                F.lit(":"),
                F.col("line_no").cast("string"),
                F.lit(": "),
                F.col("value"),
            )
        )
        f = f.where(F.when(_client_ok(), F.lit(True)).otherwise(error))
    return f.select(
        *_position_columns(lines, ("load_no",)),
        F.col("_client_id").alias("client_id"),
        field(F.col("_fields"), 1).alias("residence"),
        field(F.col("_fields"), 2).alias("operation_code"),
    )


def client_line_problem() -> Column:
    """Why a parsed client line is malformed, or NULL when it is valid.

    ``blank``, ``too_few_fields`` (under three once trailing empty fields are
    dropped), ``bad_id`` (field 0 is not an optional sign and ASCII digits) or
    ``id_out_of_range`` (outside the signed 32-bit range), checked in that order.
    """
    f0 = field(F.col("_fields"), 0)
    return (
        F.when(F.col("value") == "", F.lit("blank"))
        .when(F.size("_fields") < CLIENT_MIN_FIELDS, F.lit("too_few_fields"))
        .when(~f0.rlike(SIGNED_DIGITS), F.lit("bad_id"))
        .when(F.col("_client_id").isNull(), F.lit("id_out_of_range"))
    )


def malformed_client_lines_by_reason(lines: DataFrame, header_prefix: str = CLIENT_HEADER_PREFIX) -> DataFrame:
    """``[load_no,] reason, n_lines``: malformed client lines counted per delivery and reason."""
    f = _client_fields(lines, header_prefix).where(~_client_ok())
    keys = [c for c in ("load_no",) if c in lines.columns]
    return f.groupBy(*keys, client_line_problem().alias("reason")).agg(F.count(F.lit(1)).alias("n_lines"))


def malformed_client_lines(lines: DataFrame, header_prefix: str = CLIENT_HEADER_PREFIX) -> DataFrame:
    """``[load_no,] source_file, line_no, value`` of every non-header client line that
    ``parse_client_records`` rejects; ``value`` is without its trailing carriage return."""
    f = _client_fields(lines, header_prefix)
    return f.where(~_client_ok()).select(*_position_columns(lines, ("load_no",)), "value")


# --- strict-mode check -----------------------------------------------------


def require_none(malformed: DataFrame, what: str) -> None:
    """Fail with ``MalformedInputError`` when ``malformed`` has any row.

    One parallel aggregate counts the rows and keeps one example, so the
    check costs a single pass and brings one row to the driver.
    """
    cols = malformed.columns
    summary = malformed.agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*cols)).alias("example")).first()
    if summary["n"]:
        example = summary["example"].asDict()
        raise MalformedInputError(f"{summary['n']} malformed {what}; first: {example}")
