"""The jobs run over a folder of input tables stored as Parquet.

A folder holds one ``<name>.parquet`` per input. Text inputs are stored as
tables of lines (``source_file, line_no, value``; client deliveries add
``load_no``), exactly the shape ``tessera.sources.read_lines`` gives for a text
folder, so every function here runs the same plan a text job runs after its
read. Database tables are stored with their own schema.

Each function takes ``(spark, folder)`` and returns the result as a DataFrame.
The result itself is never collected. A few functions run a small job first:
the headed-request functions read the header line (one row to the driver),
and the report-line functions checkpoint the sorted ranking to number it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import items, keyvalue, parsing, quality, recommend
from tessera.operators.ranking import count_by_key, ranked, ranks_without_one_user, top_k
from tessera.operators.reconcile import users_that_differ
from tessera.operators.similar import similar_items
from tessera.operators.visits import split_into_visits
from tessera.plans import ranking as ranking_plans
from tessera.plans import requests as request_plans
from tessera.sources import headed

RATING_ROWS = "rating_rows"
RATING_LINES = "rating_lines"
USER_ROWS = "user_rows"
USER_LINES = "user_lines"
REQUEST_LINES = "request_lines"
CLIENT_LINES = "client_lines"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The input table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


# --- parsing ---------------------------------------------------------------


def parse_user_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed users lines as ``source_file, line_no, user_id, occupation``."""
    return parsing.parse_user_lines(table(spark, folder, USER_LINES))


def malformed_user_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Users lines a strict ranking job rejects: ``source_file, line_no, value``."""
    return parsing.malformed_user_lines(table(spark, folder, USER_LINES))


def parse_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every ratings line keyed by its user id: ``source_file, line_no, user_id``."""
    return parsing.parse_rating_lines(table(spark, folder, RATING_LINES))


def count_ratings_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """``user_id, n_ratings``: ratings lines per user key, repeated lines counted."""
    keys = table(spark, folder, RATING_LINES).select(parsing.rating_key("value").alias("user_id"))
    return count_by_key(keys)


def scan_rating_table(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ratings table with its own schema, every stored row kept."""
    return table(spark, folder, RATING_ROWS).select("user_id", "item_id", "rating", "rated_at", "loaded_at")


def scan_user_table(spark: SparkSession, folder: str) -> DataFrame:
    """The whole users table with its own schema, every stored row kept."""
    return table(spark, folder, USER_ROWS).select("user_id", "age", "gender", "occupation", "zip_code")


def load_rating_table_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """The ratings text as typed rows: ``source_file, line_no, user_id, item_id, rating, rated_at``; malformed lines give none."""
    return parsing.parse_ratings(table(spark, folder, RATING_LINES))


# --- joined records --------------------------------------------------------


def ratings_with_occupation(spark: SparkSession, folder: str) -> DataFrame:
    """Every (rating row, users row) pair with equal text key, with the user's occupation."""
    ratings = table(spark, folder, RATING_ROWS).select("user_id", "item_id", "rating", "rated_at")
    users = table(spark, folder, USER_ROWS).select("user_id", "occupation")
    return ratings.join(users, "user_id", "inner").select("user_id", "item_id", "rating", "rated_at", "occupation")


def ratings_with_occupation_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every (ratings line, well-formed users line) pair with byte-equal key.

    ``source_file, line_no`` are those of the ratings line.
    """
    ratings = parsing.parse_rating_lines(table(spark, folder, RATING_LINES))
    users = parsing.user_keys(table(spark, folder, USER_LINES))
    return ratings.join(users, "user_id", "inner").select("source_file", "line_no", "user_id", "occupation")


def ratings_with_occupation_federated(spark: SparkSession, folder: str) -> DataFrame:
    """Every (rating row, well-formed users line) pair, keys compared as text."""
    ratings = table(spark, folder, RATING_ROWS).select(
        F.col("user_id").cast("string").alias("user_id"), "item_id", "rating", "rated_at"
    )
    users = parsing.user_keys(table(spark, folder, USER_LINES))
    return ratings.join(users, "user_id", "inner").select("user_id", "item_id", "rating", "rated_at", "occupation")


# --- rankings --------------------------------------------------------------


def _files_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return ranking_plans.ranking_from_lines(table(spark, folder, RATING_LINES), table(spark, folder, USER_LINES))


def _tables_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return ranking_plans.ranking_from_tables(spark, table(spark, folder, RATING_ROWS), table(spark, folder, USER_ROWS))


def _federated_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return ranking_plans.ranking_federated(table(spark, folder, RATING_ROWS), table(spark, folder, USER_LINES))


def rank_occupations_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """``occupation, n_ratings`` from the ratings and users text, in ranking order.

    Every ratings line pairs with every well-formed users line whose user id
    is byte-for-byte equal to its key (malformed users lines are ignored, as
    in drop mode); ``n_ratings`` counts the pairs. Repeated lines and users
    listed twice all count; ``''`` is a group. Order: count descending, then
    occupation ascending by code point.
    """
    return ranked(_files_ranking(spark, folder))


def top_occupations_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """``rank, occupation, n_ratings`` of the ten best groups of the text ranking."""
    return top_k(_files_ranking(spark, folder), 10)


def rank_occupations_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """``occupation, n_ratings`` from the ratings and users tables, in ranking order.

    An inner join on ``user_id`` as stored text (NULL never joins); every
    pair counts, whatever the rating, NULL included. NULL occupations form one
    group, ordered last among equal counts.
    """
    return ranked(_tables_ranking(spark, folder))


def rank_occupations_from_tables_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """The table ranking as written over ordered part files; the rows are the same."""
    return ranked(_tables_ranking(spark, folder))


def rank_occupations_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """``gender, rank, occupation, n_ratings``: the table ranking separately for each gender."""
    return ranking_plans.ranking_by_gender(table(spark, folder, RATING_ROWS), table(spark, folder, USER_ROWS))


def rank_occupations_federated(spark: SparkSession, folder: str) -> DataFrame:
    """``occupation, n_ratings`` from the ratings table and the users text, in ranking order.

    Rating rows pair with well-formed users lines of byte-equal user id; a
    NULL key never joins. Occupations come from the text, so none is NULL.
    """
    return ranked(_federated_ranking(spark, folder))


def top_occupations_federated(spark: SparkSession, folder: str) -> DataFrame:
    """``rank, occupation, n_ratings`` of the ten best groups of the federated ranking."""
    return top_k(_federated_ranking(spark, folder), 10)


def occupation_ranking_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``position, value``: the lines ``(occupation,n)`` of the text ranking report.

    One line per ranked group, numbered from 1 in ranking order, written with
    no escaping; an empty occupation gives ``(,n)``.
    """
    return ranking_plans.tuple_report_lines(_files_ranking(spark, folder))


def occupation_ranking_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """``position, value``: the lines ``[occupation,n]`` of the table ranking report.

    One line per ranked group, numbered from 1 in ranking order, with no
    escaping; the NULL occupation is written ``null``.
    """
    return ranking_plans.row_report_lines(_tables_ranking(spark, folder))


def compare_file_and_table_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Both rankings side by side: ``occupation, n_from_files, n_from_tables, same``.

    One row per occupation in either ranking, matched by exact text; the NULL
    occupation of the table form matches only itself.
    """
    files = _files_ranking(spark, folder).select(
        F.col("occupation").alias("f_occ"), F.col("n_ratings").alias("n_from_files")
    )
    tables = _tables_ranking(spark, folder).select(
        F.col("occupation").alias("t_occ"), F.col("n_ratings").alias("n_from_tables")
    )
    both = files.join(tables, F.col("f_occ").eqNullSafe(F.col("t_occ")), "full_outer")
    same = F.coalesce(F.col("n_from_files") == F.col("n_from_tables"), F.lit(False))
    occupation = F.when(F.col("n_from_files").isNotNull(), F.col("f_occ")).otherwise(F.col("t_occ"))
    return both.select(occupation.alias("occupation"), "n_from_files", "n_from_tables", same.alias("same"))


# --- quality of the rating inputs ----------------------------------------------


def late_ratings_by_delay(spark: SparkSession, folder: str) -> DataFrame:
    """``delay_days, n_ratings``: how long rating rows took to reach the table, in whole days."""
    return quality.late_ratings_by_delay(table(spark, folder, RATING_ROWS))


def occupation_ranking_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Occupations of the table ranking that differ only in case, surrounding spaces or
    Unicode form, with their counts and the total of their spelling group."""
    return quality.occupation_variants(_tables_ranking(spark, folder))


def occupation_ranks_without_one_user(spark: SparkSession, folder: str) -> DataFrame:
    """``occupation, n_ratings, rank, best_rank, worst_rank``: the table ranking, and how far leaving out any one user moves it."""
    return ranks_without_one_user(table(spark, folder, RATING_ROWS).select("user_id"), table(spark, folder, USER_ROWS))


def reconcile_users_file_and_table(spark: SparkSession, folder: str) -> DataFrame:
    """User records that the users text and the users table hold a different number of times, to explain why rankings differ."""
    return users_that_differ(table(spark, folder, USER_LINES), table(spark, folder, USER_ROWS))


# --- items -----------------------------------------------------------------------


def rank_items_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    """``item_id, n_users, mean_rating, score``: items by their users' latest ratings, those with few ratings damped."""
    return items.items_by_rating(table(spark, folder, RATING_ROWS))


def top_items_by_occupation(spark: SparkSession, folder: str) -> DataFrame:
    """``occupation, rank, item_id, n_ratings``: the ten items that each occupation rates most often."""
    return items.top_items_by_group(table(spark, folder, RATING_ROWS), table(spark, folder, USER_ROWS))


def find_similar_items(spark: SparkSession, folder: str) -> DataFrame:
    """``item_id, rank, similar_item_id, n_common, similarity``: for every item the ten that most share its raters."""
    return similar_items(recommend.rated_items(table(spark, folder, RATING_ROWS)))


def recommend_items_to_users(spark: SparkSession, folder: str) -> DataFrame:
    """``user_id, rank, item_id``: ten items for every user, learned from the ratings before July 2026; later ones judge them."""
    return recommend.recommend_items(recommend.rated_items(table(spark, folder, RATING_ROWS), "2026-07-01T00:00:00Z"))


def split_ratings_into_visits(spark: SparkSession, folder: str) -> DataFrame:
    """``user_id, started_at, ended_at, n_ratings, n_items``: each user's ratings in visits with pauses of at most 30 minutes."""
    return split_into_visits(table(spark, folder, RATING_ROWS))


# --- client deliveries -------------------------------------------------------


def parse_client_records(spark: SparkSession, folder: str) -> DataFrame:
    """Valid client lines of every delivery as typed records."""
    return parsing.parse_client_records(table(spark, folder, CLIENT_LINES), on_malformed="drop")


def malformed_client_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Client lines a strict load rejects: ``load_no, source_file, line_no, value``."""
    return parsing.malformed_client_lines(table(spark, folder, CLIENT_LINES))


def malformed_client_lines_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """``load_no, reason, n_lines``: rejected client lines per delivery and reason, to repair a
    delivery before a strict load."""
    return parsing.malformed_client_lines_by_reason(table(spark, folder, CLIENT_LINES))


def encode_client_cells(spark: SparkSession, folder: str) -> DataFrame:
    """One key-value cell per valid client line, with the record as JSON."""
    cells = keyvalue.encode_client_cells(parse_client_records(spark, folder))
    return cells.select("source_file", "line_no", "row_key_hex", "family", "qualifier", "value_json")


def load_client_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The key-value table after every delivery is applied in order: one row per client key.

    ``row_key_hex, family, qualifier, client_id, residence, operation_code``:
    the record of the latest valid line for the key, by delivery number, then
    file path, then line number. Malformed lines are ignored (drop mode).
    """
    return keyvalue.latest_records(parse_client_records(spark, folder))


def client_cells_changed_by_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery, the cells whose visible record it inserted or changed.

    ``load_no, row_key_hex, client_id, residence, operation_code, is_new``:
    one row per key whose record after the delivery differs byte for byte
    from the record before it (``is_new`` when there was none). A key
    rewritten with the same record gives no row.
    """
    return keyvalue.changes_by_load(parse_client_records(spark, folder))


def withdraw_client_load(spark: SparkSession, folder: str) -> DataFrame:
    """What taking delivery 11 back out of the key-value table changes or removes: one row per such client."""
    return keyvalue.changes_by_withdrawal(parse_client_records(spark, folder), load_no=11)


# --- headed requests -----------------------------------------------------------


def split_headed_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The request lines as records named by the single header line.

    The header is the first line of the first file by path; only that line is
    removed, so later copies of it and first lines of other files are data.
    Blank lines give no row. Each other line gives ``source_file, line_no`` and
    one text column per header name: the field at that position after
    splitting on every tab, as written, or NULL when the line is shorter.
    """
    lines = table(spark, folder, REQUEST_LINES)
    return headed.headed_records(lines, headed.find_header(lines))


def process_requests_from_config(spark: SparkSession, folder: str) -> DataFrame:
    """``value``: the lending band line (id, tab, band) of every request record.

    The band is ``high`` when the amount, without surrounding spaces, is a
    whole number of ASCII digits that fits BIGINT and is at least 500, and
    ``low`` otherwise. Header handling and blank lines are as in
    ``split_headed_requests``; repeated requests each give a line.
    """
    return request_plans.processed_lines(table(spark, folder, REQUEST_LINES), request_plans.BAND_RULES)


def process_requests_custom_processor(spark: SparkSession, folder: str) -> DataFrame:
    """``value``: id, score and decision of every request record, from the packaged scorecard model."""
    model = request_plans.packaged_model("request_scorecard.json")
    spec = request_plans.PythonProcessorSpec(request_plans.SCORECARD_CLASS, model)
    return request_plans.processed_lines(table(spark, folder, REQUEST_LINES), python=spec)


def compare_request_processors(spark: SparkSession, folder: str) -> DataFrame:
    """``source_file, line_no, old_value, new_value``: requests whose band changes when ``high`` begins at 1000."""
    return request_plans.compare_processors(table(spark, folder, REQUEST_LINES), request_plans.BAND_RULES, request_plans.band_rules(1000))


def request_bands_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """``month, segment, n_requests, n_high``: the bands of all requests over time, to notice when the mix shifts."""
    return request_plans.bands_by_month(table(spark, folder, REQUEST_LINES))
