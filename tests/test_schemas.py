"""Each folder query returns exactly these columns, in this order, with these types."""

from __future__ import annotations

import pytest

from tessera.plans import catalog

from helpers import data_dir

LINE = [("source_file", "string"), ("line_no", "bigint")]
RANKING = [("occupation", "string"), ("n_ratings", "bigint")]
TOP = [("rank", "int"), ("occupation", "string"), ("n_ratings", "bigint")]
REPORT = [("position", "int"), ("value", "string")]
RECORD = [("client_id", "int"), ("residence", "string"), ("operation_code", "string")]
CELL = [("row_key_hex", "string"), ("family", "string"), ("qualifier", "string")]
JOINED = [("user_id", "string"), ("item_id", "bigint"), ("rating", "int"), ("rated_at", "timestamp"),
          ("occupation", "string")]

SCHEMAS = {
    "parse_user_lines": LINE + [("user_id", "string"), ("occupation", "string")],
    "malformed_user_lines": LINE + [("value", "string")],
    "parse_rating_lines": LINE + [("user_id", "string")],
    "count_ratings_by_user": [("user_id", "string"), ("n_ratings", "bigint")],
    "scan_rating_table": [("user_id", "string"), ("item_id", "bigint"), ("rating", "int"),
                          ("rated_at", "timestamp"), ("loaded_at", "timestamp")],
    "ratings_with_occupation": JOINED,
    "ratings_with_occupation_from_files": LINE + [("user_id", "string"), ("occupation", "string")],
    "ratings_with_occupation_federated": JOINED,
    "rank_occupations_from_files": RANKING,
    "top_occupations_from_files": TOP,
    "rank_occupations_from_tables": RANKING,
    "rank_occupations_from_tables_partitioned": RANKING,
    "rank_occupations_by_gender": [("gender", "string"), ("rank", "int"), ("occupation", "string"), ("n_ratings", "bigint")],
    "rank_occupations_federated": RANKING,
    "top_occupations_federated": TOP,
    "occupation_ranking_report_lines": REPORT,
    "occupation_ranking_rows_report": REPORT,
    "compare_file_and_table_rankings": [("occupation", "string"), ("n_from_files", "bigint"),
                                        ("n_from_tables", "bigint"), ("same", "boolean")],
    "late_ratings_by_delay": [("delay_days", "int"), ("n_ratings", "bigint")],
    "occupation_ranking_variants": [("occupation_key", "string"), ("occupation", "string"), ("n_ratings", "bigint"),
                                    ("n_spellings", "bigint"), ("key_ratings", "bigint")],
    "find_similar_items": [("item_id", "bigint"), ("rank", "int"), ("similar_item_id", "bigint"), ("n_common", "bigint"), ("similarity", "double")],
    "occupation_ranks_without_one_user": RANKING + [("rank", "int"), ("best_rank", "int"), ("worst_rank", "int")],
    "parse_client_records": [("load_no", "int")] + LINE + RECORD,
    "malformed_client_lines": [("load_no", "int")] + LINE + [("value", "string")],
    "malformed_client_lines_by_reason": [("load_no", "int"), ("reason", "string"), ("n_lines", "bigint")],
    "encode_client_cells": LINE + CELL + [("value_json", "string")],
    "load_client_cells": CELL + RECORD,
    "client_cells_changed_by_load": [("load_no", "int"), ("row_key_hex", "string")] + RECORD + [("is_new", "boolean")],
    "split_headed_requests": LINE + [(c, "string") for c in
                                     ("id", "amount", "term_months", "segment", "channel", "applied_at", "note")],
    "process_requests_from_config": [("value", "string")],
    "process_requests_custom_processor": [("value", "string")],
}


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_columns_and_types(spark, name):
    df = getattr(catalog, name)(spark, data_dir("sf0.001"))
    assert df.dtypes == SCHEMAS[name]
