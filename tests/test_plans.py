"""Plan shapes: what Catalyst makes of each folder query."""

from __future__ import annotations

import re

import pytest

from tessera.plans import catalog

from helpers import data_dir

BATCH_QUERIES = [
    "parse_user_lines", "malformed_user_lines", "parse_rating_lines", "count_ratings_by_user",
    "scan_rating_table", "ratings_with_occupation", "ratings_with_occupation_from_files",
    "ratings_with_occupation_federated", "rank_occupations_from_files", "top_occupations_from_files",
    "rank_occupations_from_tables", "rank_occupations_from_tables_partitioned", "rank_occupations_federated",
    "top_occupations_federated", "compare_file_and_table_rankings", "parse_client_records",
    "malformed_client_lines", "encode_client_cells", "load_client_cells", "client_cells_changed_by_load",
    "split_headed_requests", "process_requests_from_config", "process_requests_custom_processor",
    "malformed_client_lines_by_reason", "late_ratings_by_delay", "occupation_ranking_variants",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_pairwise_products_and_no_python_rows(spark, name):
    plan = plan_of(getattr(catalog, name)(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    python_ops = re.findall(r"BatchEvalPython|ArrowEvalPython|MapInPandas|PythonUDF", plan)
    if name == "process_requests_custom_processor":
        assert python_ops == ["MapInPandas"]
    elif name == "occupation_ranking_variants":
        # One Arrow-batched key per distinct spelling, after the ranking is aggregated.
        assert python_ops == ["ArrowEvalPython"]
        assert plan.index("ArrowEvalPython") < plan.index("HashAggregate")
    else:
        assert python_ops == []


def test_scans_read_only_needed_columns(spark):
    plan = plan_of(catalog.rank_occupations_from_files(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all(s == "struct<value:string>" for s in schemas)
    plan = plan_of(catalog.rank_occupations_from_tables(spark, data_dir("sf0.001")))
    schemas = sorted(re.findall(r"ReadSchema: (struct<[^>]*>)", plan))
    assert schemas == ["struct<user_id:string,occupation:string>", "struct<user_id:string>"]


def test_top_k_is_planned_as_top_k(spark):
    plan = plan_of(catalog.top_occupations_from_files(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_ratings_are_counted_before_the_join(spark):
    df = catalog.rank_occupations_federated(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join Inner")
    # Both inputs of the join are aggregates: one row per key, or per (key, occupation).
    below = plan[join_at:]
    assert below.count("Aggregate") >= 2


def test_hot_key_join_is_split_by_adaptive_execution(spark, scratch):
    """One user holds a third of all ratings; the row-level join splits that partition."""
    import os
    import random

    rnd = random.Random(1)
    ratings = [("1" if i % 3 == 0 else str(rnd.randrange(2, 3000)), i, 1 + i % 5, None, None) for i in range(60_000)]
    users = [(str(u), 30, "X", f"occ{u % 13}", "00000") for u in range(1, 3000)]
    folder = os.path.join(scratch, "tables")
    spark.createDataFrame(
        ratings, "user_id STRING, item_id BIGINT, rating INT, rated_at TIMESTAMP, loaded_at TIMESTAMP"
    ).repartition(6).write.parquet(os.path.join(folder, "rating_rows.parquet"))
    spark.createDataFrame(
        users, "user_id STRING, age INT, gender STRING, occupation STRING, zip_code STRING"
    ).write.parquet(os.path.join(folder, "user_rows.parquet"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = catalog.ratings_with_occupation(spark, folder)
        assert len(df.collect()) == 60_000
        final = df._jdf.queryExecution().executedPlan().toString()
        assert "skew=true" in final
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@pytest.mark.parametrize("name", ["count_ratings_by_user", "rank_occupations_from_files", "load_client_cells",
                                  "client_cells_changed_by_load", "late_ratings_by_delay"])
def test_keyed_counts_aggregate_before_the_shuffle(spark, name):
    """Every grouping on a key that may be hot is reduced in each task before rows are exchanged."""
    plan = plan_of(getattr(catalog, name)(spark, data_dir("sf0.001")))
    partial = [m.start() for m in re.finditer(r"partial_", plan)]
    assert partial, plan
    # In the plan text the map side comes after (below) the exchange it feeds.
    for at in partial:
        assert plan.rfind("Exchange", 0, at) != -1
