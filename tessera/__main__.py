"""Command line: run one job per invocation, as ``spark-submit`` or ``python -m tessera`` would.

    python -m tessera rank-files USERS RATINGS OUT [--drop-malformed] [--partitioned]
    python -m tessera rank-tables OUT --url URL [--user U --password P --driver D]
                                      [--ratings-table data --users-table userinfo]
                                      [--partition-column C --partitions N] [--partitioned]
    python -m tessera rank-genders OUT --url URL [...]
    python -m tessera rank-federated USERS OUT --url URL [...]
    python -m tessera process-requests CONFIG.xml
    python -m tessera load-clients INPUT TABLE [--load-no N --drop-malformed --rejected PATH]
    python -m tessera withdraw-clients TABLE LOAD_NO
    python -m tessera load-ratings INPUT TABLE REJECTED

The master and cluster settings come from the launcher. Each command prints
where it wrote its result.
"""

from __future__ import annotations

import argparse
import sys

from tessera.session import build_session


def _connection(args):
    from tessera.sources.jdbc import JdbcConnection

    props = {k: v for k, v in (("user", args.user), ("password", args.password), ("driver", args.driver)) if v}
    return JdbcConnection(args.url, props)


def _add_jdbc(p: argparse.ArgumentParser) -> None:
    p.add_argument("--url", required=True, help="JDBC URL of the ratings database")
    p.add_argument("--user")
    p.add_argument("--password")
    p.add_argument("--driver", help="JDBC driver class")
    p.add_argument("--ratings-table", default="data")
    p.add_argument("--partition-column", help="column to split the ratings read into ranges")
    p.add_argument("--partitions", type=int, help="number of parallel range reads")


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="tessera", description="Run one tessera job: rank, process requests or load clients.")
    sub = top.add_subparsers(dest="command", required=True)

    p = sub.add_parser("rank-files", help="rank occupations from ratings and users text")
    p.add_argument("users")
    p.add_argument("ratings")
    p.add_argument("out")
    p.add_argument("--drop-malformed", action="store_true", help="skip malformed users lines")
    p.add_argument("--partitioned", action="store_true", help="write ordered part files")

    p = sub.add_parser("rank-tables", help="rank occupations from the ratings and users tables")
    p.add_argument("out")
    _add_jdbc(p)
    p.add_argument("--users-table", default="userinfo")
    p.add_argument("--users-partition-column", help="column to split the users read into ranges")
    p.add_argument("--users-partitions", type=int, help="number of parallel range reads of the users table")
    p.add_argument("--partitioned", action="store_true", help="write ordered part files")

    p = sub.add_parser("rank-genders", help="rank occupations within each gender from the ratings and users tables")
    p.add_argument("out")
    _add_jdbc(p)
    p.add_argument("--users-table", default="userinfo")

    p = sub.add_parser("rank-federated", help="rank occupations from the ratings table and users text")
    p.add_argument("users")
    p.add_argument("out")
    p.add_argument("--partitioned", action="store_true", help="write ordered part files instead of one file")
    _add_jdbc(p)
    p.add_argument("--drop-malformed", action="store_true", help="skip malformed users lines")

    p = sub.add_parser("process-requests", help="run a configured record processor")
    p.add_argument("config")

    p = sub.add_parser("load-clients", help="upsert one client delivery into the key-value table")
    p.add_argument("input")
    p.add_argument("table")
    p.add_argument("--load-no", type=int, help="the delivery's number, if its folder's name doesn't hold it")
    p.add_argument("--drop-malformed", action="store_true", help="skip malformed lines")
    p.add_argument("--rejected", help="where to write skipped lines in drop mode")

    p = sub.add_parser("withdraw-clients", help="take one client delivery back out of the key-value table")
    p.add_argument("table")
    p.add_argument("load_no", type=int)

    p = sub.add_parser("load-ratings", help="load ratings text into a ratings table")
    p.add_argument("input")
    p.add_argument("table")
    p.add_argument("rejected", help="where malformed lines are kept")
    return top


def main(argv: list[str] | None = None, spark=None) -> str:
    args = parser().parse_args(argv)
    spark = spark or build_session()
    mode = "drop" if getattr(args, "drop_malformed", False) else "fail"
    if args.command == "rank-files":
        from tessera.plans.ranking import rank_from_files

        result = rank_from_files(
            spark, args.users, args.ratings, args.out, on_malformed=mode, partitioned=args.partitioned
        ).path
    elif args.command == "rank-tables":
        from tessera.plans.ranking import rank_from_database

        result = rank_from_database(
            spark, _connection(args), args.out, ratings_table=args.ratings_table, users_table=args.users_table,
            partition_column=args.partition_column, num_partitions=args.partitions, partitioned=args.partitioned,
            users_partition_column=args.users_partition_column, users_num_partitions=args.users_partitions,
        ).path
    elif args.command == "rank-genders":
        from tessera.plans.ranking import rank_by_gender_from_database

        result = rank_by_gender_from_database(
            spark, _connection(args), args.out, ratings_table=args.ratings_table, users_table=args.users_table,
            partition_column=args.partition_column, num_partitions=args.partitions)
    elif args.command == "load-ratings":
        from tessera.plans.rating_table import load_rating_table

        load_rating_table(spark, args.input, args.table, args.rejected)
        result = args.table
    elif args.command == "rank-federated":
        from tessera.plans.ranking import rank_federated_from_database

        result = rank_federated_from_database(
            spark, _connection(args), args.users, args.out, ratings_table=args.ratings_table,
            partition_column=args.partition_column, num_partitions=args.partitions, partitioned=args.partitioned, on_malformed=mode,
        ).path
    elif args.command == "process-requests":
        from tessera.plans.requests import process_requests

        result = process_requests(spark, args.config)
    elif args.command == "withdraw-clients":
        from tessera.plans.clients import withdraw_client_load

        withdraw_client_load(spark, args.table, args.load_no)
        result = f"{args.table} without load {args.load_no}"
    else:
        from tessera.plans.clients import load_client_cells

        loaded = load_client_cells(spark, args.input, args.table, load_no=args.load_no, on_malformed=mode, rejected_path=args.rejected)
        result = f"{args.table} load {loaded.load_no} ({loaded.cells} cells)"
    print(f"wrote {result}")
    return result


if __name__ == "__main__":
    main(sys.argv[1:])
