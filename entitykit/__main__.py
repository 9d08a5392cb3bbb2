"""Command line for the scheduled jobs: ``python -m entitykit <job> [options]``.

Each job reads its tables from ``--root`` (``<root>/<table>.parquet``) and writes below
``--out``.  The session comes from ``spark-submit`` (or a local one when run directly);
on a cluster set ``spark.checkpoint.dir`` to a shared folder.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    return SparkSession.builder.appName("entitykit").config("spark.ui.enabled", "false").getOrCreate()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="entitykit")
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("validate-hour", help="admission report of one landed hour")
    p.add_argument("--root", required=True)
    p.add_argument("--ds", required=True)
    p.add_argument("--hour", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("ingest-lawyers", help="lawyer entities of one landing day")
    p.add_argument("--root", required=True)
    p.add_argument("--rules", help="folder of the alias table (default: --root)")
    p.add_argument("--ds", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("map-ids", help="incremental ID mapping of one source")
    p.add_argument("--root", required=True)
    p.add_argument("--source", choices=["partner", "crm", "review"], required=True)
    p.add_argument("--as-of", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("next-store", help="the store with one source's link changes, as key<TAB>json lines")
    p.add_argument("--root", required=True)
    p.add_argument("--source", choices=["partner", "crm", "review"], required=True)
    p.add_argument("--as-of", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("link-store", help="the store linked to all three sources by cleaned name, as key<TAB>json lines")
    p.add_argument("--root", required=True)
    p.add_argument("--as-of", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("load-refreshed", help="the store with the refreshed documents that pass admission")
    p.add_argument("--root", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--held-out", required=True, help="folder for the documents held back, with their codes")

    p = sub.add_parser("build-shops", help="shop entities, split by known and unknown company")
    p.add_argument("--root", required=True)
    p.add_argument("--known-out", required=True)
    p.add_argument("--unknown-out", required=True)

    p = sub.add_parser("daily-requests", help="the day's credit-code lookup requests")
    p.add_argument("--root", required=True)
    p.add_argument("--as-of", required=True)
    p.add_argument("--user", required=True)
    p.add_argument("--out", required=True, help="folder for the JSON request files")

    p = sub.add_parser("stored-requests", help="lookup requests for the credit codes in the store")
    p.add_argument("--root", required=True)
    p.add_argument("--user", required=True)
    p.add_argument("--out", required=True, help="folder for the JSON request files")

    p = sub.add_parser("import-rules", help="tab-separated rule files as rule tables below --root")
    p.add_argument("--root", required=True)
    p.add_argument("--aliases", help="raw field name and property; a later line wins")
    p.add_argument("--kinds", help="property and kind (date or money)")
    p.add_argument("--vocab", help="property and allowed value")

    p = sub.add_parser("thin-backups", help="the backups to remove under the retention policy")
    p.add_argument("--root", required=True)
    p.add_argument("--as-of", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("clean-store", help="the cleaned store as key<TAB>json lines")
    p.add_argument("--root", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("repair-store", help="the store with failing documents cleaned, those that still fail set aside")
    p.add_argument("--root", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--held-out", required=True, help="folder for the documents that still fail, with their codes")

    p = sub.add_parser("log-changes", help="what the refreshes changed about each company")
    p.add_argument("--root", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("build-firms", help="store documents of the crawled law firms, as key<TAB>json lines")
    p.add_argument("--root", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("refresh-seeds", help="a new seed table below --out, from the companies in the store")
    p.add_argument("--root", required=True)
    p.add_argument("--out", required=True)

    for job in ("refresh-seeds", "repair-store", "map-ids", "next-store", "link-store", "load-refreshed", "clean-store"):
        sub.choices[job].add_argument("--store", help="folder of key<TAB>json lines to read the store from (default: --root)")

    args = parser.parse_args(argv)
    spark = _session()
    if args.job == "validate-hour":
        from entitykit.plans.admission import run_validate_hour

        run_validate_hour(spark, args.root, args.ds, args.hour, args.out)
    elif args.job == "ingest-lawyers":
        from entitykit.plans.crawl import run_ingest_lawyers

        run_ingest_lawyers(spark, args.root, args.rules or args.root, args.out, args.ds)
    elif args.job == "map-ids":
        from entitykit.plans import linking
        from entitykit.sources.tables import read_store

        scan = linking.SOURCES[args.source][0]
        linking.run_map_ids(spark, read_store(spark, args.root, args.store), scan(spark, args.root),
                            args.source, args.out, args.as_of)
    elif args.job == "next-store":
        from entitykit.plans.linking import run_next_store

        run_next_store(spark, args.root, args.source, args.as_of, args.out, args.store)
    elif args.job == "link-store":
        from entitykit.plans.linking import run_link_store
        from entitykit.sources.tables import read_store

        run_link_store(spark, read_store(spark, args.root, args.store), args.root, args.as_of, args.out)
    elif args.job == "load-refreshed":
        from entitykit.plans.entities import run_load_refreshed
        from entitykit.sources.tables import read_store

        run_load_refreshed(spark, read_store(spark, args.root, args.store), args.root, args.out, args.held_out)
    elif args.job == "build-shops":
        from entitykit.plans.shops import run_build_shops

        run_build_shops(spark, args.root, args.root, args.known_out, args.unknown_out)
    elif args.job == "daily-requests":
        from entitykit.plans.codes import run_daily_code_requests

        run_daily_code_requests(spark, args.root, args.as_of, args.user, {"format": "json", "path": args.out})
    elif args.job == "stored-requests":
        from entitykit.plans.codes import run_stored_code_requests

        run_stored_code_requests(spark, args.root, args.user, {"format": "json", "path": args.out})
    elif args.job == "import-rules":
        from entitykit.plans.rules import run_import_rules

        files = {"field_aliases": args.aliases, "prop_kinds": args.kinds, "prop_vocab": args.vocab}
        run_import_rules(spark, {table: path for table, path in files.items() if path}, args.root)
    elif args.job == "thin-backups":
        from entitykit.plans.backups import run_thin_backups
        from entitykit.sources.tables import read_table

        run_thin_backups(spark, read_table(spark, args.root, "backup_listing"), args.as_of, args.out)
    elif args.job == "repair-store":
        from entitykit.plans.changes import run_repair_documents
        from entitykit.sources.tables import read_store

        run_repair_documents(spark, read_store(spark, args.root, args.store), args.root, args.out, args.held_out)
    elif args.job == "log-changes":
        from entitykit.plans.changes import company_change_log

        company_change_log(spark, args.root).write.partitionBy("ds").parquet(args.out)
    elif args.job == "build-firms":
        from entitykit.plans.crawl import run_build_firms

        run_build_firms(spark, args.root, args.out)
    elif args.job == "refresh-seeds":
        from entitykit.plans.codes import run_refresh_seeds
        from entitykit.sources.tables import read_store

        run_refresh_seeds(spark, read_store(spark, args.root, args.store), args.out)
    elif args.job == "clean-store":
        from entitykit.plans.entities import run_clean_store

        run_clean_store(spark, args.root, args.out, lines=args.store)


if __name__ == "__main__":
    main()
