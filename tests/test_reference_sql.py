"""Queries against their DuckDB reference SQL, over the sf0.01 tables."""

import os

import duckdb
import pytest

from entitykit.plans import admission, backups, cleaning, codes, crawl, linking, shops, store

PAIRS = [
    (linking.partner_source_records, linking.PARTNER_SOURCE_RECORDS_SQL),
    (codes.due_seeds, codes.DUE_SEEDS_SQL),
    (codes.reverse_seed_rank, codes.REVERSE_SEED_RANK_SQL),
    (backups.expired_backups, backups.EXPIRED_BACKUPS_SQL),
    (backups.thin_backups, backups.THIN_BACKUPS_SQL),
    (backups.backup_extents, backups.BACKUP_EXTENTS_SQL),
    (shops.unknown_shop_companies, shops.UNKNOWN_SHOP_COMPANIES_SQL),
    (shops.orphan_shops, shops.ORPHAN_SHOPS_SQL),
    (shops.shops_with_company, shops.SHOPS_WITH_COMPANY_SQL),
    (crawl.alias_rules, crawl.ALIAS_RULES_SQL),
    (crawl.crawl_reject_summary, crawl.CRAWL_REJECT_SUMMARY_SQL),
    (admission.refresh_hour_slice, admission.REFRESH_HOUR_SLICE_SQL),
    (cleaning.strip_html_tags, cleaning.STRIP_HTML_TAGS_SQL),
    (cleaning.drop_markup_values, cleaning.DROP_MARKUP_VALUES_SQL),
    (cleaning.canonical_status, cleaning.CANONICAL_STATUS_SQL),
    (cleaning.screen_credit_codes, cleaning.SCREEN_CREDIT_CODES_SQL),
    (crawl.admit_crawl_records, crawl.ADMIT_CRAWL_RECORDS_SQL),
    (store.parse_store_documents, store.PARSE_STORE_DOCUMENTS_SQL),
    (linking.stored_partner_links, linking.STORED_PARTNER_LINKS_SQL),
]


def norm(rows):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in rows)


@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_query_matches_reference_sql(spark, sf001, query, sql):
    con = duckdb.connect()
    for f in os.listdir(sf001):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(sf001, f)}')")
    expected = con.sql(sql).fetchall()
    got = [tuple(r) for r in query(spark, sf001).collect()]
    assert norm(got) == norm(expected)
