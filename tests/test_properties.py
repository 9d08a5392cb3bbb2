"""Properties over the odd tables: partitions that must split, outputs that must pass checks."""

import json

from pyspark.sql import functions as F

from entitykit.plans import crawl, history, shops
from entitykit.sources.tables import read_table


def test_shop_rows_split_into_matched_and_orphans(spark, odd):
    matched = shops.shops_with_company(spark, odd).select("kgid", "doc").distinct()
    orphans = shops.orphan_shops(spark, odd)
    rows = read_table(spark, odd, "shop_lines").distinct()
    assert matched.intersect(orphans).count() == 0
    assert matched.unionByName(orphans).distinct().count() == rows.count()


def test_deduplicated_histories_have_no_repeats(spark, odd):
    from entitykit.operators.history import dedupe_history

    rows = read_table(spark, odd, "kg_store").collect()
    one_per_key = {}
    for r in rows:
        one_per_key.setdefault(r.key, r.doc)
    store = spark.createDataFrame(list(one_per_key.items()), "key string, doc string")
    checked = 0
    for r in dedupe_history(store).collect():
        hist = json.loads(one_per_key[r.key])[r.prop]["@history"]
        kept = [json.dumps(hist[i], sort_keys=True, ensure_ascii=False) for i in r.kept]
        everything = {json.dumps(e, sort_keys=True, ensure_ascii=False) for e in hist}
        assert len(kept) == len(set(kept)) and set(kept) == everything
        checked += 1
    assert checked > 0


def test_flat_cleaning_does_not_shuffle_on_keys(spark, sf001):
    plan = crawl.clean_crawl_records(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan
