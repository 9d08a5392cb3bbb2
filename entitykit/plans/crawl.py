"""Crawl ingest: admission, aliasing, lawyer entities and the feed monitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entitykit import rules as R
from entitykit.functions import values as V
from entitykit.operators import crawl as C
from entitykit.operators import periods as P
from entitykit.session import fresh_dir, spread, stage
from entitykit.sources.sinks import partition_path, replace_partition, write_keyed_lines
from entitykit.sources.tables import read_partitions, read_table

ADMIT_COLUMNS = ["ds", "reject", "kg_id", "crawler_time", "source", "model", "entity_type"]
LAWYER_COLUMNS = ["ds", "local_id", "licence", "name", "firm", "id_type"]
LAWYER_SCHEMA = "local_id string, licence string, name string, firm string, id_type string, ds string"


def _admitted(spark: SparkSession, root: str, ds: str | None = None) -> DataFrame:
    return C.admit(spread(read_partitions(spark, root, "crawl_lines", ds=ds)))


def _aliases(spark: SparkSession, root: str) -> dict[str, str]:
    return R.alias_map(read_table(spark, root, "field_aliases"))


def admit_crawl_records(spark: SparkSession, root: str) -> DataFrame:
    """Per crawled line: admitted with its header fields, or the reason it is rejected."""
    return _admitted(spark, root).select(*ADMIT_COLUMNS)


def alias_rules(spark: SparkSession, root: str) -> DataFrame:
    """The alias table resolved: one property per raw field name, later lines winning."""
    return R.alias_rules(read_table(spark, root, "field_aliases"))


def alias_crawl_fields(spark: SparkSession, root: str) -> DataFrame:
    """Top-level fields of admitted law-firm records renamed to properties."""
    return C.aliased_fields(_admitted(spark, root), _aliases(spark, root))


def alias_member_lists(spark: SparkSession, root: str) -> DataFrame:
    """Fields of lawyer and officer lists renamed to properties."""
    return C.aliased_members(C.member_lists(_admitted(spark, root)), _aliases(spark, root))


def lawyer_entities(crawl: DataFrame, aliases: dict[str, str]) -> DataFrame:
    """Distinct lawyer entities of a set of crawled lines, per landing day."""
    return C.lawyers(C.admit(crawl), aliases).distinct().select(*LAWYER_COLUMNS)


def ingest_lawyers(spark: SparkSession, root: str, ds: str | None = None) -> DataFrame:
    """Distinct lawyer entities per landing day (one day, or every day by default)."""
    crawl = spread(read_partitions(spark, root, "crawl_lines", ds=ds))
    return lawyer_entities(crawl, _aliases(spark, root))


def run_ingest_lawyers(spark: SparkSession, in_root: str, rules_root: str, out_root: str, ds: str) -> DataFrame:
    """The daily ingest job: one landing day in, that day's person documents out.

    Reads the day with a declared schema, rejects bad records, and writes
    ``local_id<TAB>json`` lines under ``ds=<day>``, replacing only that day's output.
    """
    people = ingest_lawyers(spark, in_root, ds) if rules_root == in_root else lawyer_entities(
        read_partitions(spark, in_root, "crawl_lines", ds=ds), _aliases(spark, rules_root)
    )
    replace_partition(C.lawyer_documents(people).select("ds", "line"), ["ds"]).text(partition_path(out_root, ds=ds))
    return spark.read.schema("value string, ds string").text(out_root).where(F.col("ds") == ds)


def crawl_reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Crawled lines per landing day and admission outcome."""
    adm = _admitted(spark, root)
    return adm.groupBy("ds", C.outcome(F.col("reject")).alias("outcome")).agg(F.count(F.lit(1)).alias("rows"))


def late_crawl_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per landing day: admitted records, how many landed a day or more after their crawl."""
    adm = _admitted(spark, root).where(F.col("reject").isNull())
    crawled = V.iso_date(F.substring("crawler_time", 1, 10))
    lag = F.datediff(F.col("ds").cast("date"), crawled)
    late = F.coalesce(lag >= 1, F.lit(False))
    return adm.groupBy("ds").agg(
        F.count(F.lit(1)).alias("admitted"),
        F.count(F.when(late, 1)).alias("late"),
        F.max(F.when(late, lag)).cast("int").alias("max_lag"),
    )


def approx_distinct_lawyers_per_day(spark: SparkSession, root: str, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct licences per landing day (HyperLogLog++, mergeable map-side)."""
    adm = _admitted(spark, root).where(F.col("reject").isNull() & (F.col("model") == C.LAWYER_MODEL))
    members = C.member_lists(adm)
    aliases = _aliases(spark, root)
    fields = F.map_entries(F.coalesce(F.from_json(F.col("member"), "map<string,variant>"),
                                      F.create_map().cast("map<string,variant>")))
    lic = C.licence_text(C.prop_value(C.map_fields(fields, aliases, "last"), "P00000065"))
    days = adm.select("ds").distinct()
    counts = members.select("ds", lic.alias("licence")).groupBy("ds").agg(
        F.approx_count_distinct("licence", rsd).alias("lawyers")
    )
    return days.join(counts, "ds", "left").select("ds", F.coalesce("lawyers", F.lit(0)).cast("bigint").alias("lawyers"))


def normalize_blank_values(spark: SparkSession, root: str) -> DataFrame:
    """Blank markers in member records: blanks become NONE, nulls and empty lists vanish."""
    vals = C.member_field_values(read_table(spark, root, "crawl_lines"))
    rule = C.blank_rule(F.col("value"))
    return vals.select(rule["raw"].alias("raw"), rule["result"].alias("result"), rule["removed"].alias("removed")).distinct()


def clean_records(admitted: DataFrame, aliases: dict[str, str], rules) -> DataFrame:
    """Admitted records as cleaned flat documents ``(ds, key, doc)``, one for each record.

    Every document has the header fields ``@kg_id``, ``@crawler_time``, ``@source`` and
    ``@type``.  Law-firm records keep their alias-mapped top-level fields and their lawyer list
    (``P00000063``); officer records their officer list (``P00000015``).  Member fields
    are alias-mapped too.  Values go through the flat cleaning rules.
    """
    from entitykit.operators.cleaning import clean_flat

    ok = admitted.where(F.col("reject").isNull())
    o = F.from_json(F.col("record"), C.ORDERED_SCHEMA)
    lw = F.from_json(F.col("record"), C.LAWYER_LIST_SCHEMA)["basic_lawyer_info"]["lawyerList"]
    empty = F.create_map().cast("map<string,variant>")
    top = F.concat(
        F.map_entries(F.coalesce(o["crawler_task_info"], empty)),
        F.map_entries(F.map_filter(F.coalesce(o["basic_lawyer_info"], empty), lambda k, _: k != "lawyerList")),
    )
    top_fields = F.when(F.col("model") == C.LAWYER_MODEL, C.map_fields(top, aliases, "last")).otherwise(
        F.array().cast("array<struct<prop:string,field:string,value:variant>>")
    )
    members = F.when(F.col("model") == C.LAWYER_MODEL, lw).otherwise(o["major_person"])
    keep = F.when(F.col("model") == C.LAWYER_MODEL, F.lit("last")).otherwise(F.lit("first"))

    def member_obj(m):
        fields = F.map_entries(F.coalesce(F.from_json(m, "map<string,variant>"), empty))
        last = C.map_fields(fields, aliases, "last")
        first = C.map_fields(fields, aliases, "first")
        chosen = F.when(keep == "last", last).otherwise(first)
        return F.to_json(F.map_from_entries(F.transform(chosen, lambda x: F.struct(x["prop"], x["value"]))))

    list_prop = F.when(F.col("model") == C.LAWYER_MODEL, F.lit(C.LAWYER_LIST_PROP)).otherwise(F.lit(C.OFFICER_LIST_PROP))
    member_list = F.parse_json(F.concat(F.lit("["), F.concat_ws(",", F.transform(F.coalesce(members, F.array().cast("array<string>")), member_obj)), F.lit("]")))
    header = [("@kg_id", "kg_id"), ("@crawler_time", "crawler_time"), ("@source", "source"), ("@type", "entity_type")]
    listed = F.array(F.struct(list_prop.alias("prop"), member_list.alias("value")))
    fields = F.concat(
        F.array(*[F.struct(F.lit(prop).alias("prop"), F.col(c).cast("variant").alias("value")) for prop, c in header]),
        F.transform(
            F.filter(top_fields, lambda x: x["prop"] != list_prop),
            lambda x: F.struct(x["prop"].alias("prop"), x["value"].alias("value")),
        ),
        F.when(F.col("model").isin(C.LAWYER_MODEL, C.OFFICER_MODEL), listed).otherwise(F.slice(listed, 1, 0)),
    )
    return ok.select("ds", F.col("kg_id").alias("key"), clean_flat(fields, rules).alias("doc"))


def clean_crawl_records(spark: SparkSession, root: str) -> DataFrame:
    """Admitted crawl records cleaned into flat documents, per landing day."""
    from entitykit.plans.entities import cleaning_rules

    return clean_records(_admitted(spark, root), _aliases(spark, root), cleaning_rules(spark, root))


def crawled_member_periods(spark: SparkSession, root: str) -> DataFrame:
    """Dated memberships of lawyers and officers, from successive crawls of their firms."""
    # written first: every property read from a document would clean it again
    return P.member_periods(stage(clean_crawl_records(spark, root), "crawl-clean"))


def run_build_firms(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Writes one store document for each crawled law firm as ``key<TAB>json`` lines.

    Returns the dated values of the firms' text properties.
    """
    from entitykit.plans.entities import cleaning_rules

    firms = _admitted(spark, root).where(F.col("model") == C.LAWYER_MODEL)
    docs = stage(clean_records(firms, _aliases(spark, root), cleaning_rules(spark, root)), "firm-crawls")
    write_keyed_lines(P.firm_documents(docs).select(F.concat_ws("\t", "key", "doc").alias("line")), out)
    return P.value_periods(docs)


def build_crawled_firms(spark: SparkSession, root: str) -> DataFrame:
    """Law firms from successive crawls: every property's values with the time they held."""
    return run_build_firms(spark, root, fresh_dir(spark, "crawled-firms"))


def run_clean_crawl(spark: SparkSession, root: str, out_root: str, ds: str) -> None:
    """Writes one landing day of cleaned crawl records as ``key<TAB>json`` lines."""
    from entitykit.plans.entities import cleaning_rules

    docs = clean_records(_admitted(spark, root, ds), _aliases(spark, root), cleaning_rules(spark, root))
    write_keyed_lines(docs.select("ds", F.concat_ws("\t", "key", "doc").alias("line")), out_root, partition_by=["ds"])


# DuckDB reference for alias_rules: the later line wins.
ALIAS_RULES_SQL = """
SELECT alias, arg_max(prop, line_no) AS prop FROM field_aliases GROUP BY alias
"""

# DuckDB reference for crawl_reject_summary.
CRAWL_REJECT_SUMMARY_SQL = """
WITH r AS (SELECT ds, split_part(line, chr(9), 1) AS rec FROM crawl_lines),
o AS (
  SELECT ds,
         CASE WHEN NOT coalesce(json_valid(rec), false) OR json_type(rec) <> 'OBJECT' THEN 'bad_json'
              WHEN coalesce(json_type(rec, '$.crawler_task_info'), '') <> 'OBJECT' THEN 'no_header'
              WHEN json_type(rec, '$.task_id') IS NULL
                   AND coalesce(json_extract_string(rec, '$.crawler_task_info.modelName'), '')
                       <> 'hkgsxt:basic_enterprise_info' THEN 'no_task_id'
              ELSE 'admitted' END AS outcome
  FROM r
)
SELECT ds, outcome, count(*) AS rows FROM o GROUP BY ds, outcome
"""

# DuckDB reference for admit_crawl_records.
ADMIT_CRAWL_RECORDS_SQL = """
WITH r AS (SELECT ds, split_part(line, chr(9), 1) AS rec FROM crawl_lines),
o AS (
  SELECT ds, rec,
         CASE WHEN NOT coalesce(json_valid(rec), false) OR json_type(rec) <> 'OBJECT' THEN 'bad_json'
              WHEN coalesce(json_type(rec, '$.crawler_task_info'), '') <> 'OBJECT' THEN 'no_header'
              WHEN json_type(rec, '$.task_id') IS NULL
                   AND coalesce(json_extract_string(rec, '$.crawler_task_info.modelName'), '')
                       <> 'hkgsxt:basic_enterprise_info' THEN 'no_task_id'
         END AS reject
  FROM r
)
SELECT ds, reject,
  CASE WHEN reject IS NULL AND json_type(rec, '$.crawler_task_info.kg_id') = 'VARCHAR' THEN json_extract_string(rec, '$.crawler_task_info.kg_id') END AS kg_id,
  CASE WHEN reject IS NULL AND json_type(rec, '$.crawler_task_info.crawler_time') = 'VARCHAR' THEN json_extract_string(rec, '$.crawler_task_info.crawler_time') END AS crawler_time,
  CASE WHEN reject IS NULL AND json_type(rec, '$.crawler_task_info.source') = 'VARCHAR' THEN json_extract_string(rec, '$.crawler_task_info.source') END AS source,
  CASE WHEN reject IS NULL AND json_type(rec, '$.crawler_task_info.modelName') = 'VARCHAR' THEN json_extract_string(rec, '$.crawler_task_info.modelName') END AS model,
  CASE WHEN reject IS NULL THEN CASE WHEN coalesce(contains(json_extract_string(rec, '$.crawler_task_info.modelName'), '12348'), false) AND json_type(rec, '$.crawler_task_info.modelName') = 'VARCHAR' THEN 'lawfirm' ELSE 'registrationCompany' END END AS entity_type
FROM o
"""
