"""Value standardisation over the whole store: one row per distinct raw value and its
standard form.  These are the rules the cleaning jobs apply inside documents, run as
table jobs so a data team can see what each rule does to the values actually stored.

Each query extracts its raw values with Variant paths, de-duplicates them (partial
aggregation first, so common values never pile up in one task) and applies one rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entitykit import rules as R
from entitykit.functions import codes as K
from entitykit.functions import json as J
from entitykit.functions import text as T
from entitykit.functions import values as V
from entitykit.functions.chinese import simplify
from entitykit.operators.documents import (
    distinct_values,
    history_texts,
    parsed,
    property_rows,
    record_field_texts,
    top_text,
)
from entitykit.sources.tables import read_table


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return parsed(read_table(spark, root, "kg_store"))


def _top_values(spark: SparkSession, root: str, prop: str) -> DataFrame:
    docs = _docs(spark, root)
    return distinct_values(docs.select(top_text(F.col("v"), prop).alias("raw")))


def _record_field_values(spark: SparkSession, root: str, field: str) -> DataFrame:
    """String ``field`` of records in list values and history entries of any property."""
    props = property_rows(_docs(spark, root))
    return distinct_values(props.select(F.explode(record_field_texts(F.col("pv"), field)).alias("raw")))


def canonical_status(spark: SparkSession, root: str) -> DataFrame:
    """Operating statuses mapped to their five classes."""
    raw = _top_values(spark, root, "P00000011")
    return raw.select("raw", V.canonical_status(F.col("raw")).alias("status"))


def canonical_org_type(spark: SparkSession, root: str) -> DataFrame:
    """Organisation types with the code suffix stripped, variants rewritten, rare ones as 其他."""
    raw = _top_values(spark, root, "P00000003")
    return raw.select("raw", V.canonical_org_type(F.col("raw")).alias("org_type"))


def canonical_id_document(spark: SparkSession, root: str) -> DataFrame:
    """ID document types with the resident identity card spelled out."""
    raw = _record_field_values(spark, root, "P00000022")
    return raw.select("raw", V.canonical_id_document(F.col("raw")).alias("document"))


def canonical_country(spark: SparkSession, root: str) -> DataFrame:
    """Countries and regions of officers and shareholders in one spelling."""
    raw = _record_field_values(spark, root, "P00000023")
    return raw.select("raw", V.canonical_country(F.col("raw")).alias("country"))


def screen_credit_codes(spark: SparkSession, root: str) -> DataFrame:
    """Credit codes: short, masked or garbled ones blanked, the rest upper-cased."""
    raw = _top_values(spark, root, "P00000002")
    return raw.select("raw", V.screen_credit_code(F.col("raw")).alias("code"))


def screen_registration_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Registration numbers, blanked when they hold Chinese characters."""
    docs = _docs(spark, root)
    v = F.col("v")
    reports = F.transform(
        F.coalesce(J.as_list(J.get(v, "P00000025", "@value")), F.array().cast("array<variant>")),
        lambda r: J.text(J.get(r, "P00000016")),
    )
    vals = docs.select(F.explode(F.concat(F.array(top_text(v, "P00000016")), reports)).alias("raw"))
    return distinct_values(vals).select("raw", V.screen_registration_number(F.col("raw")).alias("number"))


def audit_credit_codes(spark: SparkSession, root: str) -> DataFrame:
    """Stored codes marked valid, or with the first test they fail."""
    raw = _top_values(spark, root, "P00000002")
    r = F.col("raw")
    return raw.select("raw", K.code_kind(r).alias("kind"), K.audit_code(r).alias("verdict"))


def code_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Credit and organisation code bodies cut from every 18-character stored code."""
    raw = _top_values(spark, root, "P00000002").where(F.length("raw") == 18)
    r = F.col("raw")
    bodies = raw.select(
        F.explode(
            F.array(
                F.struct(F.lit("sc").alias("kind"), F.upper(F.substring(r, 1, 17)).alias("body")),
                F.struct(F.lit("org").alias("kind"), F.substring(r, 9, 8).alias("body")),
            )
        ).alias("b")
    ).select("b.*")
    return bodies.distinct()


def complete_code_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Bodies with their check character appended; NULL when a character is outside the alphabet."""
    b = code_bodies(spark, root)
    body = F.col("body")
    code = F.when(F.col("kind") == "sc", K.complete_credit(body)).otherwise(K.complete_org(body))
    return b.select("kind", "body", code.alias("code"))


def fold_full_width(spark: SparkSession, root: str) -> DataFrame:
    """Shop names with full-width characters folded to ASCII."""
    shops = parsed(read_table(spark, root, "shop_lines"), keep=("kgid",))
    names = F.transform(
        F.coalesce(J.as_list(J.get(F.col("v"), "P00000109", "@value")), F.array().cast("array<variant>")),
        lambda r: J.text(J.get(r, "P00000001")),
    )
    raw = distinct_values(shops.select(F.explode(names).alias("raw")))
    return raw.select("raw", T.fold_width(F.col("raw")).alias("folded"))


def simplify_chinese(spark: SparkSession, root: str) -> DataFrame:
    """Company names with traditional characters simplified."""
    raw = _top_values(spark, root, "P00000001")
    return raw.select("raw", simplify(F.col("raw")).alias("simplified"))


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    """Current and historical company names under the general text rule."""
    docs = _docs(spark, root)
    v = F.col("v")
    vals = docs.select(F.explode(F.concat(F.array(top_text(v, "P00000001")), history_texts(v, "P00000001"))).alias("raw"))
    return distinct_values(vals).select("raw", T.normalize_text(F.col("raw")).alias("text"))


def clean_company_names(spark: SparkSession, root: str) -> DataFrame:
    """Company names from the store and the three external tables, spelled alike."""
    names = (
        read_table(spark, root, "partner_companies").select(F.col("name").alias("raw"))
        .unionByName(read_table(spark, root, "crm_accounts").select(F.col("name").alias("raw")))
        .unionByName(read_table(spark, root, "review_companies").select(F.col("full_name").alias("raw")))
        .unionByName(_docs(spark, root).select(top_text(F.col("v"), "P00000001").alias("raw")))
    )
    return distinct_values(names).select("raw", T.clean_company_name(F.col("raw")).alias("name"))


def clean_penalty_text(spark: SparkSession, root: str) -> DataFrame:
    """Penalty texts of penalty records, without white space or literal escapes."""
    docs = _docs(spark, root)
    texts = F.transform(
        F.coalesce(J.as_list(J.get(F.col("v"), "P00000050", "@value")), F.array().cast("array<variant>")),
        lambda r: J.text(J.get(r, "P00000057")),
    )
    raw = distinct_values(docs.select(F.explode(texts).alias("raw")))
    return raw.select("raw", T.clean_penalty_text(F.col("raw")).alias("text"))


def strip_html_tags(spark: SparkSession, root: str) -> DataFrame:
    """Business scopes with HTML tags removed."""
    raw = _top_values(spark, root, "P00000013")
    return raw.select("raw", T.strip_html(F.col("raw")).alias("text"))


def drop_markup_values(spark: SparkSession, root: str) -> DataFrame:
    """Business scopes marked when they are image markup rather than text."""
    raw = _top_values(spark, root, "P00000013")
    return raw.select("raw", T.is_image_markup(F.col("raw")).alias("dropped"))


def normalize_dates(spark: SparkSession, root: str) -> DataFrame:
    """Date values rewritten to Y-M-D text, shape-checked and typed."""
    date_props = R.props_of_kind(read_table(spark, root, "prop_kinds"), "date")
    props = property_rows(_docs(spark, root)).where(F.col("prop").isin(date_props))
    raw = distinct_values(props.select(J.text(J.get(F.col("pv"), "@value")).alias("raw")))
    text = V.date_text(F.col("raw"))
    return raw.select("raw", text.alias("text")).select(
        "raw", "text", V.date_valid(F.col("text")).alias("valid"),
        F.when(V.date_valid(F.col("text")), V.date_value(F.col("text"))).alias("date"),
    )


def money_values(values: DataFrame, col: str = "value") -> DataFrame:
    """Money values (Variant) parsed into text, amount, unit and a lossy flag.

    A JSON number counts in ten-thousands of yuan; a numeric string counts in yuan.
    """
    v = F.col(col)
    k = J.kind(v)
    raw = values.select(
        J.compact(v).alias("raw"),
        F.when(k == "string", J.text(v)).when(k == "number", F.concat(J.compact(v), F.lit("万元"))).alias("s"),
    ).where(F.col("s").isNotNull())
    raw = raw.distinct()
    parts = V.money_parts(F.col("s"))
    return raw.select(
        "raw",
        parts["text"].alias("text"),
        parts["amount"].alias("amount"),
        parts["unit"].alias("unit"),
        V.money_lossy(F.col("raw")).alias("lossy"),
    )


def normalize_money(spark: SparkSession, root: str) -> DataFrame:
    """Registered capital parsed into amount and currency."""
    docs = _docs(spark, root)
    return money_values(docs.select(J.get(F.col("v"), "P00000005", "@value").alias("value")))


_STORE_OBJECTS_SQL = """
WITH docs AS (
  SELECT doc FROM kg_store WHERE coalesce(json_valid(doc), false) AND json_type(doc) = 'OBJECT'
)
"""

# DuckDB reference for strip_html_tags.
STRIP_HTML_TAGS_SQL = _STORE_OBJECTS_SQL + """
SELECT DISTINCT json_extract_string(doc, '$.P00000013."@value"') AS raw,
       regexp_replace(json_extract_string(doc, '$.P00000013."@value"'), '<[^>]+>', '', 'g') AS text
FROM docs WHERE json_type(doc, '$.P00000013."@value"') = 'VARCHAR'
"""

# DuckDB reference for drop_markup_values.
DROP_MARKUP_VALUES_SQL = _STORE_OBJECTS_SQL + """
SELECT DISTINCT json_extract_string(doc, '$.P00000013."@value"') AS raw,
       contains(json_extract_string(doc, '$.P00000013."@value"'), 'img')
         AND contains(json_extract_string(doc, '$.P00000013."@value"'), 'src') AS dropped
FROM docs WHERE json_type(doc, '$.P00000013."@value"') = 'VARCHAR'
"""

# DuckDB reference for canonical_status.
CANONICAL_STATUS_SQL = _STORE_OBJECTS_SQL + """
, raw AS (
  SELECT DISTINCT json_extract_string(doc, '$.P00000011."@value"') AS raw
  FROM docs WHERE json_type(doc, '$.P00000011."@value"') = 'VARCHAR'
)
SELECT raw, CASE
  WHEN contains(raw, '解散') THEN '解散'
  WHEN contains(raw, '存续') OR contains(raw, '在营') OR contains(raw, '开业') OR contains(raw, '在册')
       OR contains(raw, '在业')
       OR raw IN ('正常', '登记成立', '已开业', '正常执业', '正常在业', '成立', '仍注册') THEN '存续'
  WHEN contains(raw, '吊销，未注销') OR contains(raw, '吊销未注销') OR contains(raw, '吊销,未注销')
       OR raw IN ('已吊销', '吊销', '吊销企业', '吊销后未注销') THEN '吊销，未注销'
  WHEN contains(raw, '已注销') OR contains(raw, '注销企业') OR contains(raw, '企业直接申请注销')
       OR raw IN ('注销', '吊销后注销', '吊销并注销', '注销(简易)', '迁出注销') THEN '注销'
  ELSE '其他' END AS status
FROM raw
"""

# DuckDB reference for screen_credit_codes.
SCREEN_CREDIT_CODES_SQL = _STORE_OBJECTS_SQL + r"""
, raw AS (
  SELECT DISTINCT json_extract_string(doc, '$.P00000002."@value"') AS raw
  FROM docs WHERE json_type(doc, '$.P00000002."@value"') = 'VARCHAR'
)
SELECT raw, CASE WHEN length(raw) < 18 OR contains(raw, '*') OR contains(raw, 'null') OR contains(raw, '\u')
                 THEN 'NONE' ELSE upper(raw) END AS code
FROM raw
"""
