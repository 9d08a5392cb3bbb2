"""Value rules for dates, money, statuses, organisation types, ID documents, countries,
credit codes and registration numbers.  Each rule is one column expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ---------------------------------------------------------------- dates

CHINESE_DATE = r"^([0-9]{4})年([0-9]{1,2})月([0-9]{1,2})日"
DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"


def date_text(col: Column) -> Column:
    """A leading ``Y年M月D日`` becomes ``Y-M-D`` (digits as written, the rest dropped)."""
    return F.when(
        col.rlike(CHINESE_DATE),
        F.concat_ws(
            "-",
            F.regexp_extract(col, CHINESE_DATE, 1),
            F.regexp_extract(col, CHINESE_DATE, 2),
            F.regexp_extract(col, CHINESE_DATE, 3),
        ),
    ).otherwise(col)


def date_valid(text: Column) -> Column:
    """``NONE``, or text beginning with ``Y-M-D`` (``2020-13-45`` passes the shape test)."""
    return (text == "NONE") | text.rlike(DATE_SHAPE)


def date_value(text: Column) -> Column:
    """The calendar date of the leading ``Y-M-D``; NULL when absent or impossible."""
    lead = F.regexp_extract(text, "(" + DATE_SHAPE + ")", 1)
    return F.when(lead != "", F.try_to_date(lead, "yyyy-M-d"))


def whole_date(text: Column) -> Column:
    """The date when the whole text is ``yyyy-M-d``; NULL otherwise."""
    return F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_date(text, "yyyy-M-d")
    )


def iso_date(text: Column) -> Column:
    """The date when the text is written ``yyyy-MM-dd``; NULL otherwise."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


# ---------------------------------------------------------------- money

MONEY_PASS = ["NONE", "unknow"]
AMOUNT = r"([0-9]+(\.[0-9]+)?)"


def money_parts(s: Column) -> dict[str, Column]:
    """Amount, unit and text of a money string (numbers arrive as ``<n>万元``).

    Unit characters are all characters above U+00FF, in order; ``万`` multiplies the
    amount by 10,000; the unit is ``元`` for at most one unit character or one holding
    ``人``, else the unit characters less the first when they hold ``万``, else all of them.
    """
    passes = s.isin(MONEY_PASS)
    unit_chars = F.regexp_replace(s, r"[\x00-\xff]", "")
    digits = F.regexp_extract(s, AMOUNT, 1)
    base = F.when(digits != "", digits).try_cast("decimal(38,6)")
    has_wan = unit_chars.contains("万")
    amount = F.when(has_wan, F.try_multiply(base, F.lit(10000)).try_cast("decimal(38,6)")).otherwise(base)
    unit = (
        F.when((F.length(unit_chars) <= 1) | unit_chars.contains("人"), F.lit("元"))
        .when(has_wan, F.substr(unit_chars, F.lit(2)))
        .otherwise(unit_chars)
    )
    plain = F.regexp_replace(amount.cast("string"), r"0+$", "")
    plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
    no_digits = digits == ""
    return {
        "amount": F.when(passes | no_digits, F.lit(None).cast("decimal(38,6)")).otherwise(amount),
        "unit": F.when(passes | no_digits, F.lit(None).cast("string")).otherwise(unit),
        "text": F.when(passes, s).when(no_digits, F.lit("unknow")).otherwise(F.concat(plain, unit)),
    }


def money_lossy(raw: Column) -> Column:
    """Inputs the rule reads lossily: thousands commas, signs, ``亿``, or a unit before the digits."""
    return (
        raw.contains(",")
        | raw.contains("-")
        | raw.contains("亿")
        | raw.rlike(r"^[^0-9]*[^\x00-\xff][^0-9]*[0-9]")
    )


# ---------------------------------------------------------------- statuses

# status classes, the substrings that select each, and the exact values that select each
STATUS_RULES = [
    ("解散", ["解散"], []),
    ("存续", ["存续", "在营", "开业", "在册", "在业"], ["正常", "登记成立", "已开业", "正常执业", "正常在业", "成立", "仍注册"]),
    ("吊销，未注销", ["吊销，未注销", "吊销未注销", "吊销,未注销"], ["已吊销", "吊销", "吊销企业", "吊销后未注销"]),
    ("注销", ["已注销", "注销企业", "企业直接申请注销"], ["注销", "吊销后注销", "吊销并注销", "注销(简易)", "迁出注销"]),
]
STATUS_OTHER = "其他"


def canonical_status(col: Column) -> Column:
    """Free-text operating status to one of five classes; the first matching rule wins."""
    expr = None
    for result, contains, equals in STATUS_RULES:
        cond = F.lit(False)
        for s in contains:
            cond = cond | col.contains(s)
        if equals:
            cond = cond | col.isin(equals)
        expr = F.when(cond, F.lit(result)) if expr is None else expr.when(cond, F.lit(result))
    return expr.otherwise(F.lit(STATUS_OTHER))


# ---------------------------------------------------------------- organisation types

# organisation types rewritten to a canonical spelling
ORG_TYPE_REWRITES = {
    "港、澳、台投资企业分支机构": "台、港、澳投资企业分支机构",
    "6180": "分公司",
    "一人有限责任公司(外商投资企业法人独资)": "一人有限责任公司",
    "股份有限公司(其他台港澳股份有限公司)": "股份有限公司",
    "内资": "内资公司",
    "股份有限公司(台港澳与境内合资、未上市)分支机构": "股份有限公司(台港澳与境内合资、未上市)",
    "股份合作制(非法人)": "股份合作制",
    "国有与集体企业联营": "联营",
    "外国(地区)企业在中国境内从事经营活动保险": "外国(地区)企业在中国境内从事经营活动",
    "外国(地区)企业在中国境内从事经营活动银行": "外国(地区)企业在中国境内从事经营活动",
    "非公司港、澳、台投资企业分支机构": "非公司台、港、澳投资企业分支机构",
    "外国(地区)有限责任公司分支机构分公司": "外国(地区)有限责任公司分支机构",
    "股份合作企业分支机构": "股份合作制",
    "有限责任公司(以投资为主要业务的外商投资合伙企业投资)分公司": "有限责任公司",
    "有限责任公司(以投资为主要业务的外商投资合伙企业投资)": "有限责任公司",
    "有限责任公司(外国法人独资)分支机构": "有限责任公司",
    "有限责公司分公司(国有独资)": "有限责任公司分公司(国有独资)",
    "股份制(全资设立)": "股份制",
}
# organisation types folded into 其他
ORG_TYPE_OTHER = [
    "联营分支机构", "外国(地区)企业分公司", "股份公司投资", "制造业", "合伙制", "全民与全民联营", "中外合作企业分支机构",
    "事业法人单位营业", "其他外商投资股份有限公司", "普通的合伙所", "外商独资企业办事机构",
    "普通中外合伙", "科技类", "个体(台、港、澳)", "合伙所", "会员制", "来件装配", "其它经济成份联营",
    "独资私营企业", "外资合分支机构", "外商保险分公司", "个人所", "矿产资源勘探开发", "非上市股份有限公司分公司",
    "全民与集体联营", "上市股份有限公司", "有限责任公司(外商投资、非独资)分公司",
    "有限责任公司分支机构(台、港、澳投资企业)", "股份有限公司(外商合资、未上市)分公司", "非公司港、澳、台企业(港澳台与境内合作)",
    "内资集团", "普通台港澳合伙", "有限合伙企业(外商投资)", "集体(内联-独资)", "其他(相互保险社)", "承包经营管理外商投资企业",
    "银行", "合资经营(台资)",
]


def strip_type_code(col: Column) -> Column:
    """Drops the last six characters when the four before the last are a number 1000..9998."""
    n = F.length(col)
    four = F.when(n >= 5, F.substring(col, -5, 4)).otherwise(F.substring(col, 1, F.greatest(n - 1, F.lit(0))))
    num = F.when(four.rlike(r"^[0-9]{4}$"), four.cast("int"))
    return F.when((num >= 1000) & (num < 9999), F.substring(col, 1, F.greatest(n - 6, F.lit(0)))).otherwise(col)


def canonical_org_type(col: Column) -> Column:
    stripped = strip_type_code(col)
    rewrites = F.create_map(*[F.lit(x) for kv in ORG_TYPE_REWRITES.items() for x in kv])
    rewritten = F.coalesce(F.try_element_at(rewrites, stripped), stripped)
    return F.when(rewritten.isin(ORG_TYPE_OTHER), F.lit("其他")).otherwise(rewritten)


# ---------------------------------------------------------------- ID documents and countries

RESIDENT_ID_SHORT = "居民身份证"
RESIDENT_ID_FULL = "中华人民共和国居民身份证"


def canonical_id_document(col: Column) -> Column:
    return F.when(col == RESIDENT_ID_SHORT, F.lit(RESIDENT_ID_FULL)).otherwise(col)


# regions tested in order, and their canonical spelling
REGIONS = [("香港", "中国(香港)"), ("澳门", "中国(澳门)"), ("台湾", "中国(台湾)")]
RESIDENT_MARK = "居住在"


def canonical_country(col: Column) -> Column:
    expr = F.when(col.contains(RESIDENT_MARK), col)
    for needle, result in REGIONS:
        expr = expr.when(col.contains(needle), F.lit(result))
    return expr.when(col == "中 国", F.lit("中国")).otherwise(col)


# ---------------------------------------------------------------- codes and numbers


def screen_credit_code(col: Column) -> Column:
    """Short, masked or garbled credit codes become ``NONE``; the rest are upper-cased."""
    bad = (F.length(col) < 18) | col.contains("*") | col.contains("null") | col.contains("\\u")
    return F.when(bad, F.lit("NONE")).otherwise(F.upper(col))


def screen_registration_number(col: Column) -> Column:
    """Registration numbers holding a character in U+4E00..U+9FFF become ``NONE``."""
    return F.when(col.rlike("[一-鿿]"), F.lit("NONE")).otherwise(col)
