"""Value rules on small inputs built here, odd values included."""

from pyspark.sql import functions as F

from conftest import values
from entitykit.functions import text as T
from entitykit.functions import values as V
from entitykit.functions.chinese import simplify


def run(spark, fn, items):
    df = values(spark, items)
    return dict((r[0], r[1]) for r in df.select("s", fn(F.col("s"))).collect())


def test_fold_width(spark):
    out = run(spark, T.fold_width, ["ＡＢ１２（甲）【乙】。、", "　x", None])
    assert out["ＡＢ１２（甲）【乙】。、"] == "AB12(甲)[乙].、"
    assert out["　x"] == " x"
    assert out[None] is None


def test_simplify(spark):
    out = run(spark, simplify, ["國際貿易", "abc", ""])
    assert out["國際貿易"] == "国际贸易"
    assert out["abc"] == "abc"
    twice = values(spark, ["國際貿易有限責任公司"]).select(simplify(simplify(F.col("s")))).first()[0]
    assert twice == values(spark, ["國際貿易有限責任公司"]).select(simplify(F.col("s"))).first()[0]


def test_company_names(spark):
    out = run(spark, T.clean_company_name, ["青松 (北京) 有限公司**", "  國際 貿易 ", "a`"])
    assert out["青松 (北京) 有限公司**"] == "青松（北京）有限公司"
    assert out["  國際 貿易 "] == "国际贸易"
    assert out["a`"] == "a"


def test_penalty_and_html(spark):
    assert run(spark, T.clean_penalty_text, ["罚款 （五万）\\r\\n"])["罚款 （五万）\\r\\n"] == "罚款(五万)"
    assert run(spark, T.strip_html, ["<p>零售</p>&amp;"])["<p>零售</p>&amp;"] == "零售&amp;"
    marks = run(spark, T.is_image_markup, ['<img src="a.png">', "src only", "img"])
    assert marks == {'<img src="a.png">': True, "src only": False, "img": False}


def test_normalize_text_trims_unicode_space(spark):
    out = run(spark, T.normalize_text, ["　國際 ", " a b "])
    assert out["　國際 "] == "国际"
    assert out[" a b "] == "a b"


def test_dates(spark):
    df = values(spark, ["2020年6月1日至今", "2020-13-45", "2020/06/01", "NONE", "2010-3-1"])
    text = V.date_text(F.col("s"))
    rows = {r[0]: r[1:] for r in df.select("s", text, V.date_valid(text), V.date_value(text)).collect()}
    assert rows["2020年6月1日至今"][0] == "2020-6-1"
    assert rows["2020-13-45"][1:] == (True, None)
    assert rows["2020/06/01"][1] is False
    assert rows["NONE"][1] is True
    assert str(rows["2010-3-1"][2]) == "2010-03-01"


def test_money(spark):
    cases = {
        "100万元人民币": "1000000.0元",
        "50万美元": "500000.0美元",
        "12.5港元": "12.5港元",
        "500": "500.0元",
        "500万元": "5000000.0元",
        "未公开": "unknow",
        "1,000万元": "10000.0元",
        "2亿": "2.0元",
        "美元50万": "500000.0元万",
        "NONE": "NONE",
    }
    df = values(spark, list(cases))
    got = {r[0]: r[1] for r in df.select("s", V.money_parts(F.col("s"))["text"]).collect()}
    assert got == cases
    lossy = {r[0]: r[1] for r in df.select("s", V.money_lossy(F.col("s"))).collect()}
    assert lossy["1,000万元"] and lossy["2亿"] and lossy["美元50万"]
    assert not lossy["100万元人民币"] and not lossy["未公开"]


def test_status(spark):
    cases = {"在营(开业)": "存续", "吊销,未注销": "吊销，未注销", "吊销后注销": "注销", "已告解散": "解散",
             "NONE": "其他", "": "其他", " 存续": "存续", "正常 ": "其他"}
    assert run(spark, V.canonical_status, list(cases)) == cases


def test_org_type(spark):
    cases = {"个人独资企业(4540)": "个人独资企业", "6180": "分公司", "银行": "其他", "有限责任公司": "有限责任公司",
             "内资": "内资公司", "x(9999)": "x(9999)"}
    assert run(spark, V.canonical_org_type, list(cases)) == cases


def test_id_document_and_country(spark):
    assert run(spark, V.canonical_id_document, ["居民身份证", " 居民身份证"]) == {
        "居民身份证": "中华人民共和国居民身份证", " 居民身份证": " 居民身份证"}
    cases = {"香港": "中国(香港)", "中国(居住在香港)": "中国(居住在香港)", "澳门特别行政区": "中国(澳门)",
             "台湾": "中国(台湾)", "中 国": "中国", "美国": "美国"}
    assert run(spark, V.canonical_country, list(cases)) == cases


def test_code_screens(spark):
    out = run(spark, V.screen_credit_code, ["91420106ma49fxb046", "91420106****FXB046", "9142", "91420106null0000000"])
    assert out == {"91420106ma49fxb046": "91420106MA49FXB046", "91420106****FXB046": "NONE", "9142": "NONE",
                   "91420106null0000000": "NONE"}
    assert run(spark, V.screen_registration_number, ["企字123号", "123"]) == {"企字123号": "NONE", "123": "123"}
