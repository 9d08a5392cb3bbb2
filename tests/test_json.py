"""A text is JSON only if nothing follows its value."""

import json

import pytest

from conftest import values
from entitykit.functions import json as J
from entitykit.operators.crawl import admit
from entitykit.operators.documents import check_documents, keyed_lines

VALID = ['{"a":1}', ' {"a": [1, {"b": null}]} \n', "[]", "null", '"x"', "12", '{"a":12345678901234567890123456789012345678}', '{"a":"],["}']
TRAILING = ['{"a":1} x', '{"a":1}{"b":2}', '{"a":1}}', "[] ]", '{"a":1},{"b":2}', '{"a":1},', '{"a":1}]', "1 2"]
BROKEN = ["", " ", '{"a":1', "{a:1}", "nul", None]


def test_parse(spark):
    texts = VALID + TRAILING + BROKEN
    found = [r[0] for r in values(spark, texts).select(J.compact(J.parse("s"))).collect()]
    for text, got in zip(texts, found):
        assert (json.loads(got) == json.loads(text)) if text in VALID else got is None, text


@pytest.mark.parametrize("tail", [" x", "}", '{"b":2}', ',{"b":2}'])
def test_records_with_trailing_text_are_rejected(spark, tail):
    record = '{"@kg_id":"e1","task_id":"t","crawler_task_info":{"kg_id":"e1","modelName":"gsxt:major_person"}}'
    store = spark.createDataFrame([("e1", record), ("e1", record + tail)], "key string, doc string")
    assert {(r.ok, r.kg_id) for r in check_documents(store).collect()} == {(True, "e1"), (False, None)}
    assert keyed_lines(store).count() == 1
    crawl = spark.createDataFrame([("2024-01-01", record + "\t2"), ("2024-01-01", record + tail + "\t2")], "ds string, line string")
    assert sorted(str(r.reject) for r in admit(crawl).collect()) == ["None", "bad_json"]
