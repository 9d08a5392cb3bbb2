"""Sure spans equal those of plain regular expressions; redaction touches nothing else.

All addresses and numbers are made up for the test.
"""

import re

from entitykit.llm import personal_data as P

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    None, "", "a@b.co_x@d.com 1.2.3.4.5.6.7.8", "😀 +1 (853) 555-6478 😀 me@x.org", "4111 1111 1111 1111 and 4111-1111-1111-1112",
    "9" * 20_000, "1 " * 10_000, "a" * 100_000 + "@b.c", "q@w.e " * 600, "256.1.1.1 0001.2.3.4 999", "٣٤٥ é@b.com İ+49 30 1234567-", "clean text, 2024-03-01",
]


def luhn(digits):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def brute(text):
    for kind, pattern in enumerate(BASE.values()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            holds = (True, kind != 1 or all(int(x) <= 255 for x in m[0].split(".")), 16 <= len(digits) <= 19 and luhn(digits), 8 <= len(digits) <= 15)
            if holds[kind]:
                yield kind, m.start(), m.end()


def test_sure_spans_and_redaction(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string")
    found = {r.doc_id: r for r in P.find(docs).collect()}
    clean = {r.doc_id: r.text for r in P.redact(docs).collect()}
    for i, text in enumerate(TEXTS):
        want = list(brute(text))
        assert [tuple(s) for s in found[i]["_sure"]] == want
        assert set(want) <= {tuple(s) for s in found[i]["_spans"]}
        if not found[i]["_spans"]:
            assert clean[i] == text
    assert clean[3] == "😀 [PHONE] 😀 [EMAIL]"


def test_learned_spans(spark):
    texts = [f"write to user{i}@mail.example.com or call +1 (853) 555-{1000 + i} today" for i in range(60)] + ["call (853) 555-6478 today", "id x853-555-64781"]
    spans = P.find(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [tuple(s) for s in spans[60]["_spans"]] == [(3, 5, 19)]
    assert not spans[61]["_spans"]
