"""Every stage of the pipeline handles odd rows and columns, and its decisions take effect."""

import pytest

import corpus_pipeline as P

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, _sure string, label int"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up documents: sentences, junk, threats, copies and an e-mail address."""
    root = str(tmp_path_factory.mktemp("corpus"))
    good = [f"The river {i} runs past the old mill and the people of the town walk along it every {i}th day of spring." for i in range(120)]
    junk = [f"$$$ {i} click click buy!!! ### {i * 7} %%% win {i} @@@ free free" for i in range(120)]
    toxic = [f"You stupid idiots of group {i} are filthy vermin and I hate every one of you, get lost number {i}." for i in range(60)]
    texts = good + junk + toxic
    rows = [(i, t, "en", f"s{i % 5}", len(t), "x", 1) for i, t in enumerate(texts)]
    labels = [(i, int(i < 120 or i >= 240), int(i >= 240)) for i in range(len(texts))]
    mail = good[5] + " Write to someone@example.org about it."
    rows += [(900, mail, None, None, None, None, None)] * 2 + [(901, good[7], "en", "s1", 1, "y", 2), (902, None, None, None, None, None, None), (903, "", "", "", 0, "", 0)]
    rows += [(None, good[9] + " And one more thing to say about it at the end of the day.", "en", "s1", 1, "z", 3)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{root}/documents.parquet")
    return root


@pytest.mark.parametrize("name, apply", P.STAGES[:-1])
def test_stage_keeps_the_columns(spark, corpus, name, apply):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    kept = apply(spark, docs, corpus)
    assert kept.schema.names == docs.schema.names
    rows = {(r.doc_id, r._sure) for r in docs.collect()}
    found = kept.collect()
    assert found and {(r.doc_id, r._sure) for r in found} <= rows
    assert apply(spark, docs.where("false"), corpus).count() == 0


def test_decisions(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    good = {r.doc_id for r in P.keep_good_quality(spark, docs, corpus).collect()}
    assert len(good & set(range(120))) > 110 and len(good & set(range(120, 240))) < 10
    calm = {r.doc_id for r in P.drop_toxic(spark, docs, corpus).collect()}
    assert len(calm & set(range(120))) > 110 and len(calm & set(range(240, 300))) < 5
    single = [r.doc_id for r in P.drop_near_duplicates(spark, docs, corpus).collect()]
    # 901 copies document 7, and the row of 900 is repeated
    assert 901 not in single and single.count(900) <= 1 and {7, None, 902, 903} <= set(single)
    clean = {r.doc_id: r for r in P.redact_personal_data(spark, docs, corpus).collect()}
    assert "[EMAIL]" in clean[900].text and "@" not in clean[900].text and clean[902].text is None


def test_whole_pipeline(spark, corpus):
    placed = P.run(spark, corpus)
    ids = {r.doc_id for r in placed.collect()}
    assert 901 not in ids and len(ids) > 80
