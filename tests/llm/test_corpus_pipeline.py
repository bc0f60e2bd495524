import pytest

import corpus_pipeline
from tests.llm.texts import ODD


@pytest.fixture(scope="module")
def stages(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = [docs]
    for _, stage in corpus_pipeline.STAGES:
        found.append(corpus_pipeline.written(stage(spark, found[-1], folder), "test-stage"))
    return found


def test_stages_keep_the_columns_of_documents(stages):
    for table in stages[1:-1]:
        assert table.dtypes == stages[0].dtypes
        assert 0 < table.count() <= stages[0].count()


def test_every_remaining_document_is_packed(stages):
    assert {r.doc_id for r in stages[-1].collect()} == {r.doc_id for r in stages[-2].collect()}


def test_odd_rows_and_empty_tables_pass_all_stages(spark, data_root):
    folder = f"{data_root}/sf0.001"
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    odd = spark.createDataFrame([(i, t, "en", None, None) for i, t in [*ODD, (None, "some words"), (9004, "one")]], documents.schema)
    for table in (odd, documents.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            table = corpus_pipeline.written(stage(spark, table, folder), "test-odd")
        table.count()


@pytest.mark.parametrize("labelled", [[], ["en"], ["en", "de"], ["de", "en", "es", "fr"]])
def test_documents_are_kept_whatever_number_of_languages_is_labelled(spark, data_root, labelled):
    """The last row is letters in random order, made up for the test."""
    documents = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").where("length(text) > 200")
    own = documents.where(documents.lang.isin(labelled)) if labelled else documents.selectExpr("doc_id", "text", "cast(null as string) lang", "source", "n_chars")
    noise = spark.createDataFrame([(-1, "xqzjv kwpfq zzxcv bnmqw vkjxq pwzgk " * 9, None, None, None)], documents.schema)
    table = own.union(noise)
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, table, "").select("doc_id").collect()}
    assert kept == {r.doc_id for r in table.collect()} - ({-1} if labelled else set())


def test_identical_rows_stay_once(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    rows = [(1, "one text", "en"), (1, "one text", "en"), (1, "quite another text", "en"), (None, "one text", "en"), (None, "one text", "en")]
    table = spark.createDataFrame([(*r, None, None) for r in rows], documents.schema)
    kept = corpus_pipeline.drop_near_duplicates(spark, table, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "one text")] * 2 + [(1, "one text"), (1, "quite another text")]


def test_columns_of_any_name_stay(spark, data_root):
    names = ["found", "clean", "repeated", "own_id"]
    table = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").selectExpr("*", *(f"doc_id as {n}" for n in names))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        table = corpus_pipeline.written(stage(spark, table, ""), "test-names")
        assert table.where(" or ".join(f"{n} <> doc_id or {n} is null" for n in names)).count() == 0 < table.count()
