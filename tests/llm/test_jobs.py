"""Each job over a small table with odd rows; the personal data in it is made up."""

from __future__ import annotations

import hashlib

import pytest

import corpus_pipeline
from cohortkit.llm import jobs


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    words = "the and of a cat dog house tree river stone cloud bird light road".split()
    good = [(i, ". ".join(" ".join(words[(i * j + k) % 14] for k in range(9)) for j in range(1, 12)), "en", "s1", 1) for i in range(60)]
    junk = [(100 + i, "### $$$ %%% " * (20 + i), "en", "s2", 1) for i in range(30)]
    odd = [(200, None, None, None, None), (201, "", "en", "s1", 0), (202, "write to a.b@example.org or +1 (555) 010-0199", "en", "s1", 1)]
    spark.createDataFrame(good + junk + odd, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(d[0], int(d[0] < 100), 0) for d in good + junk], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("job", [jobs.bpe_round_trip, jobs.exact_duplicates, jobs.language_model_scores,
                                 jobs.simhash_near_duplicates, jobs.document_quality, jobs.document_licenses, jobs.personal_data_spans])
def test_one_row_per_document(spark, root, job):
    ids = [r.doc_id for r in job(spark, root).select("doc_id").collect()]
    assert len(ids) == len(set(ids)) == 93


def test_personal_data_digest(spark, root):
    row = jobs.personal_data_spans(spark, root).where("doc_id = 202").first()
    assert row.spans == "email:9:24,phone:28:45" and row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 0, 0, 1)


def test_stages_keep_columns_and_clean_documents(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, root)
        assert left.columns == docs.columns
    ids = {r.doc_id for r in left.collect()}
    assert ids and not any(100 <= i < 200 for i in ids)
    assert corpus_pipeline.run(spark, root).select("doc_id").distinct().count() == len(ids)


def test_redaction_stage(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    row = corpus_pipeline.redact_personal_data(spark, docs, root).where("doc_id = 202").first()
    assert (row.text, row.n_chars) == ("write to [email] or [phone]", 27)
