import os

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary")
def test_stages_pass_documents_on(spark, sf001):
    source = documents = spark.read.parquet(f"{sf001}/documents.parquet")
    sizes = [documents.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents = spark.createDataFrame(stage(spark, documents, sf001).toArrow())
        assert documents.dtypes == source.dtypes
        sizes.append(documents.count())
    assert sizes == sorted(sizes, reverse=True) and 0 < sizes[-1] < sizes[0]
    final = corpus_pipeline.run(spark, sf001)
    assert final.count() == sizes[-1] and final.where("not exact").count() == 0
