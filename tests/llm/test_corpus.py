from pyspark.sql.functions import avg, count

from shelfmatch.llm.corpus import sample_labelled_documents
from tests.llm.corpora import to_multiset, create_documents_df


def test_labelled_sample_excludes_null_and_conflicting_labels(spark):
    docs = create_documents_df(
        spark,
        [(1, "twice"), (2, "torn"), (3, "unlabelled"), (4, None), (None, "no id")],
    )
    label_rows = [
        (1, 1),
        (1, 1),
        (1, None),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 0),
        (None, 1),
        (9, 1),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    assert to_multiset(
        sample_labelled_documents(docs, labels, "toxic", 10).collect()
    ) == to_multiset([("twice", 1), ("", 0)])


def test_labelled_sample_respects_limit_without_id_bias(spark):
    df = spark.range(5000).selectExpr(
        "id AS doc_id", "string(id) AS text", "1 AS toxic"
    )
    sample = sample_labelled_documents(df, df, "toxic", 300)
    size, mean = sample.agg(count("*"), avg("text")).first()
    assert size == 300 and 2200 < mean < 2800
