from reelmill.llm.__main__ import main
from tests.llm.support import make_document, write_corpus
from tests.support.compare import collect_sorted_tuples


def test_runs_operator_by_name_and_writes_output(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, [make_document(1, "a b c d e f"), make_document(2, None)]
    )
    main(["document_sketches", "--data", data_dir, "--output", f"{tmp_path}/out"])
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out").select("doc_id", "distinct_shingles")
    ) == [(1, 2), (2, 0)]
