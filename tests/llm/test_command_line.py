from tallyhouse.llm.__main__ import main
from tallyhouse.llm.queries import read_table


def test_job_writes_all_result_rows(spark, small_dir, tmp_path):
    main(["document_licenses", small_dir, f"{tmp_path}/licenses.parquet"])
    assert (
        read_table(spark, str(tmp_path), "licenses").count()
        == read_table(spark, small_dir, "documents").count()
    )
