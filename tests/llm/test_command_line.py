from brokerpulse.llm.__main__ import main


def test_writes_query_result_as_parquet(spark, mixed, mixed_rows, output):
    main(["secret_spans", "--input", mixed, "--output", output])
    assert spark.read.parquet(output).count() == len(mixed_rows)
