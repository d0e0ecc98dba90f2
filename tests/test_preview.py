from obsflow.plans import jobs


def test_preview_returns_stored_rows(spark, data_root):
    folder = f"{data_root}/sf0.001"
    shown = jobs.preview(spark, folder)
    stored = spark.read.parquet(f"{folder}/telem_stored.parquet").select(shown.columns)
    assert shown.count() == 100
    assert shown.exceptAll(stored).count() == 0
