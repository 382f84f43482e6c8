"""CSV records and tables laid out as deliveries may bring them."""

from pharmalloc import jobs


def test_streams_read_tables_of_several_part_files(spark, small_dir, tmp_path):
    for name in ("category_sales", "countries", "archive_catalog", "run_events"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    for stream, batch in ((jobs.stream_country_revenue, jobs.country_revenue_summary), (jobs.stream_run_status, jobs.run_history)):
        assert stream(spark, str(tmp_path)).count() == batch(spark, small_dir).count() > 0
