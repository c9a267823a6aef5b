import datetime as dt

from shopstar.session import new_scratch_dir
from shopstar.sources.csv_extract import read_csv, write_csv

from .helpers import source_df


def test_review_text_survives_csv_round_trip(spark):
    # Made-up review texts covering every awkward case for CSV.
    texts = ["a, b", 'say "hi"', "line1\nline2", "crlf\r\nnext", "ção 😀", "  edge  ", "NA", "", None, "\\", "\\N", "\\\\N", "\\\\", "only\rcr"]
    rows = [
        {"review_id": f"r{i}", "order_id": "o1", "review_score": i % 5 + 1, "review_comment_title": t,
         "review_comment_message": t, "review_creation_date": dt.datetime(2023, 1, 2, 3, 4, 5, 123456)}
        for i, t in enumerate(texts)
    ]
    rows.append(dict(rows[0]))
    df = source_df(spark, "order_reviews", rows)
    path = new_scratch_dir(spark, "test-csv")
    write_csv(df, path)
    back = read_csv(spark, path, "order_reviews")
    assert back.schema == df.schema
    assert df.exceptAll(back).count() == 0 and back.exceptAll(df).count() == 0


def test_empty_table_keeps_header_and_doubles_round_trip(spark):
    empty = source_df(spark, "order_payments", [])
    path = new_scratch_dir(spark, "test-csv")
    write_csv(empty, path)
    assert read_csv(spark, path, "order_payments").count() == 0
    text = spark.read.text(path).collect()
    assert any("payment_sequential" in r.value for r in text)
    vals = [0.1, 1 / 3, 13664.08, 1e-7, 123456789.12345678]
    df = source_df(spark, "order_payments", [{"order_id": "o", "payment_sequential": i, "payment_value": v} for i, v in enumerate(vals)])
    path = new_scratch_dir(spark, "test-csv")
    write_csv(df, path)
    got = sorted((r.payment_sequential, r.payment_value) for r in read_csv(spark, path, "order_payments").collect())
    assert got == list(enumerate(vals))


def test_extract_full_counts_match_sources(spark, odd):
    from shopstar import jobs
    from shopstar.sources.parquet import read_sources

    counts = {r.table_name: r.rows for r in jobs.extract_full(spark, odd).collect()}
    src = read_sources(spark, odd)
    assert counts == {t: df.count() for t, df in src.items()}
