"""Loading extracts with different headers; all files are made up for the test."""

from ledgerlens.sources.extract_files import load_extract_files

GOOD = 'invoice,stock_code,description,quantity,invoice_date,price,customer_id,country\n'
NAMES = ["invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price", "customer_id", "country"]


def test_each_file_is_loaded_or_rejected(spark, tmp_path):
    landing = tmp_path / "land.ing"
    landing.mkdir()
    (landing / "a b+1.csv").write_text(
        GOOD + '1, A ,"two\nlines, ""quoted""",2,2023-01-01 10:00:00,1.5,7.0,UK\n1, A ,"",2,2023-01-01 10:00:00,1.5,7.0,\nx,B,,3,never,2,8,""\n'
    )
    (landing / "b.csv").write_text(" country , CustomerID,Price,Invoice Date,quantity,description,stock_code,InvoiceNo\nFR,9,3,2023-01-02 08:00:00,-4,Pen,C,C5\n")
    (landing / "c.csv").write_text("invoice,stock_code,quantity\n1,A,2\n2,A,3\n")
    (landing / "d.csv").write_text("")
    (landing / "e.csv").write_text(GOOD)
    parts = landing / "f.csv"
    parts.mkdir()
    for part in "01":
        (parts / f"part-{part}.csv").write_text(GOOD + f"{part},A,Mug,1,2023-01-01 10:00:00,5,7,UK\n")

    report = {r["source_file"]: r for r in load_extract_files(spark, str(landing), str(tmp_path / "lines")).collect()}
    assert {n: (r["status"], r["file_rows"], r["valid_rows"], r["value"]) for n, r in report.items()} == {
        "a b+1.csv": ("loaded", 3, 2, 6.0),
        "b.csv": ("loaded", 1, 1, 12.0),
        "c.csv": ("rejected", 2, 0, 0.0),
        "d.csv": ("rejected", 0, 0, 0.0),
        "e.csv": ("loaded", 0, 0, 0.0),
        "f.csv": ("loaded", 2, 2, 10.0),
    }
    assert report["c.csv"]["missing_columns"] == sorted(set(NAMES) - {"invoice_no", "stock_code", "quantity"})
    assert report["d.csv"]["missing_columns"] == sorted(NAMES)
    assert report["b.csv"]["missing_columns"] == []
    lines = spark.read.parquet(str(tmp_path / "lines")).filter("source_file = 'a b+1.csv'").select(NAMES).collect()
    assert sorted((tuple(r) for r in lines), key=str) == sorted(
        [
            ("1", " A ", 'two\nlines, "quoted"', "2", "2023-01-01 10:00:00", "1.5", "7.0", "UK"),
            ("1", " A ", "", "2", "2023-01-01 10:00:00", "1.5", "7.0", None),
            ("x", "B", None, "3", "never", "2", "8", ""),
        ],
        key=str,
    )
