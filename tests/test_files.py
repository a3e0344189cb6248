"""Reading the original store files: line numbers, categories, products,
registry. All file contents here are made up for the tests."""

from __future__ import annotations

import json

from basketry.sources import files


def test_line_numbers_count_blank_lines_across_files_and_splits(spark, tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    lines_a = [f"2013-01-{(i % 28) + 1:02d}|102|{i}|{i % 50 + 1}" if i % 7 else "" for i in range(1, 5001)]
    (folder / "102_Tran.csv").write_text("\n".join(lines_a) + "\n")
    (folder / "103_Tran.csv").write_text("2013-01-01|103|1|5\r\n\r\n2013-01-02|103|2|6\r\n")
    (folder / "notes.txt").write_text("ignored\n")
    # small splits force several blocks per file
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        got = {(r.source_file, r.line_no): r.value for r in files.read_ticket_files(spark, str(folder)).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len([k for k in got if k[0] == "102_Tran.csv"]) == 5000
    assert all(got[("102_Tran.csv", i)] == lines_a[i - 1] for i in range(1, 5001))
    assert got[("103_Tran.csv", 1)] == "2013-01-01|103|1|5"
    assert got[("103_Tran.csv", 2)] == ""
    assert got[("103_Tran.csv", 3)] == "2013-01-02|103|2|6"


def test_category_product_and_registry_files(spark, tmp_path):
    (tmp_path / "Categories.csv").write_text("1|Lácteos\n23|Salsas \n\n")
    (tmp_path / "ProductCategory.csv").write_text("sku|categoria\n700|20\n700|21\nS/N|4\n")
    (tmp_path / "stores.json").write_text(json.dumps({"custom": {"111": {"nombre": "Norte"}, "140": {"nombre": None}}}))
    cats = sorted(tuple(r) for r in files.read_category_file(spark, str(tmp_path / "Categories.csv")).collect())
    assert cats == [(1, "Lácteos"), (23, "Salsas ")]
    prods = sorted(tuple(r) for r in files.read_product_file(spark, str(tmp_path / "ProductCategory.csv")).collect())
    assert prods == [(1, "sku", "categoria"), (2, "700", "20"), (3, "700", "21"), (4, "S/N", "4")]
    reg = files.read_registry_file(spark, str(tmp_path / "stores.json"))
    assert sorted(tuple(r) for r in reg.collect()) == [(111, "Norte"), (140, None)]
    files.write_registry_file(reg, str(tmp_path / "out"))
    again = files.read_registry_file(spark, str(tmp_path / "out" / "*.json"))
    assert sorted(tuple(r) for r in again.collect()) == [(111, "Norte"), (140, None)]


def test_store_file_in_parts_is_numbered_as_one_file(spark, tmp_path):
    lines = [f"line {i}" for i in range(10)]
    folder = tmp_path / "102_Tran.csv"
    folder.mkdir()
    for part, text in (("part-00001-x.txt", lines[4:]), ("part-00000-x.txt", lines[:4])):
        (folder / part).write_text("\n".join(text) + "\n")
    (tmp_path / "103_Tran.csv").write_text("first\nsecond\n")
    got = {(r.source_file, r.line_no): r.value for r in files.read_ticket_files(spark, str(tmp_path)).collect()}
    expected = {("102_Tran.csv", i + 1): line for i, line in enumerate(lines)}
    assert got == expected | {("103_Tran.csv", 1): "first", ("103_Tran.csv", 2): "second"}
