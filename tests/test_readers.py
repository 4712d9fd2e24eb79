"""Statement and inventory file readers on small files written here.

The files are made up for the test: a cp932 bank export, card statements in
both layouts (one UTF-8 with a byte-order mark, one cp932 with preamble
lines), and an inventory event file with a bad date and a blank quantity.
"""

from __future__ import annotations

import datetime as dt
import os
from ledgerloom.sources import statements as st
from ledgerloom.sources.whole_files import read_whole_files

BANK_HEADER = ",".join(st.BANK_HEADER)


def _write(path, text, encoding):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(text.encode(encoding))


def test_bank_csv_dates_signs_and_blanks(spark, tmp_path):
    rows = [
        '2024,3,5,9,7,1,ﾌﾘｺﾐ カ)ショップ,,12000,50000,',
        '2024,3,6,14,30,0,カード引落,"3,500",,46500,memo text',
        '2024,12,31,0,0,0,残高調整,,,,',
    ]
    path = str(tmp_path / "seller_id=3" / "statement.csv")
    _write(path, BANK_HEADER + "\n" + "\n".join(rows) + "\n", "cp932")
    got = [r.asDict() for r in st.read_bank_statement(spark, str(tmp_path), bank="bank_b")
           .orderBy("transaction_date").collect()]
    assert [(r["transaction_date"], r["transaction_time"], r["amount"], r["balance"]) for r in got] == [
        (dt.date(2024, 3, 5), "09:07:01", 12000, 50000),
        (dt.date(2024, 3, 6), "14:30:00", -3500, 46500),
        (dt.date(2024, 12, 31), "00:00:00", 0, None),
    ]
    assert got[0]["description"] == "ﾌﾘｺﾐ カ)ショップ" and got[0]["seller_id"] == 3
    assert got[1]["memo"] == "memo text" and got[0]["memo"] is None
    assert {r["bank"] for r in got} == {"bank_b"}


def test_card_statements_both_layouts(spark, tmp_path):
    simple = ("﻿利用日,利用店名,利用者,利用金額\n"
              "2024/1/5,ACME, INC,本人,1200\n"
              "2024/1/6,コーヒー店,本人,-300\n"
              "\n"
              "2024/1/7,NO AMOUNT,本人,\n")
    detailed = ("カードご利用明細\n"
                "お支払日,2024/02/27\n"
                "20240110,BOOKS, MAGAZINES, AND MORE,本人,4500,1回払い,4500\n"
                "20240111,文具店,本人,800,1回払い,800\n"
                "合計,,,5300\n")
    _write(str(tmp_path / "seller_id=1" / "CARD_202401.csv"), simple, "utf-8")
    _write(str(tmp_path / "seller_id=1" / "CARD_202402.csv"), detailed, "cp932")
    got = sorted((r["billing_month"], r["layout"], r["usage_date"], r["merchant_name"], r["amount"],
                  r["seller_id"]) for r in st.read_card_statements(spark, str(tmp_path)).collect())
    assert got == [
        ("202401", "simple", dt.date(2024, 1, 5), "ACME, INC", 1200, 1),
        ("202401", "simple", dt.date(2024, 1, 6), "コーヒー店", -300, 1),
        ("202402", "detailed", dt.date(2024, 1, 10), "BOOKS, MAGAZINES, AND MORE", 4500, 1),
        ("202402", "detailed", dt.date(2024, 1, 11), "文具店", 800, 1),
    ]


def test_statement_text_lines_and_cut_off(spark, tmp_path):
    page = ("カードご利用明細書\n"
            "利用日 利用店名 利用者 支払方法 利用金額\n"
            "2024/12/30 OLD SHOP 本人 1回払い 500 500\n"
            "2025/01/04 BOOK STORE  TOKYO 本人* 1回払い 12,345 12,345 \n"
            "2025/01/05 文具店 家族 1回払い 800 800\n"
            "2025/01/06 家具店 本人 3回払い 30,000 10,000\n"
            "合計 13,645\n")
    _write(str(tmp_path / "seller_id=2" / "statement_202502.txt"), page, "utf-8")
    got = [tuple(r) for r in st.read_statement_text(spark, str(tmp_path), since="2025-01-01").collect()]
    assert got == [(2, "202502", dt.date(2025, 1, 4), "BOOK STORE  TOKYO", 12345, "本人", "1回払い"),
                   (2, "202502", dt.date(2025, 1, 5), "文具店", 800, "家族", "1回払い"),
                   (2, "202502", dt.date(2025, 1, 6), "家具店", 30000, "本人", "3回払い")]


def test_external_ledger_legs_card_types_and_payments(spark, tmp_path):
    header = "取引No,取引日,勘定科目,補助科目,部門,相手勘定科目,税区分,インボイス,摘要,借方金額,貸方金額"
    rows = ['1,2024/3/1,未払金,ビジネスカード,,消耗品費,,,"PENS, PAPER","","1,200"',
            '2,2024/3/27,未払金,ビジネスカード,,普通預金,,,カード支払,"1,200",""',
            '3,2024/3/28,未払金,個人カード,,消耗品費,,,返品,300,',
            '4,2024/3/29,普通預金,,,売上高,,,別の科目,500,',
            '5,not a date,未払金,ビジネスカード,,,,,bad,1,']
    _write(str(tmp_path / "ledger.csv"), header + "\n" + "\n".join(rows) + "\n", "cp932")
    got = sorted((r["entry_no"], r["entry_date"], r["card_type"], r["side"], r["amount"], r["kind"])
                 for r in st.read_external_ledger(spark, str(tmp_path), account="未払金",
                                                  card_types={"business": ["ビジネス"], "personal": ["個人"]})
                 .collect())
    assert got == [("1", dt.date(2024, 3, 1), "business", "credit", 1200, "charge"),
                   ("2", dt.date(2024, 3, 27), "business", "debit", 1200, "payment"),
                   ("3", dt.date(2024, 3, 28), "personal", "debit", 300, "refund")]


def test_landed_files_are_read_by_the_tasks_as_spark_reads_them(spark, tmp_path):
    # made up for the test: nested folders, hidden files, a folder that is no partition, an empty and a long file
    files = {"seller_id=1/billing=202401/part-0.csv": "a\r\nb", "seller_id=1/_temporary/x.csv": "hidden",
             "seller_id=2/billing=202402/part-0.csv": "", "seller_id=2/billing=202402/.part.crc": "hidden",
             "seller_id=3/billing=202403/ü part.csv": "文具店\n" * 1_000_000}
    for name, text in files.items():
        _write(str(tmp_path / name), text, "utf-8")
    found = read_whole_files(spark, str(tmp_path))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "binaryFile" not in plan and "MapInArrow" in plan
    spark_own = spark.read.format("binaryFile").load(str(tmp_path)).select("path", "content")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, spark_own.collect()))
    pieces = [r["content"] for r in read_whole_files(spark, str(tmp_path), by_line=True).filter("path LIKE '%seller_id=3%'")
              .collect()]
    assert len(pieces) == 2 and all(p.endswith(b"\n") for p in pieces)
    assert sum(p.count("文具店\n".encode()) for p in pieces) == 1_000_000
