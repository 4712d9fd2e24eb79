"""Reading bank and card statement files as the institutions export them.

Both readers run file by file on the executors: Spark's CSV reader or the
reader of whole files splits the work, and every field is parsed with column
expressions, so nothing passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources.whole_files import read_whole_files

# Bank statement CSV header (cp932): operation date year, month and day,
# operation time hour, minute and second, description, withdrawal amount,
# deposit amount, balance and memo.
BANK_YEAR, BANK_MONTH, BANK_DAY = "操作日(年)", "操作日(月)", "操作日(日)"
BANK_HOUR, BANK_MINUTE, BANK_SECOND = "操作時刻(時)", "操作時刻(分)", "操作時刻(秒)"
BANK_DESCRIPTION, BANK_WITHDRAWAL, BANK_DEPOSIT = "摘要", "お支払金額", "お預り金額"
BANK_BALANCE, BANK_MEMO = "残高", "メモ"
BANK_HEADER = [BANK_YEAR, BANK_MONTH, BANK_DAY, BANK_HOUR, BANK_MINUTE, BANK_SECOND, BANK_DESCRIPTION,
               BANK_WITHDRAWAL, BANK_DEPOSIT, BANK_BALANCE, BANK_MEMO]

CP932 = "windows-31j"


def allow_cp932(spark: SparkSession) -> None:
    """Let Spark's CSV source and ``decode`` use Java charsets such as cp932 (a runtime setting)."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def _int(c) -> F.Column:
    """Integer from typed-in text: quotes, blanks and thousands separators removed; NULL when not a number."""
    text = F.regexp_replace(F.trim(F.col(c) if isinstance(c, str) else c), '[",]', "")
    return F.when(text.rlike("^-?[0-9]+$"), text.cast("bigint"))


def read_bank_statement(spark: SparkSession, path: str, bank: str | None = None) -> DataFrame:
    """Bank statement CSVs (cp932) to dated, signed lines.

    The date is built from the year, month and day columns and the time from
    hour, minute and second. The amount is the deposit, else minus the
    withdrawal, else 0; a blank balance is NULL. A ``seller_id=<n>`` folder in
    the path becomes the seller; ``bank`` names the bank (else a ``bank=<name>`` folder).
    """
    allow_cp932(spark)
    raw = spark.read.options(header="true", encoding=CP932, ignoreLeadingWhiteSpace="false",
                             ignoreTrailingWhiteSpace="false").csv(path)
    missing = [c for c in BANK_HEADER if c not in raw.columns]
    if missing:
        raise ValueError(f"bank statement files lack columns {missing}")
    date = F.make_date(_int(BANK_YEAR).cast("int"), _int(BANK_MONTH).cast("int"), _int(BANK_DAY).cast("int"))
    time = F.format_string("%02d:%02d:%02d", _int(BANK_HOUR), _int(BANK_MINUTE), _int(BANK_SECOND))
    seller = F.col("seller_id").cast("bigint") if "seller_id" in raw.columns else F.lit(None).cast("bigint")
    bank_col = F.lit(bank).cast("string") if bank is not None or "bank" not in raw.columns else F.col("bank")
    return raw.select(
        seller.alias("seller_id"), bank_col.alias("bank"),
        date.alias("transaction_date"), time.alias("transaction_time"),
        F.col(BANK_DESCRIPTION).alias("description"),
        F.coalesce(_int(BANK_DEPOSIT), -_int(BANK_WITHDRAWAL), F.lit(0)).cast("bigint").alias("amount"),
        _int(BANK_BALANCE).alias("balance"),
        F.nullif(F.col(BANK_MEMO), F.lit("")).alias("memo"))


# First header field of the simple card layout ("usage date").
CARD_SIMPLE_HEADER = "利用日"
# Words that show a file was decoded with the right encoding ("usage", "card", "payment").
CARD_MARKERS = ["利用", "カード", "支払"]


def _decoded(content: F.Column) -> F.Column:
    """UTF-8 when the file is valid UTF-8 and carries a marker word, else cp932; BOM removed."""
    utf8 = F.when(F.is_valid_utf8(content), F.decode(content, "UTF-8"))
    has_marker = F.lit(False)
    for word in CARD_MARKERS:
        has_marker = has_marker | F.coalesce(F.contains(utf8, F.lit(word)), F.lit(False))
    text = F.when(has_marker, utf8).otherwise(F.decode(content, CP932))
    return F.regexp_replace(text, "^﻿", "")


# Fields after the merchant name in each card layout: the simple layout ends
# with user and amount; the detailed one with user, amount, payment kind and
# billed amount.
CARD_TRAILING = {"simple": 2, "detailed": 4}


def read_card_statements(spark: SparkSession, path: str) -> DataFrame:
    """Card statement files in either layout to one row per charge or refund.

    The simple layout (UTF-8) has a header starting with the usage date and
    rows ``date, merchant, user, amount``; the detailed layout (cp932) has
    preamble lines and rows ``YYYYMMDD, merchant, user, amount, kind, billed``.
    Lines that are not data rows are skipped. A merchant name holding
    unquoted commas spills into extra fields; since the date leads and a
    fixed number of fields follows the merchant, the spilled parts are joined
    back. The billing month comes from a ``billing=YYYYMM`` folder or
    ``_YYYYMM`` in the file name, the seller from a ``seller_id=<n>`` folder.
    """
    allow_cp932(spark)
    files = read_whole_files(spark, path)
    text = files.select("path", _decoded(F.col("content")).alias("text"))
    lines = text.select("path", F.posexplode(F.split("text", r"\r?\n")).alias("line_no", "line"))
    fields = lines.withColumn("f", F.split(F.col("line"), ","))
    n = F.size("f")
    first = F.trim(F.col("f")[0])
    is_simple_row = first.rlike("^[0-9]{4}[/-][0-9]{1,2}[/-][0-9]{1,2}$")
    is_detail_row = first.rlike("^[0-9]{8}$")
    trailing = F.when(is_simple_row, F.lit(CARD_TRAILING["simple"])).otherwise(F.lit(CARD_TRAILING["detailed"]))
    data = fields.filter((is_simple_row | is_detail_row) & (n >= trailing + 2))
    merchant = F.array_join(F.slice("f", 2, n - trailing - 1), ",")
    amount = F.element_at("f", n - trailing + 2)
    date = F.when(is_detail_row, F.to_date(first, "yyyyMMdd")).otherwise(
        F.to_date(F.regexp_replace(first, "/", "-"), "yyyy-M-d"))
    billing = F.coalesce(F.nullif(F.regexp_extract("path", r"billing=([0-9]{6})", 1), F.lit("")),
                         F.nullif(F.regexp_extract("path", r"_([0-9]{6})\.[A-Za-z]+$", 1), F.lit("")))
    seller = F.nullif(F.regexp_extract("path", r"seller_id=([0-9]+)", 1), F.lit("")).cast("bigint")
    out = data.select(
        seller.alias("seller_id"), F.col("path").alias("file"), "line_no",
        F.when(is_simple_row, "simple").otherwise("detailed").alias("layout"),
        billing.alias("billing_month"), date.alias("usage_date"), F.trim(merchant).alias("merchant_name"),
        _int(amount).alias("amount"))
    return out.filter(F.col("amount").isNotNull())


# Fields of a charge line in extracted card statement page text: the date, the
# shop (which may hold spaces), the cardholder, the kind of payment and the
# amount; further columns may follow. Every kind of payment is a word with
# "払い" (payment: once, in instalments, from a bonus) or "リボ" (revolving).
CHARGE_FIELDS = {"usage_date": r"\d+/\d+/\d+", "shop": r".*\S", "cardholder": r"\S+",
                 "payment_kind": r"\S*(?:払い|リボ)\S*", "amount": r"-?[\d,]+"}
CHARGE_LINE = r"^\s*" + r"\s+".join(f"({field})" for field in CHARGE_FIELDS.values()) + r"(?:\s|$)"
# Statement period in the file name (statement_YYYYMM) or folder (statement=YYYYMM).
STATEMENT_PERIOD = r"statement[_=](\d{6})"


def read_statement_text(spark: SparkSession, path: str, since: str | None = None) -> DataFrame:
    """Every charge line in extracted statement page text, whoever made the charge and however it is paid.

    Text files hold the pages' lines; each line is matched on its own, and
    the statement period comes from ``statement_YYYYMM`` in the file name.
    Lines dated before ``since`` (a statement can repeat the previous year's
    last days) are dropped. A ``seller_id=<n>`` folder gives the seller.
    """
    text = F.regexp_replace(F.col("content").cast("string"), "^\ufeff", "")
    lines = read_whole_files(spark, path, by_line=True).select(
        F.explode(F.split(text, r"\r\n|\r|\n")).alias("line"), F.col("path").alias("file"))
    field = {name: F.regexp_extract("line", CHARGE_LINE, k) for k, name in enumerate(CHARGE_FIELDS, 1)}
    out = lines.filter(F.col("line").rlike(CHARGE_LINE)).select(
        F.nullif(F.regexp_extract("file", r"seller_id=([0-9]+)", 1), F.lit("")).cast("bigint").alias("seller_id"),
        F.nullif(F.regexp_extract("file", STATEMENT_PERIOD, 1), F.lit("")).alias("period"),
        F.try_to_timestamp(field["usage_date"], F.lit("yyyy/M/d")).cast("date").alias("usage_date"),
        field["shop"].alias("shop"), F.regexp_replace(field["amount"], ",", "").try_cast("bigint").alias("amount"),
        F.rtrim(field["cardholder"], F.lit("*")).alias("cardholder"), field["payment_kind"].alias("payment_kind"))
    if since is not None:
        out = out.filter(F.col("usage_date") >= F.to_date(F.lit(since)))
    return out


# General-ledger export header of the other ledger (Shift-JIS): entry number,
# entry date, account, sub-account, counter account, description, debit
# amount and credit amount.
LEDGER_NO, LEDGER_DATE, LEDGER_ACCOUNT, LEDGER_SUB = "取引No", "取引日", "勘定科目", "補助科目"
LEDGER_COUNTER, LEDGER_MEMO, LEDGER_DEBIT, LEDGER_CREDIT = "相手勘定科目", "摘要", "借方金額", "貸方金額"
# Words in a debit's description that mark a card payment rather than a refund
# ("payment", "card").
PAYMENT_WORDS = ["支払", "カード"]


def read_external_ledger(spark: SparkSession, path: str, account: str | None = None,
                         card_types: dict | None = None) -> DataFrame:
    """Another ledger's general-ledger export (Shift-JIS) to one row per positive debit or credit.

    Amounts lose their thousands separators; a row with both a debit and a
    credit gives two legs. ``account`` keeps one main account (the card
    payable, say). ``card_types`` maps a card type to words of its
    sub-account; the first type whose word appears wins, else ``other``.
    A credit is a ``charge``; a debit whose description holds a payment word
    is a ``payment``, any other debit a ``refund``.
    """
    allow_cp932(spark)
    raw = spark.read.options(header="true", encoding=CP932, ignoreLeadingWhiteSpace="false",
                             ignoreTrailingWhiteSpace="false").csv(path)
    missing = [c for c in (LEDGER_DATE, LEDGER_ACCOUNT, LEDGER_SUB, LEDGER_MEMO, LEDGER_DEBIT, LEDGER_CREDIT)
               if c not in raw.columns]
    if missing:
        raise ValueError(f"ledger export lacks columns {missing}")
    rows = raw.filter(F.col(LEDGER_DATE).rlike(r"^\d{4}/\d{1,2}/\d{1,2}$"))
    if account is not None:
        rows = rows.filter(F.trim(F.col(LEDGER_ACCOUNT)) == F.lit(account))
    card = F.lit("other")
    for kind, words in reversed(list((card_types or {}).items())):
        hit = F.lit(False)
        for w in words:
            hit = hit | F.coalesce(F.col(LEDGER_SUB).contains(w), F.lit(False))
        card = F.when(hit, F.lit(kind)).otherwise(card)
    is_payment = F.lit(False)
    for w in PAYMENT_WORDS:
        is_payment = is_payment | F.coalesce(F.col(LEDGER_MEMO).contains(w), F.lit(False))
    legs = F.filter(F.array(
        F.struct(F.lit("credit").alias("side"), _int(LEDGER_CREDIT).alias("amount"), F.lit("charge").alias("kind")),
        F.struct(F.lit("debit").alias("side"), _int(LEDGER_DEBIT).alias("amount"),
                 F.when(is_payment, "payment").otherwise("refund").alias("kind"))),
        lambda leg: leg["amount"] > 0)
    seller = F.col("seller_id").cast("bigint") if "seller_id" in raw.columns else F.lit(None).cast("bigint")
    out = rows.select(
        seller.alias("seller_id"),
        F.col(LEDGER_NO).alias("entry_no") if LEDGER_NO in raw.columns else F.lit(None).cast("string").alias("entry_no"),
        F.to_date(F.regexp_replace(LEDGER_DATE, "/", "-"), "yyyy-M-d").alias("entry_date"),
        F.trim(F.col(LEDGER_ACCOUNT)).alias("account"), F.trim(F.col(LEDGER_SUB)).alias("sub_account"),
        F.col(LEDGER_COUNTER).alias("counter_account") if LEDGER_COUNTER in raw.columns
        else F.lit(None).cast("string").alias("counter_account"),
        F.col(LEDGER_MEMO).alias("description"), card.alias("card_type"), F.inline(legs))
    return out
