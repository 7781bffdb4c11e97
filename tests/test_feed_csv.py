from pyspark.sql import functions as F
from loanflow.sources.feed_csv import file_audit, parse_feed, read_export_folder, rejected_lines, split_fields

HEADER = ("application_id,customer_email,installer_partner_id,installation_type,system_size_kwp,loan_amount_eur,"
          "loan_term_months,application_date,credit_score,annual_income_eur,postal_code,status")
REORDERED = ("status,postal_code,annual_income_eur,credit_score,application_date,loan_term_months,loan_amount_eur,"
             "system_size_kwp,installation_type,installer_partner_id,customer_email,application_id")


def lines_frame(spark, files):
    rows = []
    for feed, name, lines in files:
        rows += [(feed, name, i, line) for i, line in enumerate(lines, start=1)]
    return spark.createDataFrame(rows, "feed string, file_name string, line_no long, line string")


def test_parse_rules(spark):
    lines = lines_frame(spark, [
        ("applications", "a1.csv", [
            HEADER + "\r",
            'APP1,"x,y@example.org",INST_1,solar_pv,5.5,15000.0,120.0,2024-01-02,700,50000,01067,approved\r',
            'APP2,"say ""hi""",INST_2,heat_pump,,12k, 96 ,2024-02-30,NaN,N/A,00123,pending',
            "APP3,a@b.de,INST_3,solar_pv,1,2,3,2024-01-01,4,5,6,approved,EXTRA",
            "   ",
            "APP4,short@example.org,INST_4",
            "APP5,t@example.org,INST_5,solar_pv,1,2,120.5,2024-01-01,4,5,6,approved,",
        ]),
        ("applications", "a2.csv", [
            REORDERED,
            "declined,12345,40000,650,2023-05-06,240,20000,,heat_pump,INST_9,z@example.org,APP9",
        ]),
        ("lms_updates", "l1.csv", ["loan_id,application_id,disbursement_date,current_balance_eur,days_past_due,"
                                   "payment_status,last_payment_date,next_payment_due",
                                   "LN1,APP1,01.02.2024, 500 ,3,late,2024-03-01,2024-04-01"]),
    ])
    rows = {(r["file_name"], r["line_no"]): r for r in parse_feed(lines, "applications").collect()}
    assert set(rows) == {("a1.csv", 2), ("a1.csv", 3), ("a1.csv", 6), ("a2.csv", 2)}
    r = rows[("a1.csv", 2)]
    assert r["customer_email"] == "x,y@example.org" and r["loan_term_months"] == 120
    assert r["status"] == "approved" and r["postal_code"] == "01067" and r["credit_score"] == 700.0
    r = rows[("a1.csv", 3)]
    assert r["customer_email"] == 'say "hi"' and r["system_size_kwp"] is None and r["loan_amount_eur"] is None
    assert r["loan_term_months"] == 96 and r["application_date"] is None
    assert r["credit_score"] is None and r["annual_income_eur"] is None
    r = rows[("a1.csv", 6)]
    assert r["installer_partner_id"] == "INST_4" and r["installation_type"] is None and r["status"] is None
    r = rows[("a2.csv", 2)]
    assert r["application_id"] == "APP9" and r["status"] == "declined" and r["loan_amount_eur"] == 20000.0
    lms = parse_feed(lines, "lms_updates").first()
    assert lms["disbursement_date"] == "01.02.2024" and lms["current_balance_eur"] == 500.0
    rejected = {(r["file_name"], r["line_no"], r["field_count"], r["expected_fields"])
                for r in rejected_lines(lines).collect()}
    assert rejected == {("a1.csv", 4, 13, 12), ("a1.csv", 7, 13, 12)}
    audit = {r["file_name"]: r for r in file_audit(lines).collect()}
    a1 = audit["a1.csv"]
    assert (a1["header_fields"], a1["data_lines"], a1["blank_lines"], a1["rejected_lines"],
            a1["short_lines"], a1["kept_rows"]) == (12, 6, 1, 2, 1, 3)


def test_audit_agrees_with_parse(spark, sf001):
    from loanflow.sources.tables import read_feed_lines
    lines = read_feed_lines(spark, sf001)
    audit = file_audit(lines).agg(F.sum("kept_rows"), F.sum("rejected_lines")).first()
    kept = parse_feed(lines, "applications").count() + parse_feed(lines, "lms_updates").count()
    assert audit[0] == kept
    assert audit[1] == rejected_lines(lines).count()


def test_fields_are_split_from_the_left(spark):
    lines = {'A,"x,y': ["A", "x,y"], 'a,"b,""c""",d': ["a", 'b,"c"', "d"], ",": ["", ""], '"",x,': ["", "x", ""],
             'a"b,c"d,e': ['a"b,c"d', "e"], '"': [""]}
    rows = spark.createDataFrame([(k,) for k in lines], "line string")
    assert {r.line: r.fields for r in rows.select("line", split_fields(rows.line).alias("fields")).collect()} == lines


def test_folder_of_files_numbers_lines_across_blocks(spark, tmp_path):
    files = {"b +%1.csv": [HEADER + "\r"] + ["", "A1,a@example.org,I\r"] * 300, "a.csv": [REORDERED, "approved,01067"], "c.csv": [HEADER]}
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(line + "\n" for line in lines), newline="")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        got = read_export_folder(spark, str(tmp_path), "applications").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted((r.file_name, r.line_no, r.line) for r in got) == sorted(
        (name, i, line) for name, lines in files.items() for i, line in enumerate(lines, start=1))
