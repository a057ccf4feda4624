"""Member register parts: mail status ties and aliases, proofs, latest rows, fan-out."""

import datetime as dt

from finlens.plans import register

T = dt.datetime
SUBJ = register.WELCOME_SUBJECT
LOG = "email string, subject string, log_type string, status string, created_at timestamp"


def test_mail_status_tie_alias_and_copies(spark):
    # Made-up mail log rows for the test.
    log = spark.createDataFrame([
        ("a@x.com", SUBJ, "Response", "bounced", T(2024, 6, 1, 10)),
        ("a@x.com", SUBJ, "Response", "opened", T(2024, 6, 1, 10)),
        ("b@x.com", SUBJ + " ", "Response", "sent", T(2024, 6, 2)),
        ("b@x.com", SUBJ, "Response", "bounced", T(2024, 6, 3)),
        ("c@x.com", SUBJ, "Response", "sent", T(2024, 6, 1)),
        ("c@x.com", SUBJ, "Request", "bounced", T(2024, 6, 9)),
        ("d@x.com", SUBJ, "Response", "clicked", T(2024, 6, 9)),
    ], LOG)
    out = {r.email: r.mail_status for r in
           register.welcome_mail_status(log, aliases={"c@x.com": "c.alias@x.com",
                                                      "b@x.com": "b.alias@x.com"}).collect()}
    # b's sent mail has a trailing space in the subject, so only c's alias is credited.
    assert out == {"a@x.com": "Sent", "b@x.com": "bounced", "c@x.com": "Sent", "c.alias@x.com": "Sent"}


def test_verified_address_proofs(spark):
    cust = spark.createDataFrame([("C1", "Resident"), ("C2", None), ("C3", "NRI")],
                                 "customer_id string, resident_status string")
    addr = spark.createDataFrame([
        (1, "C1", "correspondence", "Pune", "411001", "AADHAAR CARD", "XX1", dt.date(2020, 1, 1), True),
        (2, "C1", "correspondence", "Pune", "411001", "Passport", "XX2", dt.date(2021, 1, 1), True),
        (3, "C1", "Correspondence", "Pune", "411001", "voter id", "XX3", dt.date(2022, 1, 1), True),
        (4, "C2", "correspondence", "Goa", "403001", "voter id", "XX4", dt.date(2022, 1, 1), True),
        (5, "C1", "correspondence", "Pune", "411001", "Voter ID Card", "XX5", dt.date(2022, 1, 1), False),
    ], "address_id long, customer_id string, address_type string, city string, postcode string, proof string, "
       "proof_ref string, proof_date date, is_active boolean")
    rows = sorted(register.verified_address(cust, addr).collect(), key=lambda r: (r.customer_id, r.address_id or 0))
    assert [(r.customer_id, r.address_id, r.proof_type, r.proof_date) for r in rows] == [
        ("C1", 1, "Aadhaar", None), ("C1", 2, "Passport", dt.date(2021, 1, 1)), ("C3", None, None, None)]


def test_latest_meeting_and_agreement_ties(spark):
    book = spark.createDataFrame([
        (1, "C1", "Discovery Call", T(2024, 6, 1), T(2024, 6, 5), None, None),
        (2, "C1", "Discovery Call", T(2024, 6, 1), T(2024, 6, 6), False, False),
        (3, "C1", "Discovery Call", T(2024, 6, 9), T(2024, 6, 10), True, False),
        (4, "C1", "discovery call", T(2024, 6, 9), T(2024, 6, 10), False, False),
        (5, None, "Discovery Call", T(2024, 6, 9), T(2024, 6, 10), False, False),
    ], "booking_id long, customer_id string, meeting_name string, created_at timestamp, start_time timestamp, "
       "is_cancelled boolean, is_rescheduled boolean")
    r = register.latest_meeting(book).collect()
    assert [(x.customer_id, x.meeting_at) for x in r] == [("C1", T(2024, 6, 6))]
    act = spark.createDataFrame([
        (1, "C1", 57, "link-a", True, T(2024, 6, 1), T(2024, 6, 1)),
        (2, "C1", 59, "link-b", True, T(2024, 6, 1), T(2024, 6, 2)),
        (3, "C1", 57, "link-c", False, T(2024, 6, 9), T(2024, 6, 9)),
    ], "id long, customer_id string, category_id int, parameters string, is_active boolean, "
       "created_at timestamp, last_updated_at timestamp")
    a = register.latest_agreement(act).first()
    assert (a.agreement_date, a.agreement_link) == (dt.date(2024, 6, 1), "link-b")


def test_register_fans_out_per_address_and_invoice(spark):
    cust = spark.createDataFrame([
        ("C1", "M1", "Asha", "9000000001", "A@x.com", "Resident", dt.date(2024, 1, 1)),
        ("C2", "", "Ravi", "D9000000002", "r@x.com", "Resident", None),
        ("C3", "M3", "Meera", "D9000000003", None, None, None),
    ], "customer_id string, member_id string, name string, mobile string, email string, resident_status string, "
       "agreement_date date")
    log = spark.createDataFrame([("a@x.com", SUBJ, "Response", "sent", T(2024, 6, 1))], LOG)
    addr = spark.createDataFrame([
        (1, "C1", "correspondence", "Pune", "411001", "Passport", "X", dt.date(2021, 1, 1), True),
        (2, "C1", "correspondence", "Mumbai", "400001", "aadhaar", "Y", dt.date(2021, 1, 1), True),
    ], "address_id long, customer_id string, address_type string, city string, postcode string, proof string, "
       "proof_ref string, proof_date date, is_active boolean")
    act = spark.createDataFrame([(1, "C1", 64, "M1", True, T(2024, 3, 1, 20), T(2024, 3, 1))],
                                "id long, customer_id string, category_id int, parameters string, "
                                "is_active boolean, created_at timestamp, last_updated_at timestamp")
    book = spark.createDataFrame([], "booking_id long, customer_id string, meeting_name string, "
                                     "created_at timestamp, start_time timestamp, is_cancelled boolean, "
                                     "is_rescheduled boolean")
    tx = spark.createDataFrame([("C1", "inv-1", True), ("C1", "inv-2", True), ("C1", None, True),
                                ("C1", "inv-3", False)],
                               "customer_id string, invoice_link string, is_active boolean")
    reg = register.member_register(cust, log, addr, act, book, tx, test_phones={"D9000000003": "Test user"})
    rows = reg.collect()
    c1 = [r for r in rows if r.customer_id == "C1"]
    assert len(c1) == 4  # two addresses x two active invoices
    assert {r.mail_status for r in c1} == {"Sent"} and {r.member_date for r in c1} == {dt.date(2024, 3, 1)}
    c3 = [r for r in rows if r.customer_id == "C3"]
    assert len(c3) == 1 and c3[0].mail_status == "Not Sent" and c3[0].account_status == "Deleted"
    assert c3[0].remark == "Test user" and c3[0].city is None
    assert not [r for r in rows if r.customer_id == "C2"]
