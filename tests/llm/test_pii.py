"""Personal data against plain regular expressions and known check digits. All data is made up."""

import random
import re

from starmart.llm.pii import mask_personal_data, personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")),
            "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def base_spans(text):
    return [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text or "") if valid(k, m[0])]


def test_base_kinds_equal_plain_expressions(spark):
    r = random.Random(1)
    cards = ["4111 1111 1111 1111", "4111-1111-1111-1111", "378282246310005", "4111111111111112", "60110009901394241234567"]
    bits = [*cards, "a.b%c@d-e.fg", "x@y", "@", "a@b.c_d@e.f", ".", "-", "+", " ", " ", "é", "1", "22", "333", "1.2.3.4", "256.1.1.1",
            "0255.1.02.3.4.5.6.7", "+1 (555) 010-0199", "+44.20", "(", ")", "\n", "\U0001f600", "00"]
    texts = ["".join(r.choices(bits, k=r.randint(1, 25))) for _ in range(1500)] + [None, "", "9" * 20_000, "a" * 50_000, "+1" + "." * 20_000, "1 " * 9000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    for x in personal_data(docs).collect():
        found = [(s.kind, s.start, s.end) for s in x.spans if s.kind in PLAIN]
        assert found == base_spans(texts[x.doc_id]), texts[x.doc_id]


def test_added_kinds_need_checks_or_context(spark):
    texts = {"IBAN GB82 WEST 1234 5698 7654 32 ok": ["iban"], "DE89370400440532013000": ["iban"], "DE89370400440532013001": [],
             "call 555-010-0199 now": ["number"], "part 555-010-0199 now": [], "SSN: 078-05-1120": ["number"]}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {x.text: [s.kind for s in x.spans] for x in personal_data(docs).collect()}
    assert got == texts


def test_masking_keeps_rows_and_columns(spark):
    rows = [(1, "é mail x@y.de, +1 555 010 0199.", "s", 1), (2, None, None, None), (2, None, None, None), (3, "nothing", "x", 2),
            (None, "+4111 1111 1111 1111", "o", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, base int")
    out = mask_personal_data(docs)
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        [(1, "é mail [email], [phone].", "s", 1), *rows[1:4], (None, "+[card]", "o", 3)], key=str)
    assert mask_personal_data(docs.limit(0)).count() == 0 and personal_data(docs.limit(0)).count() == 0
