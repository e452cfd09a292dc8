"""Personal data against plain patterns, and what the model adds.  All addresses, numbers
and names are made up."""

import random
import re

from starforge.llm import personal_data

SCHEMA = "doc_id long, text string, kind string"
digits = lambda match: re.sub("[^0-9]", "", match)


def check_digit_is_right(number):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return sum(x - 9 if x > 9 else x for x in doubled) % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: all(int(part) <= 255 for part in m.split("."))),
    "card": (r"[0-9]([ -]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and check_digit_is_right(digits(m))),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
}


def plain_spans(text):
    found = [(m.start(), i, m.end()) for i, (pattern, valid) in enumerate(PLAIN.values())
             for m in re.finditer(pattern, text or "") if valid(m.group())]
    return ",".join(f"{list(PLAIN)[i]}:{start}:{end}" for start, i, end in sorted(found))


def test_proven_spans_equal_plain_patterns(spark):
    draw = random.Random(2)
    pieces = ["a", "b@", "@c", ".", "d.e", "1", "25", "256", ".3", "-", " ", "+", "+4", "(", ")", "é\U0001f600", "4111 1111 1111 1111", "_"]
    texts = ["".join(draw.choices(pieces, k=60)) for _ in range(600)]
    texts += ["a@b.c@d.e x@y.z_q@r.s", "1.2.3.4.5.6.7.8 000001.2.3.255", "4111-1111-1111-1111 4111 1111 1111 1112", "", None]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "to a@b.de", "x"), (3, texts[3], "again")]
    found = personal_data.personal_data_by_document(spark.createDataFrame(rows, SCHEMA), certainty=2.0).collect()
    assert len(found) == len(rows)
    assert all(r.spans == plain_spans("to a@b.de" if r.doc_id is None else texts[r.doc_id]) for r in found)


def test_long_texts_take_time_in_proportion(spark):
    texts = ["1" * 10**6, "a" * 10**6, "a@" * 10**5, "1." * 10**5 + "999", "+1((" * 10**5]
    found = personal_data.personal_data_by_document(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA))
    assert [r.n_ip for r in found.orderBy("doc_id").collect()] == [0, 0, 0, 25000, 0]


def test_phones_without_a_country_are_added(spark):
    draw = random.Random(3)
    number = lambda: f"({draw.randint(200, 999)}) {draw.randint(200, 999)}-{draw.randint(1000, 9999)}"
    texts = [f"please call us at {number()} today" if i % 10 == 0 else f"please call us at +1 {number()} today" if i % 2
             else f"a total of {draw.randint(10**9, 10**10)} and order {draw.randint(10**7, 10**8)}" for i in range(1000)]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r.spans for r in personal_data.personal_data_by_document(docs).collect()}
    assert all(found[i] == ("number:18:32" if i % 10 == 0 else "phone:18:35" if i % 2 else "") for i in range(1000))
    assert personal_data.personal_data_by_document(docs.limit(0)).count() == 0
