import re
from collections import Counter

from pyspark.sql import functions as F

from voltlake.llm.personal_data import GENERATORS, RULES, find_personal_data
from voltlake.llm.spans import only, written


def luhn(number):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return sum(v - 9 * (v > 9) for v in doubled) % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m[0])) <= 15),
}


def plain_spans(text):
    found = [(m.start(), i, m.end(), k) for i, (k, (p, ok)) in enumerate(PLAIN.items()) for m in re.finditer(p, text or "") if ok(m)]
    return ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(found))


# Addresses and numbers are made up for the test.
ODD = [
    None,
    "",
    "é🙂 a@b.co_x@d.ef x@b-c%d@e.f .@a.b a@b a@b. a@@b.c",
    "1.2.3.4.5.6.7.8 256.1.1.1 010.000.1.0001 1.2.3 9.9.9.99999999999999999999",
    "4111 1111 1111 1111 4111-1111-1111-1112 41111111111111114111111111111111 4111  1111",
    "+1 (555) 555-0100 +1 2 +12345678 +123456789012345 +1234567890123456 ++1 555 555 0100.",
    "7" * 20_000 + " " + "a" * 20_000 + " a@b.c " + "1 " * 5_000 + "+1" + " " * 5_000,
]


def rows_of(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "row_no bigint, text string")


def test_strict_spans_equal_a_plain_search(spark, docs, rows):
    texts = ODD + [t for _, t, *_ in rows]
    kinds = [r.kind for r in RULES]
    found = find_personal_data(rows_of(spark, texts)).select("row_no", written(only(F.col("spans"), kinds)))
    assert Counter(map(tuple, found.collect())) == Counter((i, plain_spans(t)) for i, t in enumerate(texts))
    assert find_personal_data(rows_of(spark, texts[:3]).limit(0)).count() == 0


def test_the_model_finds_mistyped_cards_in_a_cards_context(spark):
    texts, wrong = [], set()
    number = 4_000_000_000_000_000
    for i in range(1500):
        number += 7_919_000_017
        while luhn(str(number)) == (i % 100 == 0):  # one in a hundred has a wrong check digit
            number += 1
        if i % 100 == 0:
            wrong.add(i)
        texts.append(f"paid with card {number} today")
        texts.append(f"part {number % 10**9}/x in version list")
    found = find_personal_data(rows_of(spark, texts))
    extra = {r.row_no for r in found.filter(F.size(only(F.col("spans"), list(GENERATORS))) > 0).collect()}
    assert extra == {2 * i for i in wrong}


def test_thresholds_count_rare_contacts_among_many_numbers(spark):
    # Every twelfth address is broken but has the form of the others, so no threshold reaches the wanted precision.
    contacts = [f"write {'anna%03d@mail_.example' % i if i % 12 == 0 else 'an_na%03d@mail.example' % i} today" for i in range(200)]
    numbers = [" ".join(f"{n}/x" for n in range(start, start + 1000)) for start in range(1_000_000, 1_400_000, 1000)]
    found = find_personal_data(rows_of(spark, contacts + numbers))
    assert found.filter(F.size(only(F.col("spans"), list(GENERATORS))) > 0).count() == 0
    assert found.filter(F.size("spans") > 0).count() == 183
