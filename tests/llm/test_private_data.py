"""Spans of personal data against plain regular expressions, on made-up texts."""

import hashlib
import random
import re

from starboard.llm.private_data import PLAIN, document_private_data, find_spans

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(number):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(number))) % 10 == 0


def plain_spans(text):
    found = []
    for number, (name, pattern) in enumerate(BASE.items()):
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            if (name == "email" or name == "ip" and max(map(int, match[0].split("."))) <= 255
                    or name == "card" and 14 <= len(digits) <= 19 and luhn(digits)
                    or name == "phone" and 10 <= len(digits) <= 15):
                found.append((match.start(), number, match.end(), name))
    return sorted(found)


def test_spans_equal_plain_expressions(spark):
    draw = random.Random(6)
    pieces = ["a@b.c", "x_y@q.org", "@", ".", "1.2.3.4", "300.1.2.3", "0001.2.3.255", "4111 1111-1111 1111",
              "4111111111111111", "5", "+1 (212) 555-0100", "+", " ", "-", "é\U0001f642", "_", "word", "\n", "99"]
    texts = [None, "", "x" * 2000, "1" * 2000, ".a" * 2000 + "@" + "a." * 2000, "a@b.c " * 3000,
             "4111111111111111, " * 2500]
    texts += ["".join(draw.choices(pieces, k=draw.randint(1, 14))) for _ in range(1500)]
    rows = [(k, text, k) for k, text in enumerate(texts)] + [(None, "a@b.c", 7)]
    found = find_spans(spark.createDataFrame(rows, "doc_id long, text string, spans int")).collect()
    assert len(found) == len(rows)
    for r in found:
        own = [(s.start, s.kind, s.end, s.name) for s in r.spans if s.name in PLAIN]
        assert own == plain_spans(r.text), (r.text or "")[:200]


def test_long_runs_take_no_longer_than_other_texts(spark):
    rows = [("x" * 3_000_000,), ("1" * 3_000_000,), (".a" * 10 ** 6 + "@" + "a." * 10 ** 6,)]
    found = find_spans(spark.createDataFrame(rows, "text string")).selectExpr("get(spans, 0).end AS end").collect()
    assert [r.end for r in found] == [None, None, 4 * 10 ** 6]


def test_checks_and_context_decide_on_the_other_kinds(spark):
    # Made-up numbers and keys; the accounts are the usual printed examples.
    texts = {
        "pay to GB82 WEST 1234 5698 7654 32 now": ["iban"],
        "pay to GB83 WEST 1234 5698 7654 32 now": [],
        "IBAN: DE89370400440532013000": ["iban"],
        "token = \"04dbebab91ab85687d33eeaaf9ac699e1188f962\"": ["secret"],
        "commit 04dbebab91ab85687d33eeaaf9ac699e1188f962, key": [],
        "my ssn is 078-05-1120": ["ssn"], "part 078-05-1120 is out of stock": [],
    }
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.text: [s.name for s in r.spans] for r in find_spans(docs).collect()} == texts


def test_report_of_a_table(spark, tmp_path):
    text = "a@b.c 1.2.3.4 token = \"04dbebab91ab85687d33eeaaf9ac699e1188f962\" x@y.org"
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in document_private_data(spark, str(tmp_path)).collect()}
    plain = "email:0:5,ip:6:13,email:65:72"
    assert tuple(found[1])[1:] == (2, 1, 0, 0, hashlib.sha256(plain.encode()).hexdigest(),
                                   "email:0:5,ip:6:13,secret:23:63,email:65:72")
    assert tuple(found[2])[1:] == (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")


def test_context_raises_the_score(spark):
    docs = spark.createDataFrame([("call +1 212 555 0100",), ("or +1 212 555 0100",)], "text string")
    with_word, without = [r.spans[0].score for r in find_spans(docs).collect()]
    assert with_word > without
    assert find_spans(docs.limit(0)).count() == 0
