"""Personal data spans against plain regular expressions."""

from __future__ import annotations

import random
import re

from cohortree.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    out = []
    for k, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((m.start(), k, m.end(), m[0]))
    return sorted(out)


def test_standard_spans_equal_plain_patterns(spark):
    # Invented contact data and noise made of the characters that the formats use.
    rng = random.Random(8)
    texts = [None, "", "a@b.c_d@e.f", "a@b@c.de.", "x" * 60_000 + "@", "1" * 60_000, "1.2.3.4.5.6.7.8 0255.0.0.000 256.1.1.1", "+1 (743) 555-3824, 4737 0976-84299439",
             "\U0001f600é me@x.example.com 4737097684299439", "a@b" + ".c" * 20_000, "+1" + "(" * 20_000, "1 " * 20_000]
    texts += ["".join(rng.choice("ab@@..--+%_ 0123456789()4é") for _ in range(rng.randrange(200))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id long, text string, spans string").repartition(4)
    rows = personal_data.find_spans(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert [tuple(s) for s in r["standard"]] == plain_spans(texts[r["id"]])
        assert {tuple(s) for s in r["standard"]} <= {tuple(s) for s in r["spans"]}


def test_labelers_add_likely_spans_only(spark):
    # Invented contact data: the loose number is named as a phone, the other one stands inside a key.
    rows = [(i, f"mail me{i}@site.example.com or call +1 (743) 555-{1000 + i}, thanks") for i in range(60)]
    rows += [(100, "phone (743) 555-1234, thanks"), (101, "token=x4737-0976-8429-9431y"), (102, "contact me [at] site [dot] com")]
    got = {r["id"]: [s["found"] for s in r["spans"]] for r in personal_data.find_spans(spark.createDataFrame(rows, "id long, text string")).collect()}
    assert got[100] == ["(743) 555-1234"] and got[101] == [] and got[102] == ["me [at] site [dot] com"]


def test_redaction_and_empty_table(spark):
    # Invented contact data.
    text = "é a@b.example, +1 (743) 555-3824, 4737097684299439!"
    docs = spark.createDataFrame([(1, text), (2, "nothing"), (3, None)], "id long, text string")
    found = docs.join(personal_data.find_spans(docs), "id").select("id", personal_data.redact(docs["text"], "standard").alias("t"))
    assert dict(found.collect()) == {1: "é <EMAIL>, <PHONE>, <CARD>!", 2: "nothing", 3: None}
    assert personal_data.find_spans(docs.limit(0)).count() == 0
