"""Spans of personal data; all addresses and numbers here are made up for the tests."""

from __future__ import annotations

import random
import re

from cohortkit.llm import personal_data as pd_
from cohortkit.llm.personal_data import KINDS, SpanModel, find_spans, redacted, rule_spans, train

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text: str) -> list[tuple]:
    """The rules' definition, applied as it reads."""
    out = []
    for n, (kind, form) in enumerate(FORMS.items()):
        for m in re.finditer(form, text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            doubled = [d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits))]
            good = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else None,
                    "card": 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]
            if good:
                out.append((m.start(), n, m.end()))
    return sorted(out)


def test_rules_equal_their_definition():
    rng = random.Random(3)
    parts = ["a.b@c.de", "@", "x@y", ".", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "4111111111111112", "+1 (555) 010-9999",
             "+", "12", "-", " ", "é", "007", "a@b.c@d.e", "(", "word"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 9)))
        assert sorted((a, k, b) for a, k, b, good in rule_spans(text) if good) == plain(text), text


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "+1" * 100_000, "(1" * 100_000, "a@" * 100_000):
        SpanModel(least={0: 1.0, 3: 1.0}, trees=[0.0]).find(text)


def test_trees_add_proposals_and_keep_rule_spans(spark):
    rng = random.Random(4)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    rows = [(i, f"call +1 ({number(3)}) 555-{number(4)} now or mail u{i}@host.example.org today, part {number(9)}", "x")
            for i in range(400)] + [(400, "call (212) 555-0100 now", "x"), (401, None, "x"), (402, "", "x"), (None, "a@b.cd", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    model = train(docs)
    found = {r.doc_id: r.spans for r in find_spans(docs, model).collect()}
    assert len(found) == len(rows) and found[401] == found[402] == []
    assert [(s.kind, s.start, s.stop, s.by_rule) for s in found[400]] == [("phone", 5, 19, False)]
    assert [s.kind for s in found[0]] == ["phone", "email"] and all(s.by_rule for s in found[0])
    texts = {r.doc_id: r.t for r in docs.select("doc_id", redacted("text", model).alias("t")).collect()}
    assert texts[400] == "call [phone] now" and texts[401] is None and texts[None] == "[email]"


def test_looser_forms_of_every_kind_are_added(spark):
    """All of it is made up: card numbers are test numbers, addresses come from documentation ranges."""
    rng = random.Random(9)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    cards = ["4111 1111 1111 1111", "5500-0000-0000-0004", "3400 0000 0000 009", "6011000000000004"]

    def row(i: int, **given: str) -> str:
        part = {"email": f"u{i}.x@host{i}.example.org", "ip": f"{rng.choice(['192.0.2', '198.51.100'])}.{i % 250}", "card": rng.choice(cards),
                "phone": f"+1 ({number(3)}) 555-{number(4)}", "id": number(9)} | given
        return (f"mail: {part['email']}, from: {part['ip']}, card: {part['card']}, call: {part['phone']}; "
                f"release {number(4)}.{i}.0.{number(3)}, id {part['id']} seen by @u{i}")

    asked = [("email", "name@müller.example.de"), ("email", "name (at) example (dot) org"), ("ip", "192[.]0[.]2[.]7"), ("ip", "2001:db8::7:1"),
             ("card", "4111.1111.1111.1111"), ("card", "5500  0000  0000  0004"), ("phone", "(212) 555-0100"),
             ("id", "12:30:45"), ("id", "00:1a:2b:3c:4d:5e"), ("id", "4111.1111.1111.1112")]
    rows = [row(i) for i in range(400)] + [row(i, **{kind: span}) for i, (kind, span) in enumerate(asked, 400)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: r for r in find_spans(docs, train(docs)).join(docs, "doc_id").where("doc_id >= 400").collect()}
    for i, (kind, span) in enumerate(asked, 400):
        added = [(s.kind, found[i].text[s.start:s.stop]) for s in found[i].spans if not s.by_rule]
        assert added == ([(kind, span)] if kind != "id" else []), span


def test_no_examples_no_model(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert train(empty) == SpanModel() and find_spans(empty, SpanModel()).count() == 0
    assert set(KINDS) == set(FORMS) and pd_.PRECISION < 1
