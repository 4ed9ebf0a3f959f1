"""Personal data in texts: exact rules, plus candidates judged by boosted trees.

Rules find e-mail addresses, IP addresses, card numbers and phone numbers in their usual
form.  Looser generators also propose overlapping spans that people would read as
such data ("name (at) host (dot) org", "192.0[.]2[.]1", an IPv6 address, a card number parted by dots, a phone
number without country code).  Gradient-boosted trees judge those from their format and context.

The trees learn from the rules: spans that pass a rule's check are examples, spans that
look alike but fail it are counter-examples.  Each is also rewritten in looser forms where it stands, so
that the trees know these too.  What a rule checks (digit sums, ranges, the plus sign) is not among the
features; proposals must pass it before they are judged.  A held-out half of the examples calibrates, for each
kind, the least probability at which a proposal is right often enough to be redacted.
"""

from __future__ import annotations

import ipaddress
import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm import boosting
from cohortkit.llm.batches import map_columns, source_columns

KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
DIGITS = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ANY = re.compile(r"[0-9@\[(]")

# Proposals in looser forms.
DOT = r" ?(?:\.|[\[(](?:\.|dot|DOT)[\])]) ?"
LOOSE = (
    ("ip", re.compile(rf"(?<![0-9.])[0-9]{{1,3}}(?:{DOT}[0-9]{{1,3}}){{3}}(?![0-9]|\.[0-9])")),
    ("ip", re.compile(r"(?<![0-9A-Za-z:.])(?:[0-9A-Fa-f]{0,4}:){2,7}(?:[0-9]{1,3}(?:\.[0-9]{1,3}){3}|[0-9A-Fa-f]{0,4})(?![0-9A-Za-z:])")),
    ("card", re.compile(r"(?<![0-9])[0-9](?:[ ./_-]{0,3}[0-9]){11,18}(?![0-9])")),
    ("email", re.compile(r"\b[\w.+-]{1,64}+ ?(?:@|[\[(](?:at|AT)[\])]) ?[\w-]{1,64}(?: ?(?:\.|[\[(](?:dot|DOT)[\])]) ?[\w-]{1,64}){1,4}")),
    ("phone", re.compile(r"(?<![0-9+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-][0-9]{3,5}(?![0-9.-])")),
)

# Bounds of the training sample, and the share of right proposals that a threshold must keep.
SAMPLE_DOCUMENTS = 4000
SAMPLE_SPANS = 10_000
PRECISION = 0.95


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def rule_spans(text: str) -> list[tuple[int, int, int, bool]]:
    """Spans (start, kind number, end, passed the rule's check), each kind from left to right
    without overlap.  A span that fails is not searched again for a shorter one."""
    if not ANY.search(text):
        return []
    found, done = [], 0
    for m in DOMAIN.finditer(text):
        start = done + len(text[done:m.start()].rstrip(LOCAL_PART))
        done = m.start() + 1    # a later local part can't reach over this "@"
        if start < m.start():
            good = "." in m[0]
            found.append((start, 0, m.end(), good))
            done = m.end() if good else done
    for m in ADDRESS.finditer(text):
        found.append((m.start(), 1, m.end(), all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))))
    for m in DIGITS.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if len(digits) > 7:
            found.append((m.start(), 2, m.end(), 12 <= len(digits) <= 19 and _luhn(digits)))
    if "+" in text:
        for m in PHONE.finditer(text):
            found.append((m.start(), 3, m.end(), 9 <= sum(map(str.isdigit, m[0])) <= 15))
    return found


def plausible(kind: str, span: str) -> bool:
    """Whether a span in looser form passes the check of its kind's rule."""
    digits = re.sub(r"[^0-9]", "", span)
    if kind == "card":
        return 12 <= len(digits) <= 19 and _luhn(digits)
    if kind == "ip":
        try:
            return bool(ipaddress.ip_address(span if ":" in span else ".".join(str(int(n)) for n in re.findall("[0-9]+", span))))
        except ValueError:
            return False
    return True


def loose_spans(text: str) -> list[tuple[int, int, int]]:
    if not ANY.search(text):
        return []
    return [(m.start(), KINDS.index(kind), m.end()) for kind, form in LOOSE for m in form.finditer(text) if plausible(kind, m[0])]


def looser_forms(kind: str, span: str) -> list[str]:
    """A span that a rule looked at, as people write it to hide or to group it."""
    if kind == "email":
        return [span.replace("@", " (at) ").replace(".", " [dot] "), span.replace(".", "é.", 1)]
    if kind == "ip":
        numbers = [int(n[-5:]) for n in span.split(".")]
        # What fails as an address is often a version or a time.
        six = "2001:db8:{:x}:{:x}::{:x}:{:x}" if max(numbers) <= 255 else "{}:{}:{}"
        return [span.replace(".", "[.]"), six.format(*numbers)]
    if kind == "card":
        groups = re.findall("[0-9]{1,4}", re.sub("[^0-9]", "", span))
        return [".".join(groups), "  ".join(groups)]
    return []


def features(text: str, start: int, kind: int, end: int) -> list[float]:
    """Format of a span and the characters around it."""
    span, before, after = text[start:end].lstrip("+")[:256], text[max(0, start - 24):start], text[end:end + 12]
    groups = re.findall(r"[0-9]+", span) or [""]
    word = (before.split() or [""])[-1]
    return [kind, len(span), sum(map(str.isdigit, span)), sum(map(str.isalpha, span)), len(groups), len(groups[0]),
            len(groups[-1]), max(map(len, groups)), span.count(" "), span.count("-"), span.count("."), span.count("("), span.count(":"), span.count("["),
            before[-1:].isalnum(), after[:1].isalnum(), word[-1:] in (":", "=", '"'), word.istitle(),
            sum(map(str.isdigit, before)), sum(map(str.isdigit, after))]


@dataclass
class SpanModel:
    """Boosted trees and the least probability for each kind; without trees nothing is added."""
    trees: list = field(default_factory=list)
    least: dict[int, float] = field(default_factory=dict)

    def find(self, text: str) -> list[tuple[int, int, int, bool]]:
        """All spans as (start, kind number, end, found by a rule), in order."""
        sure = [s for s in rule_spans(text) if s[3]]
        open_spans = [s for s in loose_spans(text) if s[1] in self.least
                      and not any(a < s[2] and s[0] < b for a, _, b, _ in sure)] if self.least else []
        if open_spans:
            chance = boosting.probability(self.trees, np.array([features(text, *s) for s in open_spans], float))
            # Of overlapping proposals the likeliest stays.
            for p, (start, kind, end) in sorted(zip(-chance, open_spans)):
                if -p >= self.least[kind] and not any(a < end and start < b for a, _, b, rule in sure if not rule):
                    sure.append((start, kind, end, False))
        return sorted(sure)


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> SpanModel:
    """Fit the trees on spans of about ``SAMPLE_DOCUMENTS`` documents, chosen by a hash of their id."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    share = max(1, texts.count() // SAMPLE_DOCUMENTS)
    sample = texts.where(F.pmod(F.xxhash64("id"), F.lit(share)) == 0)

    def examples(ids: list, texts: list) -> dict:
        rows = []
        for t in texts:
            proposals = loose_spans(t)
            for a, k, b, good in rule_spans(t):
                if not good and any(k == kind and start <= a < end for start, kind, end in proposals):
                    continue    # a piece of what is to be judged
                rows.append((features(t, a, k, b), good))
                before = t[max(0, a - 40):a]
                rows += [(features(before + form + t[b:b + 20], len(before), k, len(before) + len(form)), good)
                         for form in looser_forms(KINDS[k], t[a:b])]
        return {"x": [x for x, _ in rows], "good": [g for _, g in rows]}

    rows = (map_columns(sample, examples, "x array<double>, good boolean")
            .orderBy(F.xxhash64("x"), "x", "good").limit(SAMPLE_SPANS).collect())
    if len({r.good for r in rows}) < 2:
        return SpanModel()
    x, y = np.array([r.x for r in rows]), np.array([r.good for r in rows], float)
    trees = boosting.fit(x[::2], y[::2])
    chance, held, kinds = boosting.probability(trees, x[1::2]), y[1::2], x[1::2, 0]
    least = {}
    for kind in range(len(KINDS)):
        order = np.argsort(-chance[kinds == kind], kind="stable")
        p, right = chance[kinds == kind][order], held[kinds == kind][order]
        good = np.flatnonzero(np.cumsum(right) >= PRECISION * np.arange(1, len(right) + 1))
        if len(good) and good[-1] >= 10:
            # Where all examples would do, so does anything likelier than not.
            least[kind] = max(0.5, float(p[good[-1]])) if good[-1] < len(p) - 1 else 0.5
    return SpanModel(trees, least)


def find_spans(docs: DataFrame, model: SpanModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, spans`` for every row; a span has ``kind``, ``start``, ``stop`` (code points, end
    exclusive) and ``by_rule``, in order of start and kind.  NULL and empty texts have none.
    Repeated rows and rows without an id are kept; other columns are not read."""
    def run(ids: list, texts: list) -> dict:
        return {"doc_id": ids, "spans": [[{"kind": KINDS[k], "start": a, "stop": b, "by_rule": rule}
                                          for a, k, b, rule in model.find(t)] for t in texts]}

    return map_columns(source_columns(docs, F.col(id_col).cast("long"), F.coalesce(F.col(text_col), F.lit(""))), run,
                       "doc_id long, spans array<struct<kind string, start int, stop int, by_rule boolean>>")


def redacted(text_col: str, model: SpanModel) -> Column:
    """The text with every span replaced by its kind, such as ``[email]``; NULL stays NULL."""
    def clean(text: str | None) -> str | None:
        if text is None:
            return None
        parts, done = [], 0
        for start, kind, end, _ in model.find(text):
            if end > done:
                parts += [text[done:max(start, done)]] + [f"[{KINDS[kind]}]"] * (start >= done)
                done = end
        return "".join([*parts, text[done:]])

    @F.pandas_udf("string")
    def run(texts: pd.Series) -> pd.Series:
        return texts.map(clean)

    return run(F.col(text_col))
