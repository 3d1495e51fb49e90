"""Personal data in texts, by weak supervision.

Patterns propose spans: e-mail and IP addresses, card and phone numbers, the
strict forms and looser ones. Labelers vote on each span: its form, gazetteers
of endings, issuers and area codes, and words around it. Expectation
maximisation estimates from all votes of the corpus how reliable each labeler
is, with no labels given, and a logistic span classifier is trained on the
outcome. Strict forms are always reported, looser ones if they are well formed
and the classifier accepts them.

Texts are processed with DataFrame functions only. The votes of all spans are
counted by pattern, of which there are at most 32 for each kind; only these
counts reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cambio.llm.stored import stored

KINDS = ["email", "ip", "card", "phone"]

# A match starts where its run of characters starts, or where the match before ended; so no run is scanned twice.
_EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
# Looser forms: an address with its signs spelled out, and a national number.
_SPELLED = r"\b[A-Za-z0-9._%+-]{1,64}\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]{1,63}(?:\x20?[(\[]dot[)\]]\x20?[A-Za-z0-9-]{1,63}){1,8}"
_NATIONAL = r"(?<![0-9+.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9.-])"

#: Gazetteers: usual endings of addresses, first digits of card issuers, codes of countries and areas.
_KNOWN = [r"(?i)(?:\.|dot[)\]]\x20?)(?:com|org|net|edu|gov|io|info|de|fr|es|uk|eu)$", r"^(?:10|127|172|192|8|1)\.",
          r"^(?:4|5[1-5]|3[47]|6011|2[2-7])", r"^(?:\+(?:1|33|34|44|49)\b|\(?[2-9](?!11)[0-8][0-9])"]
#: What a well-formed span of each kind has, in strict and looser forms alike: an ending in letters, or a number that can be dialled.
_FORM = [r"[A-Za-z]{2,}$", r"^[1-9]", r"^[1-9]", r"^(?:\+[1-9]|\(?[2-9][0-9]{2}[).-]\x20?[2-9](?!11))"]
#: Words before a span that speak for its kind.
_CONTEXT = [r"(?i)\b(?:e-?mail|mail|contact|write)\b", r"(?i)\b(?:ip|host|server|address)\b",
            r"(?i)\b(?:card|visa|mastercard|credit|payment)\b", r"(?i)\b(?:phone|tel|call|mobile|fax)\b"]
CONTEXT_CHARS = 40
#: Matches placed before their list is put aside; lists are copied as they grow.
_BLOCK = 256
VOTES = ["form", "known", "context", "alone"]
#: Votes that a labeler is taken to get right before any are counted, and for how many spans.
PRIOR, PRIOR_SPANS = 0.7, 10.0
_SPAN = "array<struct<kind:int,start:int,end:int,strict:boolean,form:boolean,known:boolean,context:boolean,alone:boolean>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to a value that is computed once, not once for each element that ``use`` visits."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def matches(text: Column, pattern: str) -> Column:
    """All matches with their start (code points), text and up to CONTEXT_CHARS characters before them.

    They are placed by the pieces that the pattern leaves between them, in blocks, so that the time grows with the text.
    """
    pairs = _once(F.split(text, pattern, -1), lambda gaps: F.transform(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m, i: F.struct(F.get(gaps, i).alias("gap"), m.alias("text"))))
    blocks = _once(pairs, lambda p: F.transform(
        F.sequence(F.lit(0), F.size(p), F.lit(_BLOCK)), lambda first: F.slice(p, first + 1, F.lit(_BLOCK))))
    item = "struct<start:int,text:string,before:string>"
    last = lambda *parts: F.right(F.concat(*parts), F.lit(CONTEXT_CHARS))

    def state(at: Column, tail: Column, out: Column) -> Column:
        return F.struct(at.alias("at"), tail.alias("tail"), out.alias("out"))

    def place(a: Column, x: Column) -> Column:
        start, before = a["at"] + F.char_length(x["gap"]), last(a["tail"], x["gap"])
        return state(start + F.char_length(x["text"]), last(before, x["text"]), F.array_append(
            a["out"], F.struct(start.alias("start"), x["text"].alias("text"), before.alias("before"))))

    def place_block(a: Column, block: Column) -> Column:
        return _once(F.aggregate(block, state(a["at"], a["tail"], F.array().cast(f"array<{item}>")), place),
                     lambda b: state(b["at"], b["tail"], F.array_append(a["out"], b["out"])))

    return F.flatten(F.aggregate(blocks, state(F.lit(0), F.lit(""), F.array().cast(f"array<array<{item}>>")), place_block, lambda a: a["out"]))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The check digit rule of card numbers; for at most 19 digits."""
    size = F.char_length(digits)

    def value(i: Column) -> Column:
        d = F.substring(digits, size - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, d).when(d > 4, d * 2 - 9).otherwise(d * 2)

    return F.aggregate(F.sequence(F.lit(0), size - 1), F.lit(0), lambda a, i: a + value(i)) % 10 == 0


def _spans(text: Column, kind: int, pattern: str, worth: Column, valid, strict: bool) -> Column:
    """Matches of one pattern with their votes; ``worth`` is a cheap test that a text can match at all."""
    def judge(m: Column) -> Column:
        end = m["start"] + F.char_length(m["text"])
        before = m["before"]
        return F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), end.alias("end"),
                        F.lit(strict).alias("strict"), m["text"].rlike(_FORM[kind]).alias("form"), m["text"].rlike(_KNOWN[kind]).alias("known"),
                        before.rlike(_CONTEXT[kind]).alias("context"), (~before.rlike(r"[\p{L}\p{N}]$")).alias("alone"))

    return F.when(worth, F.transform(F.filter(matches(text, pattern), lambda m: valid(m["text"])), judge)).otherwise(
        F.array().cast(_SPAN))


def propose(docs: DataFrame) -> DataFrame:
    """doc_id, and strict and looser spans with their votes, for every row of ``docs`` (doc_id, text)."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    text = F.col("text")
    between = lambda m, a, b: F.char_length(_digits(m)).between(a, b)
    always = lambda m: F.lit(True)
    numbers = text.rlike(r"[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9]")
    strict = F.concat(
        _spans(text, 0, _EMAIL, text.contains("@"), always, True),
        _spans(text, 1, _IP, text.rlike(r"[0-9]\.[0-9]"), lambda m: m.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"), True),
        _spans(text, 2, _CARD, numbers, lambda m: F.when(between(m, 12, 19), passes_luhn(_digits(m))).otherwise(False), True),
        _spans(text, 3, _PHONE, text.contains("+"), lambda m: between(m, 9, 15), True))
    loose = F.concat(
        _spans(text, 0, _SPELLED, text.rlike(r"[(\[]at[)\]]"), always, False),
        _spans(text, 3, _NATIONAL, text.rlike(r"[0-9]{3}[.-][0-9]{4}"), always, False))
    return texts.select("doc_id", strict.alias("strict"), loose.alias("loose")).select(
        "doc_id", "strict", F.filter("loose", lambda x: ~F.exists(
            "strict", lambda s: (s["start"] < x["end"]) & (x["start"] < s["end"]))).alias("loose"))


def estimate_reliability(patterns: list[tuple[int, tuple[bool, ...], int]], rounds: int = 50) -> dict:
    """Chance that spans of a (kind, votes) pattern are personal data, by expectation maximisation.

    patterns: kind, votes and number of spans. Each labeler of a kind has a rate
    of votes for true and for false spans, both starting from PRIOR.
    """
    chance = {}
    for kind in {k for k, _, _ in patterns}:
        own = [(v, n) for k, v, n in patterns if k == kind]
        rates = [[PRIOR, 1 - PRIOR] for _ in VOTES]
        share = 0.5
        for _ in range(rounds):
            for v, _ in own:
                yes, no = share, 1 - share
                for vote, (true, false) in zip(v, rates):
                    yes, no = yes * (true if vote else 1 - true), no * (false if vote else 1 - false)
                chance[kind, v] = yes / (yes + no)
            true = sum(n * chance[kind, v] for v, n in own)
            every = sum(n for _, n in own)
            share = (true + PRIOR_SPANS / 2) / (every + PRIOR_SPANS)
            for k in range(len(VOTES)):
                yes = sum(n * chance[kind, v] for v, n in own if v[k])
                no = sum(n * (1 - chance[kind, v]) for v, n in own if v[k])
                rates[k] = [(yes + PRIOR * PRIOR_SPANS) / (true + PRIOR_SPANS),
                            (no + (1 - PRIOR) * PRIOR_SPANS) / (every - true + PRIOR_SPANS)]
    return chance


def train_classifier(patterns: list[tuple[int, tuple[bool, ...], int]], steps: int = 400) -> list[list[float]]:
    """Weights of the labelers and a constant for each kind: logistic regression on the estimated chances."""
    chance = estimate_reliability(patterns)
    weights = [[0.0] * (len(VOTES) + 1) for _ in KINDS]
    for kind, w in enumerate(weights):
        own = [((*map(float, v), 1.0), n, chance[k, v]) for k, v, n in patterns if k == kind]
        every = sum(n for _, n, _ in own)
        for _ in range(steps):
            slope = [0.0] * len(w)
            for x, n, p in own:
                miss = n / every * (p - 1 / (1 + math.exp(-sum(a * b for a, b in zip(w, x)))))
                slope = [s + miss * f for s, f in zip(slope, x)]
            w[:] = [a + 2 * s - 0.002 * a for a, s in zip(w, slope)]
    return weights


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every row of ``docs`` (doc_id, text); null texts count as empty.

    Returns doc_id; n_email, n_ip, n_card and n_phone, the strict spans of each
    kind; base_sha256, a digest of them; and spans, strict and accepted looser
    ones, as kind:start:end in code points, sorted by start and kind.
    """
    proposed = stored(propose(docs), "spans")
    votes = F.struct("x.kind", *(f"x.{v}" for v in VOTES))
    counted = proposed.select(F.explode(F.concat("strict", "loose")).alias("x")).groupBy(votes.alias("p")).agg(
        F.count(F.lit(1)).alias("n")).collect()
    weights = train_classifier(sorted((r["p"][0], tuple(r["p"][1:]), r["n"]) for r in counted))

    table = F.array(*(F.array(*map(F.lit, w)) for w in weights))
    logit = lambda x: sum((x[v].cast("double") * F.get(F.get(table, x["kind"]), F.lit(i)) for i, v in enumerate(VOTES)),
                          F.get(F.get(table, x["kind"]), F.lit(len(VOTES))))
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        order = F.array_sort(F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end"))))
        return F.array_join(F.transform(order, lambda x: F.concat_ws(
            ":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ",")

    number = lambda k: F.size(F.filter("strict", lambda x: x["kind"] == k)).cast("bigint")
    return proposed.select(
        "doc_id", *(number(k).alias(f"n_{name}") for k, name in enumerate(KINDS)),
        F.sha2(listed(F.col("strict")).cast("binary"), 256).alias("base_sha256"),
        listed(F.concat("strict", F.filter("loose", lambda x: x["form"] & (logit(x) > 0)))).alias("spans"))
