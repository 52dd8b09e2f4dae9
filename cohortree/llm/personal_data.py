"""Personal data in texts: exact formats, plus spans that weak labelers agree on.

E-mail addresses, IP addresses, payment card numbers and phone numbers in
their usual formats are always reported.  Looser candidates (written-out
addresses, numbers without a country code or with a wrong check digit) are
judged by labelers that each know a little: a format check, lists of known
prefixes and endings, and two that look at the words and characters around.
Expectation-maximisation estimates from all candidates how far each labeler can be
trusted, and the resulting probabilities train a classifier for single spans.

All work on texts is done by Spark's own functions.  The driver only sees how often
each combination of votes occurs, ``3 ** 4`` numbers at most.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortree.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
LOCAL, DOMAIN = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
#: Formats of each kind.  A long run of characters is entered only at its start, so no text takes quadratic time.
FORMATS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@{DOMAIN}++(?:\.{DOMAIN}++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE_FORMATS = {
    "email": rf"(?<!{LOCAL}){LOCAL}++ ?[\[(]at[\])] ?{DOMAIN}++(?: ?(?:[\[(]dot[\])]|\.) ?{DOMAIN}++)++",
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "card": r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){3}(?![0-9])",
    "phone": r"(?<![0-9+])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
}
#: A character that every match of a kind holds; texts without it are not searched.
NEEDS = {"email": "@", "ip": "[0-9]", "card": "[0-9]", "phone": r"\+[0-9]"}
IP_PARTS = r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?|)(?:\.|$)){4}$"
#: Known endings of mail domains, card issuers' first digits and phone prefixes.
KNOWN = {
    "email": (
        r"\b(?:com|org|net|edu|gov|mil|int|info|biz|name|io|ai|app|dev|co|me|tv|eu|uk|ie|de|at|ch|li|fr|be|lu|nl|es|pt|it|gr|se|no|dk|fi|is|"
        r"pl|cz|sk|hu|ro|bg|hr|si|rs|ee|lv|lt|ua|ru|tr|il|us|ca|mx|br|ar|cl|pe|au|nz|jp|kr|cn|tw|hk|sg|my|id|th|vn|ph|in|pk|za|ng|ke|eg|ma)$"),
    "ip": r"^(?:2[0-9a-f]{3}:|(?!0|10\.|127\.)[0-9]{1,3}\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^(?:\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[235689][0-9]{2})|\(?[2-9])",
}
ABOUT_PEOPLE = r"(?i)\b(?:e-?mail|mail|contact|phone|tel|mobile|call|fax|card|visa|credit|host|server|ip|address)\b"
ABOUT_THINGS = r"(?i)\b(?:version|token|key|hash|id|isbn|order|serial|invoice|sku|part)\b"
CONTEXT_CHARS = 30
SPAN = "array<struct<start:int,kind:int,end:int,found:string>>"
LAST_PLACE = (1 << 31) - 1
LARGER = lambda a, b: F.greatest(a, b)
#: Numbers that are merged one by one, and characters in a block of text.
RUN, BLOCK_CHARS = 128, 1024
CANDIDATES = f"array<struct<span:{SPAN[6:-1]},before:string,after:string>>"
VOTES = ("format_vote", "list_vote", "words_vote", "edges_vote")
FEATURES = ("is_email", "is_ip", "is_card", "is_phone", "strict", "separated", "own_word", "named", "near_things")
MIN_PROBABILITY = 0.9


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each number, ``merge`` of all numbers before it, starting from 0.

    Runs of numbers are merged first, and then the runs, so long lists take little more than linear time.
    """
    merged = lambda numbers, count: F.aggregate(F.slice(numbers, F.lit(1), count), F.lit(0), merge)
    runs = lambda x: F.transform(F.sequence(F.lit(1), F.greatest(F.size(x), F.lit(1)), F.lit(RUN)), lambda i: F.slice(x, i, RUN))
    totals = lambda parts: F.transform(parts, lambda part: F.aggregate(part, F.lit(0), merge))
    within = lambda part, before: F.transform(part, lambda _, i: merge(before, merged(part, i)))
    return _let(values, lambda x: _let(runs(x), lambda parts: _let(totals(parts), lambda sums: F.flatten(
        F.zip_with(parts, F.transform(sums, lambda _, i: merged(sums, i)), within)))))


def _blocks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))


def _cut(blocks: Column, begin: Column, end: Column) -> Column:
    """The characters from ``begin`` to ``end`` of a text in blocks.  Reaching into the whole text would count its characters each time."""
    first = F.floor(begin / BLOCK_CHARS).cast("int")
    near = F.array_join(F.slice(blocks, first + 1, F.floor(end / BLOCK_CHARS).cast("int") - first + 1), "")
    return F.substring(near, begin - first * BLOCK_CHARS + 1, end - begin)


def _located(text: Column, pattern: str, kind: int) -> Column:
    """All matches of ``pattern`` with their places: the text between matches gives the offsets."""
    steps = F.filter(F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, found: F.struct(F.length(gap).alias("gap"), F.length(found).alias("length"), found.alias("found"))), lambda s: s["found"].isNotNull())

    def place(step: Column, before: Column) -> Column:
        start = before + step["gap"]
        return F.struct(start.alias("start"), F.lit(kind).alias("kind"), (start + step["length"]).alias("end"), step["found"].alias("found"))

    return _let(steps, lambda s: F.zip_with(s, _running(F.transform(s, lambda x: x["gap"] + x["length"]), lambda a, b: a + b), place))


def _passes(kind: str) -> Callable[[Column], Column]:
    """The check that a match must pass to count as a standard format."""
    digits = lambda span: F.regexp_replace(span["found"], "[^0-9]", "")
    return {
        "email": lambda span: F.lit(True),
        "ip": lambda span: span["found"].rlike(IP_PARTS),
        "card": lambda span: F.length(digits(span)).between(12, 19) & F.call_function("luhn_check", digits(span)),
        "phone": lambda span: F.length(digits(span)).between(9, 15),
    }[kind]


def standard_spans(text: Column) -> Column:
    """Spans in standard formats, by start and then kind.  Matches that fail their check are dropped."""
    none = F.array().cast(SPAN)
    found = [F.when(text.rlike(NEEDS[kind]), F.filter(_located(text, FORMATS[kind], i), _passes(kind))).otherwise(none)
             for i, kind in enumerate(KINDS)]
    return F.array_sort(F.concat(*found))


def _loose_spans(text: Column, standard: Column) -> Column:
    """Candidates in loose formats that overlap no standard span."""
    found = [_located(text, LOOSE_FORMATS[kind], i) for i, kind in enumerate(KINDS)]
    mark = lambda is_open: lambda s: F.struct(s["start"].alias("start"), F.lit(is_open).alias("open"), s.alias("span"))

    def apart(both: Column) -> Column:
        # In order of their starts, a candidate must begin after all standard spans before it and end before the next one.
        reached = _running(F.transform(both, lambda s: F.when(s["open"], 0).otherwise(s["span"]["end"])), LARGER)
        room = _running(F.transform(F.reverse(both), lambda s: F.when(s["open"], 0).otherwise(LAST_PLACE - s["start"])), LARGER)
        limits = F.zip_with(reached, F.reverse(room), lambda a, b: F.struct(a.alias("from"), (LAST_PLACE - b).alias("to")))
        kept = F.zip_with(both, limits, lambda s, limit: F.when(s["open"] & (s["start"] >= limit["from"]) & (s["span"]["end"] <= limit["to"]), s["span"]))
        return F.filter(kept, lambda s: s.isNotNull())

    free = _let(F.array_sort(F.concat(F.transform(standard, mark(False)), F.transform(F.concat(*found), mark(True)))), apart)
    return F.when(text.rlike(r"[0-9]{3}|[\[(]at[\])]|:[0-9A-Fa-f]{1,4}:"), free).otherwise(F.array().cast(SPAN))


def _by_kind(kind: Column, values: dict[str, Column]) -> Column:
    return reduce(lambda rest, i: F.when(kind == i, values[KINDS[i]]).otherwise(rest), range(len(KINDS)), F.lit(False))


def _judged(candidate: Column, standard: Column) -> dict[str, Column]:
    """The labelers' votes on a candidate (1 for, -1 against, 0 none) and the classifier's features."""
    found, kind, before, after = candidate["span"]["found"], candidate["span"]["kind"], candidate["before"], candidate["after"]
    digits = F.regexp_replace(found, "[^0-9]", "")
    right_format = {
        "email": found.rlike(r"[.\])] ?[A-Za-z]{2,24}$"), "ip": F.lit(True),
        "card": F.call_function("luhn_check", digits), "phone": F.length(digits).between(9, 15)}
    listed = {k: F.when(F.lit(k == "card"), digits).otherwise(found).rlike(KNOWN[k]) for k in KINDS}
    own_word = before.rlike(r"(?:^|[\s(,;:<\[])$") & after.rlike(r"^(?:$|[\s),;:.!?>\]])")
    named, things = before.rlike(ABOUT_PEOPLE), before.rlike(ABOUT_THINGS)
    vote = lambda condition: F.when(condition, 1).otherwise(-1)
    votes = (vote(_by_kind(kind, right_format)), vote(_by_kind(kind, listed)), F.when(named, 1).when(things, -1).otherwise(0), vote(own_word))
    features = (*[kind == i for i in range(len(KINDS))], standard, found.rlike("[ ()-]"), own_word, named, things)
    return dict(zip(VOTES, votes, strict=True)) | {name: x.cast("double") for name, x in zip(FEATURES, features, strict=True)}


def label_probabilities(counts: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that a span is personal data for each combination of votes, by expectation-maximisation.

    Labelers are taken as independent given the truth.  They start out as
    mildly reliable, and small added counts keep rare votes from becoming certain.
    """
    kinds = (1, 0, -1)
    trust = [{True: {1: 0.6, 0: 0.25, -1: 0.15}, False: {1: 0.15, 0: 0.25, -1: 0.6}} for _ in next(iter(counts), ())]
    prior, result = 0.5, {}
    for _ in range(rounds):
        for votes in counts:
            yes, no = (math.prod([share, *(t[truth][v] for t, v in zip(trust, votes, strict=True))]) for truth, share in ((True, prior), (False, 1 - prior)))
            result[votes] = yes / (yes + no)
        total = sum(counts.values())
        true = sum(n * result[v] for v, n in counts.items())
        prior = (true + 1) / (total + 2)
        for j, t in enumerate(trust):
            for truth, mass in ((True, true), (False, total - true)):
                held = {k: sum(n * (result[v] if truth else 1 - result[v]) for v, n in counts.items() if v[j] == k) for k in kinds}
                start = {1: 6, 0: 2.5, -1: 1.5} if truth else {1: 1.5, 0: 2.5, -1: 6}
                t[truth] = {k: (held[k] + start[k]) / (mass + 10) for k in kinds}
    return result


def _classifier(judged: DataFrame) -> list[float] | None:
    """Weights of the features and, last, the offset, trained on the labelers' combined opinion; None without candidates."""
    patterns = judged.groupBy(*VOTES, *FEATURES).count()
    counts = {tuple(r[:4]): r[4] for r in patterns.groupBy(*VOTES).agg(F.sum("count")).collect()}
    if not counts:
        return None
    opinion = F.coalesce(*[F.when(reduce(Column.__and__, [F.col(c) == v for c, v in zip(VOTES, votes, strict=True)]), F.lit(p))
                           for votes, p in label_probabilities(counts).items()])
    weighted = patterns.withColumn("p", opinion).select(*FEATURES, F.explode(F.array(
        F.struct(F.lit(1.0).alias("truth"), (F.col("count") * F.col("p")).alias("weight")),
        F.struct(F.lit(0.0).alias("truth"), (F.col("count") * (1 - F.col("p"))).alias("weight")))).alias("row")).select(*FEATURES, "row.*")
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(stored(weighted.coalesce(1), "opinions"))
    model = LogisticRegression(labelCol="truth", weightCol="weight", regParam=0.001, maxIter=30).fit(rows)
    return [*map(float, model.coefficients), float(model.intercept)]


def _candidates(text: Column) -> Column:
    """``standard`` spans of a text, and these (``sure``) and the loose ones (``open``) in their context."""
    def in_context(spans: Column) -> Column:
        return F.when(F.size(spans) > 0, _let(_blocks(text), lambda blocks: F.transform(spans, lambda s: F.struct(
            s.alias("span"), _cut(blocks, F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0)), s["start"]).alias("before"), _cut(blocks, s["end"], s["end"] + 1).alias("after")))))

    return _let(standard_spans(text), lambda standard: _let(_loose_spans(text, standard), lambda loose: F.struct(
        standard.alias("standard"), in_context(standard).alias("sure"), in_context(loose).alias("open"))))


def _all_spans(found: Column, weights: list[float] | None) -> Column:
    """The standard spans and those loose ones that the classifier takes for personal data."""
    if weights is None:
        return found["standard"]

    def likely(candidate: Column) -> Column:
        features = _judged(candidate, F.lit(False))
        return sum((features[c] * w for c, w in zip(FEATURES, weights, strict=False)), F.lit(weights[-1])) >= math.log(MIN_PROBABILITY / (1 - MIN_PROBABILITY))

    added = F.transform(F.filter(F.coalesce(found["open"], F.array().cast(CANDIDATES)), likely), lambda c: c["span"])
    return F.when(F.size(added) > 0, F.array_sort(F.concat(found["standard"], added))).otherwise(found["standard"])


def _trained(found: DataFrame) -> list[float] | None:
    """The classifier's weights, learned from the candidates of all rows."""
    candidates = found.select(F.lit(True).alias("standard"), F.explode("found.sure").alias("candidate")).union(
        found.select(F.lit(False), F.explode("found.open")))
    return _classifier(candidates.select(*[x.alias(name) for name, x in _judged(F.col("candidate"), F.col("standard")).items()]))


def find_spans(docs: DataFrame) -> DataFrame:
    """``id, standard, spans`` for each row of ``docs`` (``id``, ``text``); null texts count as empty.

    Both are arrays of ``start, kind, end, found`` by start and kind: ``kind`` numbers
    ``KINDS``, places count code points and ``end`` is exclusive.  ``spans`` holds the standard ones and
    those that the classifier adds.  ``id`` is only handed on: it can be null or repeated.
    """
    found = stored(docs.select("id", _candidates(F.coalesce("text", F.lit(""))).alias("found")), "candidates")
    return found.select("id", "found.standard", _all_spans(F.col("found"), _trained(found)).alias("spans"))


def redacted(docs: DataFrame) -> Column:
    """``text`` of ``docs`` without its personal data, null where there is none.

    The classifier learns from all rows.  Texts are then searched again where they are, which is cheaper than
    bringing them together with the spans found before.
    """
    text = F.coalesce("text", F.lit(""))
    weights = _trained(stored(docs.select(_candidates(text).alias("found")), "candidates"))
    return _let(_let(_candidates(text), lambda found: _all_spans(found, weights)), lambda spans: F.when(F.size(spans) > 0, redact(text, spans)))


def redact(text: Column, spans: Column | str) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans become one."""
    names = F.array(*[F.lit(f"<{k.upper()}>") for k in KINDS])

    spans = F.col(spans) if isinstance(spans, str) else spans
    ends = F.transform(spans, lambda s: s["end"])

    def replaced(blocks: Column) -> Column:
        parts = F.zip_with(spans, _running(ends, LARGER), lambda s, at: F.when(s["start"] < at, "").otherwise(
            F.concat(_cut(blocks, at, s["start"]), names[s["kind"]])))
        return F.concat(F.array_join(parts, ""), _cut(blocks, F.coalesce(F.array_max(ends), F.lit(0)), F.length(text)))

    return _let(_blocks(text), replaced)
