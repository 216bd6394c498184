"""Find personal data: fixed patterns, and unsure finds judged by voting labelers.

E-mail addresses, IP addresses, card numbers and phone numbers in international
form are found by pattern alone. Spelled-out addresses, other numbers and names
are candidates: three labelers vote on each, by its format, by lists of known
names and codes, and by the words before it. No candidate has a true label.
Expectation-maximisation estimates from all votes how reliable each labeler is
and how likely each candidate is personal data. A naive Bayes classifier of
votes and shapes learns from these chances and decides.

A text is scanned once; its few matches are stored for the steps after that.
"""

from __future__ import annotations

from collections import defaultdict
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.llm.common import stored

# Possessive quantifiers and the checks before a match keep long runs of letters
# or digits from being read again from each of their characters.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CANDIDATES = {
    "mailbox": r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{2,64}+(?:\x20?[\[(]at[\])]\x20?|\x20at\x20)"
    r"[A-Za-z0-9-]{2,63}+(?:\x20?[\[(]dot[\])]\x20?|\x20dot\x20|\.)[A-Za-z]{2,12}+",
    "number": r"(?=[0-9+(])(?<![A-Za-z0-9+.])(?:[0-9]{4}(?:[\x20-][0-9]{4}){3}|[0-9]{12,19}"
    r"|(?:\+[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[\x20.-][0-9]{3,4}){1,2})(?![A-Za-z0-9%])",
    "person": r"(?=\p{Lu})(?<![\p{L}.-])\p{Lu}\p{Ll}++(?:\x20\p{Lu}\.)?(?:\x20\p{Lu}\p{Ll}++){1,2}(?!\p{L})",
}
KINDS = [*PATTERNS, *CANDIDATES]
NEEDED = {"email": "@", "mailbox": r"(?:\x20|[\[(])at(?:\x20|[\])]\x20?)[A-Za-z0-9-]{2,63}+(?:\x20?[\[(]dot|\x20dot|\.[A-Za-z])"}
"""What a text must hold somewhere for a slower pattern to be tried."""

GIVEN_NAMES = (
    "Adam Ahmed Alexander Ali Alice Amy Ana Andrea Andrew Angela Anna Anthony Antonio Barbara Benjamin Brian Carlos "
    "Carol Charles Charlotte Christian Christopher Claire Daniel David Deborah Dennis Diana Donald Edward Elena "
    "Elizabeth Emily Emma Eric Fatima Francesco Frank Gary George Giovanni Hannah Hans Heather Helen Henry Ivan Jack "
    "Jacob James Jane Jason Jean Jennifer Jessica Joan John Jonathan Jose Joseph Joshua Juan Julia Karen Katherine "
    "Kenneth Kevin Klaus Larry Laura Lauren Linda Lisa Lucas Luis Margaret Maria Marie Mark Martin Mary Matthew "
    "Megan Michael Michelle Mohammed Nancy Nicholas Nicole Oliver Olivia Pablo Patricia Patrick Paul Peter Pierre "
    "Rachel Rebecca Richard Robert Ronald Ryan Samuel Sandra Sarah Scott Sofia Sophie Stephen Steven Susan Thomas "
    "Timothy Victoria Walter William Wolfgang"
).split()
"""Common given names."""
OTHER_NAMES = (
    "The This That These Those New North South East West Saint Mount Lake River University Monday Tuesday Wednesday "
    "Thursday Friday Saturday Sunday January February March April May June July August September October November "
    "December United National International Royal Street Avenue"
).split()
"""Words that open names of other things than people."""
DOMAINS = "com org net edu gov info io co uk de fr es it nl eu ch at us ca au jp br".split()
"""Common top-level domains."""

_CODES = r"^(?:\+(?:1|7|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|(?:4|5[1-5]|2[2-7]|3[47]|6011|65)[0-9\x20-]{11,}$)"
"""Country codes of phone numbers and leading digits of card issuers."""
_GROUPED = r"^(?:\+[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[\x20.-][0-9]{4}$"
_DATE = r"^(?:19|20)[0-9]{2}[\x20.-]"

# For and against a candidate, by kind and labeler: patterns of the candidate, or of the words before it.
VOTERS = {
    "mailbox": {
        "format": (r"[\[(]at[\])]|\x20dot\x20", r"\x20at\x20[^ ]+$"),
        "list": (rf"(?i)[ .\])](?:{'|'.join(DOMAINS)})$", rf"(?i)[ .\])](?!(?:{'|'.join(DOMAINS)})$)[a-z]+$"),
        "context": (r"(?i)\b(?:e-?mail|mail|contact|write|reach|address)\b", r"(?i)\b(?:look|see|visit|more|shop|buy)\W*$"),
    },
    "number": {
        "format": (_GROUPED, _DATE),
        "list": (_CODES, r"^0{4}|^[0-9]{4}[\x20-][0-9]{4}$"),
        "context": (
            r"(?i)\b(?:phone|tel|telephone|telefon|mobile|cell|fax|call|whatsapp|sms|ssn|social security|passport)\b",
            r"(?i)\b(?:isbn|issn|order|invoice|item|page|pages|version|part|model|figure|price|id|no)\W*$",
        ),
    },
    "person": {
        "format": (r"\x20\p{Lu}\.\x20", r"(?:\x20\p{Lu}\p{Ll}++){3}"),
        "list": (rf"^(?:{'|'.join(GIVEN_NAMES)})\b", rf"\b(?:{'|'.join(OTHER_NAMES)})\b"),
        "context": (
            r"(?i)(?:\b(?:mr|mrs|ms|dr|prof|herr|frau|mme|sr|sra)\.?|\b(?:my name is|signed|regards,?|sincerely,?|dear))\s*$",
            r"(?i)\b(?:in|at|of|from|near|to)\s*$",
        ),
    },
}
MIN_CHANCE = 0.9
"""Chance from which a candidate counts as personal data."""
CONTEXT = 30
"""Characters before a candidate that labelers read."""

_FOUND = "array<struct<start:int,end:int,value:string,before:string>>"


def _located(text: Column, found: Column, pattern: str) -> Column:
    """Place, value and context of each match; ``found`` has their texts."""
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))

    def add(state: Column, lengths: Column) -> Column:
        start = state["at"] + lengths["gap"]
        # A list in a string, which is much cheaper to append to than an array.
        return F.struct((start + lengths["value"]).alias("at"), F.concat(state["starts"], start.cast("string"), F.lit(" ")).alias("starts"))

    lengths = F.zip_with(found, gaps, lambda v, g: F.struct(F.length(v).alias("value"), F.length(g).alias("gap")))
    listed = F.aggregate(lengths, F.struct(F.lit(0).alias("at"), F.lit("").alias("starts")), add, lambda s: F.rtrim(s["starts"]))
    matches = F.arrays_zip(F.split(listed, " ").cast("array<int>").alias("start"), found.alias("value"), gaps.alias("gap"))
    placed = F.transform(matches, lambda m: F.struct(
        m["start"].alias("start"), (m["start"] + F.length(m["value"])).alias("end"), m["value"].alias("value"),
        F.right(m["gap"], F.lit(CONTEXT)).alias("before"),
    ))
    return F.when(F.size(found) > 0, placed).otherwise(F.array().cast(_FOUND))


def _counts(kind: str, value: Column) -> Column:
    """Whether a match of a fixed pattern counts."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _vote(kind: str, voter: str, match: Column) -> Column:
    """1 for, -1 against, 0 undecided."""
    pro, con = VOTERS[kind][voter]
    seen = match["before"] if voter == "context" else match["value"]
    for_it, against = seen.rlike(pro), seen.rlike(con)
    if (kind, voter) == ("number", "format"):  # long numbers need a right check digit
        is_card = F.length(F.regexp_replace(seen, "[^0-9]", "")) >= 12
        for_it, against = for_it | is_card & _counts("card", seen), against | is_card & ~_counts("card", seen)
    return for_it.cast("int") - against.cast("int")


def _shape(kind: str, match: Column) -> list[Column]:
    value, before = match["value"], match["before"]
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    separators = F.array_join(F.transform(F.array(*map(F.lit, " -./(")), lambda s: F.when(F.contains(value, s), s).otherwise("")), "")
    opening = F.when(before.rlike(r"[\n.!?]\s*$|^$"), "sentence").when(before.rlike(r"[:#=]\s*$"), "field").otherwise("text")
    return [
        F.concat(F.lit("digits "), digits.cast("string")),
        F.concat(F.lit("separators "), separators),
        F.concat(F.lit("opening "), opening),
    ]


def scan(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with ``base``, spans found by pattern, and ``candidates``.

    Candidates overlap no base span and have at least one vote for them. A null
    or empty text has neither.
    """
    rows = docs.select(F.struct(*keep).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    patterns = PATTERNS | CANDIDATES

    def matches(kind: str) -> Column:
        found = F.regexp_extract_all("text", F.lit(patterns[kind]), F.lit(0))
        if kind in NEEDED:
            found = F.when(F.col("text").rlike(NEEDED[kind]), found).otherwise(F.array().cast("array<string>"))
        return found.alias(kind)

    rows = rows.select("*", *map(matches, patterns))
    rows = rows.select("row", *(_located(F.col("text"), F.col(k), p).alias(k) for k, p in patterns.items()))

    def span(kind: str, match: Column, *more: Column) -> Column:
        return F.struct(match["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), match["end"].alias("end"), *more)

    def certain(kind: str) -> Column:
        return F.transform(F.filter(kind, lambda m: _counts(kind, m["value"])), lambda m: span(kind, m))

    rows = rows.select("row", F.array_sort(F.concat(*map(certain, PATTERNS))).alias("base"), *CANDIDATES)

    def judged(kind: str) -> Column:
        def one(match: Column) -> Column:
            votes = F.array(*(_vote(kind, v, match) for v in VOTERS[kind]))
            return span(kind, match, votes.alias("votes"), F.array(*_shape(kind, match)).alias("shape"))

        free = F.filter(kind, lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
        return F.filter(F.transform(free, one), lambda c: F.array_contains(c["votes"], 1))

    return rows.select("row.*", "base", F.concat(*map(judged, CANDIDATES)).alias("candidates"))


def reliabilities(votes: dict[tuple[int, ...], int], passes: int = 100) -> dict[tuple[int, ...], float]:
    """Chance that a candidate is personal data, for every combination of votes.

    ``votes`` counts the candidates by combination. Every labeler is taken to be
    right more often than wrong until the votes say otherwise.
    """
    chances = {v: 1 / (1 + exp(-2 * sum(v))) for v in votes}
    for _ in range(passes):
        weight = {True: 1.0, False: 1.0}
        seen = defaultdict(lambda: 2.0)
        for v, n in votes.items():
            for true, part in ((True, n * chances[v]), (False, n * (1 - chances[v]))):
                weight[true] += part
                for labeler, vote in enumerate(v):
                    seen[true, labeler, vote] += part
        odds = {}
        for v in votes:
            odds[v] = log(weight[True] / weight[False])
            for labeler, vote in enumerate(v):
                for true, sign in ((True, 1), (False, -1)):
                    prior = 4.0 if vote == (1 if true else -1) else 0.0
                    odds[v] += sign * log((seen[true, labeler, vote] + prior) / (weight[true] + 10))
        chances = {v: 1 / (1 + exp(-max(-30.0, min(30.0, o)))) for v, o in odds.items()}
    return chances


def _features(candidate: Column) -> Column:
    votes = F.transform(candidate["votes"], lambda v, i: F.concat_ws(" ", F.lit("vote"), i, v))
    return F.concat(F.array(F.lit("")), votes, candidate["shape"])


def train(scanned: DataFrame) -> dict[str, float]:
    """Log odds of every feature, as ``rank feature``; the empty feature has those of the kind.

    Votes and shapes have few different values, so the Spark driver gets a
    small table whatever the number of candidates.
    """
    each = scanned.select(F.explode("candidates").alias("c"))
    counted = each.select("c.rank", "c.votes", F.explode(_features(F.col("c"))).alias("feature")).groupBy("rank", "votes", "feature").count()
    tables: dict[int, list] = defaultdict(list)
    for rank, votes, feature, count in counted.collect():
        tables[rank].append((tuple(votes), feature, count))
    weights = {}
    for rank, rows in tables.items():
        chances = reliabilities({v: n for v, feature, n in rows if not feature})
        seen: dict[str, list[float]] = defaultdict(lambda: [1.0, 1.0])
        for votes, feature, n in rows:
            seen[feature][0] += n * chances[votes]
            seen[feature][1] += n * (1 - chances[votes])
        yes, no = seen.pop("")
        weights[f"{rank} "] = log(yes / no)
        weights |= {f"{rank} {f}": log(a / (yes + 1)) - log(b / (no + 1)) for f, (a, b) in seen.items()}
    return weights


def classify(scanned: DataFrame, weights: dict[str, float], min_chance: float = MIN_CHANCE) -> DataFrame:
    """Replace ``candidates`` by ``spans``: the base spans and the candidates that pass, by start and kind."""
    known = F.from_json(F.lit("{" + ",".join(f'"{k}":{v!r}' for k, v in weights.items()) + "}"), "map<string,double>")

    def passes(c: Column) -> Column:
        odds = F.aggregate(
            _features(c), F.lit(0.0),
            lambda total, f: total + F.coalesce(F.try_element_at(known, F.concat_ws(" ", c["rank"], f)), F.lit(0.0)),
        )
        return odds >= log(min_chance / (1 - min_chance))

    added = F.transform(F.filter("candidates", passes), lambda c: F.struct(c["start"].alias("start"), c["rank"].alias("rank"), c["end"].alias("end")))
    return scanned.withColumn("spans", F.array_sort(F.concat("base", added))).drop("candidates")


def find(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row with ``base`` and ``spans``.

    Both are arrays of ``(start, rank, end)`` with places in code points, the
    end exclusive; ``rank`` is a place in :data:`KINDS`. The classifier learns
    from all rows given. Repeated rows each get their result.
    """
    scanned = stored(scan(docs, text, keep), "personal-data")
    return classify(scanned, train(scanned))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")
