"""Personal data in texts: known kinds by form, and further identifiers by their context.

Emails, IP addresses, card and phone numbers are found by pattern and checked. They then
serve as seeds: the last one, two and three words before an entity and the word after it are
lexical patterns, and patterns and values form a graph. A pattern's score is the trust in the
values next to it, over all places where its words stand in the corpus; a value is as
trustworthy as its best pattern. So "number is" can be reliable although "is" is not. After a
few rounds, identifiers next to reliable patterns are reported as well.

Everything is a DataFrame expression; only seeds, candidates and the counts of words that may
be patterns are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gazelake.llm.tables import stored

# Loops are possessive where the next character can't belong to them, and a search starts at
# the first character of a run only: the same matches, in linear time on very long words.
_LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A word of five characters or more that has a digit: what an identifier may look like.
CANDIDATE = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{5,}+"
DISCOVERED = "identifier"
#: Keys and tokens are known by their shape at first: long, with letters and digits, and hardly a character twice in a row.
SECRET = r"^(?=.*[0-9].*[0-9].*[0-9])(?=.*[A-Za-z].*[A-Za-z].*[A-Za-z])(?!.*(.)\1\1)[A-Za-z0-9_-]{16,}$"
SECRET_CHARACTERS = 8
MIN_SCORE = 0.5
MIN_VALUES = 3
#: Characters around a value in which its patterns are looked for.
REACH = 200
#: Matches that are placed together. As each takes two characters or more and one parts it from the next, a block is longer than ``REACH``.
BLOCK = 128
#: Hash values that sort out most word sequences which are no pattern, before they are counted.
SLOTS = 1 << 20
PLACES = "array<struct<start:int,end:int,value:string,patterns:array<string>>>"


def _patterns(before: Column, after: Column) -> Column:
    """The last one, two and three words before a value, and the word after it, which ends in a space.

    Words are parted by white space; what touches the value belongs to neither side.
    """
    words = F.split(F.lower(F.right(before, F.lit(REACH))), r"\s+")
    words = F.when(F.length(before) > REACH, F.slice(words, 2, REACH)).otherwise(words)  # the first may be cut
    following = F.lower(F.regexp_extract(F.left(after, F.lit(REACH)), r"^\S*+\s++(\S++)\s", 1))

    def found(words: Column) -> Column:
        one, two, three = (F.try_element_at(words, F.lit(-k)) for k in (2, 3, 4))
        return F.array(one, F.concat_ws(" ", two, one), F.concat_ws(" ", three, two, one), F.concat(following, F.lit(" ")))

    return F.filter(F.array_distinct(_with(words, found)), lambda p: F.trim(p) != "")


def _places(text: Column, pattern: str) -> Column:
    """Matches as structs of start, end (code points, exclusive), value and patterns.

    An array that grows by one element is copied each time, so matches are placed in blocks of ``BLOCK``.
    """
    text = F.concat(text, F.lit(" "))  # ends the last word
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    rest = F.zip_with(F.slice(between, F.lit(2), F.size(values)), F.slice(values, F.lit(2), F.size(values)), lambda b, v: F.concat(b, F.coalesce(v, F.lit(""))))
    after = F.zip_with(rest, F.slice(between, F.lit(3), F.size(values)), lambda r, b: F.concat(r, F.coalesce(b, F.lit(""))))
    steps = F.arrays_zip(F.slice(between, F.lit(1), F.size(values)).alias("before"), values.alias("value"), after.alias("after"))
    return _with(steps, lambda steps: _with(_blocks(steps), lambda blocks: F.flatten(F.zip_with(blocks, _block_starts(blocks), _placed))))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _blocks(steps: Column) -> Column:
    """Steps in blocks, each with the one before it."""
    firsts = F.filter(F.sequence(F.lit(1), F.size(steps) + 1, F.lit(BLOCK)), lambda first: first <= F.size(steps))
    earlier = lambda first: F.when(first > BLOCK, F.slice(steps, F.greatest(first - BLOCK, F.lit(1)), F.lit(BLOCK)))
    return F.transform(firsts, lambda first: F.struct(F.slice(steps, first, F.lit(BLOCK)).alias("steps"), earlier(first).alias("earlier")))


def _block_starts(blocks: Column) -> Column:
    """The number of characters before each block."""
    length = lambda block: F.aggregate(block["earlier"], F.lit(0), lambda n, s: n + F.length(s["before"]) + F.length(s["value"]))
    add = lambda starts, n: F.concat(starts, F.array(F.coalesce(F.try_element_at(starts, F.lit(-1)), F.lit(0)) + F.coalesce(n, F.lit(0))))
    return F.aggregate(F.transform(blocks, length), F.array().cast("array<int>"), add)


def _placed(block: Column, first: Column) -> Column:
    """The places of one block, whose text begins at ``first``."""
    earlier = F.array_join(F.transform(block["earlier"], lambda s: F.concat(s["before"], s["value"])), "")
    so_far = F.coalesce(F.right(earlier, F.lit(REACH + 1)), F.lit(""))
    start = F.struct(F.array().cast(PLACES).alias("places"), first.alias("end"), so_far.alias("before"))

    def add(done: Column, step: Column) -> Column:
        start = done["end"] + F.length(step["before"])
        end = start + F.length(step["value"])
        before = F.concat(done["before"], step["before"])
        place = F.struct(start.alias("start"), end.alias("end"), step["value"].alias("value"), _patterns(before, step["after"]).alias("patterns"))
        so_far = F.right(F.concat(before, step["value"]), F.lit(REACH + 1))
        return F.struct(F.concat(done["places"], F.array(place)).alias("places"), end.alias("end"), so_far.alias("before"))

    return F.aggregate(block["steps"], start, add, lambda done: done["places"])


def _passes(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    n = F.length(digits)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.length(F.regexp_replace(part, "^0+", "")) <= 3) & F.forall(
            F.split(value, r"\."), lambda part: F.coalesce(F.right(part, F.lit(3)).try_cast("int"), F.lit(0)) <= 255
        )
    if kind == "phone":
        return n.between(9, 15)
    if kind == "card":

        def luhn(total: Column, i: Column) -> Column:
            d = F.substr(digits, i, F.lit(1)).cast("int") * F.when((n - i) % 2 == 1, 2).otherwise(1)
            return total + F.when(d > 9, d - 9).otherwise(d)

        right_length = n.between(13, 19)
        total = F.aggregate(F.sequence(F.lit(1), F.when(right_length, n).otherwise(1)), F.lit(0), luhn)
        return F.when(right_length, total % 10 == 0).otherwise(False)
    return F.lit(True)


def _checked(kind: str) -> Column:
    return F.filter(kind, lambda place: _passes(kind, place["value"]))


def entities(documents: DataFrame) -> DataFrame:
    """``row, doc_id``, an array of places for each kind, and those of ``candidate`` identifiers."""
    text = F.coalesce("text", F.lit(""))
    needs = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    has_digit = text.rlike("[0-9]")
    none = F.array().cast(PLACES)
    found = {
        kind: F.when(needs.get(kind, has_digit), _places(text, pattern)).otherwise(none)
        for kind, pattern in (PATTERNS | {"candidate": CANDIDATE}).items()
    }
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", *(c.alias(k) for k, c in found.items()))
    checked = {k: _checked(k) for k in PATTERNS}
    return stored(rows.withColumns(checked), "entities")


def pattern_totals(documents: DataFrame, patterns: DataFrame) -> DataFrame:
    """``pattern, total``: how often each pattern's words stand in all texts, lower-cased."""
    slot = F.pmod(F.xxhash64("words"), F.lit(SLOTS)).alias("slot")
    patterns = patterns.withColumn("words", F.rtrim("pattern"))
    words = documents.where("text IS NOT NULL").select(F.split(F.lower("text"), r"\s+").alias("a"))
    threes = words.select("a", *(F.slice("a", F.lit(k), F.size("a")).alias(c) for k, c in ((2, "b"), (3, "c"))))
    threes = threes.select(F.explode(F.arrays_zip("a", "b", "c")).alias("w")).select("w.*")
    two = F.concat("a", F.lit(" "), "b")
    runs = threes.select(F.explode(F.array("a", two, F.concat(two, F.lit(" "), "c"))).alias("words")).where("words IS NOT NULL")
    # at most SLOTS numbers, however many patterns there are
    runs = runs.withColumn("slot", slot).join(F.broadcast(patterns.select(slot).distinct()), "slot", "left_semi")
    totals = stored(runs.groupBy("words").agg(F.count(F.lit(1)).alias("total")), "word-totals")
    return patterns.join(totals, "words").select("pattern", "total")


def discovered_values(found: DataFrame, documents: DataFrame, min_score: float, min_values: int) -> DataFrame:
    """``value`` of each candidate that reliable patterns point to.

    Seeds are the entities found by their form and candidates that look like secrets. Rounds go on until one trusts no further value.
    """
    varied = F.size(F.array_distinct(F.split("p.value", ""))) >= SECRET_CHARACTERS
    secret = (F.col("p.value").rlike(SECRET) & varied).cast("double")
    known = [found.select(F.explode(k).alias("p")).select("p", F.lit(1.0).alias("seed"), F.lit(True).alias("base")) for k in PATTERNS]
    graph = found.select(F.explode("candidate").alias("p")).select("p", secret.alias("seed"), F.lit(False).alias("base"))
    for more in known:
        graph = graph.unionByName(more)
    graph = graph.select(F.explode("p.patterns").alias("pattern"), "p.value", "seed", "base")
    edges = stored(graph.groupBy("pattern", "value").agg(F.count(F.lit(1)).alias("n"), F.max("seed").alias("seed"), F.max("base").alias("base")), "pattern-values")
    # only words next to several different values can become patterns
    several = stored(edges.groupBy("pattern").count().where(F.col("count") >= min_values).select("pattern"), "patterns")
    edges = stored(edges.join(stored(pattern_totals(documents, several), "pattern-totals"), "pattern"), "pattern-graph")
    trust, trusted = edges.withColumn("trust", F.col("seed")), -1
    while True:
        support = F.sum(F.when(F.col("trust") >= min_score, 1).otherwise(0))
        scores = trust.groupBy("pattern").agg((F.sum(F.col("n") * F.col("trust")) / F.max("total")).alias("score"), support.alias("support"))
        scores = stored(scores.where((F.col("score") >= min_score) & (F.col("support") >= min_values)).select("pattern", "score"), "pattern-scores")
        best = stored(edges.join(scores, "pattern").groupBy("value").agg(F.max("score").alias("best")), "value-scores")
        trust = edges.join(best, "value", "left").withColumn("best", F.coalesce("best", F.lit(0.0)))
        trust = stored(trust.withColumn("trust", F.greatest("seed", "best")), "trust")
        before, trusted = trusted, trust.where(F.col("best") >= min_score).select("value").distinct().count()
        if trusted <= before:
            return trust.where(~F.col("base") & (F.col("best") >= min_score)).select("value").distinct()


def outside(places: DataFrame, taken: DataFrame) -> DataFrame:
    """Those ``places`` (row, start, end) that overlap none of the ``taken`` ones of their row."""
    both = places.withColumn("taken", F.lit(False)).unionByName(taken.withColumn("taken", F.lit(True)))
    of_row = Window.partitionBy("row").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last_end = F.max(F.when(F.col("taken"), F.col("end"))).over(of_row.orderBy("start"))
    next_start = F.min(F.when(F.col("taken"), F.col("start"))).over(of_row.orderBy(F.desc("start")))
    both = both.withColumns({"last_end": last_end, "next_start": next_start})
    free = (F.coalesce("last_end", F.lit(0)) <= F.col("start")) & (F.coalesce("next_start", "end") >= F.col("end"))
    return both.where(~F.col("taken") & free).select("row", "start", "end")


def personal_data(documents: DataFrame, min_score: float = MIN_SCORE, min_values: int = MIN_VALUES) -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans`` for each document.

    ``spans`` lists kind:start:end by kind and start, discovered identifiers last;
    ``base_sha256`` is the hash of the list without those. Null texts count as empty. An
    identifier needs a pattern with ``min_values`` trusted values and a score of ``min_score``.
    """
    found = entities(documents)
    values = stored(discovered_values(found, documents, min_score, min_values), "discovered")
    more = found.select("row", F.explode("candidate").alias("p")).select("row", "p.start", "p.end", "p.value").join(values, "value")
    more = outside(more.select("row", "start", "end"), found.select("row", F.explode(F.concat(*PATTERNS)).alias("p")).select("row", "p.start", "p.end"))
    more = more.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("more"))

    def listed(kind: str, places: Column) -> Column:
        return F.transform(places, lambda p: F.concat_ws(":", F.lit(kind), p["start"], p["end"]))

    base = F.concat(*(listed(k, F.col(k)) for k in PATTERNS))
    extra = F.coalesce(listed(DISCOVERED, F.col("more")), F.array().cast("array<string>"))
    return found.join(stored(more, "discovered-places"), "row", "left").select(
        "doc_id",
        *(F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS),
        F.sha2(F.array_join(base, ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(F.concat(base, extra), ",").alias("spans"),
    )
