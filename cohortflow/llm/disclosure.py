r"""Find personal data, and the words that give it away, with DataFrame functions only.

Four patterns find e-mail addresses, IP addresses, card and phone numbers. A
word in the same document can reveal such an entity even when the entity itself
is removed. How much it does follows from the corpus: the pointwise mutual
information of word and entity, as a share of the entity's own information,

    log(N n(e,w) / (n(e) n(w))) / log(N / n(e)),

is 1 when the word occurs only with the entity. Words above a threshold are
disclosing wherever they stand in a document that holds the entity. The counts
run over all documents, with near copies counted as one, and an association
must show in several of them. An entity found in fewer is judged by what it
shares with others: its mail domain, network or leading digits.

Defined results: a null text has no spans; rows equal in id and text get the
same spans; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.common import whole_text
from cohortflow.llm.components import connected_components
from cohortflow.sources.storage import reliable

#: Possessive runs, started only where a run can start, find the plain patterns' matches in linear time:
#: email [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+     ip [0-9]+\.[0-9]+\.[0-9]+\.[0-9]+
#: card [0-9]([ -]?[0-9])+                                      phone \+[0-9][ ().0-9-]+[0-9]
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A text without this cannot match.
NEEDS = {"email": "@", "ip": "[0-9]\\.[0-9]", "card": "[0-9][ -]?[0-9]", "phone": "\\+[0-9]"}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_LETTERS = r"\p{L}{3,}+"
#: Smallest shingle hashes kept of each text, every one by an order of its own.
_ORDERS = [(i * 0x9E3779B97F4A7C15) % 2**64 - 2**63 for i in range(1, 13)]
#: Texts that agree in so many of them are near copies.
_ALIKE = 8
#: Bits that tell copied texts from others, 16 MB in all.
_MARKS = 1 << 27
#: Matches whose offsets are summed together.
_CHUNK = 256
_SPANS = "array<struct<start:int,end:int,value:string>>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often a function inside refers to it."""
    return F.transform(F.array(value), use)[0]


def located(text: Column, pattern: str) -> Column:
    """Matches of ``pattern`` from left to right, with code-point offsets summed up from the gaps between them.

    Sums run within chunks, then over the chunks, as an array that grows match by
    match would take quadratic time in a long text.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.char_length(part["gap"])
        end = start + F.coalesce(F.char_length(part["match"]), F.lit(0))
        one = F.struct(start.alias("start"), end.alias("end"), part["match"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(one)).alias("spans"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def chunked(parts: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(parts), F.lit(1)), F.lit(_CHUNK)),
            lambda i: F.aggregate(F.slice(parts, i, F.lit(_CHUNK)), first, add),
        )

    def joined(chunks: Column) -> Column:
        before = F.aggregate(chunks, F.array(F.lit(0)), lambda sums, c: F.concat(sums, F.array(F.element_at(sums, -1) + c["at"])))
        return F.flatten(F.zip_with(chunks, F.slice(before, F.lit(1), F.size(chunks)), lambda c, at: F.transform(c["spans"], lambda s: F.struct(
            (s["start"] + at).alias("start"), (s["end"] + at).alias("end"), s["value"].alias("value")
        ))))

    return F.filter(bound(bound(parts, chunked), joined), lambda s: s["value"].isNotNull())


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""

    def weighed(i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    places = F.sequence(F.lit(1), F.length(digits))
    return F.aggregate(places, F.lit(0), lambda total, i: total + weighed(i)) % 10 == 0


def holds(kind: str, value: Column) -> Column:
    """The check that a match of ``kind`` must pass."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def with_entities(docs: DataFrame) -> DataFrame:
    """Add ``entities``: the personal data of ``text`` by kind, then start."""
    text = whole_text()
    found = docs.withColumns({
        f"__{kind}": F.when(text.rlike(NEEDS[kind]), located(text, pattern)) for kind, pattern in PATTERNS.items()
    })

    def checked(kind: str) -> Column:
        spans = F.filter(F.coalesce(f"__{kind}", F.array().cast(_SPANS)), lambda s: holds(kind, s["value"]))
        return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"], s["end"], s["value"]))

    return found.withColumn("entities", F.concat(*map(checked, PATTERNS))).drop(*(f"__{k}" for k in PATTERNS))


def broader(entity: Column) -> Column:
    """Keys of an entity from itself to what it shares with ever more others."""
    kind, value = entity["kind"], F.lower(entity["value"])
    digits = F.regexp_replace(value, "[^0-9]", "")

    def keys(*levels: Column) -> Column:
        return F.transform(F.array(*levels), lambda x: F.concat_ws(":", kind, x))

    return (
        F.when(kind == "email", keys(value, F.regexp_extract(value, "@.*", 0), F.regexp_extract(value, r"[^@.]+\.[^.]+$", 0)))
        .when(kind == "ip", keys(value, F.regexp_extract(value, r"^(?:[0-9]+\.){3}", 0), F.regexp_extract(value, r"^(?:[0-9]+\.){2}", 0)))
        .when(kind == "card", keys(digits, F.substring(digits, 1, 8), F.substring(digits, 1, 6)))
        .otherwise(keys(
            digits, F.concat(F.lit("+"), F.substring(digits, F.lit(1), F.length(digits) - 4)),
            F.concat(F.lit("+"), F.substring(digits, F.lit(1), F.length(digits) - 7)),
        ))
    )


def near_copies(texts: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of near copies among ``texts`` (``node`` and its ``least`` shingle hashes): each text and the first of a band.

    Most bands hold one text, so only hashes are exchanged to find those that hold more. Shingles are looked up for these.
    """
    bands = F.array(*(F.xxhash64(F.lit(i), F.col("least")[i], F.col("least")[i + 1]) for i in range(0, len(_ORDERS), 2)))
    placed = texts.select("node", F.explode(bands).alias("band"))
    heads = placed.groupBy("band").agg(F.min("node").alias("head"), F.count("*").alias("n")).where("n > 1").select("band", "head")
    known = heads.join(texts.select(F.col("node").alias("head"), F.col("least").alias("head_least")), "head")
    met = placed.join(known, "band").where("node <> head").select("node", "head", "head_least").join(texts.select("node", "least"), "node")
    same = F.size(F.filter(F.zip_with("least", "head_least", lambda a, b: a == b), lambda x: x))
    return met.where(same >= _ALIKE).select(F.col("node").alias("a"), F.col("head").alias("b"))


def copy_groups(docs: DataFrame) -> DataFrame:
    """``node`` (the hash of a text) and ``group`` of each text that has copies or near copies."""
    words = F.split(F.lower(whole_text()), r"[^\p{L}]+")
    rest = F.size(words)
    shingles = F.arrays_zip(words.alias("a"), F.slice(words, F.lit(2), rest).alias("b"), F.slice(words, F.lit(3), rest).alias("c"))
    hashes = docs.select(F.xxhash64(whole_text()).alias("node"), F.transform(shingles, lambda x: F.xxhash64(x)).alias("__h"))

    def least(order: int) -> Column:
        return F.hash(F.array_min(F.transform("__h", lambda x: x.bitwiseXOR(F.lit(order)))))

    texts = reliable(
        hashes.select("node", F.array(*map(least, _ORDERS)).alias("least"))
        .groupBy("node").agg(F.first("least").alias("least"), F.count("*").alias("n"))
    )
    near = connected_components(near_copies(texts))
    exact = texts.where("n > 1").select("node", F.col("node").alias("root"))
    return reliable(near.union(exact).groupBy("node").agg(F.min("root").alias("group")))


def possibly_among(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is in ``nodes``, and perhaps a few more.

    A bitmap of fixed size, :data:`_MARKS` bits, goes to every task, so the other texts need not cross the network.
    """
    own = F.pmod(F.xxhash64(whole_text()), F.lit(_MARKS))
    bit = F.pmod("node", F.lit(_MARKS))
    marks = nodes.groupBy(F.bitmap_bucket_number(bit).alias("__bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("__marks"))
    place = F.bitmap_bit_position(own).cast("int")
    byte = F.conv(F.hex(F.substring("__marks", F.shiftright(place, 3) + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.expr("shiftright(__byte, __place % 8) & 1") == 1
    return (
        docs.withColumn("__bucket", F.bitmap_bucket_number(own)).join(F.broadcast(marks), "__bucket")
        .withColumns({"__byte": byte, "__place": place}).where(marked).select(*docs.columns)
    )


def words_of_texts(docs: DataFrame, groups: DataFrame) -> tuple[DataFrame, int]:
    """In how many texts each word (``__word``, its hash) occurs, ``n_word``, and how many texts there are; a group of copies counts as one.

    All rows are counted first. Only those of copied texts are then looked up and put right.
    """
    own = F.explode(F.transform(F.array_distinct(F.split(F.lower(whole_text()), r"[^\p{L}]+")), lambda w: F.xxhash64(w))).alias("__word")
    copied = possibly_among(docs.select("text"), groups)
    named = copied.select(F.xxhash64(whole_text()).alias("node"), "text").join(groups, "node")
    surplus = named.select("group", own).groupBy("__word", "group").agg((1 - F.count("*")).alias("n"))
    every = docs.select(own).groupBy("__word").agg(F.count("*").alias("n"))
    counts = every.union(surplus.select("__word", "n")).groupBy("__word").agg(F.sum("n").alias("n_word"))
    held = docs.select(F.xxhash64(whole_text()).alias("node")).join(groups, "node").agg(F.count("*"), F.count_distinct("group")).first()
    return counts, docs.count() - held[0] + held[1]


def disclosing_spans(docs: DataFrame, threshold: float, contexts: int) -> DataFrame:
    """By ``node``, the hash of a text: spans of the words that reveal at least ``threshold`` of an entity in it."""
    groups = copy_groups(docs)
    counts, total = words_of_texts(docs, groups)
    counts = counts.where(F.col("n_word") >= contexts)

    holders = reliable(
        with_entities(docs.select(F.xxhash64(whole_text()).alias("node"), whole_text().alias("text"))).where(F.size("entities") > 0)
        .dropDuplicates(["node"]).join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    )
    keys = holders.select("node", "group", F.explode(F.array_distinct(F.transform("entities", broader))).alias("keys"))
    levels = keys.select("node", "group", "keys", F.posexplode("keys").alias("level", "entity"))
    known = reliable(levels.groupBy("entity").agg(F.countDistinct("group").alias("n_entity")).where(F.col("n_entity").between(contexts, total - 1)))
    judged = reliable(
        levels.join(known, "entity").groupBy("node", "keys").agg(F.min(F.struct("level", "entity")).alias("__first"))
        .select("node", F.col("__first.entity").alias("entity")).distinct()
    )
    found = (
        holders.select("group", F.explode(F.array_distinct(outside(F.col("entities"))["value"])).alias("word"))
        .distinct().join(counts, F.xxhash64("word") == F.col("__word")).drop("__word")
    )
    held = levels.join(judged.select("entity").distinct(), "entity", "left_semi").select("group", "entity").distinct().join(known, "entity")
    own = F.log(total / F.col("n_entity"))
    # both counts are at most n_entity, so a word more common than this cannot reach the threshold
    able = F.log(total / F.col("n_word")) >= threshold * own
    pairs = (
        held.join(found, "group").where(able).groupBy("entity", "word", "n_entity", "n_word").agg(F.count("*").alias("both"))
        .where(F.col("both") >= contexts)
        .where(F.log(total * F.col("both") / (F.col("n_entity") * F.col("n_word"))) >= threshold * own)
    )
    revealed = reliable(judged.join(pairs, "entity").groupBy("node").agg(F.collect_set("word").alias("words")))
    spans = F.filter(outside(F.col("entities")), lambda w: F.array_contains("words", w["value"]))
    return possibly_among(holders, revealed).join(revealed, "node").select("node", spans.alias("disclosing"))


def outside(entities: Column) -> Column:
    """The words of ``text`` that no entity overlaps, in lower case."""
    free = F.filter(
        located(whole_text(), _LETTERS), lambda w: ~F.exists(entities, lambda e: (e["start"] < w["end"]) & (e["end"] > w["start"]))
    )
    return F.transform(free, lambda w: F.struct(w["start"], w["end"], F.lower(w["value"]).alias("value")))


def find_disclosures(docs: DataFrame, threshold: float = 0.8, contexts: int = 3) -> DataFrame:
    """Add ``entities`` and ``disclosing``, the spans of all words in a document that reveal one of its entities."""
    revealed = disclosing_spans(docs, threshold, contexts).withColumnRenamed("node", "__node")
    return (
        with_entities(docs.drop("disclosing").withColumn("__node", F.xxhash64(whole_text())))
        .join(revealed, "__node", "left").drop("__node")
        .withColumn("disclosing", F.coalesce("disclosing", F.array().cast(_SPANS)))
    )


def sanitise(found: DataFrame) -> DataFrame:
    """Replace ``text`` of :func:`find_disclosures`: entities by their kind in brackets, disclosing words by [word]."""
    every = F.array_sort(F.concat(
        F.transform("entities", lambda s: F.struct(s["start"], s["end"], s["kind"])),
        F.transform("disclosing", lambda s: F.struct(s["start"], s["end"], F.lit("word").alias("kind"))),
    ))
    text, spans = whole_text(), F.col("__spans")

    def piece(span: Column, i: Column) -> Column:
        # spans of different kinds may overlap: text resumes after the furthest end so far
        before = F.when(i == 0, F.lit(0)).otherwise(F.array_max(F.transform(F.slice(spans, F.lit(1), i), lambda s: s["end"])))
        gap = F.greatest(F.lit(0), span["start"] - before)
        mark = F.when((i == 0) | (span["start"] >= before), F.concat(F.lit("["), span["kind"], F.lit("]"))).otherwise("")
        return F.concat(F.substring(text, before + 1, gap), mark)

    last = F.coalesce(F.array_max(F.transform(spans, lambda s: s["end"])), F.lit(0))
    rest = F.substring(text, last + 1, F.char_length(text))
    return found.withColumn("__spans", every).withColumn(
        "text", F.concat(F.array_join(F.transform(spans, piece), ""), rest)
    ).drop("__spans")
