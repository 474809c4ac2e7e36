"""Removal of personal data and of the terms that give it away.

E-mail addresses, IP addresses, card and phone numbers are protected entities. Words in the same text
may reveal an entity even when it is masked. The corpus tells how much: the pointwise mutual
information of word and entity, as a share of the entity's own information, is 1 when the word never
occurs without the entity. Words above a threshold are removed as well, wherever they stand in a text
that holds the entity. A rare word may keep an entity company by chance, so it takes several texts, or a
word that is part of the entity itself, as a name is of an address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnwise.llm.common import read, stored, whole_text

#: Patterns in the order in which spans are listed. \G and the look-behind keep a search from starting
#: again inside a run that has failed already; possessive groups keep Java from recursing.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")
#: Share of an entity's information that a word may give away.
MAX_DISCLOSURE = 0.9
#: Bits of an entity's information that a revealing word may leave open, whatever the size of the corpus.
MAX_OPEN_BITS = 1.0
#: Standard deviations that the share of a word's texts with the entity is lowered by, for lack of texts.
CAUTION = 1.28
_WORD = r"\p{L}{3,}"


def _valid(kind: Column, match: Column) -> Column:
    """The checks that a match must pass: parts, digits and check digit."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    size = F.length(digits)
    parts = F.transform(F.split(match, "[.]"), lambda p: F.regexp_replace(p, "^0+", ""))
    small = F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    back = F.reverse(digits)

    def worth(i: Column) -> Column:
        digit = F.substring(back, i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    luhn = F.aggregate(F.sequence(F.lit(1), size), F.lit(0), lambda total, i: total + worth(i)) % 10 == 0
    return (
        F.when(kind == "ip", small)
        .when(kind == "card", F.when(size.between(13, 19), luhn).otherwise(False))
        .when(kind == "phone", size.between(9, 15))
        .otherwise(True)
    )


def _located(rows: DataFrame, keys: list[str], patterns: dict[str, str]) -> DataFrame:
    """Every match of the patterns in ``text``: keys, ``kind``, ``match``, ``start`` and ``end``.

    The text is split at its matches; running sums over the lengths of pieces and matches give positions.
    """

    def matches(kind: str, pattern: str) -> Column:
        found = F.regexp_extract_all("text", F.lit(pattern), 0)
        gaps = F.split("text", pattern, -1)
        # A transform that indexes the gaps would split the text again for every match.
        pairs = F.zip_with(found, gaps, lambda m, gap: F.struct(m.alias("match"), F.length(gap).alias("gap")))
        return F.struct(F.lit(kind).alias("kind"), pairs.alias("pairs"))

    each = rows.select(*keys, F.explode(F.array(*[matches(*p) for p in patterns.items()])).alias("of"))
    each = each.select(*keys, "of.kind", F.posexplode("of.pairs").alias("nth", "m"))
    each = each.select(*keys, "kind", "nth", "m.*").filter("match IS NOT NULL").dropDuplicates([*keys, "kind", "nth"])
    upto = Window.partitionBy(*keys, "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("match")).over(upto)
    return each.select(*keys, "kind", "match", (end - F.length("match")).alias("start"), end.alias("end"))


def find_entities(docs: DataFrame) -> DataFrame:
    """Protected entities of every text."""
    text = F.col("text")
    hit = (text.contains("@") & text.rlike(PATTERNS["email"])) | (text.contains("+") & text.rlike(PATTERNS["phone"]))
    hit = hit | text.rlike(r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]") | text.rlike(r"[0-9](?:[\x20-]?[0-9]){12}")
    found = _located(docs.filter(hit), ["doc_id", "version"], PATTERNS)
    return found.filter(_valid(F.col("kind"), F.col("match")))


def _cautious_share(part: Column, whole: Column) -> Column:
    """Lower end of the Wilson interval of ``part / whole``."""
    share, z2 = part / whole, CAUTION**2
    spread = CAUTION * F.sqrt(share * (1 - share) / whole + z2 / (4 * whole * whole))
    return (share + z2 / (2 * whole) - spread) / (1 + z2 / whole)


def revealing_terms(docs: DataFrame, entities: DataFrame, max_disclosure: float = MAX_DISCLOSURE) -> DataFrame:
    """Spans of words that give away an entity of the same text, as kind ``term``.

    Texts are counted over the whole corpus, copies once. With ``both`` texts that hold word and entity, the
    disclosure reaches the threshold when ``both / n_term >= (n_entity / total) ** (1 - max_disclosure)``.
    That alone would let any word through in a large corpus, so no more than ``MAX_OPEN_BITS`` may stay open
    either: by a cautious estimate, or by the plain one for words that are part of an entity in the same text.
    Words that are part of an entity go with it and are not listed.
    """
    total = float(docs.select("version").distinct().count())
    held = entities.select("version", F.col("match").alias("entity")).distinct()
    # Entities that stand in the same texts are given away by the same words, so one of them is enough.
    alike = held.groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity"), F.bit_xor("version").alias("where"))
    alike = alike.filter(F.col("n_entity") < total)
    held = stored(held.join(alike, "entity").select("version", "n_entity", "where").distinct())

    def most_texts(n_entity: Column) -> Column:
        """A word in more texts than this cannot reach the threshold, as ``both`` is ``n_entity`` at most."""
        return F.pow(F.lit(total), 1 - max_disclosure) * F.pow(n_entity, F.lit(max_disclosure)) + 0.001

    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_WORD), 0))
    listed = docs.select("version", words.alias("terms")).dropDuplicates(["version"])
    commonest = held.agg(F.max("n_entity")).first()[0] or 0
    counts = listed.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
    counts = counts.filter(F.col("n_term") <= most_texts(F.lit(commonest)))
    beside = docs.join(held.select("version").distinct(), "version", "left_semi")
    beside = beside.select("version", words.alias("terms")).dropDuplicates(["version"])
    pairs = beside.select("version", F.explode("terms").alias("term")).join(counts, "term").join(held, "version")
    pairs = stored(pairs.filter(F.col("n_term") <= most_texts(F.col("n_entity"))))
    parts = F.explode(F.regexp_extract_all(F.lower("match"), F.lit(_WORD), 0))
    named = entities.select("version", parts.alias("term")).distinct().withColumn("named", F.lit(True))
    together = pairs.join(named, ["version", "term"], "left").groupBy("n_entity", "where", "term", "n_term")
    together = together.agg(F.count(F.lit(1)).alias("both"), F.count("named").alias("named"))
    share, least_share = F.col("both") / F.col("n_term"), 2**-MAX_OPEN_BITS
    least = F.pow(F.col("n_entity") / total, F.lit(1 - max_disclosure))
    certain = _cautious_share(F.col("both"), F.col("n_term")) >= least_share
    certain = certain | ((F.col("named") > 0) & (share >= least_share))
    telling = together.filter((share >= least) & certain).select("n_entity", "where", "term")
    telling = stored(pairs.join(telling, ["n_entity", "where", "term"]).select("version", "term").distinct())

    keys = ["doc_id", "version"]
    asked = docs.join(telling.select("version").distinct(), "version", "left_semi")
    found = _located(asked, keys, {"term": _WORD}).withColumn("term", F.lower("match"))
    found = found.join(telling, ["version", "term"]).select(*keys, "kind", "start", "end")
    ordered = Window.partitionBy(*keys).orderBy("start", "end")
    entity = F.col("kind") != "term"
    behind = F.max(F.when(entity, F.col("end"))).over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    ahead = F.min(F.when(entity, F.col("start"))).over(ordered.rowsBetween(0, Window.unboundedFollowing))
    apart = (F.coalesce("behind", "start") <= F.col("start")) & (F.coalesce("ahead", "end") >= F.col("end"))
    spans = found.unionByName(entities.select(*keys, "kind", "start", "end"))
    spans = spans.select("*", behind.alias("behind"), ahead.alias("ahead"))
    return spans.filter((F.col("kind") == "term") & apart).select(*keys, "kind", "start", "end")


def _masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    begin = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def cut(done: Column, span: Column) -> Column:
        kept = F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        put = F.concat(done["out"], kept, F.lit("["), span["kind"], F.lit("]"))
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(span["start"] >= done["at"], put).otherwise(done["out"]).alias("out"),
        )

    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    rest = lambda done: F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))
    return F.aggregate(by_start, begin, cut, rest)


def sanitize(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``spans`` (kind number, start, end and kind, sorted) and the masked ``text`` of every document.

    Positions are code points, ends exclusive; kinds are numbered as in ``KINDS``. Null texts are empty.
    Rows that repeat come back as often as they came. An empty table gives an empty result.
    """
    texts = docs.select("doc_id", whole_text().alias("text")).withColumn("version", F.xxhash64("text"))
    entities = stored(find_entities(texts))
    spans = entities.select("doc_id", "version", "kind", "start", "end").unionByName(
        revealing_terms(texts, entities)
    )
    number = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    per_text = spans.groupBy("doc_id", "version").agg(
        F.array_sort(F.collect_list(F.struct(number.alias("number"), "start", "end", "kind"))).alias("spans")
    )
    same = texts["doc_id"].eqNullSafe(per_text["doc_id"]) & (texts["version"] == per_text["version"])
    spans = F.coalesce(per_text["spans"], F.array().cast(per_text.schema["spans"].dataType))
    return texts.join(per_text, same, "left").select(
        texts["doc_id"], spans.alias("spans"), _masked(texts["text"], spans).alias("text")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = sanitize(read(spark, data_dir, "documents"))
    spelled = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    joined = lambda spans: F.array_join(F.transform(spans, spelled), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select(
        "doc_id",
        *[count(kind) for kind in PATTERNS],
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
        count("term"),
    )
