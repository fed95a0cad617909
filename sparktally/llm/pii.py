"""Personal data in text: strict formats, and likely spans chosen by boosted trees.

Strict patterns with checks find e-mail addresses, IP addresses, card and phone
numbers. Wider patterns propose further spans, which may overlap. Boosted trees
tell those that hold personal data from dates, ids and other numbers. They learn
from the strict finds, written the way people disguise them, and from numbers
that are none. A threshold calibrated on rows kept out of training picks
the candidates to redact as well. All of it runs as SQL expressions, the trees too.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.llm.storage import stored
from sparktally.operators.once import evaluated_once
from sparktally.sources.readers import read_folder_table

KINDS = ("email", "ip", "card", "phone")
# A match can only begin where the one before ended or where a run of its characters begins,
# so each pattern reads a long run once. Possessive parts never give back what they took.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"(?=[0-9](?:[\x20-]?[0-9]){13})[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
VALID = {
    "email": "true",
    "ip": "forall(split(c.value, '[.]'), part -> coalesce(try_cast(part as decimal(38,0)), 256) <= 255)",
    "card": "length(regexp_replace(c.value, '[ -]', '')) <= 19 and luhn_check(regexp_replace(c.value, '[ -]', ''))",
    "phone": "length(regexp_replace(c.value, '[^0-9]', '')) between 10 and 15",
}
# Addresses with the @ sign or its name in brackets, and numbers of seven or more digits in any grouping.
WIDE = {
    "wide_email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++(?:@|\x20?[(\[]at[)\]]\x20?)"
    r"[A-Za-z0-9-]++(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9]++)++",
    "wide_number": r"[0-9](?<![0-9]{2})(?:[\x20().-]{0,2}[0-9]){6,24}+",
}
# What a text must hold for a pattern to match at all; most texts are spared most patterns.
NEEDS = {
    "email": "contains(text, '@')",
    "ip": "__numbered",
    "card": "__numbered",
    "phone": "contains(text, '+')",
    "wide_email": "contains(text, '@') or contains(text, 'at)') or contains(text, 'at]')",
    "wide_number": "__numbered",
}
WIDE_KIND = """CASE WHEN c.value rlike '[A-Za-z]' THEN 0 WHEN c.value rlike '^[0-9]{1,3}([.][0-9]{1,3}){3}$' THEN 1
    WHEN length(regexp_replace(c.value, '[^0-9]', '')) > 12 THEN 2 ELSE 3 END"""
MATCHES = "array<struct<start: int, value: string, before: string, after: string>>"
CONTEXT = 24
# How people write a strict find so that its pattern misses it; ``digits`` are its digits, ``pick`` is a number.
DISGUISES = {
    "email": r"replace(value, '@', element_at(array(' (at) ', '(at)', '[at]', ' [at] '), 1 + pick % 4))",
    "card": r"regexp_replace(digits, '([0-9]{4})(?=[0-9])', element_at(array('$1.', '$1  '), 1 + pick % 2))",
    "phone": "substring(value, 2)",
}
# Numbers that are no personal data, to stand in the same places: a card number with a wrong last digit, dates and ids.
DECOYS = {
    "email": "date_format(timestamp_seconds(pick * 90001L), element_at(array('yyyy-MM-dd HH.mm', 'dd.MM.yyyy'), 1 + pick % 2))",
    "card": r"regexp_replace(concat(left(digits, length(digits) - 1), (right(digits, 1) + 1 + pick % 9) % 10), '([0-9]{4})(?=[0-9])', '$1.')",
    "phone": "element_at(array(date_format(timestamp_seconds(pick * 90001L), 'yyyy-MM-dd'), cast(pick * 7919L + 1000000 as string)), 1 + pick % 2)",
}
PRECISION = 0.98
TREES, TREE_DEPTH = 8, 3
FEATURES = {
    "digits": "length(regexp_replace(c.value, '[^0-9]', ''))",
    "length": "length(c.value)",
    "groups": "size(split(c.value, '[^0-9]+'))",
    "first_group": "length(regexp_extract(c.value, '[0-9]+', 0))",
    "checksum": "int(length(regexp_replace(c.value, '[^0-9]', '')) <= 19 and luhn_check(regexp_replace(c.value, '[^0-9]', '')))",
    "dots": "length(c.value) - length(replace(c.value, '.', ''))",
    "joined_before": "int(c.before rlike '[A-Za-z0-9_#$=\"./-]$')",
    "joined_after": "int(c.after rlike '^[A-Za-z0-9_#$=\"/-]')",
    "named": "int(c.before rlike '(?i)(mail|phone|tel|call|mobile|fax|card|visa|address|contact|ip)[^A-Za-z]*$')",
}


class SpanModel(NamedTuple):
    """Boosted trees as an SQL expression over ``c.features``, and the score from which a span counts."""

    score: str
    threshold: float


def parts(text: Column, pattern: str) -> Column:
    """The text cut at all leftmost matches: the parts at odd places are the matches.

    Matches are marked with a control character, and the text is cut there. A
    control character of the text's own is swapped for another first.
    """
    clean = F.replace(text, F.lit("\x01"), F.lit("\x02"))
    return F.split(F.regexp_replace(clean, pattern, "\x01$0\x01"), "\x01", -1)


def matches(cut: str) -> Column:
    """The matches in the column ``cut`` of parts, with 0-based starts in code points and their surroundings."""

    def gather(state: Column, i: Column) -> Column:
        before, value = F.get(cut, i - 1), F.get(cut, i)
        start = state["at"] + F.char_length(before)
        found = F.struct(
            start.alias("start"), value.alias("value"), F.right(before, F.lit(CONTEXT)).alias("before"),
            F.left(F.get(cut, i + 1), F.lit(CONTEXT)).alias("after"),
        )
        return F.struct((start + F.char_length(value)).alias("at"), F.concat(state["found"], F.array(found)).alias("found"))

    places = F.filter(F.sequence(F.lit(0), F.size(cut) - 1), lambda i: i % 2 == 1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(MATCHES).alias("found"))
    return F.aggregate(places, start, gather, lambda state: state["found"])


def candidates(docs: DataFrame) -> DataFrame:
    """Strict spans and other candidates of each text: ``(docs.*, strict, wide)``.

    A strict span is ``(start, rank, end)``, the rank being its kind's place in
    ``KINDS``. A candidate has its features as well, and ``known`` tells
    whether it overlaps a strict span.
    """
    columns = docs.columns
    ready = evaluated_once(docs, columns, __numbered=F.expr("text rlike '[0-9]'"))
    patterns = STRICT | WIDE
    cuts = {f"__{name}": F.when(F.expr(NEEDS[name]), parts(F.col("text"), pattern)) for name, pattern in patterns.items()}
    cut = evaluated_once(ready, columns, **cuts)
    none = F.array().cast(MATCHES)
    found = evaluated_once(cut, columns, **{f"__{name}": F.coalesce(matches(f"__{name}"), none) for name in patterns})
    found = found.withColumn("__wide", F.concat(*(f"__{name}" for name in WIDE)))
    spans = ", ".join(
        f"transform(filter(__{kind}, c -> {VALID[kind]}), c -> struct(c.start as start, {rank} as rank, c.start + length(c.value) as end))"
        for rank, kind in enumerate(KINDS)
    )
    strict = evaluated_once(found, [*columns, "__wide"], strict=F.expr(f"array_sort(concat({spans}))"))
    wide = f"""transform(__wide, c -> struct(
        c.start as start, {WIDE_KIND} as rank, c.start + length(c.value) as end,
        array({', '.join(f'double({feature})' for feature in FEATURES.values())}) as features,
        exists(strict, s -> s.start < c.start + length(c.value) and s.end > c.start) as known))"""
    return evaluated_once(strict, [*columns, "strict"], wide=F.expr(wide))


def tree_sql(node) -> str:
    """A fitted tree as nested conditions on ``c.features``."""
    if node.subtreeDepth() == 0:
        return repr(float(node.prediction()))
    split = node.split()
    below, above = tree_sql(node.leftChild()), tree_sql(node.rightChild())
    return f"CASE WHEN c.features[{split.featureIndex()}] <= {float(split.threshold())!r} THEN {below} ELSE {above} END"


def with_surroundings(found: DataFrame) -> DataFrame:
    """``(learn, wide, finds)`` of the texts that hold any candidate or strict span.

    ``finds`` are the strict spans other than IP addresses, with the text around
    them; ``learn`` tells whether the document takes part in training.
    """
    finds = f"""transform(filter(strict, s -> s.rank != 1), s -> struct(
        s.rank as rank, substring(text, s.start + 1, s.end - s.start) as value, cast(pmod(xxhash64(doc_id, s.start), 100000) as int) as pick,
        substring(text, greatest(0, s.start - {CONTEXT}) + 1, least(s.start, {CONTEXT})) as before,
        substring(text, s.end + 1, {CONTEXT}) as after))"""
    learns = F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(10)) < 7
    some = found.where((F.size("strict") > 0) | (F.size("wide") > 0))
    return some.select(learns.alias("learn"), "wide", F.expr(finds).alias("finds"))


def rewritten_finds(found: DataFrame) -> DataFrame:
    """The surroundings of each strict find with its disguise or a decoy in its place.

    From ``found (learn, finds)`` to ``(learn, label, text, from, to)``: the
    label is 1 for a disguise, and the new part lies between the two places.
    """
    finds = found.select("learn", F.inline("finds")).withColumn("digits", F.regexp_replace("value", "[^0-9]", ""))
    forms = ((1, DISGUISES), (0, DECOYS))
    kinds = [" ".join(f"when {KINDS.index(kind)} then {form}" for kind, form in table.items()) for _, table in forms]
    made = ", ".join(f"struct(double({label}) as label, case rank {cases} end as part)" for (label, _), cases in zip(forms, kinds, strict=True))
    parts = finds.select("learn", "before", "after", F.inline(F.expr(f"array({made})")))
    return parts.selectExpr(
        "learn", "label", "concat(before, part, after) as text", "length(before) as `from`", "length(before) + length(part) as `to`",
    )


def learn(docs: DataFrame, precision: float = PRECISION) -> SpanModel:
    """Fit the trees on the candidates of all texts of ``docs (doc_id, text)``.

    Strict finds, as they are and disguised, are the examples of personal data.
    All other candidates are counterexamples, and so are decoys in the places
    of strict finds. The threshold is the lowest score from which ``precision``
    of the candidates of the texts kept out of training are personal data.
    Without examples of both kinds no candidate is ever chosen. A document that
    occurs twice is an example twice.
    """
    none = SpanModel("0D", 2.0)
    found = stored(with_surroundings(candidates(docs.select("doc_id", "text"))), "candidates")
    rows = found.select("learn", F.inline("wide")).select("learn", "features", F.col("known").cast("double").alias("label"))
    rewritten = candidates(rewritten_finds(found))
    rewritten = rewritten.select("learn", "label", "from", "to", F.inline("wide")).where("not known and start < `to` and end > `from`")
    rows = stored(rows.unionByName(rewritten.select("learn", "features", "label")), "examples")
    if rows.where("learn").select("label").distinct().count() < 2:
        return none
    columns = [F.get("features", F.lit(i)).alias(name) for i, name in enumerate(FEATURES)]
    table = VectorAssembler(inputCols=list(FEATURES), outputCol="vector").transform(rows.where("learn").select("label", *columns))
    booster = GBTClassifier(featuresCol="vector", maxIter=TREES, maxDepth=TREE_DEPTH, seed=1)
    model = booster.fit(table)
    trees = [tree_sql(tree._call_java("rootNode")) for tree in model.trees]
    margin = " + ".join(f"{weight!r} * ({tree})" for weight, tree in zip(model.treeWeights, trees, strict=True))
    score = f"1 / (1 + exp(-2 * ({margin})))"
    held = rows.where("not learn").select("label", F.struct("features").alias("c")).select("label", F.expr(f"floor(1000 * {score}) / 1000").alias("score"))
    counts = held.groupBy("score").agg(F.sum("label").alias("right"), F.count(F.lit(1)).alias("all")).orderBy(F.desc("score")).collect()
    threshold, right, total = 2.0, 0, 0
    for row in counts:
        right, total = right + row["right"], total + row["all"]
        if right >= precision * total:
            threshold = row["score"]
    return SpanModel(score, threshold)


def find_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with two more columns: ``strict`` spans, and ``spans`` with those that the trees add.

    Both are arrays of ``(start, rank, end)`` by start, in code points, the end
    exclusive. A null or empty text has none, and a repeated row is a row of its
    own. ``docs`` needs a ``text``; columns of its own named ``strict``,
    ``spans`` or ``wide`` are left out.
    """
    found = candidates(docs.drop("strict", "spans", "wide"))
    added = f"transform(filter(wide, c -> not c.known and {model.score} >= {model.threshold}), c -> struct(c.start as start, c.rank as rank, c.end as end))"
    kept = [name for name in found.columns if name != "wide"]
    return evaluated_once(found, kept, spans=F.expr(f"array_sort(concat(strict, {added}))"))


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind, such as ``[EMAIL]``.

    Overlapping spans become one, named after the first. ``n_chars``, if there
    is one, is counted again. A null text stays null. All columns of ``docs``
    stay, whatever their names.
    """
    names = ", ".join(f"'[{kind.upper()}]'" for kind in KINDS)
    # Each stretch of text that stays, with the name of the span behind it.
    pieces = f"""aggregate(spans, struct(0 as at, cast(array() as array<string>) as kept), (state, s) -> CASE
        WHEN s.start < state.at THEN struct(greatest(state.at, s.end) as at, state.kept as kept)
        ELSE struct(s.end as at, concat(state.kept, array(substring(text, state.at + 1, s.start - state.at), array({names})[s.rank])) as kept) END,
        state -> concat(array_join(state.kept, ''), substring(text, state.at + 1)))"""
    text = F.when(F.size("spans") == 0, F.col("text")).otherwise(F.expr(pieces))
    # The other columns go by their places meanwhile, so that none can clash with those of the spans.
    places = {name: f"__column_{i}" for i, name in enumerate(docs.columns) if name != "text"}
    found = find_spans(docs.select("text", *(F.col(name).alias(place) for name, place in places.items())), model)
    clean = evaluated_once(found, list(places.values()), text=text)
    clean = clean.select(*(F.col(places.get(name, name)).alias(name) for name in docs.columns))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else clean


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data, and how much of each strict kind."""
    docs = read_folder_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_spans(docs, learn(docs))
    kinds = ", ".join(f"'{kind}'" for kind in KINDS)
    listed = lambda spans: F.expr(f"array_join(transform({spans}, s -> concat_ws(':', array({kinds})[s.rank], s.start, s.end)), ',')")
    counts = [F.expr(f"cast(size(filter(strict, s -> s.rank = {rank})) as bigint)").alias(f"n_{kind}") for rank, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed("strict"), 256).alias("base_sha256"), listed("spans").alias("spans"))
