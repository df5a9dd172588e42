"""Personal data in texts: addresses, numbers of people, and spans that look like them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.common import settled

# Patterns never give back what they took and start only where a run of their
# first characters does (or where the last match ended), so long runs take
# linear time.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[ -]?[0-9])++"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

# Anything around an @ sign, and digits with whatever is written between them.
_ANY_ADDRESS = r"(?:\G|(?<![^\s@<>()\[\],;:\"'|]))[^\s@<>()\[\],;:\"'|]++@[^\s@<>()\[\],;:\"'|]++"
_ANY_NUMBER = r"\(?+[0-9](?:[ ().\/-]{0,3}+[0-9])++"

#: Words that announce personal data.
CUES = r"(?i)(mail|contact|kontakt|correo|courriel|phone|tel|call|fax|mobil|card|karte|tarjeta|carte|iban|host|server|\bip)[^\n]{0,12}$"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _is_card(text: Column) -> Column:
    return F.length(_digits(text)).between(16, 19) & F.call_function("luhn_check", _digits(text))


_ABOVE_255 = r"(^|\.)0*(?:[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])"

#: Kinds of spans with fixed patterns, in the order in which they are listed:
#: what a text must hold to be searched, the pattern, and which matches count.
PATTERNS: dict[str, tuple[str, str, Callable[[Column], Column]]] = {
    "email": ("@", _EMAIL, lambda m: F.lit(True)),
    "ip": (r"[0-9]\.[0-9]", _IP, lambda m: ~m.rlike(_ABOVE_255)),
    "card": (r"[0-9](?:[ -]?[0-9]){15}", _CARD, _is_card),
    "phone": (r"\+[0-9]", _PHONE, lambda m: F.length(_digits(m)).between(8, 15)),
}

#: What proposes further spans, written likewise.
GENERATORS: list[tuple[str, str, Callable[[Column], Column]]] = [
    ("@", _ANY_ADDRESS, lambda m: F.length(m) <= 320),
    (r"[0-9](?:[ ().\/-]{0,3}[0-9]){6}", _ANY_NUMBER, lambda m: F.length(_digits(m)).between(7, 34)),
]

_CHUNK = 200

#: The kind of further spans, which trees have chosen.
LIKELY = "likely"


def matches(text: Column, pattern: str, counts: Callable[[Column], Column], found: Callable[[Column, Column, Column], Column]) -> Column:
    """All matches of ``pattern`` that count, each as the struct ``found(start, end, match with what is around)``.

    Places are in characters, the end exclusive.  A text is split at its
    matches, and the lengths of the pieces before a match add up to its place.
    """
    nothing = F.array().cast("array<struct<before:string,match:string,after:string>>")
    none = F.transform(nothing, lambda part: found(F.lit(0), F.lit(0), part))

    def add(so_far: Column, part: Column) -> Column:
        start = so_far["end"] + F.length(part["before"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        is_match = part["match"].isNotNull() & counts(part["match"])
        more = F.when(is_match, F.concat(so_far["few"], F.array(found(start, end, part)))).otherwise(so_far["few"])
        is_full = F.size(so_far["few"]) >= _CHUNK
        return F.struct(
            end.alias("end"),
            F.when(is_full & is_match, F.array(found(start, end, part))).when(is_full, none).otherwise(more).alias("few"),
            F.when(is_full, F.concat(so_far["full"], F.array(so_far["few"]))).otherwise(so_far["full"]).alias("full"),
        )

    def located(cut: Column) -> Column:
        parts = F.arrays_zip(cut["before"], cut["match"], F.slice(cut["before"], 2, 1 << 30).alias("after"))
        # Lists are copied when something is added, so long ones are made of chunks.
        start = F.struct(F.lit(0).alias("end"), none.alias("few"), F.slice(F.array(none), 1, 0).alias("full"))
        return F.aggregate(parts, start, add, lambda x: F.flatten(F.concat(x["full"], F.array(x["few"]))))

    # As the element of a list, the cut text is computed once.
    cut = F.struct(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    return F.transform(F.array(cut), located)[0]


def _searched(text: Column, hint: str, pattern: str, counts: Callable[[Column], Column], found: Callable) -> Column:
    """``matches`` of the texts that hold the ``hint``; others, null ones too, have none."""
    return F.coalesce(F.when(text.rlike(hint), matches(text, pattern, counts, found)), F.array())


def _features(part: Column) -> Column:
    """How a proposed span is written and what surrounds it.

    Left out is what only the fixed patterns ask for, such as a plus sign, so
    that other ways of writing the same are judged alike.
    """
    match, before, after = part["match"], F.right(part["before"], F.lit(40)), F.left(part["after"], F.lit(1))
    digits = _digits(match)

    def count(characters: str) -> Column:
        return F.length(F.regexp_replace(match, f"[^{characters}]", ""))

    found = [
        F.length(match),
        F.length(digits),
        count(r"\\p{L}"),
        count("."),
        count(r" ()\/\-"),
        F.size(F.split(match, "[^0-9]+")),
        match.rlike(r"[\p{L}\p{N}]@[\p{L}\p{N}-]+\.[\p{L}]{2,}"),
        F.call_function("luhn_check", digits) & (F.length(digits) >= 12),
        before.rlike(r"[\p{L}\p{N}_=\"'@]$"),
        after.rlike(r"[\p{L}\p{N}_\"'@]"),
        before.rlike(CUES),
    ]
    return F.array(*(f.cast("double") for f in found))


def _overlaps(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _probability(model: GBTClassificationModel, features: Column) -> Column:
    """The trees of a fitted model as an expression over an array of features."""

    def value(node) -> Column:
        if not hasattr(node, "split") or node.getClass().getSimpleName() == "LeafNode":
            return F.lit(float(node.prediction()))
        split = node.split()
        left = features[split.featureIndex()] <= float(split.threshold())
        return F.when(left, value(node.leftChild())).otherwise(value(node.rightChild()))

    margin = sum((value(tree._java_obj.rootNode()) * w for tree, w in zip(model.trees, model.treeWeights)), F.lit(0.0))
    return 1 / (1 + F.exp(-2 * margin))


def _choice(examples: DataFrame, precision: float) -> tuple[GBTClassificationModel, float] | None:
    """Trees fitted to two thirds of the examples, and the least probability at which they are right on the others.

    ``examples`` has ``n`` equal ones a row, and whether they are ``held_out``.
    ``precision`` is the part of the chosen spans that must be right.  None if
    the examples are all alike or no probability reaches it.
    """
    learned = examples.filter("NOT held_out")
    if learned.select("label").distinct().count() < 2:
        return None
    size = learned.first()["features"]
    columns = [F.col("features")[i].alias(f"f{i}") for i in range(len(size))]
    vectors = VectorAssembler(inputCols=[f"f{i}" for i in range(len(size))], outputCol="vector")
    rows = vectors.transform(learned.select("label", "n", *columns))
    model = GBTClassifier(featuresCol="vector", weightCol="n", maxDepth=3, maxIter=12, seed=1).fit(rows)
    steps = [i / 20 for i in range(10, 20)]
    judged = examples.filter("held_out").select("label", "n", _probability(model, F.col("features")).alias("p"))

    def chosen_from(least: float, value: Column) -> Column:
        return F.sum(F.when(F.col("p") >= least, value))

    right = F.col("n") * F.col("label")
    chosen = judged.agg(*((chosen_from(t, right) / chosen_from(t, F.col("n"))).alias(f"p{i}") for i, t in enumerate(steps))).first()
    good = [t for t, p in zip(steps, chosen) if p is not None and p >= precision]
    return (model, good[0]) if good else None


def find_personal_data(docs: DataFrame, id: str = "doc_id", text: str = "text", precision: float = 0.95) -> DataFrame:
    """(``id``, spans) for every row of ``docs``: where its text holds personal data.

    Spans are (kind, start, end) in characters with the end exclusive, by kind
    and then by start.  ``email``, ``ip``, ``card`` and ``phone`` spans follow
    ``PATTERNS``.  Further ones are proposed by ``GENERATORS`` and chosen by
    boosted trees, which learn from the proposals in all texts how those that
    a pattern confirms are written and what surrounds them.  The
    least probability is set such that ``precision`` of the chosen ones are
    confirmed where nothing was learned.  They are ``likely`` spans, overlap no
    others with a pattern, but perhaps one another.

    Null and empty texts have no spans; repeated rows have the same.
    """

    def span(kind: int) -> Callable:
        return lambda start, end, part: F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"))

    def proposal(start: Column, end: Column, part: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"), _features(part).alias("features"))

    value = F.col(text)
    fixed = F.concat(*(_searched(value, *how, span(k)) for k, how in enumerate(PATTERNS.values())))
    proposed = F.concat(*(_searched(value, *how, proposal) for how in GENERATORS))
    found = settled(docs.select(F.col(id).alias("id"), fixed.alias("fixed"), proposed.alias("proposed")), "spans")

    def is_confirmed(p: Column) -> Column:
        return F.exists("fixed", lambda s: _overlaps(s, p))

    labelled = F.transform("proposed", lambda p: F.struct(is_confirmed(p).cast("double").alias("label"), p["features"].alias("features"), p["start"].alias("place")))
    held_out = F.pmod(F.xxhash64("id", "place"), F.lit(3)) == 0
    # Many proposals are written alike, so all of them fit into few weighted rows.
    examples = found.select("id", F.inline(labelled)).groupBy("label", "features", held_out.alias("held_out")).agg(F.count("*").alias("n"))
    choice = _choice(settled(examples, "examples"), precision)
    spans = F.array_sort("fixed")
    if choice:
        model, least = choice
        likely = F.filter("proposed", lambda p: ~is_confirmed(p) & (_probability(model, p["features"]) >= least))
        further = F.transform(likely, lambda p: F.struct(F.lit(len(PATTERNS)).alias("kind"), p["start"].alias("start"), p["end"].alias("end")))
        spans = F.array_sort(F.concat("fixed", further))
    names = F.array(*map(F.lit, [*PATTERNS, LIKELY]))
    named = F.transform(spans, lambda s: F.struct(F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select(F.col("id").alias(id), named.alias("spans"))
