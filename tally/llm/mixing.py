"""Mixing documents so that domains reach target shares of all tokens."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.common import settled
from tally.llm.unwanted import holds_any, telling_words


def words_of(text: str) -> Column:
    """Runs of letters, and runs of other visible characters."""
    return F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(r"(\p{L}+|[^\s\p{L}]+)"), F.lit(1))


def domain_posteriors(
    docs: DataFrame,
    labelled: DataFrame,
    domains: list[str],
    id: str = "doc_id",
    text: str = "text",
    features: int = 4096,
    most_labelled: int = 20_000,
    told: str | None = None,
) -> DataFrame:
    """(id, text_id, tokens, posterior, told): how likely each document belongs to each of ``domains``.

    A logistic regression on word frequencies learns from the documents that
    ``labelled`` (``id``, domain) names, about ``most_labelled`` of them chosen
    by a hash of the id, and predicts all.  If only one domain is labelled,
    every document belongs to it; if none is, to all in equal parts.

    ``told`` names a domain that single words can tell, which hardly move the
    frequencies of a long text (see ``telling_words``); the column says whether
    the text holds one.  Every text is read once, and ``text_id`` is its hash.
    """
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    rows = texts.select("id", F.xxhash64("text").alias("text_id"), words_of("text").alias("words"))
    known = (
        labelled.select(F.col(id).alias("id"), F.array_position(F.array(*map(F.lit, domains)), F.col("domain")).alias("at"))
        .filter("id IS NOT NULL AND at > 0")
        .select("id", (F.col("at") - 1).cast("double").alias("label"))
    )
    share = min(1.0, most_labelled / max(1, known.count()))
    known = known.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share * (1 << 30))
    examples = settled(texts.join(F.broadcast(known), "id").select("label", words_of("text").alias("words")), "examples")
    telling = telling_words(examples, F.col("label") == domains.index(told)) if told else []
    found = ["id", "text_id", F.size("words").cast("long").alias("tokens"), holds_any("words", telling).alias("told")]
    seen = sorted(int(r["label"]) for r in examples.select("label").distinct().collect())
    if len(seen) < 2:
        flat = [1.0 if i in seen else 0.0 for i in range(len(domains))] if seen else [1 / len(domains)] * len(domains)
        return rows.select(*found, F.array(*map(F.lit, flat)).alias("posterior"))
    model = Pipeline(
        stages=[
            HashingTF(inputCol="words", outputCol="counts", numFeatures=features),
            Normalizer(inputCol="counts", outputCol="features"),
            LogisticRegression(family="multinomial", maxIter=40, regParam=1e-3),
        ]
    ).fit(examples)
    unseen = [0.0] * (len(domains) - 1 - seen[-1])
    posterior = F.concat(vector_to_array("probability"), F.array(*map(F.lit, unseen)).cast("array<double>"))
    return model.transform(rows).select(*found, posterior.alias("posterior"))


def _near(p: Column) -> Column:
    """A posterior to the hundredth, or in steps of a fifth of itself where it is small."""
    fine = F.exp(F.round(F.log(p) * 5) / 5)
    return F.when(p >= 0.05, F.round(p, 2)).when(p >= 1e-9, fine).otherwise(0.0)


def _rates(steps: list[list[float]], least: Column, most: float) -> Column:
    """Rates after ``steps`` of projected gradient descent from 1, each a gradient by domain.

    They depend on the approximate posterior, ``near``, alone.
    """

    def moved(rate: Column, step: Column) -> Column:
        along = sum((F.col("near")[k] * step[k] for k in range(len(steps[0]))), F.lit(0.0))
        return F.least(F.lit(most), F.greatest(least, rate - along))

    if not steps:
        return F.lit(1.0)
    return F.aggregate(F.array(*(F.array(*map(F.lit, s)) for s in steps)), F.lit(1.0), moved)


def mix_domains(
    docs: DataFrame,
    labelled: DataFrame,
    targets: Mapping[str, float],
    keep: Collection[str] = (),
    most: float = 4.0,
    leave_out: str | None = None,
    id: str = "doc_id",
    text: str = "text",
    seed: int = 0,
    most_steps: int = 60,
) -> DataFrame:
    """How often to use each document so that domains have ``targets`` as their shares of all tokens.

    Returns (``id``, text_id, tokens, domain, posterior, rate, copies, left_out) for
    every row of ``docs``, ``text_id`` being a hash of the text.  Membership is soft: a
    classifier learned from ``labelled`` (``id``, domain) spreads each document
    over the domains, and ``domain`` is the likeliest.  Rates from 0 to ``most``
    minimize the squared relative errors of the domains' expected tokens.
    Documents with about the same posterior share a rate, so the projected
    gradient steps run over their sums, a table that does not grow with the
    documents.  ``copies`` is the rate rounded up or down at random, repeatably
    for a ``seed``, so that it equals the rate on average.

    Documents that most likely belong to a domain in ``keep`` have a rate of
    at least 1.  The total is such that these domains need no repetition, or
    stays as it is if ``keep`` is empty.  Documents of the domain ``leave_out``
    have a rate of 0 and count for nothing: those labelled so, and of those
    without a label the ones that hold a word which tells it.  Null and empty
    texts have no tokens; repeated rows are mixed alike.
    """
    wanted_domains = list(targets)
    if not wanted_domains or min(targets.values()) < 0 or sum(targets.values()) <= 0 or most < 1:
        raise ValueError("targets need a positive sum and no negative share, and most must be at least 1")
    wanted = [share / sum(targets.values()) for share in targets.values()]
    domains = [*wanted_domains, *([leave_out] if leave_out else [])]
    rows = domain_posteriors(docs, labelled, domains, id, text, told=leave_out)
    if leave_out:
        rows = settled(rows, "posteriors")
        judged = labelled.filter(F.col(id).isNotNull() & F.col("domain").isNotNull())
        judged = judged.groupBy(F.col(id).alias("id")).agg(F.bool_or(F.col("domain") == leave_out).alias("judged"))
        rows = rows.join(judged, "id", "left").withColumn("told", F.coalesce("judged", "told"))
    rows = rows.withColumn("near", F.transform("posterior", _near))
    likeliest = F.array_position("posterior", F.array_max("posterior"))
    domain = F.element_at(F.array(*map(F.lit, domains)), likeliest.cast("int"))
    least = F.when(domain.isin(*keep), 1.0).otherwise(0.0) if keep else F.lit(0.0)
    rows = settled(rows.withColumn("least", least), "posteriors")
    least = F.col("least")

    count = range(len(wanted_domains))
    part = [F.col("posterior")[k] for k in count]
    masses = [F.sum(F.col("tokens") * part[k]).alias(f"mass{k}") for k in count]
    shared = [F.sum(F.col("tokens") * part[k] * part[j]).alias(f"shared{k}_{j}") for k in count for j in count]
    groups = settled(rows.filter("NOT told").groupBy("near", "least").agg(*masses, *shared).coalesce(1), "posterior-groups")

    def total_of(columns: list[Column]) -> list[float]:
        return [x or 0.0 for x in groups.agg(*map(F.sum, columns)).first()]

    def mass(rate: Column) -> list[float]:
        return total_of([F.col(f"mass{k}") * rate for k in count])

    present = mass(F.lit(1.0))
    total = max((m / w for d, m, w in zip(wanted_domains, present, wanted) if d in keep and w), default=sum(present))
    # Each domain's step is scaled by how much of its own tokens it moves, so
    # that rare domains move as fast as common ones, and all steps by how much
    # domains overlap at most, so that together they don't overshoot.
    both = total_of([F.col(f"shared{k}_{j}") for k in count for j in count])
    own = [both[k * len(count) + k] for k in count]
    overlap = max(sum(both[k * len(count) + j] / (own[k] * own[j]) ** 0.5 for j in count if own[k] and own[j]) for k in count)
    scale = [m / o / max(overlap, 1.0) if o else 0.0 for m, o in zip(present, own)]
    steps: list[list[float]] = []
    reached, error = present, float("inf")
    while len(steps) < most_steps and total:
        gaps = [(r - w * total) / max(m, 1.0) for r, w, m in zip(reached, wanted, present)]
        now = sum(g * g * m * s for g, m, s in zip(gaps, present, scale))
        if max(map(abs, gaps)) < 1e-4 or now > error * 0.999:
            break
        error = now
        steps.append([g * s for g, s in zip(gaps, scale)])
        reached = mass(_rates(steps, least, float(most)))
    chance = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    rate = F.when(F.col("told"), 0.0).otherwise(_rates(steps, least, float(most)))
    return rows.withColumn("rate", rate).select(
        F.col("id").alias(id),
        "text_id",
        "tokens",
        domain.alias("domain"),
        "posterior",
        "rate",
        F.floor(F.col("rate") + chance).cast("int").alias("copies"),
        F.col("told").alias("left_out"),
    )
